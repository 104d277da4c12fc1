SELECT column_name, position::INTEGER AS position
FROM unnest(['vin', 'firstSeen', 'lastSeen', 'msrp', 'askPrice', 'mileage', 'isNew', 'brandName', 'modelName',
             'vf_ModelYear', 'vf_Seats', 'dealerId']) WITH ORDINALITY AS names (column_name, position)
