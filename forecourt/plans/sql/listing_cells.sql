-- uses: converted_listings
-- Every raw listing with a list of its twelve cells: the name, the raw text, and whether cleaning gives a value.
SELECT *, [
    {'name': 'vin', 'text': raw.vin, 'filled': vin IS NOT NULL},
    {'name': 'firstSeen', 'text': raw.firstSeen, 'filled': firstSeen IS NOT NULL},
    {'name': 'lastSeen', 'text': raw.lastSeen, 'filled': lastSeen IS NOT NULL},
    {'name': 'msrp', 'text': raw.msrp, 'filled': msrp IS NOT NULL},
    {'name': 'askPrice', 'text': raw.askPrice, 'filled': askPrice IS NOT NULL},
    {'name': 'mileage', 'text': raw.mileage, 'filled': mileage IS NOT NULL},
    {'name': 'isNew', 'text': raw.isNew, 'filled': isNew IS NOT NULL},
    {'name': 'brandName', 'text': raw.brandName, 'filled': brandName IS NOT NULL},
    {'name': 'modelName', 'text': raw.modelName, 'filled': modelName IS NOT NULL},
    {'name': 'vf_ModelYear', 'text': raw.vf_ModelYear, 'filled': vf_ModelYear IS NOT NULL},
    {'name': 'vf_Seats', 'text': raw.vf_Seats, 'filled': vf_Seats IS NOT NULL},
    {'name': 'dealerId', 'text': raw.dealerId, 'filled': dealerId IS NOT NULL}
] AS cells
FROM converted_listings
WHERE NOT delivered
