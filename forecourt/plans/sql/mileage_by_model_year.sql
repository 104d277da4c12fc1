-- uses: dedupe_vehicles
SELECT vf_ModelYear, round(avg(mileage)) AS AvgMileage
FROM dedupe_vehicles
WHERE vf_ModelYear < 2021 AND (isNew OR mileage <> 0)
GROUP BY ALL
