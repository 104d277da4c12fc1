-- uses: dedupe_vehicles
SELECT brandName, year(firstSeen)::INTEGER AS PostingYear, count(*) AS NumberOfAds FROM dedupe_vehicles GROUP BY ALL
