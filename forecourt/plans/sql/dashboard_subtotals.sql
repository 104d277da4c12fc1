-- uses: dedupe_listings
SELECT
    grouping(PostingYear, brandName, isNew)::INTEGER AS level, PostingYear, brandName, isNew, count(*) AS Listings,
    count(DISTINCT vin) AS Vehicles, avg(askPrice) FILTER (askPrice > 0 AND askPrice < 500000) AS AvgPrice
FROM (SELECT *, year(firstSeen)::INTEGER AS PostingYear FROM dedupe_listings)
GROUP BY CUBE (PostingYear, brandName, isNew)
HAVING count(*) > 0
