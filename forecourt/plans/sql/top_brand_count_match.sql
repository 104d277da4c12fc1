-- uses: yearly_brand_counts
SELECT c.brandName, y.PostingYear, c.NumberOfAds
FROM yearly_brand_counts AS c
JOIN (SELECT PostingYear, max(NumberOfAds) AS highest FROM yearly_brand_counts GROUP BY ALL) AS y
    ON c.NumberOfAds = y.highest
