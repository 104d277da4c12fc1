-- uses: dedupe_listings
SELECT round(avg((1 - askPrice / msrp) * 100)) AS AvgPriceDiffPct FROM dedupe_listings WHERE msrp > 0 AND askPrice > 0
