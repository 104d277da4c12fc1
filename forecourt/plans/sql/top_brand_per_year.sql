-- uses: yearly_brand_counts
SELECT * FROM yearly_brand_counts QUALIFY NumberOfAds = max(NumberOfAds) OVER (PARTITION BY PostingYear)
