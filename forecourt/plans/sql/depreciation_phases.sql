-- uses: model_age_curve
SELECT
    round(avg(PriceDiff) FILTER (id BETWEEN 1 AND 4)) AS AvgDeclineEarly,
    round(avg(PriceDiff) FILTER (id >= 5)) AS AvgDeclineLate
FROM model_age_curve
