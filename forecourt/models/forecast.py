"""Forecast monthly dealer ad volume by brand."""

import sys
from collections import Counter
from datetime import date
from math import exp, log
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import month_index
from forecourt.reports.volumes import REPORT_END
from forecourt.workspace import materialize

_MONTHS_PER_YEAR = 12
# Negligible compared with a real year of data, but large enough to outweigh an outlier date from 1970.
_LAST_QUARTER_WEIGHT = 1e-9


def _recency_weight(years_ago: float) -> float:
    return max(0.5**years_ago, sys.float_info.min)


def _forecast_market_totals(totals: dict[int, int], horizon: int) -> list[float]:
    """Forecast market-wide ad counts for months 1 to ``horizon`` from the ``totals`` of months up to 0.

    Each forecast averages the same month of prior years, scaled by median year-over-year growth, which is robust to
    outliers. Observations are weighted by ad count, so spurious dates from before the crawl have little effect, and
    decay with a one-year half-life. Without a prior year, the forecast falls back to the last quarter's mean.
    """
    yearly_totals = Counter()
    for month, count in totals.items():
        yearly_totals[-month // _MONTHS_PER_YEAR] += count
    yoy_counts = [
        (month, totals[month], totals[month - _MONTHS_PER_YEAR])
        for month in totals
        if month - _MONTHS_PER_YEAR in totals
    ] or [(0, 1, 1)]
    yoy_ratios = [count / previous for _, count, previous in yoy_counts]
    yoy_weights = [
        min(count, previous) * _recency_weight(-month / _MONTHS_PER_YEAR)
        for month, count, previous in yoy_counts
    ]
    growth = np.quantile(yoy_ratios, 0.5, weights=yoy_weights, method="inverted_cdf")
    last_quarter_mean = fmean(
        [count for month, count in totals.items() if month > -3] or [1]
    )

    def forecast_month(step: int) -> float:
        same_months = [
            month for month in totals if (step - month) % _MONTHS_PER_YEAR == 0
        ]
        log_estimates = [
            log(totals[month]) + (step - month) / _MONTHS_PER_YEAR * log(growth)
            for month in same_months
        ]
        weights = [
            yearly_totals[-month // _MONTHS_PER_YEAR]
            * _recency_weight(-month // _MONTHS_PER_YEAR)
            for month in same_months
        ]
        return exp(
            fmean(
                [*log_estimates, log(last_quarter_mean)],
                [*weights, _LAST_QUARTER_WEIGHT],
            )
        )

    return [forecast_month(step) for step in range(1, horizon + 1)]


def monthly_ad_forecast(
    sightings: DataFrame, last_month: date = REPORT_END, horizon: int = 6
) -> DataFrame:
    """Return the ``forecast`` and actual ad count per brand for the ``horizon`` months after ``last_month``.

    Small brands are too noisy to estimate their own seasonality, so seasonality and growth come from the whole market.
    The market forecast is allocated to brands by their share over the trailing twelve months.
    """
    month, ad_count = F.col("month"), F.col("count")
    month_offset = month_index("firstSeen") - month_index(F.lit(last_month))
    counts = materialize(
        sightings.groupBy("brandName", month_offset.alias("month")).count().dropna(),
        "brand-months",
    )

    totals = dict(counts.filter(month <= 0).groupBy("month").sum("count").collect())
    trailing_total = sum(
        total for offset, total in totals.items() if offset > -_MONTHS_PER_YEAR
    )
    scale_factors = [
        forecast / max(trailing_total, 1)
        for forecast in _forecast_market_totals(totals, horizon)
    ]

    def count_ads_between(first: int, last: int) -> Column:
        return F.sum(F.when(month.between(first, last), ad_count).otherwise(0))

    brands = counts.groupBy("brandName").agg(
        F.min("month").alias("first_month"),
        count_ads_between(1 - _MONTHS_PER_YEAR, 0).alias("recent_ads"),
        F.array(
            [count_ads_between(step, step) for step in range(1, horizon + 1)]
        ).alias("actual"),
    )
    brand_months = brands.filter("first_month <= 0").select(
        "*", F.posexplode("actual").alias("step", "NumberOfAds")
    )
    return brand_months.select(
        "brandName",
        F.add_months(F.lit(last_month.replace(day=1)), F.col("step") + 1).alias(
            "MonthStart"
        ),
        "NumberOfAds",
        (F.col("recent_ads") * F.get(F.lit(scale_factors), "step")).alias("forecast"),
    )
