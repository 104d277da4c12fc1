"""Least-squares models of used-car prices: depreciation by age and a monthly price index."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import age_when_listed, is_valid_price, month_index
from forecourt.reports.volumes import REPORT_END, REPORT_START
from forecourt.workspace import materialize

_MODEL_KEYS = ("brandName", "modelName")


def _select_used_cars(listings: DataFrame) -> DataFrame:
    used_cars = listings.filter(~F.col("isNew") & is_valid_price("askPrice"))
    measures = {"age": age_when_listed(), "log_price": F.log("askPrice")}
    return (
        used_cars.withColumns(measures)
        .select(*_MODEL_KEYS, "firstSeen", *measures)
        .dropna()
    )


def depreciation_rate_fit(listings: DataFrame) -> DataFrame:
    """Estimate each model's used price at age 0 and its annual value retention rate."""
    return (
        _select_used_cars(listings)
        .filter(F.col("age") >= 0)
        .groupBy(*_MODEL_KEYS)
        .agg(
            F.count("*").alias("Listings"),
            F.exp(F.regr_intercept("log_price", "age")).alias("PriceAtAgeZero"),
            F.exp(F.regr_slope("log_price", "age")).alias("YearlyRetention"),
            (F.min("age") < F.max("age")).alias("several_ages"),
        )
        .filter("several_ages")
        .drop("several_ages")
    )


def _build_normal_equations(
    used_cars: DataFrame, start: date, n_months: int
) -> DataFrame:
    """Build the normal equations for month effects, one row per month, absorbing cohort (model, age) fixed effects.

    ``excess`` sums the deviations of the month's log prices from their cohort means, and ``overlap[m]`` is the total
    weight of month ``m`` in those means.
    """
    month = month_index("firstSeen") - month_index(F.lit(start))
    cohort_months = used_cars.groupBy(*_MODEL_KEYS, "age", month.alias("month")).agg(
        F.count("*").alias("cars"), F.sum("log_price").alias("log_sum")
    )
    cohort_window = Window.partitionBy(*_MODEL_KEYS, "age")
    cohort_months = cohort_months.withColumns(
        {
            "share": F.col("cars") / F.sum("cars").over(cohort_window),
            "kind_log_sum": F.sum("log_sum").over(cohort_window),
            "kind_cars": F.map_from_entries(
                F.collect_list(F.struct("month", "cars")).over(cohort_window)
            ),
        }
    )
    overlap_sql = ", ".join(
        f"sum(share * coalesce(kind_cars[{other_month}], 0))"
        for other_month in range(n_months)
    )
    return cohort_months.groupBy("month").agg(
        F.sum("cars").alias("Listings"),
        F.expr("sum(log_sum - share * kind_log_sum)").alias("excess"),
        F.expr(f"array({overlap_sql})").alias("overlap"),
    )


def _solve_month_effects(
    overlap: np.ndarray, excess: np.ndarray, base: int
) -> list[float | None]:
    """Solve for month effects relative to ``base``. Months not connected to it through shared cohorts get None."""
    connected = np.arange(len(excess)) == base
    for _ in excess:
        connected |= overlap[connected].any(axis=0)
    free = [month for month in np.flatnonzero(connected) if month != base]
    laplacian = np.diag(overlap.sum(axis=1)) - overlap
    effects = {
        base: 0.0,
        **dict(
            zip(
                free,
                np.linalg.solve(laplacian[np.ix_(free, free)], excess[free]).tolist(),
            )
        ),
    }
    return [effects.get(month) for month in range(len(excess))]


def used_price_index(
    listings: DataFrame, start: date = REPORT_START, end: date = REPORT_END
) -> DataFrame:
    """Compute a mix-adjusted monthly index of used-car prices, with the first month set to 100.

    Log price is regressed on month and cohort (model, age) fixed effects. Regardless of the number of cohorts, Spark
    reduces the fit to one equation per month, and only that system is solved on the driver.
    """
    n_months = (end.year - start.year) * 12 + end.month - start.month + 1
    used_cars = _select_used_cars(
        listings.filter(F.col("firstSeen").between(start, end))
    )
    equations = materialize(
        _build_normal_equations(used_cars, start, n_months), "month-equations"
    )

    overlap = np.zeros((n_months, n_months))
    excess = np.zeros(n_months)
    for equation in equations.collect():
        overlap[equation.month], excess[equation.month] = (
            equation.overlap,
            equation.excess,
        )
    effects = _solve_month_effects(
        overlap, excess, base=int(overlap.any(axis=1).argmax())
    )
    return equations.select(
        F.add_months(F.lit(start.replace(day=1)), "month").alias("MonthStart"),
        "Listings",
        (100 * F.exp(F.get(F.lit(effects), "month"))).alias("PriceIndex"),
    )
