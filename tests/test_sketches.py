"""Test sketch-based approximate reports against exact results."""

import pytest

from forecourt.plans.ads import approx_frequent_models
from forecourt.plans.prices import approx_price_quantiles
from forecourt.plans.streams import approx_state_vehicles_stream
from forecourt.plans.volumes import approx_distinct_vehicles
from forecourt.reports.model_names import frequent_models
from tests.builders import make_message, messages
from tests.compare import collect_rows, query_statement


@pytest.fixture(params=["large", "awkward"])
def folder(request, data_root, awkward_folder):
    return f"{data_root}/sf0.1" if request.param == "large" else awkward_folder


def assert_close_distinct_counts(estimates, exact):
    estimates, exact = (
        {row[:3]: row[3] for row in rows} for rows in (collect_rows(estimates), exact)
    )
    assert exact and estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact.items()
    )


def test_distinct_vehicles_per_period(spark, folder):
    exact_sql = """
        SELECT brandName, period, count(*), count(DISTINCT vin)
        FROM (SELECT *, unnest([strftime(firstSeen, '%Y-%m'), strftime(firstSeen, '%Y'), 'all']) AS period FROM stated)
        WHERE vin IS NOT NULL AND brandName IS NOT NULL AND firstSeen IS NOT NULL GROUP BY ALL"""
    assert_close_distinct_counts(
        approx_distinct_vehicles(spark, folder),
        query_statement("clean_listings", folder, exact_sql),
    )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    exact_sql = """
        SELECT modelName, brandName, vf_ModelYear, list(askPrice ORDER BY askPrice) FROM stated
        WHERE askPrice > 0 AND askPrice < 500000 AND vf_ModelYear < 2021 GROUP BY ALL"""
    prices_by_group = {
        row[:3]: row[3] for row in query_statement("clean_listings", folder, exact_sql)
    }
    quantiles_by_group = {
        row[:3]: row[3:] for row in collect_rows(approx_price_quantiles(spark, folder))
    }
    assert quantiles_by_group.keys() == prices_by_group.keys()
    for key, (count, *estimates) in quantiles_by_group.items():
        prices = prices_by_group[key]
        assert count == len(prices) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            rank = prices.index(estimate)
            assert rank <= (quantile + 0.01) * count + 1
            assert rank + prices.count(estimate) >= (quantile - 0.01) * count - 1


def assert_frequent_items(result, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row[:2]: row[2] for row in collect_rows(result)}
    assert (
        estimates.keys()
        >= {key for key, count in exact_counts.items() if count > 0.005 * total}
        != set()
    )
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(estimate - exact_counts[key]) <= 0.001 * total
        )


def test_frequent_models_when_cardinality_exceeds_sketch_capacity(spark):
    counts = {("acme", f"typo {n}"): 1 for n in range(40_000)}
    counts |= {
        ("acme", "hot"): 19_000,
        ('a "b"', "c,d"): 310,
        ("acme", "just too rare"): 230,
    }
    names = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        make_message(offset, manufacturer=make, model=model)
        for offset, (make, model) in enumerate(names)
    ]
    assert_frequent_items(frequent_models(messages(spark, rows).repartition(2)), counts)
