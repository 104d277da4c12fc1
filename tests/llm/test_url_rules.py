"""All URLs in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.url_rules import apply_url_rules
from tests.builders import make_df, settings, write_parquet
from tests.compare import assert_same_rows
from tests.llm.corpus import query_statement

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://EXAMPLE.org/es/",
    "http://example.org/ES/",
    "http://badexample.org/es/",
    "http://example.org.test/es/",
    "x://a.b.example.org/en/12?q=/es/#f",
    "http://org/",
    "http://É.com/de/",
    "http://a.com?x=/de/",
    "http://a.com/fr/://b.com/de/",
    "http://.com/de/\n",
    "http://a..org//",
]


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_verdicts_match_brute_force_reference(spark, partitions):
    rng = random.Random(0)

    def generate_host_and_path():
        labels = rng.choices(
            ["a", "a-b", "ab", "a0", "é", "\U0001f697", "\uff5e"], k=rng.randint(1, 3)
        )
        return ".".join(labels), "/" + "".join(rng.choices("x/y", k=rng.randrange(4)))

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [generate_host_and_path() for _ in range(1000)] + [
        ("a.a", generate_host_and_path()[1]) for _ in range(500)
    ]
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), rule_host + rule_path, verdict)
            for rule_host, rule_path, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, default=(0, 0, None, "unknown"))[2:],
            )
        )
    pages_df = make_df(
        spark,
        PAGES,
        [
            (page_id, f"https://{host}{path}?q")
            for page_id, (host, path) in enumerate(urls)
        ],
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_rows(
            apply_url_rules(pages_df, make_df(spark, RULES, rules), "unknown"), expected
        )


def test_hot_url_is_balanced_across_range_partitions(spark):
    pages_df = spark.range(8000).select(
        F.col("id").alias("page_id"), F.lit("http://hot.test/").alias("url")
    )
    verdicts_df = apply_url_rules(
        pages_df, make_df(spark, RULES, [("test", "/", "block")])
    )
    partition_counts = (
        verdicts_df.groupBy(F.spark_partition_id(), "verdict").count().collect()
    )
    assert len(partition_counts) == 8 and all(
        row.verdict == "block" and row["count"] < 1600 for row in partition_counts
    )


def test_handles_null_rules_duplicates_conflicting_columns_and_empty_inputs(spark):
    rules_df = make_df(
        spark,
        RULES,
        [(None, "/", "block"), ("test", "/", None), *[("B.test", None, "block")] * 2],
    )
    pages_df = make_df(
        spark, PAGES, [(None, "http://a.test/"), *[(1, "http://b.test")] * 2]
    ).withColumn("verdict", F.lit(0))
    expected = [
        (None, "a.test", "/", None, "allow"),
        *[(1, "b.test", "", "b.test", "block")] * 2,
    ]
    assert_same_rows(apply_url_rules(pages_df, rules_df), expected)
    assert_same_rows(
        apply_url_rules(pages_df, rules_df.limit(0)).select("verdict"), [("allow",)] * 3
    )
    assert (
        apply_url_rules(pages_df.limit(0), rules_df).collect()
        == apply_url_rules(pages_df.limit(0), rules_df.limit(0)).collect()
        == []
    )


def test_query_matches_reference_sql_on_sample_and_edge_case_urls(
    spark, sample_folder, tmp_path
):
    write_parquet(tmp_path / "pages.parquet", PAGES, list(enumerate(EDGE_CASE_URLS)))
    for folder in (sample_folder, str(tmp_path)):
        assert_same_rows(
            queries.url_verdicts(spark, folder),
            query_statement("url_verdicts", folder, "pages"),
        )
