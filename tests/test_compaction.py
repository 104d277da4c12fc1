"""Tests for table compaction and read cost as batches accumulate."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt.jobs.compaction import compact_ad_lake
from forecourt.sources.tables import AppendTable, UpsertTable
from forecourt.streaming import history
from forecourt.streaming.lake import ad_lake_table, start_ad_lake
from tests.builders import make_message
from tests.compare import assert_same_rows, collect_rows
from tests.feed import StreamHarness


def shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def count_shuffle_records(node):
        if "QueryStage" in node.nodeName():
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_ad_lake_preserves_rows_across_failure_compaction_replay_and_new_batches(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path)
    for batch_id, dates in enumerate(
        [["2021-04-01", "", "2021-04-02"], ["2021-04-01", ""], ["2021-04-01"]]
    ):
        harness.deliver(
            [
                make_message(10 * batch_id + i, id=batch_id // 2, posting_date=day)
                for i, day in enumerate(dates)
            ]
        )
    start_ad_lake(harness.file_by_file(), harness.output, harness.run).wait()
    table = ad_lake_table(spark, harness.output)
    original_rows = collect_rows(table.read())
    unchanged_files = table.read_slices(["2021-04-02"]).inputFiles()

    original_store = AppendTable._store
    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        failing_expr = F.when(
            F.col("msg_offset") == 20, F.raise_error("stopped")
        ).otherwise(F.col("url"))
        patch.setattr(
            AppendTable,
            "_store",
            lambda self, df, root: original_store(
                self, df.withColumn("url", failing_expr), root
            ),
        )
        compact_ad_lake(spark, harness.output)
    assert_same_rows(table.read(), original_rows)

    report_df = compact_ad_lake(spark, harness.output).selectExpr(
        "day(posting_date)", "* EXCEPT (posting_date, bytes_after)"
    )
    assert_same_rows(report_df, [(1, 3, 2, 3, 1), (2, 1, 1, 1, 1), (None, 2, 1, 2, 1)])
    assert_same_rows(table.read(), original_rows)
    compacted_files = set(Path(harness.output).rglob("*.parquet"))
    compact_ad_lake(spark, harness.output)
    assert (
        set(Path(harness.output).rglob("*.parquet")) == compacted_files
        and unchanged_files[0] in table.read().inputFiles()
    )

    harness.forget_last_commit()
    harness.deliver([make_message(30, posting_date="2021-04-01")])
    start_ad_lake(harness.file_by_file(), harness.output, harness.run).wait()
    for result_df in (table.read(), spark.read.parquet(table.path)):
        assert sorted(row.msg_offset for row in result_df.collect()) == [
            0,
            1,
            2,
            10,
            11,
            20,
            30,
        ]


def test_history_auto_compacts_without_losing_or_duplicating_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "_MOST_FOLDERS_PER_HOUR", 2)
    df = spark.range(8, numPartitions=1).withColumn(
        "timestamp", F.timestamp_seconds("id")
    )
    message_history = history.MessageHistory(df, str(tmp_path))
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 7):
        matched_df = message_history.matching(df, batch_id, ["id"])
        assert (
            sorted(row.id for row in matched_df.collect()) == list(range(batch_id))
            and len(matched_df.inputFiles()) <= 2
        )
        message_history.add(df.filter(F.col("id") == batch_id), batch_id)
        assert len(list(tmp_path.rglob("batch=*"))) <= 3


def test_shuffle_size_does_not_grow_with_history_size(spark, tmp_path):
    def measure_shuffles(history_size):
        history_df = spark.range(history_size).withColumn(
            "timestamp", F.timestamp_seconds(F.col("id") % 20_000)
        )
        batch_df = spark.range(0, 20_000, 200).withColumn(
            "timestamp", F.timestamp_seconds("id")
        )
        message_history = history.MessageHistory(
            history_df, f"{tmp_path}/seen-{history_size}"
        )
        offers_table = UpsertTable(
            spark, f"{tmp_path}/offers-{history_size}", ["id"], [F.desc("timestamp")]
        )
        message_history.add(history_df, 0)
        offers_table.write(history_df, 0)
        offers_table.write(batch_df, 1)
        return [
            shuffled_rows(df)
            for df in (
                message_history.matching(batch_df, 1, ["id"]),
                offers_table.read_keys(batch_df),
                offers_table.read(),
            )
        ]

    baseline_counts = measure_shuffles(20_000)
    assert measure_shuffles(200_000) == baseline_counts and max(baseline_counts) <= 400
