"""Compaction of the small files that the ad stream writes to the lake."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.sources.tables import NULL_PARTITION, TARGET_FILE_BYTES
from forecourt.streaming.lake import ad_lake_table

_FILE_COUNTS_SCHEMA = (
    "posting_date date, files_before bigint, files_after bigint, bytes_after bigint"
)


def compact_ad_lake(
    spark: SparkSession, lake_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact fragmented ``posting_date`` partitions, and return message, ad and file counts for every partition.

    A partition is skipped if it holds at least half of ``target_bytes`` for each file beyond the first. The job is safe
    to interrupt and can run concurrently with the stream. The original small files are retained for in-flight reads
    and for consumers that read the lake as plain Parquet; ``ad_lake_table`` no longer reads them.
    """
    table = ad_lake_table(spark, lake_path)
    initial_sizes = {day: table.file_sizes(day) for day in table.slices()}
    current_sizes = dict(initial_sizes)
    # Small files are mostly overhead, so a partition may need fewer files than its pre-compaction size suggested.
    while fragmented_days := [
        day
        for day, sizes in current_sizes.items()
        if len(sizes) > 1 + 2 * sum(sizes) / target_bytes
    ]:
        table.compact(fragmented_days, target_bytes)
        compacted_sizes = {day: table.file_sizes(day) for day in fragmented_days}
        has_fewer_files = any(
            len(sizes) < len(current_sizes[day])
            for day, sizes in compacted_sizes.items()
        )
        current_sizes |= compacted_sizes
        if not has_fewer_files:
            break

    file_counts = [
        (
            None if day == NULL_PARTITION else date.fromisoformat(day),
            len(initial_sizes[day]),
            len(sizes),
            sum(sizes),
        )
        for day, sizes in current_sizes.items()
    ]
    record_counts_df = (
        table.read()
        .groupBy("posting_date")
        .agg(F.count("*").alias("messages"), F.countDistinct("id").alias("ads"))
    )
    return lookup(
        record_counts_df,
        spark.createDataFrame(file_counts, _FILE_COUNTS_SCHEMA),
        ["posting_date"],
    )
