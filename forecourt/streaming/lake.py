"""Streaming jobs that ingest ads into data lake tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.messages import (
    combine_markets,
    decode_eu_ads,
    decode_us_ads,
    newest_first,
    parse_messages,
    us_ad_columns,
)
from forecourt.schemas import MESSAGE_SCHEMA, US_AD_COLUMNS
from forecourt.sources.lake import empty_table
from forecourt.sources.tables import AppendTable, UpsertTable
from forecourt.streaming.history import MessageHistory
from forecourt.streaming.runs import StreamJob, StreamRun, start
from forecourt.streaming.sinks import cached, with_console_output, to_table


def start_combined_markets(
    us_messages: DataFrame, eu_messages: DataFrame, output: str, run: StreamRun
) -> StreamJob:
    """Append US and EU ads to a single table, tagged by market."""
    ads = combine_markets(decode_us_ads(us_messages), decode_eu_ads(eu_messages))
    return to_table(ads, AppendTable(ads.sparkSession, output, ads.schema), run)


def ad_lake_table(spark: SparkSession, lake_path: str) -> AppendTable:
    """Return the ads table that ``start_ad_lake`` writes under ``lake_path``."""
    schema = decode_us_ads(
        empty_table(spark, StructType.fromDDL(MESSAGE_SCHEMA))
    ).schema
    return AppendTable(spark, f"{lake_path}/ads", schema, "posting_date")


def start_ad_lake(messages: DataFrame, output: str, run: StreamRun) -> StreamJob:
    """Write typed US ads to ``ads``, partitioned by posting date, and raw malformed messages to ``dead_letters``.

    The job's ``read`` returns the count and offset range of the stored messages per destination and date.
    """
    spark = messages.sparkSession
    dead_letter = F.when(
        F.col("ad").isNull(), F.struct("msg_offset", "key", "value", "timestamp")
    )
    parsed = parse_messages(messages, US_AD_COLUMNS).select(
        "msg_offset", *us_ad_columns(), "timestamp", dead_letter.alias("dead_letter")
    )
    ads = ad_lake_table(spark, output)
    dead_letters = AppendTable(
        spark, f"{output}/dead_letters", StructType.fromDDL(MESSAGE_SCHEMA)
    )
    write_ads = with_console_output(ads.write, run)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        with cached(df):
            # Rebalance to avoid small files and to split any date partition that is too large for one task.
            write_ads(
                df.filter("dead_letter IS NULL")
                .drop("dead_letter")
                .hint("rebalance", "posting_date"),
                batch_id,
            )
            dead_letters.write(
                df.filter("dead_letter IS NOT NULL").select("dead_letter.*"), batch_id
            )

    def read_summary() -> DataFrame:
        stored = ads.read().selectExpr(
            "'lake' AS destination", "posting_date", "msg_offset"
        )
        stored = stored.union(
            dead_letters.read().selectExpr("'dead_letter'", "NULL", "msg_offset")
        )
        return stored.groupBy("destination", "posting_date").agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )

    return StreamJob(start(parsed, write_batch, run, output), read_summary)


def _fingerprint() -> Column:
    """Hash a message's key and value, distinguishing null from empty."""
    digests = [
        F.coalesce(F.sha2(column, 256), F.lit("missing")) for column in ("key", "value")
    ]
    return F.unhex(F.sha2(F.concat(*digests), 256))


def start_message_deduplication(
    messages: DataFrame, output: str, run: StreamRun
) -> StreamJob:
    """Deduplicate and append US messages, regardless of how late a duplicate arrives.

    Duplicates share the same key, value and timestamp. They are detected by looking up a SHA-256 fingerprint among
    those stored for that timestamp in the output's ``_seen`` directory.
    """
    ads = parse_messages(messages, US_AD_COLUMNS).select(
        F.col("key").cast("string"),
        "timestamp",
        *us_ad_columns(),
        _fingerprint().alias("fingerprint"),
    )
    dedup_keys = ["fingerprint", "timestamp"]
    table = AppendTable(ads.sparkSession, output, ads.drop("fingerprint").schema)
    history = MessageHistory(ads.select(dedup_keys), f"{output}/_seen")
    write = with_console_output(table.write, run)

    def write_new_messages(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            seen = history.matching(batch, batch_id, ["fingerprint"])
            with cached(
                batch.dropDuplicates(dedup_keys).join(seen, dedup_keys, "left_anti")
            ) as new_messages:
                write(new_messages.drop("fingerprint"), batch_id)
                history.add(new_messages.select(dedup_keys), batch_id)

    return StreamJob(start(ads, write_new_messages, run, output), table.read)


def current_ads_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> UpsertTable:
    """Return the output table of ``start_current_ads``."""
    return UpsertTable(spark, path, ["id"], newest_first(), schema)


def start_current_ads(messages: DataFrame, output: str, run: StreamRun) -> StreamJob:
    """Upsert the latest version of each US ad. A late-arriving message never overwrites a newer one."""
    ads = (
        decode_us_ads(messages)
        .dropna(subset=["id"])
        .select(*US_AD_COLUMNS, "msg_offset", "timestamp")
    )
    return to_table(ads, current_ads_table(ads.sparkSession, output, ads.schema), run)
