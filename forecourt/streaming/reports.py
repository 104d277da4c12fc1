"""Streaming reports published to topics. Each report decodes only the fields it needs."""

from collections.abc import Callable, Mapping
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.messages import combine_markets, decode_eu_ads, decode_us_ads
from forecourt.reports import live
from forecourt.sources.lake import empty_table
from forecourt.sources.tables import AppendTable, VersionedTable
from forecourt.sources.topics import Topic
from forecourt.streaming.runs import StreamJob, StreamRun, start, await_jobs
from forecourt.streaming.sinks import (
    cached,
    with_console_output,
    replies_to_topic,
    snapshots_to_topic,
)


def start_vin_check(messages: DataFrame, topic: Topic, run: StreamRun) -> StreamJob:
    """Publish a VIN validation result for each US message."""
    return replies_to_topic(
        live.vin_check(decode_us_ads(messages, ["VIN"])), topic, run
    )


def start_avg_mileage(messages: DataFrame, topic: Topic, run: StreamRun) -> StreamJob:
    """Publish the cumulative average odometer reading per model year."""
    mileage_by_year = live.running_mileage_by_year(
        decode_us_ads(messages, ["year", "odometer"])
    )
    return snapshots_to_topic(mileage_by_year, [F.desc("year")], topic, run)


def start_condition_ranking(
    messages: DataFrame, topic: Topic, run: StreamRun, condition: str = "excellent"
) -> StreamJob:
    """Publish a running ranking of manufacturers by ad count for the given vehicle condition."""
    counts = live.count_ads_in_condition(
        decode_us_ads(messages, ["manufacturer", "condition"]), condition
    )
    return snapshots_to_topic(counts, [F.desc("NumOfCars"), "manufacturer"], topic, run)


def start_ads_per_state(
    messages: DataFrame,
    topic: Topic,
    run: StreamRun,
    size: str = "1 minute",
    slide: str = "30 seconds",
    k: int = 10,
) -> StreamJob:
    """Publish the all-time top ``k`` (window, state) pairs by ad count.

    Counts only increase, so each batch ranks just the previous top ``k`` and the counts it changed. A late message
    can still move an old window into the top ``k``, so counts are never evicted. Use ``start_closed_windows`` for
    bounded state.
    """
    counts = live.state_counts(decode_us_ads(messages, ["state"]), size, slide)
    top_k_table = VersionedTable(
        messages.sparkSession, f"{run.checkpoint}/leaders", counts.schema
    )

    def update_top_k(updates: DataFrame, batch_id: int) -> DataFrame:
        candidates = live.top_state_counts(updates, k).union(
            top_k_table.read([top_k_table.newest(before=batch_id)])
        )
        latest_counts = candidates.groupBy("window", "state").agg(
            F.max("NumOfAds").alias("NumOfAds")
        )
        top_k_table.write(live.top_state_counts(latest_counts, k), batch_id)
        top_k_table.expire(batch_id - 1)
        return top_k_table.read([batch_id])

    return snapshots_to_topic(counts, ["window", "state"], topic, run, update_top_k)


def start_market_mileage(
    us_messages: DataFrame, eu_messages: DataFrame, topic: Topic, run: StreamRun
) -> StreamJob:
    """Publish the running average odometer reading per market and model year."""
    ads = combine_markets(
        decode_us_ads(us_messages, ["year", "odometer"]), decode_eu_ads(eu_messages)
    )
    return snapshots_to_topic(
        live.market_mileage(ads), ["market", F.desc("year")], topic, run
    )


def start_closed_windows(
    messages: DataFrame,
    output: str,
    run: StreamRun,
    lateness: str = "10 minutes",
    k: int = 10,
) -> StreamJob:
    """Append each window's top ``k`` states as CSV and evict the window once event time is ``lateness`` past its end.

    Spark's built-in watermark would let a closed window accept rows for one more batch. Open window counts are
    therefore versioned by batch ID, along with their maximum timestamps, which track event-time progress.
    """
    spark = messages.sparkSession
    ads = decode_us_ads(messages, ["state"])

    def count_by_window(df: DataFrame) -> DataFrame:
        windows = df.groupBy(F.window("timestamp", "1 minute", "30 seconds"), "state")
        return windows.agg(
            F.count("*").alias("NumOfAds"), F.max("timestamp").alias("latest")
        )

    def is_window_closed(counts: DataFrame) -> Column:
        max_timestamp = F.timestamp_micros(
            F.lit(counts.agg(F.unix_micros(F.max("latest"))).first()[0]).cast("long")
        )
        return F.coalesce(
            F.col("window.end") + F.lit(lateness).cast("interval") <= max_timestamp,
            F.lit(False),
        )

    empty_counts = count_by_window(empty_table(spark, ads.schema))
    open_windows = VersionedTable(
        spark, f"{run.checkpoint}/open-windows", empty_counts.schema
    )
    table = AppendTable(
        spark, output, live.top_states_per_window(empty_counts).schema, csv=True
    )
    write = with_console_output(table.write, run)

    def close_windows(batch: DataFrame, batch_id: int) -> None:
        previous = open_windows.read([open_windows.newest(before=batch_id)])
        grouped = (
            count_by_window(batch)
            .filter(~is_window_closed(previous))
            .union(previous)
            .groupBy("window", "state")
        )
        with cached(
            grouped.agg(
                F.sum("NumOfAds").alias("NumOfAds"), F.max("latest").alias("latest")
            )
        ) as counts:
            is_closed = is_window_closed(counts)
            write(live.top_states_per_window(counts.filter(is_closed), k), batch_id)
            open_windows.write(counts.filter(~is_closed), batch_id)
        open_windows.expire(batch_id - 1)

    return StreamJob(start(ads, close_windows, run, output), table.read)


# The four continuous reports, keyed by output topic.
CONTINUOUS_REPORTS = {
    "vin_check": start_vin_check,
    "avg_mileage": start_avg_mileage,
    "exc_condition": start_condition_ranking,
    "ads_per_state": start_ads_per_state,
}
# Per-topic SQL expressions for the combined metrics view: (item, window start or NULL, value).
_METRIC_EXPRESSIONS = {
    "vin_check": ("VIN", "NULL", "int(is_vin_valid)"),
    "avg_mileage": ("year", "NULL", "AvgMileage"),
    "exc_condition": ("manufacturer", "NULL", "NumOfCars"),
    "ads_per_state": ("state", "window.start", "NumOfAds"),
}


def run_continuous_reports(
    messages: DataFrame, get_topic: Callable[[str], Topic], run: StreamRun
) -> dict[str, StreamJob]:
    """Run the four continuous reports concurrently, with separate checkpoints, until all finish or one fails."""
    jobs = {}
    with ExitStack() as stack:
        for name, start_report in CONTINUOUS_REPORTS.items():
            jobs[name] = start_report(messages, get_topic(name), run.for_part(name))
            stack.callback(jobs[name].query.stop)
        await_jobs(jobs)
    return jobs


def read_topic_metrics(jobs: Mapping[str, StreamJob]) -> DataFrame:
    """Union the four topics' current results into columns ``topic``, ``item``, ``window_start`` and ``value``."""
    metric_dfs = [
        jobs[name]
        .read()
        .selectExpr(
            f"'{name}'", item, f"CAST({window} AS timestamp)", f"double({value})"
        )
        for name, (item, window, value) in _METRIC_EXPRESSIONS.items()
    ]
    return reduce(DataFrame.union, metric_dfs).toDF(
        "topic", "item", "window_start", "value"
    )
