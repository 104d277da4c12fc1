"""Streaming jobs that append alerts about incoming US ads to a table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.measures import is_valid_price
from forecourt.jobs.dashboard import PRICE_DECLINE_TABLE
from forecourt.operators.messages import decode_us_ads
from forecourt.reports.alerts import (
    detect_bargains,
    find_cross_state_pairs,
    detect_price_drops,
    filter_candidate_sightings,
    extract_vin_sightings,
)
from forecourt.sources.serving import ServingStore
from forecourt.sources.tables import AppendTable, UpsertTable
from forecourt.streaming.history import MessageHistory
from forecourt.streaming.runs import StreamJob, StreamRun, start
from forecourt.streaming.sinks import cached, with_console_output

_PRICE_DROP_SCHEMA = "msg_offset bigint, id bigint, timestamp timestamp, old_price double, price double, drop_pct double"
_BARGAIN_SCHEMA = "msg_offset bigint, id bigint, price double, AvgPrice double, TotalCars bigint, PriceRatio double"
_CROSS_STATE_SCHEMA = "offset_a bigint, offset_b bigint, VIN string, state_a string, state_b string, seconds_apart double"


def start_price_drops(
    messages: DataFrame, output_path: str, run: StreamRun
) -> StreamJob:
    """Start a job that writes price drops to ``alerts`` and upserts each ad's latest valid offer into ``offers``."""
    spark = messages.sparkSession
    offers = decode_us_ads(messages, ["id", "price"]).filter(
        F.col("id").isNotNull() & is_valid_price("price")
    )
    latest_offers = UpsertTable(
        spark,
        f"{output_path}/offers",
        ["id"],
        [F.desc("timestamp"), F.asc("msg_offset")],
        offers.schema,
    )
    alerts = AppendTable(
        spark, f"{output_path}/alerts", StructType.fromDDL(_PRICE_DROP_SCHEMA)
    )
    write_alerts = with_console_output(alerts.write, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            write_alerts(
                detect_price_drops(
                    batch_df, latest_offers.read_keys(batch_df, before=batch_id)
                ),
                batch_id,
            )
            latest_offers.write(batch_df, batch_id)

    return StreamJob(start(offers, process_batch, run, output_path), alerts.read)


def start_bargains(
    messages: DataFrame,
    store: ServingStore,
    output_path: str,
    run: StreamRun,
    max_ratio: float = 0.5,
) -> StreamJob:
    """Alert on ads priced far below the dealer average. Each batch reloads the price table to pick up updates."""
    alerts = AppendTable(
        messages.sparkSession, output_path, StructType.fromDDL(_BARGAIN_SCHEMA)
    )
    write_alerts = with_console_output(alerts.write, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_alerts(
            detect_bargains(
                batch_df,
                store.read(batch_df.sparkSession, PRICE_DECLINE_TABLE),
                max_ratio,
            ),
            batch_id,
        )

    ads = decode_us_ads(messages, ["id", "price", "year", "manufacturer", "model"])
    return StreamJob(start(ads, process_batch, run, output_path), alerts.read)


def start_cross_state_vins(
    messages: DataFrame,
    output_path: str,
    run: StreamRun,
    max_gap: timedelta = timedelta(minutes=10),
) -> StreamJob:
    """Write VINs listed in two states within ``max_gap`` to ``alerts``. History is stored under ``sightings``."""
    spark = messages.sparkSession
    sightings = extract_vin_sightings(decode_us_ads(messages, ["VIN", "state"]))
    history = MessageHistory(sightings, f"{output_path}/sightings")
    alerts = AppendTable(
        spark, f"{output_path}/alerts", StructType.fromDDL(_CROSS_STATE_SCHEMA)
    )
    write_alerts = with_console_output(alerts.write, run)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            history_df = history.around(
                batch_df,
                batch_id,
                F.col("timestamp") - max_gap,
                F.col("timestamp") + max_gap,
            )
            with cached(
                filter_candidate_sightings(batch_df, history_df, max_gap)
                if batch_id
                else history_df
            ) as candidates_df:
                write_alerts(
                    find_cross_state_pairs(batch_df, candidates_df, max_gap), batch_id
                )
            history.add(batch_df, batch_id)

    return StreamJob(start(sightings, process_batch, run, output_path), alerts.read)
