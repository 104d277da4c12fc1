"""Tests for streaming jobs across micro-batches, restarts and replays."""

import json
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from forecourt.jobs.dashboard import PRICE_DECLINE_TABLE, publish_price_decline
from forecourt.jobs.training import train_ad_price_model
from forecourt.models.prices import estimate_ad_prices
from forecourt.operators.messages import decode_us_ads
from forecourt.plans.dataset import Dataset
from forecourt.reports import live
from forecourt.sources.serving import FolderStore
from forecourt.sources.tables import VersionedTable
from forecourt.sources.topics import FolderTopic, open_topic
from forecourt.streaming import alerts, lake, monitors, reports, scoring
from forecourt.streaming.runs import StreamJob, StreamRun
from tests.builders import make_listing, listings, make_message, settings
from tests.compare import assert_same_rows, collect_rows
from tests.feed import StreamHarness


@pytest.fixture
def feed(spark, tmp_path):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def standing_reports(feed):
    jobs = reports.run_continuous_reports(
        feed.stream(), partial(open_topic, feed.spark, feed.output), feed.run
    )
    return StreamJob(jobs["vin_check"].query, lambda: reports.read_topic_metrics(jobs))


JOBS = {
    "stream_reports_run": standing_reports,
    "market_mileage_stream": lambda f: reports.start_market_mileage(
        f.stream(), f.stream("eu"), f.topic, f.run
    ),
    "combine_markets_stream": lambda f: lake.start_combined_markets(
        f.stream(), f.stream("eu"), f.output, f.run
    ),
    "feed_health_stream": lambda f: monitors.start_feed_health(
        f.stream(), f.stream("eu"), f.output, f.run
    ),
    "us_ads_lake_stream": lambda f: lake.start_ad_lake(f.stream(), f.output, f.run),
    "drop_redeliveries_stream": lambda f: lake.start_message_deduplication(
        f.stream(), f.output, f.run
    ),
    "current_ads_upsert_stream": lambda f: lake.start_current_ads(
        f.stream(), f.output, f.run
    ),
    "price_drop_alerts_stream": lambda f: alerts.start_price_drops(
        f.stream(), f.output, f.run
    ),
    "cross_state_vin_stream": lambda f: alerts.start_cross_state_vins(
        f.stream(), f.output, f.run
    ),
    "region_bursts_stream": lambda f: monitors.start_region_bursts(
        f.stream(), f.output, f.run
    ),
}


def test_vehicle_sketches_persist_across_restarts(spark, feed, awkward_folder):
    result_df = feed.with_stops(
        awkward_folder,
        lambda f: monitors.start_state_vehicles(f.stream(), f.output, f.run),
    )
    assert_same_rows(
        result_df,
        live.estimate_vehicles_per_state(
            decode_us_ads(Dataset(spark, awkward_folder).messages())
        ),
    )


def test_scoring_resumes_with_saved_model_and_predicts_unseen_prices_within_tolerance(
    spark, feed, sample_folder
):
    dataset = Dataset(spark, sample_folder)
    model_path = str(feed.folder / "model")
    train_ad_price_model(dataset.export_lines(), model_path)
    result_df = feed.with_stops(
        sample_folder,
        lambda f: scoring.start_price_scoring(f.stream(), model_path, f.output, f.run),
    )

    unlabeled_df = (
        decode_us_ads(dataset.messages())
        .dropna(subset=["id"])
        .drop("price", "id", "url", "VIN")
    )
    expected_df = estimate_ad_prices(PipelineModel.load(model_path), unlabeled_df)
    assert_same_rows(
        *(df.select("msg_offset", "fair_price") for df in (result_df, expected_df))
    )
    median_error = (
        result_df.filter("price > 0 AND price < 500000")
        .selectExpr("median(abs(fair_price / price - 1))")
        .first()[0]
    )
    assert (
        median_error < 0.22
        and result_df.filter("fair_price IS NULL OR fair_price <= 0").isEmpty()
    )


def test_closed_window_is_emitted_once_and_evicted_from_state(feed):
    def process_batch(*messages):
        feed.deliver(messages)
        feed.forget_last_commit()
        job = reports.start_closed_windows(feed.stream(), feed.output, feed.run)
        return job.finish().selectExpr(
            "second(window_end)", "place", "state", "NumOfAds"
        )

    closed_df = process_batch(
        make_message(0, 10, state=""),
        make_message(1, 11),
        make_message(2, 629.9, state="tx"),
    )
    assert closed_df.isEmpty()
    closed_df = process_batch(
        make_message(3, 12, state=""), make_message(4, 630, state="tx")
    )
    first_window = [(30, 1, "", 2), (30, 2, None, 1)]
    assert_same_rows(closed_df, first_window)
    closed_df = process_batch(
        make_message(5, 13, state="ca"), make_message(6, 5000, state="tx")
    )
    second_window = [(0, 1, "", 2), (0, 2, "ca", 1), (0, 3, None, 1)]
    assert_same_rows(
        closed_df.filter("state IS DISTINCT FROM 'tx'"), first_window + second_window
    )
    assert (
        VersionedTable(feed.spark, f"{feed.run.checkpoint}/open-windows")
        .read_newest()
        .count()
        == 2
    )


@pytest.mark.parametrize("stops", [False, True])
def test_closed_window_ignores_late_messages_in_next_batch(feed, stops):
    feed.deliver([make_message(0, 10, state="ny"), make_message(1, 5000, state="tx")])
    if stops:
        reports.start_closed_windows(feed.file_by_file(), feed.output, feed.run).wait()
    feed.deliver([make_message(2, 11, state="ca"), make_message(3, 12, state="ca")])
    closed_df = reports.start_closed_windows(
        feed.file_by_file(), feed.output, feed.run
    ).finish()
    assert_same_rows(closed_df.select("place", "state", "NumOfAds"), [(1, "ny", 1)] * 2)


def test_late_messages_promote_old_window_into_top_k(feed):
    def process_batch(*events):
        feed.deliver(
            [
                make_message(10 * feed.deliveries + n, seconds, state=state)
                for n, (seconds, state) in enumerate(events)
            ]
        )
        feed.forget_last_commit()
        return (
            reports.start_ads_per_state(feed.stream(), feed.topic, feed.run, k=2)
            .finish()
            .select("state", "NumOfAds")
        )

    assert_same_rows(
        process_batch((0, "ny"), (9000, "tx"), (9001, "tx")), [("tx", 2)] * 2
    )
    assert_same_rows(process_batch((20_000, "ca")), [("tx", 2)] * 2)
    assert_same_rows(process_batch((1, "ny")), [("ny", 2)] * 2)


def test_late_message_merges_two_bursts_after_restart_without_rewriting_others(
    spark, feed
):
    def process_batch(*event_times):
        feed.deliver(
            [
                make_message(100 * feed.deliveries + n, seconds, region="ash")
                for n, seconds in enumerate(event_times)
            ]
        )
        feed.forget_last_commit()
        bursts_df = monitors.start_region_bursts(
            feed.stream(), feed.output, feed.run, min_ads=3
        ).finish()
        return bursts_df.selectExpr(
            "unix_seconds(first_time) % 86400",
            "unix_seconds(last_time) % 86400",
            "NumOfAds",
        )

    assert_same_rows(
        process_batch(230, 240, 360, 365, 370, 9000, 9001, 9002),
        [(360, 370, 3), (9000, 9002, 3)],
    )
    assert_same_rows(process_batch(300), [(230, 370, 6), (9000, 9002, 3)])
    assert_same_rows(process_batch(170, 365, 431), [(170, 370, 8), (9000, 9002, 3)])
    assert_same_rows(
        spark.read.parquet(f"{feed.output}/level=0/version=2").select("NumOfAds"),
        [(8,), (0,), (1,)],
    )


def test_bargains_are_detected_after_failed_publish(spark, feed):
    store = FolderStore(str(feed.folder / "serving"))
    curves_df = publish_price_decline(listings(spark, [make_listing()]), store)
    with pytest.raises(Exception, match="Acme"):
        store.replace(
            PRICE_DECLINE_TABLE,
            curves_df.withColumn(
                "AvgPrice", F.raise_error(F.col("brandName")).cast("double")
            ),
        )
    feed.deliver(
        [
            make_message(
                0, id=7, price=100, manufacturer="acme", model="corolla", year=2016
            )
        ]
    )
    assert collect_rows(
        alerts.start_bargains(feed.stream(), store, feed.output, feed.run)
        .finish()
        .select("id")
    ) == [(7,)]


def test_expired_counters_are_evicted_from_state_but_remain_in_table(feed):
    for offset, seconds in enumerate([0, 100_000, 1]):
        feed.deliver([make_message(offset, seconds, VIN="1" * 17)])
        job = monitors.start_state_vehicles(
            feed.stream(), feed.output, feed.run, lateness="1 hour"
        )
        daily_counts_df = job.finish()
    assert collect_rows(daily_counts_df.select("NumOfAds")) == [(1,), (1,)]
    assert job.query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_messages_are_published_as_json_in_report_order(feed, capsys):
    makes = ["b", "a", "b"]
    feed.deliver(
        [
            make_message(
                n, 40 * n, year=2014 + n, manufacturer=m, condition="excellent", VIN="x"
            )
            for n, m in enumerate(makes)
        ]
    )
    topic_factory = partial(open_topic, feed.spark, feed.output)
    reports.run_continuous_reports(
        feed.stream(), topic_factory, StreamRun(feed.run.checkpoint, console=True)
    )

    def read_messages(name):
        return [
            json.loads(row.value)
            for row in topic_factory(name).read().orderBy("msg_offset").collect()
        ]

    assert read_messages("vin_check") == [{"VIN": "x", "is_vin_valid": False}] * 3
    assert read_messages("avg_mileage") == [
        {"year": "2016"},
        {"year": "2015"},
        {"year": "2014"},
    ]
    assert read_messages("exc_condition") == [
        {"manufacturer": "b", "NumOfCars": 2},
        {"manufacturer": "a", "NumOfCars": 1},
    ]
    windows = [row["window"] for row in read_messages("ads_per_state")]
    assert windows[0] == {
        "start": "2021-04-11T23:59:30.000Z",
        "end": "2021-04-12T00:00:30.000Z",
    }
    assert windows == sorted(windows, key=lambda window: window["start"])
    assert "is_vin_valid" in capsys.readouterr().out


def test_report_failure_propagates_and_stops_other_queries(spark, feed):
    class FailingTopic(FolderTopic):
        def publish(self, *_, **__):
            raise OSError("the topic is gone")

    def topic_factory(name):
        return (FailingTopic if name == "ads_per_state" else FolderTopic)(
            spark, f"{feed.output}/{name}"
        )

    feed.deliver([make_message(0, state="ca")])
    with pytest.raises(RuntimeError, match="ads_per_state"):
        reports.run_continuous_reports(
            feed.stream(),
            topic_factory,
            StreamRun(feed.run.checkpoint, interval="1 second"),
        )
    assert not spark.streams.active


def test_new_checkpoint_cannot_overwrite_existing_output(feed):
    feed.deliver([make_message(0, id=1)])
    lake.start_current_ads(feed.stream(), feed.output, feed.run).wait()
    with pytest.raises(ValueError, match="not empty"):
        lake.start_current_ads(feed.stream(), feed.output, feed.run.for_part("other"))


def test_state_partitions_use_run_config_without_changing_session_config(spark, feed):
    feed.deliver([make_message(0, year=2015)])
    job = reports.start_avg_mileage(
        feed.stream(), feed.topic, StreamRun(feed.run.checkpoint, state_partitions=3)
    )
    job.wait()
    assert job.query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_state_partitions_default_to_session_shuffle_partitions(spark, feed):
    feed.deliver([make_message(0, year=2015)])
    num_partitions = spark.sparkContext.defaultParallelism + 9
    with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        job = reports.start_avg_mileage(feed.stream(), feed.topic, feed.run)
        job.wait()
    assert (
        job.query.lastProgress["stateOperators"][0]["numShufflePartitions"]
        == num_partitions
    )
