"""End-to-end CLI tests using CSV files and directory-backed topics."""

import json

import pytest

from forecourt.cli import main
from forecourt.commands import COMMANDS
from forecourt.schemas import EU_AD_FIELDS, US_AD_FIELDS
from forecourt.session import SETTINGS
from tests.builders import (
    csv_line,
    make_listing,
    settings,
    make_us_csv_line,
    make_valid_vin,
)
from tests.compare import collect_rows
from tests.together import run_cases


def run(command, **options):
    arguments = [command]
    for name, value in options.items():
        arguments.append(f"--{name.replace('_', '-')}")
        arguments += (
            []
            if value is True
            else map(str, value if isinstance(value, tuple) else [value])
        )
    main(arguments)


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Yield a deployment directory after running the batch jobs and publishing both exports to their topics."""
    root = tmp_path_factory.mktemp("site")
    listings = [
        make_listing(vin="a"),
        make_listing(vin="b", vf_ModelYear=2015, askPrice=12000.0),
        make_listing(vin="c", askPrice="call us"),
    ]
    ad_fields = {
        "manufacturer": "acme",
        "model": "corolla",
        "year": "2016",
        "VIN": make_valid_vin(1),
        "condition": "excellent",
    }
    ad_fields |= {"id": "1", "region": "ash", "description": "a,\nb"}
    ads = [
        make_us_csv_line(price="9000", state="ca", **ad_fields),
        make_us_csv_line(price="10", state="tx", **ad_fields),
    ]
    contents = {
        "listings.csv": [
            csv_line(listings[0]),
            *(csv_line(row.values()) for row in listings),
        ],
        "births.csv": ["Year,NumOfChildren", "2019,1000"],
        "us.csv": [csv_line(US_AD_FIELDS), '2,"cut off', *ads],
        "eu.csv": [csv_line(EU_AD_FIELDS), "acme,corolla,1000,2016" + "," * 12],
        "source.json": [json.dumps({"maxFilesPerTrigger": "100"})],
    }
    for name, lines in contents.items():
        (root / name).write_bytes("\r\n".join(lines).encode())
    with settings(spark, {**SETTINGS, "spark.sql.shuffle.partitions": "2"}):
        run("clean", raw_listings=root / "listings.csv", clean_table=root / "clean")
        run("publish", clean_table=root / "clean", serving=root / "serving")
        run("feed", market="us", export=root / "us.csv", broker=root / "topics")
        run("feed", market="eu", export=root / "eu.csv", broker=root / "topics")
        run("train-ad-price", export=root / "us.csv", model=root / "model")
        yield root


@pytest.mark.parametrize("command", COMMANDS)
def test_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"forecourt {command}" in capsys.readouterr().out


def test_run_lake_applies_report_parameters(spark, site, tmp_path, capsys):
    raw_paths = {
        "raw_listings": site / "listings.csv",
        "raw_births": site / "births.csv",
    }
    parameters = {
        "vin": "b",
        "sell_years": (2010, 2011),
        "max_price": 13000,
        "end": "2019-02-28",
    }
    run(
        "run-lake",
        transformation_zone=tmp_path / "zone",
        serving=tmp_path / "serving",
        **raw_paths,
        **parameters,
    )

    def read_report(name):
        return spark.read.parquet(f"{tmp_path}/zone/reports/{name}")

    assert (
        read_report("time_to_sell").isEmpty()
        and read_report("publish_monthly_ads").isEmpty()
    )
    assert collect_rows(read_report("vehicle_history").select("vin")) == [("b",)]
    assert collect_rows(read_report("seats_vs_births")) == [(2019, 5.0, 1000.0)]
    capsys.readouterr()
    run("price-curve", serving=tmp_path / "serving", model="Corolla")
    stdout = capsys.readouterr().out
    assert "12000.0" in stdout and "15000.0" not in stdout


def test_table_commands_write_expected_row_counts(
    spark, site, tmp_path, awkward_folder
):
    raw_path = site / "listings.csv"
    clean_path = site / "clean"
    run(
        "quarantine",
        raw_listings=raw_path,
        accepted=tmp_path / "good",
        rejected=tmp_path / "bad",
    )
    run("merge-delivery", raw_listings=raw_path, table=tmp_path / "merged")
    run(
        "refresh-curves",
        raw_listings=raw_path,
        delivery_name="march",
        table=tmp_path / "curves",
    )
    run(
        "read-table",
        kind="listings",
        table=tmp_path / "merged",
        output=tmp_path / "listings",
    )
    run(
        "read-table",
        kind="curves",
        table=tmp_path / "curves",
        output=tmp_path / "points",
    )
    run("sketch-vehicles", clean_table=clean_path, sketches=tmp_path / "sketches")
    run(
        "backfill",
        export=site / "us.csv",
        ads=tmp_path / "ads",
        rejects=tmp_path / "rejects",
    )
    run("train-ask-price", clean_table=clean_path, model=tmp_path / "model")
    run(
        "price-listings",
        raw_listings=raw_path,
        model=tmp_path / "model",
        output=tmp_path / "priced",
    )
    run(
        "query",
        name="msrp_discount",
        folder=awkward_folder,
        output=tmp_path / "discount",
    )
    run("export-csv", clean_table=clean_path, output=tmp_path / "csv")
    expected_counts = dict(
        good=2,
        bad=1,
        listings=3,
        points=2,
        sketches=1,
        ads=2,
        rejects=1,
        priced=3,
        discount=1,
    )
    assert {
        name: spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in expected_counts
    } == expected_counts
    assert spark.read.csv(f"{tmp_path}/csv", header=True).count() == 3


# Command -> (output location, expected row count). Rows are read from a topic, via read-table, or from an output folder.
STREAM_OUTPUTS = {
    "stream-vin-check": ("topic", 2),
    "stream-avg-mileage": ("topic", 1),
    "stream-condition-ranking": ("topic", 1),
    "stream-ads-per-state": ("topic", 4),
    "stream-market-mileage": ("topic", 2),
    "stream-combined-markets": ("", 3),
    "stream-ad-lake": ("ads", 2),
    "stream-first-deliveries": ("", 2),
    "stream-current-ads": ("read-table", 1),
    "stream-price-drops": ("offers", 1),
    "stream-bargains": ("", 1),
    "stream-cross-state-vins": ("alerts", 1),
    "stream-region-bursts": ("", 1),
    "stream-feed-health": ("read-table", 2),
    "stream-state-vehicles": ("read-table", 2),
    "stream-price-scores": ("", 2),
}


@pytest.fixture(scope="module")
def rows_written(request, spark, site):
    broker_args = {"broker": site / "topics", "broker_options": site / "source.json"}
    extra_args = {
        "stream-bargains": {"serving": site / "serving"},
        "stream-price-scores": {"model": site / "model"},
    }

    def run_and_count_rows(command):
        location, _ = STREAM_OUTPUTS[command]
        sink_args = (
            {"topic": command} if location == "topic" else {"output": site / command}
        )
        run(
            command,
            checkpoint=site / "checkpoints" / command,
            **broker_args,
            **sink_args,
            **extra_args.get(command, {}),
        )
        output_path = (
            site / "topics" / command
            if location == "topic"
            else site / command / location
        )
        if location == "read-table":
            run(
                "read-table",
                kind=command.removeprefix("stream-"),
                table=site / command,
                output=output_path,
            )
        return (
            spark.read.option("recursiveFileLookup", True)
            .parquet(str(output_path))
            .count()
        )

    return run_cases(
        request, test_a_stream_command_works_off_the_fed_topics, run_and_count_rows
    )


@pytest.mark.parametrize("command", STREAM_OUTPUTS)
def test_a_stream_command_works_off_the_fed_topics(request, rows_written, command):
    assert rows_written[request.node.name].result() == STREAM_OUTPUTS[command][1]


def test_ad_lake_can_be_compacted_and_read_without_source_topic(spark, site, tmp_path):
    run(
        "stream-ad-lake",
        broker=site / "topics",
        checkpoint=tmp_path / "checkpoint",
        output=tmp_path / "lake",
    )
    run("compact-ad-lake", ad_lake=tmp_path / "lake", output=tmp_path / "report")
    run("read-table", kind="ad-lake", table=tmp_path / "lake", output=tmp_path / "ads")
    assert spark.read.parquet(f"{tmp_path}/report").first().messages == 2
    assert spark.read.parquet(f"{tmp_path}/ads").count() == 2
