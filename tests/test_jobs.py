"""Tests for batch job idempotency, failure recovery and side outputs."""

import csv
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forecourt.jobs import batch, cleaning, deliveries
from forecourt.plans.dataset import Dataset
from forecourt.schemas import LISTING_TYPES
from forecourt.sources.serving import FolderStore
from tests.builders import make_listing, listings
from tests.compare import assert_matches_statement, assert_same_rows, collect_rows


def export_table_as_csv(source_dir, table_name, output_dir):
    """Write a table as CSV with a header and reversed column order, and return the file path."""
    arrow_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    with open(
        output_dir / f"{table_name}.csv", "w", newline="", encoding="utf-8"
    ) as file:
        writer = csv.DictWriter(file, arrow_table.column_names[::-1])
        writer.writeheader()
        writer.writerows(arrow_table.to_pylist())
    return file.name


def inject_failure(df, column):
    """Return a DataFrame that raises when `column` is evaluated, simulating an interrupted job."""
    return df.withColumn(
        column, F.coalesce(F.raise_error(F.concat(F.lit("stopped at "), "vin")), column)
    )


def test_clean_table_is_reused_if_complete_and_rebuilt_if_partial(
    spark, awkward_folder, tmp_path, capsys
):
    raw_paths = [
        export_table_as_csv(awkward_folder, table, tmp_path)
        for table in ("dealer_listings", "yearly_births")
    ]
    lake = batch.Lake(*raw_paths, str(tmp_path / "zone"))
    store = FolderStore(str(tmp_path / "serving"))
    assert_matches_statement(
        batch.run_lake(spark, lake, store), "batch_lake_run", awkward_folder
    )
    assert "AvgSellTimeDays" in capsys.readouterr().out

    clean_files = set(Path(lake.clean_listings).iterdir())
    lake_without_raw = replace(lake, raw_listings=str(tmp_path / "gone.csv"))
    assert_matches_statement(
        batch.run_lake(spark, lake_without_raw, store, preview_rows=0),
        "batch_lake_run",
        awkward_folder,
    )
    assert set(Path(lake.clean_listings).iterdir()) == clean_files

    Path(lake.clean_listings, "_SUCCESS").unlink()
    next(Path(lake.clean_listings).glob("part-*")).unlink()
    rebuilt_df = cleaning.ensure_clean_listings(
        spark, lake.raw_listings, lake.clean_listings
    )
    assert_matches_statement(rebuilt_df, "clean_listings", awkward_folder)


def test_reports_do_not_run_when_forced_cleaning_fails(spark, awkward_folder, tmp_path):
    lake = batch.Lake(
        str(tmp_path / "gone.csv"),
        f"{awkward_folder}/yearly_births.parquet",
        str(tmp_path / "zone"),
    )
    listings(spark, [make_listing()]).write.parquet(lake.clean_listings)
    with pytest.raises(AnalysisException):
        batch.run_lake(spark, lake, FolderStore(str(tmp_path / "serving")), force=True)
    assert not (tmp_path / "serving").exists() and not Path(lake.reports).exists()


def test_cleaning_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    with pytest.raises(ValueError, match="overlap"):
        cleaning.store_clean_listings(
            spark, str(tmp_path / "raw" / "listings.csv"), f"file:{tmp_path}/raw/"
        )


def test_accepted_and_quarantined_counts_sum_to_input_after_rerun(
    spark, awkward_folder, tmp_path
):
    raw_path = f"{awkward_folder}/dealer_listings.parquet"
    for _ in range(2):
        quarantined_df = cleaning.quarantine_listings(
            spark, raw_path, str(tmp_path / "good"), str(tmp_path / "bad")
        )
    accepted_df = spark.read.parquet(str(tmp_path / "good"))
    raw_df = spark.read.parquet(raw_path)
    assert accepted_df.dtypes == list(LISTING_TYPES.items())
    assert quarantined_df.columns == [*raw_df.columns, "reasons"]
    assert accepted_df.count() + quarantined_df.count() == raw_df.count()


def test_merge_is_atomic_and_idempotent(spark, awkward_folder, tmp_path):
    dataset = Dataset(spark, awkward_folder)
    table = deliveries.ListingTable(spark, str(tmp_path), fan_in=3)
    table.merge(dataset.sightings())
    original_rows = collect_rows(table.read())
    table.merge(dataset.delivery())
    (tmp_path / "level=0" / "version=1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), original_rows)

    table.merge(dataset.delivery())
    merged_df = table.read()
    assert_matches_statement(merged_df, "merge_listing_updates", awkward_folder)
    table.merge(dataset.delivery())
    assert_same_rows(table.read(), merged_df.withColumn("action", F.lit("kept")))


def test_delivery_is_applied_exactly_once_after_failure_and_replay(
    spark, awkward_folder, tmp_path
):
    dataset = Dataset(spark, awkward_folder)
    store = deliveries.PriceCurveStore(spark, str(tmp_path))
    store.add(dataset.sightings(), "history")
    with pytest.raises(Exception, match="stopped"):
        store.add(inject_failure(dataset.delivery().dropna(), "askPrice"), "march")
    assert not store.includes("march")
    for delivery_name, df in (
        ("march", dataset.delivery()),
        ("march", dataset.delivery()),
        ("history", dataset.sightings()),
    ):
        store.add(df, delivery_name)
    assert_matches_statement(store.curves(), "refresh_price_decline", awkward_folder)
