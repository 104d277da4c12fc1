"""Tests for ingesting ad exports from raw CSV files. The malformed records are synthetic."""

import gzip
import json
from itertools import cycle, groupby

import pyarrow.parquet as pq
import pytest

from forecourt.jobs.feeds import backfill_us_export
from forecourt.operators.messages import (
    decode_us_export,
    encode_ads,
    get_rejected_lines,
)
from forecourt.plans.dataset import Dataset
from forecourt.schemas import EU_AD_FIELDS, US_AD_FIELDS
from forecourt.sources.lake import read_export_lines
from tests.builders import settings
from tests.compare import assert_same_rows, collect_rows


def deliver(path, records, line_ending="\r"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes("".join(record + line_ending for record in records).encode())
    return str(path)


@pytest.mark.parametrize(
    ("market", "fields", "endings"),
    [
        ("us", US_AD_FIELDS, ["\r"]),
        ("us", US_AD_FIELDS, ["\r\n"]),
        ("eu", EU_AD_FIELDS, ["\r", "\r\n"]),
    ],
)
def test_csv_files_and_line_table_produce_same_messages(
    spark, data_root, tmp_path, market, fields, endings
):
    dataset = Dataset(spark, f"{data_root}/sf0.1")
    rows = (
        pq.read_table(dataset.path(f"{market}_ad_lines")).sort_by("line_id").to_pylist()
    )
    for line_ending, (file_name, file_rows) in zip(
        cycle(endings), groupby(rows, lambda row: row["file_name"])
    ):
        deliver(tmp_path / file_name, [row["line"] for row in file_rows], line_ending)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        file_messages = collect_rows(
            encode_ads(read_export_lines(spark, str(tmp_path)))
            .sort("line_id")
            .drop("line_id")
        )
    assert file_messages == collect_rows(
        encode_ads(dataset.export_lines(market), fields).sort("line_id").drop("line_id")
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    deliver(
        tmp_path / "a [1] 100%.csv",
        ["\ufeffid, price ,state", '1,5,"c\na"', "2,6", "id, price ,state"],
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'\r\n"price",id,{x},{x}\r\n7,3,{,},surplus')
    )
    deliver(tmp_path / "empty.csv", [])
    lines_df = read_export_lines(spark, str(tmp_path))
    expected = [
        ("1", '{"id":"1","price":"5","state":"c\\na"}'),
        ("7", '{"price":"7","id":"3","{x}":"{","{x}":"}"}'),
    ]
    assert_same_rows(encode_ads(lines_df).drop("line_id"), expected)
    assert_same_rows(
        decode_us_export(lines_df).select("id", "price", "state"),
        [(1, 5.0, "c\na"), (3, 7.0, None)],
    )
    assert_same_rows(
        get_rejected_lines(lines_df).select("line", "reason"),
        [(line, "too_few_fields") for line in ("2,6", "")],
    )


def test_spliced_record_in_lf_file_is_rejected_and_not_published(spark, tmp_path):
    spliced_lines = ['2,"cut', "3,x,y", '4,"a,b",y']
    records = ["id,text,more", '1,"two\nlines",y', *spliced_lines, '5,17" wheel,y']
    lines_df = read_export_lines(spark, deliver(tmp_path / "a.csv", records, "\n"))
    assert [
        json.loads(row.value)["text"] for row in encode_ads(lines_df).collect()
    ] == ["two\nlines", '17" wheel']
    assert_same_rows(
        get_rejected_lines(lines_df).select("line", "reason"),
        [("\n".join(spliced_lines), "spliced")],
    )


def test_empty_directory_produces_no_messages(spark, tmp_path):
    assert encode_ads(read_export_lines(spark, str(tmp_path))).collect() == []


def test_backfill_tracks_files_by_path_and_rejects_modified_file(spark, tmp_path):
    def run_backfill(month, *records):
        lines_df = read_export_lines(
            spark, deliver(tmp_path / month / "vehicles.csv", ["id,price", *records])
        )
        return backfill_us_export(
            lines_df, str(tmp_path / "ads"), str(tmp_path / "rejects")
        ).select("id")

    run_backfill("mar", "1,5", "cut")
    run_backfill("apr", "2,6")
    assert_same_rows(run_backfill("mar", "1,5", "cut"), [(1,), (2,)])
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 1
    with pytest.raises(ValueError, match="mar/vehicles.csv was loaded before"):
        run_backfill("mar", "1,5", "3,7")
