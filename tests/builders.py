"""Test data builders. All vehicles, dealers, addresses and messages are synthetic."""

import csv
import io
import json
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.schemas import LISTING_TYPES, MESSAGE_SCHEMA, US_AD_FIELDS

START = datetime(2021, 4, 12, tzinfo=UTC)
LISTING_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LISTING_TYPES.items())

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts and a flat DDL schema such as ``"a int, b string"``."""
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(fields.names, row))
            for row in rows
        ],
        fields,
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet(path, schema, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session config."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def make_listing(**overrides):
    """Build a valid used-car listing with optional field overrides."""
    return {
        "vin": "a",
        "firstSeen": date(2019, 3, 1),
        "lastSeen": date(2019, 3, 21),
        "msrp": 20000.0,
        "askPrice": 15000.0,
        "mileage": 30000.0,
        "isNew": False,
        "brandName": "Acme",
        "modelName": "Corolla",
        "vf_ModelYear": 2016,
        "vf_Seats": 5,
        "dealerId": "1",
        **overrides,
    }


def listings(spark, rows):
    return make_df(spark, LISTING_SCHEMA, rows)


def make_message(offset, seconds=0, **fields):
    """Build a message timestamped ``seconds`` after ``START``, with ``fields`` as strings in its JSON payload."""
    payload = json.dumps(
        {name: str(value) for name, value in fields.items()}, ensure_ascii=False
    ).encode()
    return (
        offset,
        str(fields.get("id", "")).encode(),
        payload,
        START + timedelta(seconds=seconds),
    )


def messages(spark, rows):
    return make_df(spark, MESSAGE_SCHEMA, rows)


def csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def make_us_csv_line(**fields):
    return csv_line(fields.get(name, "") for name in US_AD_FIELDS)


def vin_check_digit(vin):
    """Compute the standard VIN check digit. Letters map cyclically to 1-9, skipping one value at S."""

    def transliterate(char):
        index = ord(char.upper()) - ord("A")
        return int(char) if char.isdigit() else (index + (char.upper() >= "S")) % 9 + 1

    weights = [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2]
    return "0123456789X"[
        sum(transliterate(char) * weight for char, weight in zip(vin, weights)) % 11
    ]


def make_valid_vin(serial, year_code="G"):
    vin = f"0AB123CD0{year_code}E{serial:06}"
    return vin[:8] + vin_check_digit(vin) + vin[9:]
