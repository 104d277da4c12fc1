"""Tests for type conversion, VIN validation and CSV parsing. The malformed inputs are synthetic."""

import csv
import itertools
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.functions.convert import convert
from forecourt.functions.records import csv_fields
from forecourt.functions.text import fold
from forecourt.functions.vin import (
    LETTERS,
    identifying_vin,
    is_valid_vin,
    vin_verdict,
    year_code,
)
from tests.builders import vin_check_digit, make_df, settings

CONVERSIONS = {
    "double": {
        "\u00a05\u2003": 5.0,
        " -1.5\t": -1.5,
        "+.5": 0.5,
        "1.0E7": 1e7,
        "1e999": None,
        "$9,500": None,
        "NaN": None,
        "Infinity": None,
        "12d": None,
        "0x1p3": None,
        "١٢": None,
        "1 2": None,
        "": None,
        None: None,
    },
    "int": {
        "5.0": 5,
        "-5.9": -5,
        "2e3": 2000,
        "2147483647.5": 2**31 - 1,
        "2147483648": None,
        "1e999": None,
        "MY19": None,
    },
    "bigint": {
        " +52000016253\n": 52000016253,
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "7.0": None,
    },
    "date": {
        "2021-05-04T23:31:18-0500": date(2021, 5, 4),
        " 2020-02-29 noon": date(2020, 2, 29),
        "2019-02-30": None,
        "2019-05-04\t": date(2019, 5, 4),
        "2019-5-4": None,
        "2019": None,
        "2019-05-04x": None,
        "0000-01-01": None,
    },
    "boolean": {
        "True": True,
        "\u00a0y ": True,
        "1": True,
        "NO": False,
        "f": False,
        "certified": None,
        "1.0": None,
        "": None,
    },
}


def evaluate_column_function(spark, column_fn, inputs, data_type="string"):
    rows = (
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", column_fn(F.col("x")))
        .collect()
    )
    return dict(rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CONVERSIONS)
def test_convert_returns_null_for_invalid_values(spark, kind, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_column_function(
                spark, lambda col: convert(col, kind), CONVERSIONS[kind]
            )
            == CONVERSIONS[kind]
        )


def test_fold_lowercases_trims_whitespace_and_preserves_accents(spark):
    expected = {"\t Zëta \n": "zëta", "Two  Words": "two  words", " ": "", None: None}
    assert evaluate_column_function(spark, fold, expected) == expected


def test_vin_verdict_reports_first_failed_check(spark):
    expected = {
        "1M8GDM9AXKP042788": "valid",
        "1m8gdm9aXkp042788": "valid",
        "11111111111111111": "valid",
        "1M8GDM9AxKP042788": "check_digit",
        "1HGCM82643A004352": "check_digit",
        "1HGCM82633A0O4352": "character",
        "1HGCM82633A00435٢": "character",
        "1HGCM82633A00435": "length",
        "1HGCM82633A004352\n": "length",
        "": "missing",
        None: "missing",
    }
    assert evaluate_column_function(spark, vin_verdict, expected) == expected
    assert evaluate_column_function(spark, is_valid_vin, expected) == {
        vin: verdict == "valid" for vin, verdict in expected.items()
    }


def test_each_vin_has_exactly_one_valid_check_digit(spark):
    rng = random.Random(1)
    random_vins = [
        "".join(rng.choices("0123456789" + LETTERS + LETTERS.lower(), k=17))
        for _ in range(200)
    ]
    expected = {
        vin[:8] + digit + vin[9:]: digit == vin_check_digit(vin)
        for vin in random_vins
        for digit in "0123456789X"
    }
    assert evaluate_column_function(spark, is_valid_vin, expected) == expected


def test_identifying_vin_returns_null_for_placeholder_and_invalid_vins(spark):
    expected = {
        "0" * 17: None,
        "1m8gdm9aXkp042788": "1M8GDM9AXKP042788",
        "1HGCM82643A004352": None,
    }
    assert evaluate_column_function(spark, identifying_vin, expected) == expected


def test_year_codes_repeat_every_thirty_years(spark):
    expected = {
        1979: None,
        1980: "A",
        2009: "9",
        2010: "A",
        2021: "M",
        -(2**31): None,
        None: None,
    }
    assert evaluate_column_function(spark, year_code, expected, "int") == expected


def test_csv_fields_matches_stdlib_csv_reader(spark):
    records = [
        "".join(chars)
        for length in range(1, 7)
        for chars in itertools.product('a,"\\', repeat=length)
    ]
    records += ['"a\r\nb",c', ' "a,b"', '"' + 'long "" text, ' * 20_000 + '",end']
    csv.field_size_limit(10**6)
    assert evaluate_column_function(spark, csv_fields, records) == {
        record: next(csv.reader([record])) for record in records
    }
