"""Tests for ad encoding and decoding. The malformed messages are synthetic."""

import csv
import json

from pyspark.sql import functions as F

from forecourt.operators.messages import (
    decode_us_ads,
    decode_us_export,
    encode_ads,
    parse_messages,
)
from forecourt.plans.dataset import Dataset
from forecourt.schemas import US_AD_FIELDS
from tests.builders import START, messages
from tests.compare import assert_same_rows


def test_encode_ads_matches_stdlib_csv_and_json(spark, awkward_folder, sample_folder):
    for folder in (awkward_folder, sample_folder):
        lines = Dataset(spark, folder).export_lines()
        expected = []
        for row in lines.collect():
            fields = next(csv.reader([row.line]))
            if len(fields) >= len(US_AD_FIELDS) and row.line != ",".join(US_AD_FIELDS):
                ad = {name: text.strip() for name, text in zip(US_AD_FIELDS, fields)}
                expected.append(
                    (
                        row.line_id,
                        fields[0],
                        json.dumps(ad, ensure_ascii=False, separators=(",", ":")),
                    )
                )
        assert_same_rows(encode_ads(lines, US_AD_FIELDS), expected)


def test_direct_export_decoding_matches_message_round_trip(spark, awkward_folder):
    lines = Dataset(spark, awkward_folder).export_lines()
    encoded_df = encode_ads(lines, US_AD_FIELDS).select(
        F.col("line_id").alias("msg_offset"),
        F.col("value").cast("binary"),
        F.lit(START).alias("timestamp"),
    )
    assert_same_rows(
        decode_us_export(lines).drop("file_name"),
        decode_us_ads(encoded_df).drop("timestamp"),
    )


def test_parse_messages_requires_single_well_formed_json_object(spark):
    valid_payloads = [b"{}", b' {"id":"1"}\n', b'{"id":null,"other":[1,{"a":2}]}']
    invalid_payloads = [
        None,
        b"",
        b"null",
        b"5",
        b'"text"',
        b'[{"id":"1"}]',
        b'{"id":"1"',
        b'{"id":"1"}}',
        b'{"id":"1"} x',
        b'{"id":"1"},{"id":"2"}',
        b'{"id":"1"}]}',
        b"{'id':'1'}",
        b'{"id":NaN}',
        b'{"id":"1",}',
        b'{"id":"1","other":"a "b" c"}',
        b'{"id":"1","other":"a\tb"}',
        b'{"id":"\xff"}',
        b'{"id":"1"}],"x":[1',
        b'{"id":"1"},{"_seal":"0"}]}',
        b'{"id":"1"}],"ads":[{"id":"2"}',
    ]
    rows = [
        (offset, None, value, START)
        for offset, value in enumerate(valid_payloads + invalid_payloads)
    ]
    parsed_df = parse_messages(messages(spark, rows), ["id"]).select(
        "value", F.col("ad").isNotNull()
    )
    assert_same_rows(
        parsed_df,
        [
            (value, value in valid_payloads)
            for value in valid_payloads + invalid_payloads
        ],
    )


def test_field_names_are_case_sensitive_and_non_string_values_are_read_as_text(spark):
    value = (
        b'{"id":12,"price":9.5,"year":2015,"vin":"other case","state":true,"model":""}'
    )
    ads = decode_us_ads(
        messages(spark, [(0, None, value, START)]),
        ["id", "price", "year", "VIN", "state", "model"],
    )
    assert_same_rows(ads.drop("timestamp"), [(0, 12, 9.5, "2015", None, "true", "")])
