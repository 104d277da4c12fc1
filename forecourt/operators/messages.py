"""Encode classified ad export lines as JSON messages, and decode messages into typed ads.

Everything except ``get_latest_us_ads`` supports both streaming and batch DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.convert import convert, to_int
from forecourt.functions.records import csv_fields, evaluate_once
from forecourt.functions.text import strip
from forecourt.operators.ranking import top_k_per_group
from forecourt.schemas import US_AD_COLUMNS, US_AD_FIELDS, US_AD_TYPES

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def split_export(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Parse non-header export lines into a ``fields`` array and flag whether each line is ``complete``.

    Lines read from files already have their header in ``names``. Lines from a table use the ``fields`` argument.
    """
    line = F.col("line")
    if "names" not in lines.columns:
        default_columns = {"names": F.lit(list(fields)), "suspect": F.lit(False)}
        lines = lines.filter(~line.eqNullSafe(",".join(fields))).withColumns(
            default_columns
        )
    is_complete = (
        F.coalesce(F.array_size("fields"), F.lit(0)) >= F.array_size("names")
    ) & ~F.col("suspect")
    return lines.withColumn("fields", evaluate_once(csv_fields(line))).withColumn(
        "complete", is_complete
    )


def get_rejected_lines(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Return malformed export lines with their rejection ``reason``."""
    reason = (
        F.when(F.col("suspect"), "spliced").otherwise("too_few_fields").alias("reason")
    )
    return (
        split_export(lines, fields)
        .filter("NOT complete")
        .select("line_id", "file_name", "line", reason)
    )


def _json_object(names: Column, values: Column) -> Column:
    # Map keys must be unique, so if the header has duplicate names, each entry is serialized separately.
    entries = F.zip_with(
        names,
        values,
        lambda name, value: F.btrim(F.to_json(F.create_map(name, value)), F.lit("{}")),
    )
    fallback = F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}"))
    return F.when(
        F.array_distinct(names) == names, F.to_json(F.map_from_arrays(names, values))
    ).otherwise(fallback)


def encode_ads(lines: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Encode each complete export line as a JSON message of its stripped fields, keyed by the first field."""
    values = F.transform(F.slice("fields", 1, F.array_size("names")), strip)
    return (
        split_export(lines, fields)
        .filter("complete")
        .select(
            "line_id",
            F.get("fields", 0).alias("key"),
            _json_object(F.col("names"), values).alias("value"),
        )
    )


def _us_column(text: Column, name: str) -> Column:
    return convert(text, US_AD_TYPES.get(name, "string")).alias(name)


def decode_us_export(lines: DataFrame) -> DataFrame:
    """Decode complete US export lines directly into typed ads, equivalent to a round trip through the topic."""
    field_indexes = {
        name: F.array_position("names", name).cast("int") - 1 for name in US_AD_COLUMNS
    }
    columns = [
        _us_column(strip(F.get("fields", index)), name)
        for name, index in field_indexes.items()
    ]
    return (
        split_export(lines, US_AD_FIELDS)
        .filter("complete")
        .select("line_id", "file_name", *columns)
    )


def parse_messages(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add ``ad``, a struct of the given JSON fields as strings, or null unless ``value`` is exactly one JSON object.

    Spark's parser stops after the first object and ignores trailing content. To detect this, the payload is wrapped in
    an array between two sentinels, and is valid only if exactly those three elements are parsed. The sentinels contain
    a hash of the payload, so a payload cannot close or restart the array by injecting its own sentinel.
    """
    payload = F.col("value").cast("string")
    payload_hash = F.xxhash64(payload).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), payload_hash, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"ads":['),
        sentinel,
        F.lit(","),
        payload,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields_ddl = ", ".join(f"`{name}` string" for name in [*fields, "_seal"])
    schema = f"ads array<struct<{fields_ddl}>>, error string"
    start_sentinel, ad, end_sentinel = (F.get("_json.ads", index) for index in range(3))
    sentinels_match = (start_sentinel["_seal"] == payload_hash) & (
        end_sentinel["_seal"] == start_sentinel["_seal"]
    )
    is_valid = (
        F.expr("_json.error IS NULL AND array_size(_json.ads) = 3") & sentinels_match
    )
    return (
        messages.withColumn(
            "_json",
            evaluate_once(
                F.from_json(
                    F.when(F.is_valid_utf8(payload), wrapped),
                    schema,
                    _STRICT_JSON_OPTIONS,
                )
            ),
        )
        .withColumn(
            "ad",
            evaluate_once(F.when(is_valid, ad.dropFields("_seal") if fields else ad)),
        )
        .drop("_json")
    )


def us_ad_columns(fields: Sequence[str] = US_AD_COLUMNS) -> list[Column]:
    """Return expressions that extract typed US ad fields from the output of ``parse_messages``."""
    return [_us_column(F.col(f"ad.{name}"), name) for name in fields]


def decode_us_ads(
    messages: DataFrame, fields: Sequence[str] = US_AD_COLUMNS
) -> DataFrame:
    """Decode each US message into a typed ad. Malformed messages are kept with null fields.

    Pass only the required ``fields`` so that the parser can skip the rest.
    """
    return parse_messages(messages, fields).select(
        "msg_offset", *us_ad_columns(fields), "timestamp"
    )


def decode_eu_ads(messages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Decode each European message into an ad with integer ``odometer`` (in kilometres) and ``year`` columns."""
    fields = ["mileage", "manufacture_year", *extra_fields]
    return parse_messages(messages, fields).select(
        "msg_offset",
        "ad.*",
        "timestamp",
        to_int(F.col("ad.mileage")).alias("odometer"),
        to_int(F.col("ad.manufacture_year")).alias("year"),
    )


def with_numeric_year(ads: DataFrame) -> DataFrame:
    """Convert the model ``year`` of US ads to an int for comparison with other sources."""
    return ads.withColumn("year", to_int(F.col("year")))


def combine_markets(us_ads: DataFrame, eu_ads: DataFrame) -> DataFrame:
    """Union decoded US and European ads, adding a ``market`` column. Units are not converted."""
    us = with_numeric_year(us_ads).select(F.lit("us").alias("market"), "*")
    eu = eu_ads.select(F.lit("eu").alias("market"), "*")
    return us.unionByName(eu, allowMissingColumns=True)


def newest_first() -> list[Column]:
    """Return the sort order that puts an ad's latest message first."""
    return [F.desc("timestamp"), F.desc("msg_offset")]


def get_latest_us_ads(messages: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return ``id`` and the given ``fields`` from the latest version of each US ad, dropping ads without an id."""
    ads = decode_us_ads(messages, ["id", *fields]).dropna(subset=["id"])
    return top_k_per_group(ads, ["id"], newest_first()).select("id", *fields)
