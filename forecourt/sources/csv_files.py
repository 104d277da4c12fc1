"""Read and write data lake CSV files with headers. Quoted fields may contain doubled quotes and line breaks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.convert import convert
from forecourt.functions.records import evaluate_once
from forecourt.sources.records import Header, drop_header_records, read_records

_DIALECT = {"header": True, "escape": '"'}
READ_OPTIONS = {**_DIALECT, "multiLine": True, "enforceSchema": False}
WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "maxRecordsPerFile": 1_000_000,
}
# Spark maps an unquoted empty field to this sentinel and then to null, so a quoted empty field stays an empty string.
KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\x00missing"}

# Candidate types for schema inference, narrowest first. A set of types is encoded as a bitmask in this order.
_TYPES = ("int", "bigint", "double", "date", "boolean", "string")


def _deduplicate_column_names(header: Header) -> list[str]:
    """Return the header's names, appending ``_c<position>`` to empty names and case-insensitive duplicates."""
    used_names = ["", *(name.lower() for name in header.names)]
    return [
        f"{name}_c{n}" if name.lower() in used_names[: n + 1] else name
        for n, name in enumerate(header.names)
    ]


def _read_as_strings(spark: SparkSession, path: str) -> DataFrame:
    records, headers = read_records(spark, path)
    if not headers:
        raise ValueError(f"There is no CSV header at {path}.")
    # Column name -> position -> IDs of the headers with that column at that position.
    column_positions: dict[str, dict[int, list[int]]] = {}
    for header_id, header in enumerate(headers):
        for position, name in enumerate(_deduplicate_column_names(header)):
            column_positions.setdefault(name, {}).setdefault(position, []).append(
                header_id
            )
    schema = ", ".join(
        f"c{position} string"
        for position in range(max(len(header.names) for header in headers))
    )
    rows = drop_header_records(records, headers).filter("line <> ''")
    rows = rows.select(
        "header",
        evaluate_once(F.from_csv("line", schema, {"escape": '"'})).alias("row"),
    )

    def resolve_column(positions: dict[int, list[int]]) -> Column:
        return F.coalesce(
            *(
                F.when(rows.header.isin(ids), rows.row[f"c{n}"])
                for n, ids in positions.items()
            )
        )

    return rows.select(
        [
            resolve_column(positions).alias(name)
            for name, positions in column_positions.items()
        ]
    )


def read_csv(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read each CSV column as a string or, with ``infer``, as the narrowest type that fits all its values.

    Column names and line endings come from each file's header. Empty fields and columns missing from a file are null.
    Spark's multiline CSV reader assigns each file to a single task, whereas this reader splits files of any size.
    """
    raw = _read_as_strings(spark, path)
    if not infer:
        return raw
    inferred_types = {
        column.column_name: column.inferred_type
        for column in describe_columns(raw).collect()
    }
    return raw.withColumns(
        {
            name: convert(raw[f"`{name}`"], dtype)
            for name, dtype in inferred_types.items()
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV directory, writing nulls as empty fields and preserving whitespace, quotes and line breaks."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def _lossless_types(text: Column) -> Column:
    """Return a bitmask of the types the string converts to losslessly. This is stricter than the cleaning rules."""

    def mask(*types: str) -> int:
        return sum(1 << _TYPES.index(dtype) for dtype in (*types, "string"))

    numeric_mask = (
        F.when(text.rlike("[.eE]"), mask("double"))
        .when(text.try_cast("int").isNotNull(), mask("int", "bigint", "double"))
        .when(text.try_cast("bigint").isNotNull(), mask("bigint", "double"))
        .otherwise(mask("double"))
    )
    return (
        F.when(text.isNull(), None)
        .when(convert(text, "double").isNotNull(), numeric_mask)
        .when(
            (F.octet_length(text) == len("yyyy-MM-dd"))
            & convert(text, "date").isNotNull(),
            mask("date"),
        )
        .when(text.rlike(r"(?i)\A(?:true|false)\z"), mask("boolean"))
        .otherwise(mask())
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with its ``position``, ``inferred_type``, ``filled_rows`` and ``total_rows``.

    Spark's built-in schema inference treats values such as ``12d`` as numbers and ``2019-05`` as timestamps, which
    would corrupt identifiers and names in a CSV round trip.
    """
    cells = df.select(
        F.posexplode(F.expr("array(*)")).alias("pos", "cell"), F.lit(1).alias("row")
    )
    # Add a placeholder row with a null cell per column, so every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS pos"
    )
    column_stats = (
        cells.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("pos")
        .agg(
            F.bit_and(_lossless_types(F.col("cell"))).alias("types"),
            F.count("cell").alias("filled_rows"),
            F.count("row").alias("total_rows"),
        )
    )
    compatible_types = [
        F.when(F.col("types").bitwiseAND(1 << bit) != 0, dtype)
        for bit, dtype in enumerate(_TYPES)
    ]
    return column_stats.select(
        F.get(F.lit(df.columns), "pos").alias("column_name"),
        (F.col("pos") + 1).alias("position"),
        F.coalesce(*compatible_types, F.lit("string")).alias("inferred_type"),
        "filled_rows",
        "total_rows",
    )
