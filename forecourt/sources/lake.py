"""Data lake table I/O: raw inputs are CSV or Parquet, and all job outputs are Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.records import csv_fields, is_well_formed
from forecourt.sources import files
from forecourt.sources.csv_files import read_csv
from forecourt.sources.records import drop_header_records, read_records


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read all-string raw input as Parquet if the path ends in ``.parquet``, otherwise as CSV with a header."""
    return spark.read.parquet(path) if _is_parquet(path) else read_csv(spark, path)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read an ad export from CSV files or from a Parquet table of pre-split, numbered records.

    CSV records also include the field ``names`` from their file's header and a ``suspect`` flag. If the header ends
    in CR or CRLF, that line ending terminates every record, even inside quotes. If it ends in LF, a record truncated
    inside a quoted field merges with the following records, and the resulting misplaced quotes flag it as suspect.
    """
    if _is_parquet(path):
        return spark.read.parquet(path).select("line_id", "file_name", "line")
    records, headers = read_records(spark, path, hard_returns=True)
    line = F.col("line")
    names = F.get(F.lit([header.names for header in headers] or [[""]]), "header")
    ambiguous = F.col("header").isin(
        [index for index, header in enumerate(headers) if header.ending == "\n"]
    )
    suspect = (
        ambiguous
        & ~is_well_formed(line)
        & (line.contains("\n") | (F.size(csv_fields(line)) != F.size(names)))
    )
    return (
        drop_header_records(records, headers)
        .withColumns({"names": names, "suspect": suspect})
        .drop("header")
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
