"""Jobs that clean raw dealer listings and load them into lake tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.listings import clean_listings
from forecourt.reports.quality import validate_listings
from forecourt.sources import files
from forecourt.sources.csv_files import describe_columns, read_csv, write_csv
from forecourt.sources.lake import read_raw, write_table


def store_clean_listings(
    spark: SparkSession, raw_path: str, clean_path: str
) -> DataFrame:
    """Clean the raw listings and overwrite the typed table that every report reads."""
    files.require_disjoint_paths(spark, raw_path, clean_path)
    return write_table(clean_listings(read_raw(spark, raw_path)), clean_path)


def read_clean_listings(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the clean table from Parquet, or from a CSV export if the path ends in ``.csv``."""
    is_csv = clean_path.rstrip("/").endswith(".csv")
    return (
        clean_listings(read_csv(spark, clean_path))
        if is_csv
        else spark.read.parquet(clean_path)
    )


def ensure_clean_listings(
    spark: SparkSession, raw_path: str, clean_path: str, force: bool = False
) -> DataFrame:
    """Return the clean table, building it first if it is missing or incomplete, or if ``force`` is set."""
    if force or not files.is_complete(spark, clean_path):
        return store_clean_listings(spark, raw_path, clean_path)
    return spark.read.parquet(clean_path)


def quarantine_listings(
    spark: SparkSession, raw_path: str, accepted_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid listings to a typed table. Quarantine and return the invalid raw rows with their ``reasons``."""
    files.require_disjoint_paths(spark, raw_path, accepted_path, quarantine_path)
    validated_df = validate_listings(read_raw(spark, raw_path))
    is_valid = F.col("reasons") == ""
    write_table(validated_df.filter(is_valid).select("clean.*"), accepted_path)
    return write_table(validated_df.filter(~is_valid).drop("clean"), quarantine_path)


def export_csv(df: DataFrame, csv_path: str) -> DataFrame:
    """Export a DataFrame as CSV with a header, and describe its columns as read back without an explicit schema."""
    write_csv(df, csv_path)
    return describe_columns(read_csv(df.sparkSession, csv_path))
