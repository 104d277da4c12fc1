"""Jobs that publish CSV exports of classified ads to a topic or load them directly into the data lake."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.operators.messages import (
    decode_us_export,
    encode_ads,
    get_rejected_lines,
)
from forecourt.schemas import US_AD_FIELDS
from forecourt.sources.tables import VersionedTable
from forecourt.sources.topics import Topic
from forecourt.workspace import materialize


def publish_export(
    lines: DataFrame, topic: Topic, fields: Sequence[str] = ()
) -> DataFrame:
    """Publish one keyed JSON message per complete export line and return the rejected lines.

    ``fields`` is only required when the lines come from a table; files provide their own field names.
    """
    topic.publish(encode_ads(lines, fields).withColumnRenamed("line_id", "position"))
    return get_rejected_lines(lines, fields)


def _filter_new_files(df: DataFrame, table: VersionedTable) -> DataFrame:
    """Return the rows from export files that have not been loaded into the table yet."""
    versions = table.complete()
    if not versions:
        return df
    loaded_files = materialize(
        table.read(versions).select("file_name").distinct(), "loaded-files"
    )
    return lookup(df, loaded_files, ["file_name"], "left_anti")


def _require_unchanged(digests: DataFrame, manifest: VersionedTable) -> None:
    if versions := manifest.complete():
        joined = lookup(
            digests,
            manifest.read(versions).withColumnRenamed("digest", "loaded"),
            ["file_name"],
        )
        if changed := joined.filter("digest <> loaded").first():
            raise ValueError(
                f"{changed.file_name} was loaded before with other content. Deliver it under a new name."
            )


def backfill_us_export(lines: DataFrame, ads_path: str, rejects_path: str) -> DataFrame:
    """Append a US export to the typed ad table and its invalid lines to a reject table. Return all stored ads.

    Each load is atomic and skips files that were already loaded, so the job is idempotent.
    Files are identified by their full path. A previously loaded file whose content has changed raises ``ValueError``.
    """
    paths = (ads_path, rejects_path, f"{ads_path}/_files")
    ads, rejects, manifest = (
        VersionedTable(lines.sparkSession, path) for path in paths
    )
    digests = lines.groupBy("file_name").agg(
        F.sum(F.xxhash64("line").cast("decimal(28)")).alias("digest")
    )
    _require_unchanged(digests, manifest)
    rejects.write(get_rejected_lines(_filter_new_files(lines, rejects), US_AD_FIELDS))
    ads.write(decode_us_export(_filter_new_files(lines, ads)))
    manifest.write(_filter_new_files(digests, manifest))
    return ads.read(ads.complete())
