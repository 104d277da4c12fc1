"""Message topics backed by Kafka or by a directory that emulates a broker.

With either backend, messages have the columns ``msg_offset``, ``key``, ``value`` and ``timestamp``.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.ranking import top_k_per_group
from forecourt.schemas import MESSAGE_SCHEMA
from forecourt.sources import files
from forecourt.sources.tables import VersionedTable

KAFKA_SCHEME = "kafka://"

# Kafka offsets are per partition. Packing the partition into the low bits makes them unique across the topic.
_PARTITION_BITS = 16


class Topic(Protocol):
    """A message log. ``folder`` is its storage directory, or ``None`` if it is backed by a broker."""

    folder: str | None

    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def read(self) -> DataFrame:
        """Read all messages in the topic."""

    def read_snapshot(self) -> DataFrame:
        """Read the most recently published batch, with each message's position in the batch as ``msg_offset``."""

    def publish(
        self, messages: DataFrame, batch_id: int | None = None, snapshot: bool = False
    ) -> None:
        """Publish rows with string ``key`` and ``value`` columns and a unique ``position``.

        ``batch_id`` identifies the producing micro-batch. A ``snapshot`` supersedes all earlier batches.
        """


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, to which ``options`` are passed.

    A new subscription starts at the earliest offset unless ``startingOffsets`` is set.

    Tasks write in parallel with at-least-once delivery. Streamed messages therefore carry ``batch`` and ``position``
    headers, which let consumers distinguish snapshots, restore row order and detect replays.
    """

    folder = None

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {
            "kafka.bootstrap.servers": servers,
            "startingOffsets": "earliest",
            **(options or {}),
        }

    def subscribe(self) -> DataFrame:
        return _from_kafka(
            self.spark.readStream.load(
                format="kafka", subscribe=self.name, **self.options
            )
        )

    def read(self) -> DataFrame:
        return _from_kafka(self._records())

    def read_snapshot(self) -> DataFrame:
        def parse_header(name: str) -> Column:
            return (
                F.try_element_at(F.map_from_entries("headers"), F.lit(name))
                .cast("string")
                .try_cast("bigint")
            )

        records = self._records().withColumns(
            {"batch": parse_header("batch"), "msg_offset": parse_header("position")}
        )
        latest_batch = records.filter(
            F.col("batch") == records.select(F.max("batch")).scalar()
        )
        return top_k_per_group(latest_batch, ["value"], [F.desc("timestamp")]).select(
            "msg_offset", "key", "value", "timestamp"
        )

    def publish(
        self, messages: DataFrame, batch_id: int | None = None, snapshot: bool = False
    ) -> None:
        _to_kafka(messages, batch_id).write.save(
            format="kafka", mode="append", topic=self.name, **self.options
        )

    def _records(self) -> DataFrame:
        options = {
            **self.options,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self.spark.read.load(format="kafka", subscribe=self.name, **options)


def _from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema."""
    offset = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return records.select(offset.alias("msg_offset"), "key", "value", "timestamp")


def _to_kafka(messages: DataFrame, batch_id: int | None) -> DataFrame:
    """Convert outgoing messages to the schema expected by Spark's Kafka sink."""
    columns = [F.col("key").cast("binary"), F.col("value").cast("binary")]
    if batch_id is not None:
        header_values = {"batch": F.lit(batch_id), "position": F.col("position")}
        headers = [
            F.struct(
                F.lit(name).alias("key"),
                value.cast("string").cast("binary").alias("value"),
            )
            for name, value in header_values.items()
        ]
        columns.append(F.array(headers).alias("headers"))
    return messages.select(columns)


class FolderTopic:
    """A topic backed by Parquet files, with each batch stored exactly once.

    ``options`` are Spark file source options, such as ``maxFilesPerTrigger``. Messages are retained indefinitely
    unless the ``snapshotsKept`` option limits how many of its own snapshots a publisher retains.
    """

    def __init__(
        self, spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.options = {"recursiveFileLookup": "true", **(options or {})}
        self._snapshots_kept = int(self.options.pop("snapshotsKept", 0))
        self._batches = VersionedTable(
            spark, folder, StructType.fromDDL(MESSAGE_SCHEMA)
        )

    def subscribe(self) -> DataFrame:
        path = self.folder
        if files.is_file(self.spark, path):
            # The streaming file source needs a directory or a glob, so express a single file as a glob.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return (
            self.spark.readStream.schema(MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(path)
        )

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.folder):
            return self._batches.read([])
        return (
            self.spark.read.schema(MESSAGE_SCHEMA)
            .options(**self.options)
            .parquet(self.folder)
        )

    def read_snapshot(self) -> DataFrame:
        return self._batches.read_newest()

    def publish(
        self, messages: DataFrame, batch_id: int | None = None, snapshot: bool = False
    ) -> None:
        offset = F.col("position")
        if batch_id is None:
            batch_id = self._batches.newest() + 1
            if batch_id:
                offset += self._shift_behind_stored(messages)
        records = messages.select(
            offset.alias("msg_offset"),
            F.col("key").cast("binary"),
            F.col("value").cast("binary"),
            F.current_timestamp().alias("timestamp"),
        )
        self._batches.write(records, batch_id)
        if snapshot and self._snapshots_kept:
            self._batches.expire(batch_id - self._snapshots_kept + 1)

    def _shift_behind_stored(self, messages: DataFrame) -> int:
        """Return the amount to add to new message positions so that their offsets follow the last stored offset."""
        max_offset = (
            self._batches.read(self._batches.complete())
            .agg(F.max("msg_offset"))
            .first()[0]
        )
        min_position = messages.agg(F.min("position")).first()[0]
        return (
            0
            if max_offset is None or min_position is None
            else max_offset + 1 - min_position
        )


def open_topic(
    spark: SparkSession,
    broker: str,
    name: str,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Open the named topic at ``kafka://host:port[,host:port]``, or as a subdirectory of any other location."""
    if broker.startswith(KAFKA_SCHEME):
        return KafkaTopic(spark, broker.removeprefix(KAFKA_SCHEME), name, options)
    return FolderTopic(spark, f"{broker}/{name}", options)
