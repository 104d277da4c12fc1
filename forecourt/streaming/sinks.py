"""Streaming sinks for tables and topics, with optional console output."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.sources.tables import AppendTable, UpsertTable
from forecourt.sources.topics import Topic
from forecourt.streaming.runs import BatchHandler, StreamJob, StreamRun, start

_CONSOLE_LOCK = Lock()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the block so that multiple actions read and parse it only once."""
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()


def with_console_output(write: BatchHandler, run: StreamRun) -> BatchHandler:
    """Wrap ``write`` to also print each batch if ``run.console`` is set. A second query would read the topic twice."""

    def write_and_show(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            write(batch, batch_id)
            with _CONSOLE_LOCK:
                print(f"Batch {batch_id} of {run.checkpoint}")
                batch.show(truncate=False)

    return write_and_show if run.console else write


def to_table(
    df: DataFrame,
    table: AppendTable | UpsertTable,
    run: StreamRun,
    aggregate_mode: str | None = None,
) -> StreamJob:
    """Write each micro-batch to a table."""
    return StreamJob(
        start(
            df, with_console_output(table.write, run), run, table.path, aggregate_mode
        ),
        table.read,
    )


def _parse_payload(schema: StructType) -> Column:
    return F.from_json(F.col("value").cast("string"), schema).alias("payload")


def snapshots_to_topic(
    df: DataFrame,
    order_by: Sequence[Column | str],
    topic: Topic,
    run: StreamRun,
    build_snapshot: Callable[[DataFrame, int], DataFrame] | None = None,
) -> StreamJob:
    """Publish a full, sorted snapshot of a streaming aggregation after each batch, as one JSON message per row.

    If ``build_snapshot`` is given, the query runs in update mode and calls it to build the snapshot from changed rows.
    """

    def send(snapshot: DataFrame, batch_id: int) -> None:
        messages = snapshot.select(
            F.monotonically_increasing_id(), F.lit(None), F.to_json(F.struct("*"))
        )
        topic.publish(
            messages.toDF("position", "key", "value"), batch_id, snapshot=True
        )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Cache before sorting: the sort samples its input, which would otherwise update the state a second time.
        with cached(
            build_snapshot(batch, batch_id) if build_snapshot else batch
        ) as snapshot:
            with_console_output(send, run)(snapshot.orderBy(*order_by), batch_id)

    def read() -> DataFrame:
        return (
            topic.read_snapshot()
            .orderBy("msg_offset")
            .select(_parse_payload(df.schema))
            .select("payload.*")
        )

    return StreamJob(
        start(
            df, publish, run, topic.folder, "update" if build_snapshot else "complete"
        ),
        read,
    )


def replies_to_topic(replies: DataFrame, topic: Topic, run: StreamRun) -> StreamJob:
    """Publish one JSON message per row, keyed by the source message's ``msg_offset``."""
    schema = replies.drop("msg_offset").schema

    def publish(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select(
            "msg_offset",
            F.col("msg_offset").cast("string"),
            F.to_json(F.struct(*schema.names)),
        )
        topic.publish(messages.toDF("position", "key", "value"), batch_id)

    def read() -> DataFrame:
        source_offset = F.col("key").cast("string").cast("bigint").alias("msg_offset")
        return (
            topic.read()
            .select(source_offset, _parse_payload(schema))
            .select("msg_offset", "payload.*")
        )

    return StreamJob(
        start(replies, with_console_output(publish, run), run, topic.folder), read
    )
