"""Utilities for starting and monitoring streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.sources import files

BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_POLL_INTERVAL_SECONDS = 0.1
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    With a trigger ``interval`` such as "30 seconds", the job runs until stopped; otherwise it processes the available
    messages and terminates. ``console`` prints the first output rows of each batch. For stateful aggregations,
    ``state_partitions`` is fixed by the first run and defaults to ``spark.sql.shuffle.partitions``.
    """

    checkpoint: str
    interval: str | None = None
    console: bool = False
    state_partitions: int | None = None

    def for_part(self, name: str) -> "StreamRun":
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query run."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class StreamJob:
    """A started streaming query and a ``read`` callable that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it failed."""
        self.query.awaitTermination()

    def finish(self) -> DataFrame:
        """Block until the query terminates and return its output."""
        self.wait()
        return self.read()


@contextmanager
def _temporary_session_conf(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override the session config so that a query started in this block inherits ``settings``."""
    with _QUERY_START_LOCK:
        original_conf = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in original_conf.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def start(
    df: DataFrame,
    handler: BatchHandler,
    run: StreamRun,
    output: str | None,
    aggregate_mode: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``handler``, which writes to the ``output`` directory.

    For streaming aggregations, ``aggregate_mode`` sets the output mode. State grows over time in update mode, so it
    is stored off-heap in RocksDB unless the session configures a state store provider.
    """
    spark = df.sparkSession
    if (
        output
        and not files.exists(spark, f"{run.checkpoint}/offsets")
        and any(files.list_child_names(spark, output))
    ):
        # A new checkpoint restarts batch IDs at 0, which would overwrite the existing batches.
        raise ValueError(
            f"{output} is not empty. Resume from the checkpoint that wrote it, or choose a new folder."
        )
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(aggregate_mode or "append")
        .trigger(**trigger)
        .foreachBatch(handler)
    )
    settings = (
        {_SHUFFLE_PARTITIONS: run.state_partitions}
        if aggregate_mode and run.state_partitions
        else {}
    )
    if aggregate_mode == "update":
        settings[_STATE_STORE] = spark.conf.get(_STATE_STORE, None) or _ROCKSDB_PROVIDER
    with _temporary_session_conf(spark, settings):
        return writer.start(checkpointLocation=run.checkpoint)


def await_jobs(jobs: Mapping[str, StreamJob]) -> None:
    """Wait for all jobs to terminate, raising an error with the job's name as soon as one fails.

    Jobs are polled because awaiting them sequentially would hide a later job's failure while the first is running.
    """
    running = dict(jobs)
    while running:
        for name, job in list(running.items()):
            try:
                if job.query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    del running[name]
            except StreamingQueryException as error:
                raise RuntimeError(f"The stream job {name} failed.") from error
