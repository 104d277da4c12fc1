"""Look up messages stored by earlier micro-batches.

To handle arbitrarily late data, Spark's state store would have to retain every message indefinitely. Messages are
instead stored in a data lake table partitioned by event hour. Each batch reads only the partitions for its own
event times and filters the scan to its own keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import KeySet
from forecourt.sources.tables import TARGET_FILE_BYTES, AppendTable

_SENT_HOUR = "sent_hour"
_MOST_FOLDERS_PER_HOUR = 16


def _epoch_hour(timestamp: Column | str) -> Column:
    return F.floor(F.unix_seconds(timestamp) / 3600)


class MessageHistory:
    """A streaming job's persisted message history. Rows have the schema of ``stream``, which needs a ``timestamp``."""

    def __init__(self, stream: DataFrame, path: str):
        schema = stream.withColumn(_SENT_HOUR, _epoch_hour("timestamp")).schema
        self._table = AppendTable(stream.sparkSession, path, schema, _SENT_HOUR)

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch to the history."""
        self._table.write(
            df.withColumn(_SENT_HOUR, _epoch_hour("timestamp")).hint(
                "rebalance", _SENT_HOUR
            ),
            batch_id,
        )

    def around(
        self, batch: DataFrame, batch_id: int, start_time: Column, end_time: Column
    ) -> DataFrame:
        """Read earlier batches' rows from the hourly partitions covering each message's ``start_time`` to ``end_time``.

        Partitions fragmented across too many batches are compacted first to limit the number of directories scanned.
        """
        hours_df = batch.select(
            F.explode(F.sequence(_epoch_hour(start_time), _epoch_hour(end_time))).alias(
                "hour"
            )
        )
        hours = (
            [str(hour) for hour in hours_df.agg(F.collect_set("hour")).first()[0]]
            if batch_id
            else []
        )
        fragmented_hours = [
            hour
            for hour in hours
            if self._table.count_folders(hour, batch_id) > _MOST_FOLDERS_PER_HOUR
        ]
        self._table.compact(fragmented_hours, TARGET_FILE_BYTES, before=batch_id)
        for hour in fragmented_hours:
            self._table.expire(hour)
        return self._table.read_slices(hours, before=batch_id).drop(_SENT_HOUR)

    def matching(
        self, batch: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Return rows from earlier batches that match a message in ``batch`` on ``keys`` and ``timestamp``."""
        history_df = self.around(
            batch, batch_id, F.col("timestamp"), F.col("timestamp")
        )
        return (
            KeySet(batch, [*keys, "timestamp"]).within(history_df)
            if batch_id
            else history_df
        )
