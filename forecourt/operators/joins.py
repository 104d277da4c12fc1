"""Join helpers for skewed keys."""

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.workspace import materialize

_MAX_BROADCAST_KEYS = 2_000_000
_SAMPLES_PER_HOT_KEY = 20


def lookup(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of ``right`` to ``left`` using a null-safe join on ``keys``.

    ``right`` can be any size: adaptive query execution (AQE) broadcasts it if it is small, and otherwise splits skewed
    partitions across tasks. Skew handling requires the join to have its own shuffle on both sides, which is skipped for
    a side just grouped or joined on the same keys. The condition therefore also compares a hash of the keys, with a
    seed that varies between joins. This forces the shuffle and lets the sort compare a single number.
    """
    key_aliases = {key: f"_key_{key}" for key in keys}
    seed = crc32(repr((left.columns, right.columns)).encode())
    hash_condition = f"xxhash64({seed}, {', '.join(key_aliases)}) = xxhash64({seed}, {', '.join(key_aliases.values())})"
    condition = " AND ".join(
        [hash_condition, *(f"{key} <=> {alias}" for key, alias in key_aliases.items())]
    )
    return left.join(
        right.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


class KeySet:
    """The distinct keys of a batch or delivery, used to filter a much larger table before it is shuffled.

    Keys are compared by 64-bit hash, so rows with the same key always stay together, but a rare collision can cause a
    false positive in ``within``. Up to two million hashes are broadcast; larger sets use a shuffle join.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        hashes = df.select(F.xxhash64(*keys).alias("_key_hash")).distinct()
        self._hashes = (
            F.broadcast(hashes) if hashes.count() <= _MAX_BROADCAST_KEYS else hashes
        )
        self._same_key = F.xxhash64(*keys) == F.col("_key_hash")

    def within(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return df.join(self._hashes, self._same_key, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return df.join(self._hashes, self._same_key, "left_anti")


def find_hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int = 20_000) -> KeySet:
    """Find keys with roughly ``min_rows`` rows or more, so they can be routed to an equivalent skew-tolerant path.

    Counts are estimated from a sample. The keys are materialized so that ``within`` and ``outside`` are consistent.
    """
    sample = df.select(*keys).filter(F.rand(0) * min_rows < _SAMPLES_PER_HOT_KEY)
    hot_keys = (
        sample.groupBy(*keys)
        .count()
        .filter(F.col("count") >= min(min_rows, _SAMPLES_PER_HOT_KEY))
    )
    return KeySet(materialize(hot_keys, "crowded-keys"), keys)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a many-to-many join with potentially high fan-out. The join keys must already split up skewed groups.

    AQE coalesces partitions by input size, which would leave a few tasks producing all the output. Repartitioning
    with an explicit partition count prevents this.
    """
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), list(keys)
    )
