"""Directory layouts for versioned, upsert and append-only tables.

Every write is identified by a number, usually the micro-batch ID. Writing the same number again overwrites the
previous attempt, which makes replays after a restart idempotent.
"""

import json
import math
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from forecourt.operators.joins import KeySet
from forecourt.operators.ranking import top_k_per_group
from forecourt.sources import csv_files, files
from forecourt.sources.lake import empty_table

# Spark's placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
TARGET_FILE_BYTES = 128 * 2**20

_BUCKET = "_bucket"
_BUCKETS = 4096


class _Part(NamedTuple):
    root: str
    folder: str
    batch: int


def _list_partition_numbers(spark: SparkSession, path: str, column: str) -> list[int]:
    """Return the values of the ``column=N`` partition directories under ``path``, in ascending order."""
    names = files.list_child_names(spark, path)
    return sorted(
        int(name.removeprefix(f"{column}="))
        for name in names
        if name.startswith(f"{column}=")
    )


class VersionedTable:
    """A Parquet table stored in ``version=N`` directories. Readers only see fully written versions.

    Reading a table with no versions returns an empty DataFrame if ``schema`` is given, and raises otherwise.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written_here: set[int] = set()

    def _folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def _started(self) -> list[int]:
        return _list_partition_numbers(self._spark, self._path, "version")

    def _is_complete(self, version: int) -> bool:
        return files.is_complete(self._spark, self._folder(version))

    def complete(self, after: int = -1, before: float = math.inf) -> list[int]:
        """List the complete versions strictly between ``after`` and ``before``."""
        return [
            version
            for version in self._started()
            if after < version < before and self._is_complete(version)
        ]

    def newest(self, before: float = math.inf) -> int:
        """Return the latest complete version below ``before``, or -1 if there is none."""
        candidates = (
            version for version in reversed(self._started()) if version < before
        )
        return next(filter(self._is_complete, candidates), -1)

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the union of the given versions."""
        paths = [self._folder(version) for version in versions if version >= 0]
        if paths:
            return self._spark.read.load(paths, format="parquet", schema=self._schema)
        if self._schema is None:
            raise FileNotFoundError(f"{self._path} holds no complete version.")
        return empty_table(self._spark, self._schema)

    def read_newest(self) -> DataFrame:
        """Read the latest complete version."""
        return self.read([self.newest()])

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the given version, defaulting to the latest complete version plus one."""
        version = self.newest() + 1 if version is None else version
        df.write.mode("overwrite").options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            self._folder(version)
        )
        self._schema = self._schema or df.schema
        self._written_here.add(version)

    def expire(self, before: int) -> None:
        """Delete the versions below ``before`` that this instance wrote. Versions from earlier runs are retained."""
        for version in sorted(
            version for version in self._written_here if version < before
        ):
            fs, version_path = files.resolve_hadoop_path(
                self._spark, self._folder(version)
            )
            fs.delete(version_path, True)
            self._written_here.remove(version)


class UpsertTable:
    """An LSM-style table with one row per key: the first by ``order`` among all rows written for that key.

    Each batch writes only its own rows, as a sorted run in ``level=0``. When a level reaches ``fan_in`` runs, they are
    merged into one run at the next level. Each row is thus rewritten once per level, and readers open fewer than
    ``fan_in`` runs per level. Runs are sorted by the key's hash bucket, so lookups of a few keys skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[Column],
        schema: StructType | None = None,
        fan_in: int = 10,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema and StructType(
            [*schema, StructField(_BUCKET, IntegerType())]
        )
        self._levels: dict[int, VersionedTable] = {}
        self._keys = keys
        self._order = order
        self._fan_in = fan_in
        self._bucket = F.pmod(F.hash(*keys), F.lit(_BUCKETS))

    def _level(self, level: int) -> VersionedTable:
        return self._levels.setdefault(
            level,
            VersionedTable(self._spark, f"{self.path}/level={level}", self._schema),
        )

    def _runs(self, before: float) -> list[tuple[int, int]]:
        """Return the level and last batch ID of each run that was active prior to batch ``before``, oldest first."""
        runs = []
        for level in reversed(_list_partition_numbers(self._spark, self.path, "level")):
            runs += [
                (level, batch_id)
                for batch_id in self._level(level).complete(
                    runs[-1][1] if runs else -1, before
                )
            ]
        return runs

    def _read_runs(self, runs: Sequence[tuple[int, int]]) -> DataFrame:
        level_dfs = [
            self._level(level).read(map(itemgetter(1), group))
            for level, group in groupby(runs, itemgetter(0))
        ]
        return reduce(DataFrame.unionByName, level_dfs or [self._level(0).read([])])

    def last_batch(self) -> int:
        """Return the ID of the last fully written batch, or -1 if there is none."""
        return max((batch_id for _, batch_id in self._runs(math.inf)), default=-1)

    def editions(self, before: float = math.inf) -> DataFrame:
        """Read all rows stored prior to batch ``before``, including superseded ones, for the caller to filter."""
        return self._read_runs(self._runs(before)).drop(_BUCKET)

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` by key, keeping the first row according to the table's ``order``."""
        return top_k_per_group(df, self._keys, self._order)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table state prior to batch ``before``. In the oldest, largest run, only changed keys are ranked."""
        runs = self._runs(before)
        base_df = self._read_runs(runs[:1]).drop(_BUCKET)
        if len(runs) < 2:
            return base_df
        updates_df = self._read_runs(runs[1:]).drop(_BUCKET)
        changed_keys = KeySet(updates_df, self._keys)
        return changed_keys.outside(base_df).unionByName(
            self.winners(changed_keys.within(base_df).unionByName(updates_df))
        )

    def read_keys(self, keys_df: DataFrame, before: float = math.inf) -> DataFrame:
        """Look up the keys in ``keys_df`` in the table prior to batch ``before``. Only matching rows are shuffled."""
        runs = self._runs(before)
        stored_df = self._read_runs(runs)
        if runs:
            buckets = keys_df.agg(F.collect_set(self._bucket)).first()[0]
            pruned_df = stored_df.filter(
                f"{_BUCKET} IN ({', '.join(map(str, [-1, *buckets]))})"
            )
            stored_df = KeySet(keys_df, self._keys).within(pruned_df)
        return self.winners(stored_df.drop(_BUCKET))

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Atomically upsert the rows of a batch."""
        runs, level = self._runs(batch_id), 0
        while sum(run_level == level for run_level, _ in runs) >= self._fan_in - 1:
            level += 1
        group_cols = [_BUCKET, *self._keys]
        df = top_k_per_group(
            df.withColumn(_BUCKET, self._bucket), group_cols, self._order
        )
        if level:
            merged_df = df.unionByName(
                self._read_runs([run for run in runs if run[0] < level])
            )
            df = top_k_per_group(
                merged_df.repartition(_BUCKET), group_cols, self._order
            )
        self._level(level).write(df, batch_id)
        # Retain the runs just merged until the next merge, for in-flight readers and for a replay of this batch.
        for lower_level in range(level):
            self._level(lower_level).expire(
                min(version for run_level, version in runs if run_level == lower_level)
            )


class AppendTable:
    """An append-only Parquet or CSV table, partitioned as ``[partition_column=S/]batch=N``.

    Compaction merges a partition's batches into ``_compacted/partition_column=S/batch=N``, which supersedes all its
    batches up to N. That directory is committed with a single rename, so readers see each row exactly once even if
    compaction is interrupted, and a replayed batch is not counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_column: str | None = None,
        csv: bool = False,
    ):
        self.path = path
        self._spark = spark
        self._schema = schema
        self._slice_column = partition_column
        self._csv = csv
        self._compacted = f"{path}/_compacted"
        self._written_here: set[int] = set()

    def _store(self, df: DataFrame, root: str) -> None:
        partition_cols = (
            [self._slice_column, "batch"] if self._slice_column else ["batch"]
        )
        writer = (
            df.write.partitionBy(partition_cols)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        if self._csv:
            writer.options(**csv_files.WRITE_OPTIONS).csv(root)
        else:
            writer.parquet(root)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Append the rows of a batch."""
        self._store(df.withColumn("batch", F.lit(batch_id)), self.path)
        self._written_here.add(batch_id)

    def slices(self) -> list[str]:
        """List the partition values as they appear in directory names, with null as ``NULL_PARTITION``."""
        names = files.list_child_names(self._spark, self.path)
        prefix = f"{self._slice_column}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _stored_parts(self, root: str, partition: str, before: float) -> list[_Part]:
        partition_path = f"{root}/{self._slice_column}={partition}"
        batch_ids = _list_partition_numbers(self._spark, partition_path, "batch")
        return [
            _Part(root, f"{partition_path}/batch={batch_id}", batch_id)
            for batch_id in batch_ids
            if batch_id < before
        ]

    def _parts(self, partition: str, before: float = math.inf) -> list[_Part]:
        """List a partition's directories prior to batch ``before``: the latest compacted one, then later batches."""
        compacted = self._stored_parts(self._compacted, partition, before)[-1:]
        appended = self._stored_parts(self.path, partition, before)
        return compacted + [
            part
            for part in appended
            if not compacted or part.batch > compacted[0].batch
        ]

    def _load(self, parts: Iterable[_Part]) -> DataFrame:
        dfs = []
        for root, group in groupby(sorted(parts), itemgetter(0)):
            reader = self._spark.read.schema(self._schema).option("basePath", root)
            paths = [p.folder for p in group]
            csv_options = {
                **csv_files.READ_OPTIONS,
                **csv_files.KEEP_EMPTY_STRING_OPTIONS,
            }
            dfs.append(
                reader.options(**csv_options).csv(paths)
                if self._csv
                else reader.parquet(*paths)
            )
        return reduce(
            DataFrame.union, dfs or [empty_table(self._spark, self._schema)]
        ).select(self._schema.names)

    def read(self) -> DataFrame:
        """Read all stored rows."""
        if files.exists(self._spark, self._compacted):
            return self.read_slices(self.slices())
        has_rows = any(
            "=" in name for name in files.list_child_names(self._spark, self.path)
        )
        return self._load([_Part(self.path, self.path, 0)] if has_rows else [])

    def read_slices(
        self, partitions: Iterable[str], before: float = math.inf
    ) -> DataFrame:
        """Read the rows written to ``partitions`` prior to batch ``before``, without listing other partitions."""
        return self._load(
            part for partition in partitions for part in self._parts(partition, before)
        )

    def count_folders(self, partition: str, before: float = math.inf) -> int:
        """Count the directories scanned when reading a partition."""
        return len(self._parts(partition, before))

    def file_sizes(self, partition: str, before: float = math.inf) -> list[int]:
        """Return the size in bytes of each file scanned when reading a partition."""
        return [
            size
            for part in self._parts(partition, before)
            for size in files.list_data_file_sizes(self._spark, part.folder)
        ]

    def compact(
        self, partitions: Iterable[str], target_bytes: int, before: float = math.inf
    ) -> None:
        """Compact the rows written to ``partitions`` prior to batch ``before`` into files of about ``target_bytes``."""
        parts_by_partition = {
            partition: self._parts(partition, before) for partition in partitions
        }
        if not parts_by_partition:
            return
        plan = {
            partition: [
                parts[-1].batch,
                max(1, round(sum(self.file_sizes(partition, before)) / target_bytes)),
            ]
            for partition, parts in parts_by_partition.items()
        }
        partition_value = F.coalesce(
            F.col(self._slice_column).cast("string"), F.lit(NULL_PARTITION)
        )
        partition_plan = F.from_json(
            F.lit(json.dumps(plan)), "map<string, array<int>>"
        )[partition_value]
        df = self._load(chain(*parts_by_partition.values())).withColumn(
            "batch", partition_plan[0]
        )
        file_index = F.pmod(F.xxhash64(*self._schema.names), partition_plan[1])
        self._store(df.repartition(self._slice_column, file_index), self._compacted)

    def expire(self, partition: str) -> None:
        """Delete a partition's directories superseded by compaction, but only for batches this instance wrote."""
        active_parts = self._parts(partition)
        for root in (self.path, self._compacted):
            for part in self._stored_parts(root, partition, math.inf):
                if part not in active_parts and part.batch in self._written_here:
                    fs, part_path = files.resolve_hadoop_path(self._spark, part.folder)
                    fs.delete(part_path, True)
