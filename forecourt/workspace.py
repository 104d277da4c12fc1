"""Working storage for intermediate results, in the shared folder named by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.sources import files

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{_SCOPE.get() or _get_scratch_root(spark)}/forecourt-{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str, **parquet_options: str) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, label)
    df.write.options(**parquet_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch tables created in the block under a new directory, and delete it on exit.

    DataFrames backed by these tables must be consumed inside the block.
    """
    scope_dir = scratch_folder(spark, "run")
    token = _SCOPE.set(scope_dir)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        filesystem, hadoop_path = files.resolve_hadoop_path(spark, scope_dir)
        filesystem.delete(hadoop_path, True)
