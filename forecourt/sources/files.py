"""Path utilities for any Hadoop-compatible file system configured on the cluster."""

from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# ``is_complete`` relies on the _SUCCESS marker, which some clusters disable.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker. An interrupted Spark job does not write one."""
    return exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the entry names in a directory, or nothing if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        yield from (status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_data_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the size in bytes of each file in a directory, excluding the hidden files that Spark ignores."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return [
        status.getLen()
        for status in fs.listStatus(hadoop_path)
        if status.getPath().getName()[0] not in "._"
    ]


def read_first_bytes(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, decompressing it if needed."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
        hadoop_path
    )
    raw_stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        return bytes(stream.readNBytes(size))


def require_disjoint_paths(spark: SparkSession, *paths: str) -> None:
    """Raise ``ValueError`` if any paths are equal or nested, since overwriting one would destroy another."""
    qualified_paths = []
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        qualified_paths.append(
            fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        )
    qualified_paths.sort()
    for outer, inner in zip(qualified_paths, qualified_paths[1:]):
        if inner.startswith(outer):
            raise ValueError(f"The locations {outer} and {inner} overlap.")
