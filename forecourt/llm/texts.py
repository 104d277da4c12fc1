"""Whole texts as columns, and their way into Python in Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of anything but ASCII white space. ``bytes.split`` cuts in the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession, size: str = "4m") -> None:
    """Have the session send rows to Python in batches of ``size``, unless it was given a size of its own.

    A task holds several copies of a batch outside the heap, and Spark's default lets 64 MB of text into one. Results do
    not depend on the size, and a longer text still travels whole.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, size)


def word_count(text: Column | str) -> Column:
    """The number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def encode_utf8(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def apply_text_udf(
    function: Callable, text: Column | str, result_type: str, decode: bool = True
) -> Column:
    """The value of ``function`` for every whole text, given as a string or, without ``decode``, as UTF-8.

    Null counts as the empty text, and bytes that are not UTF-8 decode to the replacement character.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def over_batch(texts: pa.Array) -> pa.Array:
        raw = (scalar.as_py() for scalar in texts)
        return pa.array(
            [function(one.decode(errors="replace") if decode else one) for one in raw],
            arrow_type,
        )

    over_batch.__name__ = function.__name__
    return F.arrow_udf(over_batch, spark_type)(encode_utf8(text))
