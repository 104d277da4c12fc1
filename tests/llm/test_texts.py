import pyarrow as pa
from pyspark.sql import functions as F

from forecourt.llm.texts import (
    BATCH_BYTES_SETTING,
    apply_text_udf,
    set_default_arrow_batch_size,
)


def test_small_arrow_batch_size_limits_rows_without_truncating_texts(spark):
    @F.arrow_udf("long")
    def rows_in_batch(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int64())

    session = spark.newSession()
    set_default_arrow_batch_size(session, "64k")
    texts_df = session.range(1, 41, numPartitions=1).select(
        F.expr("repeat('x', int(id * 5000))").alias("text")
    )
    lengths, batch_sizes = zip(
        *texts_df.select(
            apply_text_udf(lambda t: len(t), "text", "long"), rows_in_batch("text")
        ).collect()
    )
    assert list(lengths) == list(range(5000, 200_001, 5000)) and max(batch_sizes) <= 5


def test_default_batch_size_does_not_override_session_config(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    set_default_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
