"""Build packed training sequences from raw documents: filter toxicity, deduplicate, mask secrets, mix and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. Null and empty texts are processed like any other, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import mixing, queries, secret_scan, simhash, toxicity
from forecourt.session import build_session
from forecourt.workspace import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using the lexicon learned from the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.learned_lexicon(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and adjust ``n_chars`` by the change in text length. No documents are dropped."""
    if "n_chars" not in docs.columns:
        return secret_scan.redact_secrets(docs)
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked_df = secret_scan.redact_secrets(
        docs.withColumn("n_chars", F.col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", F.col("n_chars") + text_length)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix, returning zero to three copies of each."""
    mixed_df = queries.mix(
        docs.select("doc_id", "source", "text", F.struct("*").alias("original"))
    )
    return mixing.explode_copies(mixed_df).select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, including chunks of repeated documents."""
    return queries.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--folder", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="the new table of packed pieces"
    )
    options = parser.parse_args()
    session = build_session("forecourt corpus pipeline")
    with scratch_scope(session):
        run(session, options.folder).write.parquet(options.output)
