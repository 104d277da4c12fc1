"""Train/test splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.sampling import hash_sample

NUM_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% test split. Documents with a null id are never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % NUM_FOLDS == 0, F.lit(False))


def sample_training_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and a binary ``label`` for up to ``max_rows`` labelled training-split documents.

    Sampling uses a hash of the id, so it is deterministic. Null labels are ignored, and a document with several labels
    gets the maximum. Only the sampled ids are broadcast, so the join does not shuffle any text.
    """
    train_labels = labels.filter(
        F.col(label_col).isNotNull() & ~is_held_out(F.col("doc_id"))
    )
    doc_labels = train_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    sampled_labels = hash_sample(doc_labels, "doc_id", max_rows, train_labels.count())
    return documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
