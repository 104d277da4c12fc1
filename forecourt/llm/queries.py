"""Queries that run the corpus operators with production settings over full tables in a data folder.

The folder contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import mixing, pivot_index, quality, secret_scan, simhash, toxicity
from forecourt.llm.labelled import is_held_out
from forecourt.llm.main_text import (
    extract_main_text,
    fit_block_classifier,
    load_labelled_blocks,
)
from forecourt.llm.packing import pack_pieces
from forecourt.llm.shards import ShardLayout, write_shards
from forecourt.llm.texts import set_default_arrow_batch_size, word_count
from forecourt.llm.tokens import Encoder, concatenate_documents, tokenize_and_split
from forecourt.llm.url_rules import apply_url_rules
from forecourt.workspace import scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from the folder. Also calls ``set_default_arrow_batch_size``, since rows can be large."""
    set_default_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _load_encoder(spark: SparkSession, id_bytes: int) -> Encoder:
    return Encoder(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID, id_bytes
    )


def pack(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence position and a checksum instead of its token ids."""
    pieces = tokenize_and_split(
        documents, _load_encoder(documents.sparkSession, id_bytes=4), SEQUENCE_LENGTH
    )
    checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums, SEQUENCE_LENGTH)


def mix(documents: DataFrame) -> DataFrame:
    """Mix sources, adding each document's ``size`` in words and its ``copies``. Symbols lower the sampling weight."""
    size = word_count("text")
    symbols_per_word = F.try_divide(
        F.regexp_count("text", F.lit("[#*$%&|<>!]+")), F.col("size")
    )
    weighted = documents.withColumn("size", size).withColumn(
        "quality", 1 / (1 + 9 * symbols_per_word)
    )
    return mixing.mix_sources(
        weighted, mixing.round_robin_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )


def learned_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """Learn a toxicity lexicon from the folder's labelled documents."""
    return toxicity.learn_lexicon(
        read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2048-token sequences, returning one row per piece."""
    return pack(read_table(spark, folder, "documents"))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as shuffled 16-bit token sequences to new shards in shared storage and return the index."""
    layout = ShardLayout(SEQUENCE_LENGTH, id_bytes=2, sequences_per_shard=4096)
    encoder = _load_encoder(spark, layout.id_bytes)
    sequences = concatenate_documents(
        read_table(spark, folder, "documents"), encoder, SEQUENCE_LENGTH
    )
    destination = scratch_folder(spark, "shards")
    return write_shards(sequences, destination, "first epoch", layout).withColumn(
        "folder", F.lit(destination)
    )


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = extract_main_text(
        read_table(spark, folder, "pages"), fit_block_classifier(load_labelled_blocks())
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the source mix."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    mixed = mix(
        read_table(spark, folder, "documents").select("doc_id", "source", "text")
    )
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest matching rule and the verdict for each page URL."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return apply_url_rules(read_table(spark, folder, "pages"), rules)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, using a lexicon learned without the held-out documents."""
    score = toxicity.toxicity("text", learned_lexicon(spark, folder))
    return read_table(spark, folder, "documents").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning counts and a span digest for the base kinds, plus all spans."""

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*names))

    base_kinds = [kind.name for kind in secret_scan.BASE_KINDS]
    return secret_scan.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in base_kinds
        ),
        F.sha2(_format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.simhash_groups(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the quality model."""
    documents = read_table(spark, folder, "documents")
    scored = quality.score_quality(
        documents,
        quality.fit_quality_model(documents, read_table(spark, folder, "labels")),
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "quality")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding, quantizing vectors in steps of 1/256."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", pivot_index.quantize("embedding", 256).alias("vector")
    )
    return pivot_index.top_k(
        pivot_index.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )
