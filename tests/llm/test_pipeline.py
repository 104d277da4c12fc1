"""The insults and the password in these tests are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forecourt.workspace import materialize
from tests.builders import write_parquet
from tests.llm.corpus import DOCUMENT_SCHEMA, make_document_rows, generate_prose

CLEAN = [generate_prose(n, 120) for n in range(90)] + [
    generate_prose("long", 20_000),
    None,
]
TOXIC = [
    f"{generate_prose(f'toxic {n}', 60)} you idiot, you w0rthless idiot"
    for n in range(20)
]
DUPLICATES = [CLEAN[0], CLEAN[1].upper(), f"{CLEAN[90]} more", ""]
TEXT_WITH_SECRET = f"{generate_prose('leak', 50)} password=made-up-for-the-test"
CONFLICTING_COLUMNS = [
    "size",
    "quality",
    "score",
    "fingerprint",
    "secrets",
    "copies",
    "epoch",
    "original",
    "length",
    "offset",
]


def write_corpus(path, rows):
    write_parquet(path / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_parquet(
        path / "labels.parquet",
        "doc_id bigint, toxic int",
        [(row[0], int(row[1] in TOXIC)) for row in rows],
    )
    return str(path)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the pipeline's input rows and each stage's output rows, keyed by stage name."""
    rows = make_document_rows([*CLEAN, TEXT_WITH_SECRET, *DUPLICATES, *TOXIC])
    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        [*rows, rows[5], (-1, generate_prose("bare", 40), None, None, None)],
    )
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    outputs = {"input": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder), name)
        outputs[name] = docs_df.collect()
    return outputs


def test_drops_only_toxic_documents(stages):
    assert Counter(stages["toxicity"]) == Counter(
        row for row in stages["input"] if row.text not in TOXIC
    )


def test_deduplication_keeps_first_document_per_group(stages):
    assert Counter(stages["near_duplicates"]) == Counter(
        {row for row in stages["toxicity"] if row.doc_id <= len(CLEAN)}
    )


def test_masks_secret_and_leaves_other_text_unchanged(stages):
    (masked,) = set(stages["secrets"]) - set(stages["near_duplicates"])
    assert masked.text == TEXT_WITH_SECRET.replace(
        "made-up-for-the-test", "[SECRET]"
    ) and masked.n_chars == len(masked.text)
    assert len(stages["secrets"]) == len(stages["near_duplicates"])


def test_mixing_upsamples_some_documents_and_drops_others(stages):
    copies = Counter(stages["mixing"])
    assert copies.keys() < set(stages["secrets"]) and max(copies.values()) == 3


def test_packing_preserves_all_tokens_of_every_copy(stages):
    copies = Counter(row.doc_id for row in stages["mixing"])
    token_counts = Counter()
    for piece in stages["packing"]:
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {
        piece.doc_id: piece.doc_tokens * copies[piece.doc_id]
        for piece in stages["packing"]
    }
    assert token_counts.keys() == copies.keys()
    assert len(
        {(piece.sequence_id, piece.offset) for piece in stages["packing"]}
    ) == len(stages["packing"])


def test_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
