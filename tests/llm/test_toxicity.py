"""The insults and their obfuscated spellings in these tests are synthetic."""

import math
import random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.folding import fold
from forecourt.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, toxicity
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
LEXICON = Lexicon(
    {"idiot": 6.0, "trash": 5.0, "loser*": 3.0, "shut up": 2.0}, bias=-4.0
)


def compute_toxicity_scores(spark, texts, lexicon):
    return [
        row[1]
        for row in sorted(
            make_documents_df(spark, texts)
            .select("doc_id", toxicity("text", lexicon))
            .collect()
        )
    ]


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    ("disguised", "plain"),
    [
        ("1D10T!!", "idiot"),
        ("id!0t", "idiot"),
        ("ｉｄｉｏｔ", "idiot"),
        ("𝐢𝐝𝐢𝐨𝐭", "idiot"),
        ("іdіοt", "idiot"),
        ("id\u200bio\u0336t", "idiot"),
        ("$tup1d, tr@$h", "stupid trash"),
        ("10$3R", "loser"),
        ("ТRАЅН", "trash"),
        ("room 455", "room"),
        ("re\u0301el", "RÉEL"),
    ],
)
def test_fold_normalizes_obfuscated_spellings(disguised, plain):
    assert fold(disguised) == fold(plain) == fold(fold(disguised))


def test_fold_is_idempotent():
    folded = fold(" ".join(f"a{chr(code_point)}b" for code_point in range(0x2000)))
    assert fold(folded) == folded


def test_score_weights_matches_ignores_benign_phrases_and_normalizes_by_length(spark):
    weight_and_word_count = {
        "You 1D10T, idiot!": (12, 3),
        "idiotic trashed closer": (0, 3),
        "losers: shut\n  UP": (5, 3),
        "the trash can": (0, 3),
        "trash trash-can idiot-proof": (5, 5),
        "take out the trash, idiot": (6, 5),
        "word " * 50_000 + "idiot": (6, 50_001),
        "": (0, 0),
        None: (0, 0),
    }
    expected = [
        1 / (1 + math.exp(4 - 100 * weight / (n_words + 100)))
        for weight, n_words in weight_and_word_count.values()
    ]
    assert compute_toxicity_scores(
        spark, list(weight_and_word_count), LEXICON
    ) == pytest.approx(expected)


def test_drops_only_toxic_rows_and_preserves_columns(spark):
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, "what an idiot"]).withColumn(
        "score", F.lit("own")
    )
    docs_df = docs_df.union(docs_df)
    assert_same_rows(
        drop_toxic(docs_df, LEXICON),
        docs_df.filter(F.col("doc_id") < len(EDGE_CASE_TEXTS)),
    )


def make_toxic_text(seed):
    rng = random.Random(seed)
    return " ".join(
        [
            generate_prose(seed, 60),
            *(
                rng.choice(["wixhy", "chuzzy"]) + rng.choice("aeiouxyz")
                for _ in range(3)
            ),
        ]
    )


def test_learns_stems_despite_near_duplicates_and_ignores_held_out_labels(spark):
    shared_text = generate_prose("crowd", 300).replace(" ", "q ")
    toxic_texts = [make_toxic_text(n) for n in range(40)] + [
        f"{shared_text} {generate_prose(n, 2)}" for n in range(100)
    ]
    texts = toxic_texts + [generate_prose(f"clean {n}", 80) for n in range(600)]
    labels = [(doc_id, int(doc_id < len(toxic_texts))) for doc_id in range(len(texts))]
    lexicon = learn_lexicon(
        make_documents_df(spark, texts),
        make_df(spark, LABEL_SCHEMA, labels),
        max_terms=50,
    )

    unseen_texts = [
        make_toxic_text("new"),
        "You W1XHYm, you chu\u200bzzyk, wixhyq!",
        generate_prose("new", 80),
        *EDGE_CASE_TEXTS,
    ]
    assert [
        score >= 0.5 for score in compute_toxicity_scores(spark, unseen_texts, lexicon)
    ] == [True, True] + [False] * (len(unseen_texts) - 2)
    flipped_labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(doc_id, label ^ held_out(doc_id)) for doc_id, label in labels],
    )
    assert (
        learn_lexicon(
            make_documents_df(spark, texts).repartition(3),
            flipped_labels_df,
            max_terms=50,
        )
        == lexicon
    )


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, None), (None, 1)],
        [(n, 1) for n in range(9)],
        [(n, n % 2) for n in range(9)],
    ],
)
def test_uninformative_labels_drop_no_rows(spark, labels):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    lexicon = learn_lexicon(docs_df, make_df(spark, LABEL_SCHEMA, labels))
    assert (
        drop_toxic(docs_df, lexicon).count() == len(EDGE_CASE_TEXTS)
        and drop_toxic(docs_df.limit(0), lexicon).count() == 0
    )


def test_held_out_recall_and_precision_meet_thresholds(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(folder, "labels")}
    rows = queries.toxicity_scores(spark, folder).collect()
    assert all(
        row.held_out == held_out(row.doc_id) and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert (
        true_positives / (true_positives + outcomes.count((1, 0))) > 0.9
        and true_positives / (true_positives + outcomes.count((0, 1))) > 0.95
    )
