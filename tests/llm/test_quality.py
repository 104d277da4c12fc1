from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.quality import fit_quality_model, score_quality
from forecourt.llm.trees import fit_boosted_trees, fit_decision_tree
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    split_words,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def statistics_by_hand(doc_id, text):
    words = split_words(text)
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - 7):
        starts_by_ngram[" ".join(words[start : start + 8])].append(start)
    n_repeat_words = len(
        {
            start + n
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts
            for n in range(8)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def wavy():
    """Return features and labels that trend up with feature 0 and down with feature 1, but not monotonically."""
    rng = np.random.default_rng(0)
    features = rng.uniform(size=(4000, 3))
    perturbed = features[:, :2] + 0.15 * np.sin(20 * features[:, :2])
    return features, (
        perturbed[:, 0] - perturbed[:, 1] + abs(features[:, 2] - 0.5)
        > rng.normal(0.25, 0.05, 4000)
    ).astype(int)


def test_boosted_trees_respect_monotonic_constraints(wavy):
    def compute_score_deltas(forest, feature_index):
        grid = np.repeat(wavy[0][:50, None], 60, axis=1)
        grid[:, :, feature_index] = np.linspace(-0.1, 1.1, 60)
        return np.diff(forest.predict(grid.reshape(-1, 3)).reshape(50, 60))

    unconstrained, constrained = (
        fit_boosted_trees(*wavy, constraints) for constraints in ([0, 0, 0], [1, -1, 0])
    )
    assert (
        compute_score_deltas(unconstrained, 0).min() < -0.1
        and compute_score_deltas(constrained, 2).min() < -0.1
    )
    assert (
        compute_score_deltas(constrained, 0).min() >= -1e-12
        and compute_score_deltas(constrained, 1).max() <= 1e-12
    )
    assert ((constrained.predict(wavy[0]) > 0) == wavy[1]).mean() > 0.88


def test_vectorized_prediction_matches_per_tree_traversal(wavy):
    def traverse_tree(forest, node, row):
        while forest.left[node] != node:
            node = forest.left[node] + (
                row[forest.feature[node]] > forest.threshold[node]
            )
        return forest.value[node]

    for forest in (
        fit_boosted_trees(*wavy, [1, 0, 0], n_trees=5),
        fit_decision_tree(*wavy, 9, 200, ask_first=2),
    ):
        expected = [
            forest.base + sum(traverse_tree(forest, root, row) for root in forest.roots)
            for row in wavy[0][:200]
        ]
        assert forest.predict(wavy[0][:200]) == pytest.approx(expected)


def test_falls_back_to_exact_base_rule_thresholds_without_labels(spark):
    def make_text(n_words):
        return " ".join(map(str, range(n_words)))

    texts = [
        *EDGE_CASE_TEXTS,
        make_text(19),
        make_text(20),
        "a " * 9 + make_text(21),
        "a " * 9 + make_text(20),
        "<a> #1 | 5% & *$",
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        dict.fromkeys(["kept", "quality", "label", "n_words"], F.lit("own"))
    )
    model = fit_quality_model(
        docs_df, make_df(spark, "doc_id bigint, quality int", [(1, None), (None, 0)])
    )
    expected = [
        (*row, not row[-1]) for row in map(statistics_by_hand, range(len(texts)), texts)
    ]
    assert [row[-1] for row in expected[-5:-1]] == [False, True, True, False]
    assert_same_rows(
        score_quality(docs_df.union(docs_df), model).select(*BASE_COLUMNS, "kept"),
        expected * 2,
    )
    assert score_quality(docs_df.limit(0), model).collect() == []


def test_sample_statistics_match_reference(spark, sample_folder):
    expected = [
        statistics_by_hand(row["doc_id"], row["text"])
        for row in read_table_rows(sample_folder, "documents")
    ]
    assert_same_rows(
        queries.quality_verdicts(spark, sample_folder).select(BASE_COLUMNS), expected
    )


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    kept_by_doc_id = dict(
        queries.quality_verdicts(spark, folder)
        .filter("NOT base_failed")
        .select("doc_id", "kept")
        .collect()
    )
    held_out_labels = [
        row
        for row in read_table_rows(folder, "labels")
        if crc32(b"%d" % row["doc_id"]) % 5 == 0 and row["doc_id"] in kept_by_doc_id
    ]
    false_positive_rate, recall = (
        np.mean(
            [
                kept_by_doc_id[row["doc_id"]]
                for row in held_out_labels
                if row["quality"] == label
            ]
        )
        for label in (0, 1)
    )
    assert false_positive_rate < 0.05 and recall > 0.99
