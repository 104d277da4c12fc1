import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from forecourt.llm import queries
from forecourt.llm.mixing import round_robin_weights, mix_sources, explode_copies
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    split_words,
)

SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def reference_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_mix_matches_per_source_sort_reference(spark):
    rng = random.Random(0)
    sources = (
        ["hot"] * 400 + ["Z"] * 3 + ["é"] * 60 + ["a"] * 90 + [None] * 40 + [""] * 20
    )
    sources += ["\U0001f697", "\uff5e"] * 25
    rows = [
        (n, source, rng.randrange(200), rng.uniform(0.1, 1))
        for n, source in enumerate(sources)
    ]
    docs_df = make_df(spark, SCHEMA, rows)
    hashes = dict(docs_df.select("doc_id", F.xxhash64(F.lit(0), "doc_id")).collect())

    sizes, expected = Counter(), []
    for _, source, size, _ in rows:
        sizes[source] += size
    for source, target in reference_targets(sizes).items():
        epochs, remaining = divmod(target, sizes[source])
        source_rows = [row for row in rows if row[1] == source]
        for row in sorted(
            source_rows,
            key=lambda row: -math.log(hashes[row[0]] % 2**64 / 2**64) / row[3],
        ):
            expected.append(
                (
                    *row,
                    sizes[source],
                    float(target),
                    int(epochs) + (row[2] / 2 < remaining),
                )
            )
            remaining -= row[2]
    assert_same_rows(
        mix_sources(docs_df.repartition(5), round_robin_weights([5, 2, 1])), expected
    )


def test_sampling_is_weighted_by_quality_and_varies_with_seed(spark):
    docs_df = make_df(
        spark, SCHEMA, [(n, "s", 1, 1.0 + 3 * (n % 2)) for n in range(40_000)]
    )
    first_sample, second_sample = (
        {
            row.doc_id
            for row in explode_copies(
                mix_sources(docs_df, round_robin_weights([1]), 0.05, seed=seed)
            ).collect()
        }
        for seed in (1, 2)
    )
    assert len(first_sample) == 2000 and len(first_sample & second_sample) < 250
    assert sum(doc_id % 2 for doc_id in first_sample) / 2000 == pytest.approx(
        0.795, abs=0.03
    )


def test_handles_nulls_duplicates_empty_sources_and_conflicting_columns(spark):
    rows = [
        (None, "a", 5, None),
        (1, "a", None, 0.0),
        (2, "a", 5, math.nan),
        (3, "b", 0, 1.0),
        *[(4, "c", 20, -1.0)] * 3,
    ]
    docs_df = make_df(spark, SCHEMA, rows).withColumns(
        dict.fromkeys(["key", "weight", "target", "document"], F.lit("own"))
    )
    mixed_df = mix_sources(docs_df, round_robin_weights([5, 2, 1]))
    expected = [
        (None, 30.0, 3),
        (1, 30.0, 3),
        (2, 30.0, 3),
        (3, 0.0, 0),
        *[(4, 40.0, 1)] * 3,
    ]
    assert_same_rows(
        mixed_df.select("doc_id", "target", "copies", "key"),
        [(*row, "own") for row in expected],
    )
    assert_same_rows(
        explode_copies(mixed_df).filter("doc_id IN (2, 3)").select("epoch"),
        [(0,), (1,), (2,)],
    )


@pytest.mark.parametrize("texts", [[], [None, ""], EDGE_CASE_TEXTS])
def test_size_equals_word_count_for_edge_case_texts(spark, texts):
    sizes_df = queries.mix(make_documents_df(spark, texts)).select("doc_id", "size")
    assert_same_rows(
        sizes_df,
        [(doc_id, len(split_words(text))) for doc_id, text in enumerate(texts)],
    )


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_folder):
    source_by_doc_id = {
        row["doc_id"]: row["source"]
        for row in read_table_rows(sample_folder, "documents")
    }
    rows = queries.source_mix(spark, sample_folder).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in rows:
        sizes[source_by_doc_id[row.doc_id]] += row.size
        sampled_sizes[source_by_doc_id[row.doc_id]] += row.taken
    assert len(rows) == len(source_by_doc_id) and all(
        row.taken <= 3 * row.size for row in rows
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in rows if source_by_doc_id[row.doc_id] == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_sources_with_null_doc_ids_are_close_to_target(spark):
    rows = [(None, source, size, 1.0) for source in "ab" for size in range(1, 201)]
    docs_df = make_df(
        spark, "doc_id bigint, source string, size bigint, quality double", rows
    )
    mixed_rows = mix_sources(docs_df, round_robin_weights([2, 1])).collect()
    for source in "ab":
        source_rows = [row for row in mixed_rows if row.source == source]
        assert (
            abs(
                sum(row.size * row.copies for row in source_rows)
                - source_rows[0].target
            )
            <= 100
        )
