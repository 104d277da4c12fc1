import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from forecourt.llm import queries
from forecourt.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    simhash_groups,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_documents_df,
    generate_prose,
    read_table_rows,
    split_words,
)


def fingerprint_by_hand(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        format(xxh64(" ".join(shingle), seed=42).intdigest(), "064b")
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, radius):
    components = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in components else [root_id]
        while stack:
            fingerprint = fingerprints[stack.pop()]
            neighbours = [
                doc_id
                for doc_id in fingerprints
                if doc_id not in components
                and (fingerprints[doc_id] ^ fingerprint).bit_count() <= radius
            ]
            components |= dict.fromkeys(neighbours, root_id)
            stack += neighbours
    return components


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize(
    ("radius", "tile_size"), [(2, 4096), (2, 40), (2, 1), (3, 5), (0, 10)]
)
def test_groups_match_all_pairs_reference_for_any_tile_size(spark, radius, tile_size):
    rng = random.Random(radius)
    values = [0, 1, 2**63, 2**64 - 1, 2**64 - 4]
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(30):
            values.append(
                value := value
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.choice([0, 1, 2, 2, 2, 3, 4]))
                )
            )
    values += [values[9]] * 400
    fingerprints = dict(zip(rng.sample(range(-500, 5000), len(values)), values))
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()],
    )
    groups_df = group_fingerprints(fingerprints_df, radius, tile_size)
    assert_same_rows(
        groups_df.select("doc_id", "component_id"),
        reference_components(fingerprints, radius).items(),
    )


def test_handles_edge_case_texts_and_empty_input(spark):
    fingerprints = dict(enumerate(map(fingerprint_by_hand, EDGE_CASE_TEXTS)))
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), root_id)
        for doc_id, root_id in reference_components(fingerprints, 2).items()
    ]
    assert_same_rows(
        simhash_groups(
            make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
                "fingerprint", F.lit(1)
            )
        ),
        expected,
    )
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_prose("original", 20_000)
    rows = make_document_rows(
        [text, text.upper(), f"{text} more", generate_prose("other", 50), None, ""]
    )
    null_id_row = (None, *rows[0][1:])
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[3], null_id_row]).withColumn(
        "document", F.lit("own")
    )
    assert_same_rows(
        drop_near_duplicates(docs_df),
        [(*row, "own") for row in (rows[0], rows[3], rows[4], null_id_row)],
    )


def test_sample_groups_match_all_pairs_reference(spark, sample_folder):
    fingerprints = {
        row["doc_id"]: fingerprint_by_hand(row["text"])
        for row in read_table_rows(sample_folder, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root_id)
        for doc_id, root_id in reference_components(fingerprints, 2).items()
    ]
    assert_same_rows(queries.near_duplicate_groups(spark, sample_folder), expected)


def test_distinct_texts_with_same_id_are_deduplicated_independently(spark):
    first, second, third, fourth = sorted(generate_prose(seed, 80) for seed in range(4))
    expected = [(1, first), (2, second), (3, third), (3, fourth)]
    docs_df = make_df(
        spark,
        "doc_id bigint, text string",
        [*expected, (2, first), (3, third), (4, fourth)],
    )
    assert_same_rows(drop_near_duplicates(docs_df), expected)


def test_deduplication_of_large_group_is_partition_independent(spark):
    rows = [(7, "one text", f"crawl {n}") for n in range(3000)] + [
        (8, "another text", "crawl")
    ]
    docs_df = make_df(spark, "doc_id bigint, text string, digest string", rows)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [7, 8]
    assert_same_rows(drop_near_duplicates(docs_df.repartition(5)), deduplicated_rows)
