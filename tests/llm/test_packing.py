import heapq
import random
import struct
from collections import Counter, defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import queries
from forecourt.llm.packing import pack_pieces, plan_runs
from forecourt.llm.prefix_sums import with_exclusive_prefix_sum
from forecourt.llm.tokens import Encoder, tokenize_and_split
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_table_rows,
    tokenizer_file,
)

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint"


def sequence_lengths(rows, capacity):
    """Return each sequence's length, asserting that ids and offsets are contiguous and lengths fit the capacity."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert (
        list(lengths) == list(range(len(lengths))) and max(lengths.values()) <= capacity
    )
    return list(lengths.values())


def test_prefix_sum_accumulates_across_blocks_within_each_group(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.randrange(5))
        for n in range(300)
    ]
    df = make_df(spark, "key string, n int, amount int", rows)
    result_df = with_exclusive_prefix_sum(
        df, ["key"], F.floor(F.col("n") / 7), ["n"], F.col("amount"), "before"
    )
    assert_same_rows(
        result_df,
        [(*row, sum(r[2] for r in rows[: row[1]] if r[0] == row[0])) for row in rows],
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = []
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for start in range(0, len(token_ids), 100):
            piece = token_ids[start : start + 100]
            expected.append(
                (
                    doc_id,
                    start,
                    len(piece),
                    struct.pack(f"<{len(piece)}I", *piece),
                    len(token_ids),
                )
            )
    encoder = Encoder(spark, tokenizer_file(name), end_id=7)
    assert_same_rows(
        tokenize_and_split(
            make_documents_df(spark, EDGE_CASE_TEXTS).withColumn("ids", F.lit(0)),
            encoder,
            100,
        ),
        expected,
    )


@pytest.mark.parametrize("seed", range(20))
def test_plan_uses_at_most_one_percent_more_sequences_than_worst_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = [
        min(64, int(rng.expovariate(1 / rng.choice([5, 20, 60]))) + 1)
        for _ in range(2000)
    ]
    bins = []
    for length in sorted(lengths, reverse=True):
        heapq.heappush(
            bins,
            length + (heapq.heappop(bins) if bins and bins[0] + length <= 64 else 0),
        )

    used_tokens, piece_counts = Counter(), Counter()
    for run in plan_runs(Counter(lengths), 64):
        piece_counts[run.length] += run.count
        for sequence_id in range(run.first_sequence, run.first_sequence + run.count):
            assert used_tokens[sequence_id] == run.offset
            used_tokens[sequence_id] += run.length
    assert (
        piece_counts == Counter(lengths)
        and max(used_tokens.values()) <= 64
        and len(used_tokens) <= 1.01 * len(bins)
    )


def test_plan_for_trillions_of_equal_pieces_is_compact_and_fills_sequences():
    runs = list(plan_runs({300: 6 * 10**12}, 2048))
    assert [(run.count, run.first_sequence, run.offset) for run in runs] == [
        (10**12, 0, 300 * n) for n in range(6)
    ]


def test_packing_is_partition_independent_with_skew_duplicates_null_ids_and_conflicting_columns(
    spark,
):
    rows = (
        [(n, 0, 5 if n % 2 else n % 16 + 1) for n in range(400)]
        + [(1, 0, 5)] * 3
        + [(None, 0, 16), (None, None, 2)]
    )
    pieces_df = make_df(spark, PIECE_SCHEMA, rows).withColumns(
        dict.fromkeys(["offset", "rank", "piece", "_block"], F.lit("own"))
    )
    packed_df = pack_pieces(pieces_df, 16)
    assert_same_rows(
        packed_df.select("doc_id", "start", "length", "rank"),
        [(*row, "own") for row in rows],
    )
    sequence_lengths(packed_df.collect(), 16)
    assert_same_rows(pack_pieces(pieces_df.repartition(5), 16), packed_df)


def test_empty_input_returns_no_rows_and_invalid_piece_lengths_raise(spark):
    assert queries.pack(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(spark, PIECE_SCHEMA, [(1, 0, 17), (2, 0, None), (3, 0, 1)]), 16
        )


def test_packs_all_sample_tokens_with_under_one_percent_padding(spark, sample_folder):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = queries.packed_documents(spark, sample_folder).collect()
    token_ids_by_doc = {
        row["doc_id"]: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for row in read_table_rows(sample_folder, "documents")
    }
    token_counts = Counter()
    for row in sorted(rows):
        piece = token_ids_by_doc[row.doc_id][row.start : row.start + row.length]
        assert (row.start, row.doc_tokens) == (
            token_counts[row.doc_id],
            len(token_ids_by_doc[row.doc_id]),
        )
        assert row.ids_crc32 == crc32(struct.pack(f"<{row.length}I", *piece))
        token_counts[row.doc_id] += row.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert token_counts.total() > 0.99 * 2048 * len(sequence_lengths(rows, 2048))
