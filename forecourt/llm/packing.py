"""Shortest-pack-first packing of document pieces into fixed-length sequences.

The plan is computed from the length histogram alone (Krell et al., "Efficient Sequence Packing without
Cross-contamination", 2021), so its size depends on the sequence length rather than the corpus size.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.prefix_sums import with_exclusive_prefix_sum
from forecourt.workspace import materialize

# Rank the pieces of each length in this many independent blocks to avoid skew: one length may dominate the corpus.
_RANK_BLOCKS = 4096


class Run(NamedTuple):
    """``count`` pieces of equal ``length``, placed at ``offset`` in consecutive sequences from ``first_sequence``."""

    length: int
    count: int
    first_sequence: int
    offset: int


def plan_runs(histogram: Mapping[int, int], capacity: int) -> Iterator[Run]:
    """Yield runs that assign pieces, in descending order of length, to the currently shortest packs.

    A pattern represents consecutive sequences containing the same lengths, stored as (tokens used, first sequence,
    count). Each step adds one piece to some or all sequences of the shortest pattern. If the piece does not fit there,
    it fits nowhere, so just enough new sequences are allocated for the remaining pieces of that length.
    """
    patterns: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if not patterns or patterns[0][0] + length > capacity:
                n_needed = -(-remaining // (capacity // length))
                heapq.heappush(patterns, (0, n_sequences, n_needed))
                n_sequences += n_needed
            used_tokens, first_sequence, count = heapq.heappop(patterns)
            n_extended = min(count, remaining)
            yield Run(length, n_extended, first_sequence, used_tokens)
            heapq.heappush(patterns, (used_tokens + length, first_sequence, n_extended))
            if n_extended < count:
                heapq.heappush(
                    patterns,
                    (used_tokens, first_sequence + n_extended, count - n_extended),
                )
            remaining -= n_extended


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, both starting at 0 with no gaps.

    ``pieces`` has ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``. Other columns are preserved unless
    they collide with the two output columns. Pieces of equal length are ranked by a hash of their id and start, so the
    result does not depend on partitioning. Duplicate pieces each get their own position, and empty input gives an empty
    result. Pieces with a null or out-of-range length are not dropped; they raise a ``ValueError`` with their count.
    """
    materialized = materialize(
        pieces.drop("sequence_id", "offset"), "pieces", compression="zstd"
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have a length outside 1 to {capacity}."
        )

    # Each length adds at most two patterns, so there are fewer than 2 * capacity ** 2 runs, typically a few thousand.
    runs = np.fromiter(
        plan_runs(histogram, capacity), np.dtype((np.int64, len(Run._fields)))
    )
    lengths, counts, first_sequences, offsets = runs.T.copy()
    plan = materialized.sparkSession.sparkContext.broadcast(
        (-lengths, np.cumsum(counts) - counts, first_sequences, offsets)
    )

    @F.arrow_udf("sequence_id long, offset long")
    def place_by_rank(length: pa.Array, rank: pa.Array) -> pa.Array:
        negated_lengths, run_starts, first_sequence, offset = plan.value
        position = (
            run_starts[np.searchsorted(negated_lengths, -length.to_numpy())]
            + rank.to_numpy()
        )
        run_index = np.searchsorted(run_starts, position, side="right") - 1
        sequence_id = first_sequence[run_index] + position - run_starts[run_index]
        return pa.StructArray.from_arrays(
            [sequence_id, offset[run_index]], ["sequence_id", "offset"]
        )

    key_cols = ["piece.doc_id", "piece.start"]
    block = F.pmod(F.xxhash64(*key_cols), F.lit(_RANK_BLOCKS))
    nested = materialized.select("length", F.struct("*").alias("piece"))
    ranked = with_exclusive_prefix_sum(
        nested, ["length"], block, key_cols, F.lit(1), "rank"
    )
    return ranked.select(
        "piece", place_by_rank("length", "rank").alias("place")
    ).select("piece.*", "place.*")
