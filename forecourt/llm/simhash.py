"""Near-duplicate detection with SimHash (Charikar, 2002), using an exact, tiled comparison of fingerprints.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance. The same holds for each
segment of a fingerprint, and the per-segment bounds add up. Fingerprints are therefore tiled by *profile* (the
popcounts of their segments), and a tile pair is pruned if the L1 distance between its profiles exceeds the radius.
Larger inputs use more segments: one segment leaves a third of all pairs to compare, four 1.4% and eight 0.03%.
"""

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from forecourt.llm.texts import apply_text_udf
from forecourt.operators.graph import find_component_roots
from forecourt.operators.joins import lookup
from forecourt.operators.ranking import top_k_per_group
from forecourt.workspace import materialize

_BITS = 64
_HASH_SEED = 42
_MOST_PARTS = 16
_COMPARED_AT_ONCE = 1 << 16
_LINKS_PER_GROUP = 1_000_000
_TILE_SIZE = 4096


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Return the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased, and a bit is set if it is set in the XXH64 of more than half of the word shingles.
    Text shorter than ``shingle_words`` words forms a single shingle; null or blank text gives 0.
    """

    def simhash(raw: bytes) -> int:
        words = raw.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return int.from_bytes(
            np.packbits(bit_counts > len(hashes) // 2, bitorder="little"),
            "little",
            signed=True,
        )

    return apply_text_udf(simhash, text, "long", decode=False)


def _part_widths(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return segment bit widths, using the fewest segments for which a typical profile fits in one tile."""
    for n_segments in range(1, _MOST_PARTS + 1):
        widths = [(_BITS + segment) // n_segments for segment in range(n_segments)]
        collision_probability = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if n_fingerprints * collision_probability <= tile_size:
            break
    return widths


def _steps_within(radius: int, n_segments: int, base: int) -> list[int]:
    """Return the non-negative offsets to all profiles within ``radius``, for profiles encoded in ``base``."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * base**segment
            for offset in offsets
            for segment in range(n_segments)
            for sign in (-1, 1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _tile_pairs(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return each candidate tile pair (``left``, ``right``) once. Skewed profiles are split into multiple tiles."""
    widths = _part_widths(distinct_fingerprints.count(), tile_size)
    base = max(widths) + 1 + radius
    profile = F.lit(0).cast("long")
    for segment, width in enumerate(widths):
        bits = F.shiftrightunsigned(
            F.shiftleft("fingerprint", sum(widths[:segment])), _BITS - width
        )
        profile = profile * base + F.bit_count(bits)

    profiled = distinct_fingerprints.select("fingerprint", profile.alias("profile"))
    tile_counts = profiled.groupBy("profile").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    tile_counts = materialize(tile_counts, "profiles")
    tiles = lookup(profiled, tile_counts, ["profile"]).groupBy(
        "profile", F.pmod(F.xxhash64("fingerprint"), "n_tiles").alias("tile")
    )
    tiles = materialize(
        tiles.agg(F.collect_list("fingerprint").alias("members")), "tiles"
    )

    profile_probes = tiles.select(
        "*", F.explode(F.lit(_steps_within(radius, len(widths), base))).alias("step")
    ).select(
        (F.col("profile") + F.col("step")).alias("profile"),
        F.when(F.col("step") == 0, F.col("tile")).otherwise(0).alias("first_tile"),
        F.col("members").alias("left"),
    )
    tile_probes = lookup(profile_probes, tile_counts, ["profile"]).select(
        "profile",
        F.explode(F.sequence("first_tile", F.col("n_tiles") - 1)).alias("tile"),
        "left",
    )
    return lookup(tile_probes, tiles, ["profile", "tile"]).select(
        "left", F.col("members").alias("right")
    )


def _close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield the pairs within Hamming distance ``radius``, comparing in chunks that fit in the CPU cache."""
    chunk_size = max(1, _COMPARED_AT_ONCE // len(right))
    for start in range(0, len(left), chunk_size):
        chunk = left[start : start + chunk_size]
        match_indices = np.flatnonzero(
            np.bitwise_count((chunk[:, None] ^ right).view(np.uint64)) <= radius
        )
        if len(match_indices):
            yield np.stack(
                [chunk[match_indices // len(right)], right[match_indices % len(right)]]
            )


def _as_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a 2 x N edge array to star graphs, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch({"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]})


def _spanning_links(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) that give the same connected components as all pairs within ``radius``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                if pairs := list(
                    _close_pairs(
                        left.values.to_numpy(), right.values.to_numpy(), radius
                    )
                ):
                    yield _as_stars(np.hstack(pairs))

    def compress_paths(group: pa.Table) -> pa.Table:
        return pa.table(
            _as_stars(np.stack([group["a"].to_numpy(), group["b"].to_numpy()]))
        )

    edges = materialize(
        _tile_pairs(distinct_fingerprints, radius, tile_size).mapInArrow(
            compare_tiles, "a long, b long"
        ),
        "links",
    )
    # Like a combiner, compress paths within bounded groups of edges to reduce the passes over the full edge set.
    group_key = F.pmod(F.xxhash64("b"), F.lit(edges.count() // _LINKS_PER_GROUP + 1))
    return (
        edges.withColumn("group", group_key)
        .groupBy("group")
        .applyInArrow(compress_paths, edges.schema)
    )


def _with_roots(fingerprints: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Add a ``root`` column holding the smallest ``fingerprint`` in each row's connected component."""
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").distinct(), "distinct-fingerprints"
    )
    roots = find_component_roots(
        _spanning_links(distinct_fingerprints, radius, tile_size)
    ).withColumnRenamed("node", "fingerprint")
    return lookup(fingerprints, roots, ["fingerprint"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def group_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Return each ``doc_id`` and ``fingerprint`` with the smallest id in its group as ``component_id``.

    Groups are the connected components formed by linking fingerprints within Hamming distance ``radius``. Fingerprints
    are deduplicated first, so exact duplicates add no comparisons. ``tile_size`` only affects performance.
    """
    with_roots = _with_roots(
        fingerprints.select("doc_id", "fingerprint"), radius, tile_size
    )
    component_ids = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(with_roots, component_ids, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Null and blank texts share the fingerprint 0. Duplicate rows are preserved, null ids are skipped when choosing the
    smallest id, and other columns are ignored. Empty input gives an empty result.
    """
    return group_fingerprints(
        documents.withColumn("fingerprint", fingerprint("text", shingle_words)), radius
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each ``simhash_groups`` group, preserving all columns.

    Documents are keyed by id and text. Different texts with the same id are treated separately, and ties within a group
    are broken by text hash. Rows with the same key are deduplicated deterministically. All null-id rows are kept.

    Text is only shuffled if the table of surviving keys is too large to broadcast, or if its row has a duplicate key.
    """
    key_columns = ["doc_id", "digest"]
    digest = F.xxhash64("text").alias("digest")
    fingerprints = documents.select(
        "doc_id", digest, fingerprint("text", shingle_words).alias("fingerprint")
    )
    has_id = F.col("doc_id").isNotNull()
    members = _with_roots(fingerprints, radius, _TILE_SIZE).groupBy(
        "root", *key_columns
    )
    members = members.agg((has_id & (F.count("*") > 1)).alias("repeated"))
    # Rank each text with a null id in its own group, so it is always kept and never displaces another document.
    candidates = members.withColumn("apart", F.when(~has_id, F.col("digest")))
    surviving_keys = materialize(
        top_k_per_group(candidates, ["root", "apart"], key_columns).select(
            *key_columns, "repeated"
        ),
        "keepers",
    )

    keyed_documents = documents.select(
        "doc_id", digest, F.struct("*").alias("document")
    )
    deduplicated = lookup(
        keyed_documents, surviving_keys.filter("NOT repeated"), key_columns
    )
    if not (duplicate_keys := surviving_keys.filter("repeated")).isEmpty():
        duplicate_rows = lookup(
            keyed_documents,
            materialize(duplicate_keys, "repeated-keepers"),
            key_columns,
        )
        deduplicated = deduplicated.unionByName(
            top_k_per_group(
                duplicate_rows, key_columns, [F.xxhash64(F.to_json("document"))]
            )
        )
    return deduplicated.select("document.*")
