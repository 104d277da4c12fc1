"""Exact point-in-time range counts, computed without joining probes to items.

The values of each key are bucketed into cells. An item is shuffled to its own cell and a probe to every cell its range
overlaps, so neither is exploded by date. A skewed cell is split into tiles of bounded size, one for each combination
of a probe salt and an item salt. The partial results of all tiles are then aggregated per probe.
"""

import sys
from collections.abc import Sequence
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.workspace import materialize

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOUND_COLUMNS = ("outer_low", "low", "high", "outer_high")

# Dates are 32-bit epoch days, so a run index and a day can be packed into one 64-bit sort key.
_MAX_DAY_SENTINEL = 2**31
_RUN_STRIDE = 2**33
# Small tiles are batched together. Use enough batches that two full tiles rarely hash to the same one.
_BATCHES_PER_TILE = 4


class _MergeSortTree:
    """Merge sort tree storing the sorted start and end days of every aligned run of 1, 2, 4, ... items."""

    def __init__(self, since: np.ndarray, until: np.ndarray):
        positions = np.arange(len(since))
        self._levels = range(len(since).bit_length())
        self._days = [
            np.sort((positions >> level) * _RUN_STRIDE + [since, until])
            for level in self._levels
        ]

    def _in_run(self, level: int, run: np.ndarray, day: np.ndarray) -> np.ndarray:
        started, ended = (
            np.searchsorted(days, run * _RUN_STRIDE + day, "right")
            for days in self._days[level]
        )
        return started - ended

    def standing_before(self, pos: np.ndarray, day: np.ndarray) -> np.ndarray:
        """Count the items before each position that are active on ``day``."""
        return sum(
            (pos >> level & 1) * self._in_run(level, (pos >> level) - 1, day)
            for level in self._levels
        )

    def place_of(self, rank: np.ndarray, day: np.ndarray) -> np.ndarray:
        """Return the position of the item at each 1-based rank among the items active on ``day``."""
        pos = np.zeros_like(rank)
        for level in reversed(self._levels):
            active_count = self._in_run(level, pos >> level, day)
            go_right = active_count < rank
            pos = pos + go_right * 2**level
            rank = rank - go_right * active_count
        return pos


def _to_epoch_days(dates: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    return dates.cast(pa.int32()).cast(pa.int64()).fill_null(fill_value).to_numpy()


def _refine_groups(
    group_ids: np.ndarray, tables: Sequence[pa.Table], columns: Sequence[str]
) -> np.ndarray:
    """Subdivide the groups of the concatenated tables by additional columns and return the new group ids."""
    for name in columns:
        encoded = pa.concat_arrays(
            [table[name].combine_chunks() for table in tables]
        ).dictionary_encode("encode")
        group_ids = np.unique(
            group_ids * len(group_ids) + encoded.indices.to_numpy(), return_inverse=True
        )[1]
    return group_ids


def _search_tiles(
    probes: pa.Table,
    items: pa.Table,
    tile_keys: Sequence[str],
    optional_keys: Sequence[str],
) -> pa.Table:
    """Compute the range counts and greatest in-range item for each probe in a batch, within the probe's tile."""
    sort_table = items.select(["value", "item"]).flatten()
    sort_keys = [(name, "ascending") for name in sort_table.column_names]
    items = items.take(
        pc.sort_indices(sort_table, sort_keys, null_placement="at_start")
    )
    num_items = len(items)
    values = items["value"].to_numpy()
    bound_sides = zip(BOUND_COLUMNS, ("left", "left", "right", "right"))
    bounds = np.array(
        [
            np.searchsorted(values, probes[name].to_numpy(), side)
            for name, side in bound_sides
        ]
    )
    day = _to_epoch_days(probes["day"], _MAX_DAY_SENTINEL)
    since, until = (
        _to_epoch_days(items[name], _MAX_DAY_SENTINEL + 1)
        for name in ("since", "until")
    )
    tile_ids = _refine_groups(
        np.zeros(num_items + len(probes), np.int64), [items, probes], tile_keys
    )

    ranks = np.zeros_like(bounds)
    top_indices = np.zeros(len(probes), np.int64)
    for keys_present in product([False, True], repeat=len(optional_keys)):
        probe_mask = np.full(len(probes), num_items > 0)
        for name, is_present in zip(optional_keys, keys_present):
            probe_mask &= probes[name].is_valid().to_numpy() == is_present
        if not probe_mask.any():
            continue
        group_ids = _refine_groups(
            tile_ids, [items, probes], list(compress(optional_keys, keys_present))
        )
        # Sort by group, then by value, so the items in any probe's range are contiguous.
        packed_keys = np.sort(group_ids[:num_items] * num_items + np.arange(num_items))
        item_indices = packed_keys % num_items
        tree = _MergeSortTree(since[item_indices], until[item_indices])
        positions = np.searchsorted(
            packed_keys,
            group_ids[num_items:][probe_mask] * num_items + bounds[:, probe_mask],
        )
        ranks[:, probe_mask] = tree.standing_before(positions, day[probe_mask])
        top_indices[probe_mask] = item_indices[
            tree.place_of(ranks[2, probe_mask], day[probe_mask])
        ]

    inner_count = ranks[2] - ranks[1]
    total_count = ranks[3] - ranks[0]
    top_items = items.select(["value", "item"]).take(
        pa.array(top_indices, mask=inner_count <= 0)
    )
    counts = {
        "id": probes["id"],
        "inside": inner_count,
        "around": total_count - inner_count,
    }
    return pa.table(
        counts | dict(zip(top_items.column_names, top_items.columns))
    ).filter(total_count > 0)


def _assign_tiles(
    sides: Sequence[DataFrame], cell_keys: Sequence[str], tile_size: int
) -> list[DataFrame]:
    """Salt and replicate rows so that, within a cell, any two rows from opposite sides share exactly one ``_tile``."""
    left, right = (
        df.select(*cell_keys, F.lit(side).alias("_side"))
        for side, df in enumerate(sides)
    )
    required_salts = [
        F.greatest(F.lit(1), F.ceil(F.count_if(F.col("_side") == side) / tile_size))
        for side in range(2)
    ]
    cells = (
        left.unionByName(right)
        .groupBy(*cell_keys)
        .agg(F.array(required_salts).alias("_parts"))
    )
    # Small enough to broadcast: at most one row per ``tile_size`` input rows.
    skewed_cells = F.broadcast(
        materialize(cells.filter(F.array_max("_parts") > 1), "crowded-cells")
    )
    num_salts = [F.coalesce(F.col("_parts")[side], F.lit(1)) for side in range(2)]
    strides = [num_salts[1], F.lit(1)]
    return [
        df.join(skewed_cells, list(cell_keys), "left")
        .withColumn(
            "_partner", F.explode(F.sequence(F.lit(0), num_salts[1 - side] - 1))
        )
        .withColumn(
            "_tile",
            F.pmod("_salt", num_salts[side]) * strides[side]
            + F.col("_partner") * strides[1 - side],
        )
        .drop("_parts", "_partner", "_salt")
        for side, df in enumerate(sides)
    ]


def search_ranges(
    probes: DataFrame,
    items: DataFrame,
    keys: Sequence[str],
    optional_keys: Sequence[str],
    cell_width: float,
    tile_size: int = 200_000,
) -> DataFrame:
    """Count the items ``inside`` and ``around`` each probe's range, and return the greatest ``item`` inside it.

    An item has a ``value`` and a flat struct ``item`` that breaks ties. It is active from ``since`` (inclusive) to
    ``until`` (exclusive), which must be a later day, or null for an open-ended interval. A probe has a unique ``id``,
    the four inclusive ``BOUND_COLUMNS`` and a ``day``, where null sorts after all dates. It matches the items with the
    same keys that are active on that day; a null optional key on the probe acts as a wildcard. Probes with no matches
    are omitted.

    Set ``cell_width`` to roughly the width of the outer range. Neither it nor ``tile_size`` affects the result. Both
    inputs are scanned three times, so they should be materialized.
    """
    first_cell, last_cell, item_cell = (
        F.floor(F.col(name) / cell_width)
        for name in (BOUND_COLUMNS[0], BOUND_COLUMNS[-1], "value")
    )
    match_keys = [*keys, *optional_keys]
    cell_keys = [*keys, "_cell"]
    probes = probes.select(
        *match_keys, "id", "day", *BOUND_COLUMNS, F.xxhash64("id").alias("_salt")
    )
    items = items.select(
        *match_keys,
        "value",
        "since",
        "until",
        "item",
        F.xxhash64("item").alias("_salt"),
    )
    bucketed = [
        probes.withColumn("_cell", F.explode(F.sequence(first_cell, last_cell))),
        items.withColumn("_cell", item_cell),
    ]
    sides = _assign_tiles(bucketed, cell_keys, tile_size)
    tile_keys = [*cell_keys, "_tile"]

    num_batches = 1 + sum(df.count() for df in sides) * _BATCHES_PER_TILE // tile_size
    batch_id = F.pmod(F.xxhash64(*tile_keys), F.lit(num_batches))
    probe_batches, item_batches = (
        df.withColumn("_batch", batch_id).groupBy("_batch") for df in sides
    )
    schema = (
        StructType([probes.schema["id"]]).add("inside", "long").add("around", "long")
    )
    schema = schema.add("value", items.schema["value"].dataType).add(
        "item", items.schema["item"].dataType
    )
    tile_results = probe_batches.cogroup(item_batches).applyInArrow(
        lambda a, b: _search_tiles(a, b, tile_keys, optional_keys), schema
    )
    return tile_results.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in ("inside", "around")),
        F.max(F.struct("value", "item"))["item"].alias("item"),
    )
