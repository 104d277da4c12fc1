"""Exact edit-distance and set-similarity joins that prune candidates to avoid comparing all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup, many_to_many_join
from forecourt.workspace import materialize

_OWNERS_PER_SALT = 256


def _name_segment(
    text_col: str, length: Column, index: Column, shift: Column, num_segments: int
) -> Column:
    """Build the join key for segment ``index`` of a ``length``-character name, offset by ``shift`` in ``text_col``."""
    start, end = (
        F.floor(boundary * length / num_segments).cast("int")
        for boundary in (index, index + 1)
    )
    segment = F.substring(text_col, start + shift + 1, end - start)
    return F.struct(
        length.alias("length"), index.alias("index"), segment.alias("letters")
    )


def fuzzy_match_names(
    texts: DataFrame, names: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Return all ``text`` and ``name`` pairs with equal keys and a Levenshtein ``distance`` of at most ``max_edits``.

    Each name is split into ``max_edits + 1`` segments, so any matching text must contain at least one segment unchanged
    and near its original position. Joining on the segments therefore finds every match without a cross join
    (Li et al., "Pass-Join", 2011).
    """
    num_segments = max_edits + 1
    probe_exprs = [
        f"named_struct('extra', {length_diff}, 'index', {index}, 'shift', {shift})"
        for length_diff in range(-max_edits, max_edits + 1)
        for index in range(num_segments)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= max_edits - index
    ]
    index = F.col("index")
    text_segments = texts.selectExpr(
        *keys, "text", f"inline(array({', '.join(probe_exprs)}))"
    ).select(
        *keys,
        "text",
        _name_segment(
            "text",
            F.length("text") - F.col("extra"),
            index,
            F.col("shift"),
            num_segments,
        ).alias("piece"),
    )
    name_segments = names.withColumn(
        "index", F.explode(F.lit(list(range(num_segments))))
    ).select(
        *keys,
        "name",
        _name_segment("name", F.length("name"), index, F.lit(0), num_segments).alias(
            "piece"
        ),
    )
    return (
        lookup(text_segments, name_segments, [*keys, "piece"])
        .select(*keys, "text", "name", F.levenshtein("text", "name").alias("distance"))
        .filter(F.col("distance") <= max_edits)
        .distinct()
    )


def _shared_items(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return memberships of items with multiple ``holders``, with the owner's ``size``, ``tail`` and a ``probe`` flag.

    For prefix filtering, each set is ordered by ascending item frequency. ``tail`` is the length of the suffix: the
    most frequent items, too few to reach the threshold on their own. ``probe`` marks the remaining (prefix) items.
    """
    item_frequencies = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    shared = lookup(memberships, item_frequencies, ["item"])
    set_sizes = memberships.groupBy("owner").agg(F.count("*").alias("size"))
    # One row per owner and item frequency, so no owner has more than sqrt(2 * total memberships) rows.
    histogram = (
        shared.groupBy("owner", "holders")
        .agg(F.count("*").alias("items"))
        .join(set_sizes, "owner")
    )
    owner_window = Window.partitionBy("owner")
    cumulative_items = F.sum("items").over(owner_window.orderBy(F.desc("holders")))
    histogram = histogram.withColumn(
        "probe", cumulative_items / F.col("size") >= threshold
    )
    histogram = histogram.withColumn(
        "tail",
        F.sum(F.when(~F.col("probe"), F.col("items")).otherwise(0)).over(owner_window),
    )
    return lookup(shared, histogram.drop("items"), ["owner", "holders"])


def _jaccard(intersection_size: Column) -> Column:
    return F.try_divide(
        intersection_size, F.col("a.size") + F.col("b.size") - intersection_size
    )


def _find_candidate_pairs(shared: DataFrame, threshold: float) -> DataFrame:
    """Return owner pairs ``a``, ``b`` (smaller set first) that reach the threshold if their suffixes fully overlap."""
    prefix_items = shared.filter("probe")
    owner = F.struct("size", "owner", "tail")
    num_salts = F.ceil(F.col("holders") / _OWNERS_PER_SALT)
    left = prefix_items.select(
        "item", F.pmod(F.xxhash64("owner"), num_salts).alias("salt"), owner.alias("a")
    )
    item_salts = left.select("item", "salt").distinct()
    right = lookup(prefix_items.select("item", owner.alias("b")), item_salts, ["item"])
    max_intersection = F.least(
        F.col("count") + F.greatest("a.tail", "b.tail"), "a.size"
    )
    return (
        many_to_many_join(left, right, ["item", "salt"])
        .filter(
            (F.col("a") < F.col("b")) & (F.col("a.size") / F.col("b.size") >= threshold)
        )
        .groupBy("a", "b")
        .count()
        .filter(_jaccard(max_intersection) >= threshold)
        .select("a", "b")
    )


def find_similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return all owner pairs, ``first`` < ``second``, whose sets have a Jaccard ``overlap`` of at least ``threshold``.

    ``memberships`` has ``owner`` and ``item`` columns. Two sufficiently similar sets must share a prefix item, their
    rarest common item (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). Owners are joined on
    prefix items only, so a very frequent item generates candidates only for sets so small that it alone could make
    them similar.
    """
    memberships = materialize(
        memberships.select("owner", "item").dropna().distinct(), "members"
    )
    shared = materialize(_shared_items(memberships, threshold), "shared-items")
    owner_items = shared.select("owner", "item")
    a_items = lookup(
        _find_candidate_pairs(shared, threshold).withColumn("owner", F.col("a.owner")),
        owner_items,
        ["owner"],
    )
    common_items = a_items.withColumn("owner", F.col("b.owner")).join(
        owner_items, ["owner", "item"], "left_semi"
    )
    similarities = (
        common_items.groupBy("a", "b")
        .count()
        .select(
            F.least("a.owner", "b.owner").alias("first"),
            F.greatest("a.owner", "b.owner").alias("second"),
            _jaccard(F.col("count")).alias("overlap"),
        )
    )
    return similarities.filter(F.col("overlap") >= threshold)
