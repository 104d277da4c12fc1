"""Source mixing by target weight: full epochs first, then a weighted sample for the remainder of each budget.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006: each document gets an
exponentially distributed key divided by its quality weight, and the smallest keys are selected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.prefix_sums import with_exclusive_prefix_sum
from forecourt.operators.joins import lookup
from forecourt.workspace import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# A block of keys spans a factor of about 1.001, so it holds less than 0.04% of a source.
_BLOCKS_PER_LOG_UNIT = 1024
_MIN_QUALITY = 1e-6


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = F.col("source").asc_nulls_last()
        # Materialize because Spark samples the range partition boundaries, so they could change on recomputation.
        partitioned = materialize(
            sources.repartitionByRange(order).withColumn(
                "range", F.spark_partition_id()
            ),
            "sources",
        )
        ranked = with_exclusive_prefix_sum(
            partitioned, [], F.col("range"), [order], F.lit(1), "rank"
        )
        weight = F.lit([float(weight) for weight in weights])[
            (F.col("rank") % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def _with_targets(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weighted share of the budget, redistributing any excess over a source's cap."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    scale, prev_n_capped = -1.0, None
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        remaining = F.sum("source_size") * budget_ratio - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        n_capped, new_scale = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
        ).first()
        if new_scale is None or n_capped == prev_n_capped:
            return sources.withColumn("target", F.least(weight * max(scale, 0.0), cap))
        scale = max(scale, new_scale)
        prev_n_capped = n_capped


def _sampling_key(seed: int) -> Column:
    fallback_id = F.when(F.col("doc_id").isNull(), F.xxhash64("size", "quality"))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", fallback_id), 12) + 0.5
    ) / 2**52
    quality = F.greatest(
        F.nanvl(F.col("quality").cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return -F.ln(uniform) / quality


def _compute_cutoff_keys(sampling_keys: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the largest sampling key in each source's fractional epoch.

    A document is included if more than half of it fits in the remaining budget, ``rest``.
    """
    key_sizes = sampling_keys.groupBy("source", "key").agg(F.sum("size").alias("size"))
    block = F.floor(F.ln("key") * _BLOCKS_PER_LOG_UNIT)
    cumulative = with_exclusive_prefix_sum(
        key_sizes, ["source"], block, ["key"], F.col("size"), "before"
    )
    within_budget = lookup(
        cumulative, budgets.select("source", "rest"), ["source"]
    ).filter("before + size / 2 < rest")
    return within_budget.groupBy("source").agg(F.max("key").alias("last_key"))


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    budget_ratio: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's number of ``copies`` in the mix, and the ``source_size`` and ``target`` of its source.

    ``documents`` has ``doc_id``, ``source``, ``size`` and a ``quality`` weight, and is read twice. A budget of
    ``budget_ratio`` times the total size is allocated by weight, with each source capped at ``max_epochs`` times its
    own size. Each source's output is within half a document of its target. Only keys and sizes are sorted; the full
    documents are joined to one row per source.

    A null source is treated like any other. A null size counts as 0, and a null or non-positive quality as very low.
    Duplicate rows get the same key and are sampled together; rows with a null id are distinguished by size and
    quality. Other columns are preserved unless they collide with the three output columns. Empty input gives an empty
    result, and the mix is deterministic for a given ``seed``.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0))
    keyed = documents.drop("source_size", "target", "copies").select(
        "source",
        size.alias("size"),
        _sampling_key(seed).alias("key"),
        F.struct("*").alias("document"),
    )
    sampling_keys = materialize(keyed.drop("document"), "draws")
    sources = materialize(
        weighting(
            sampling_keys.groupBy("source").agg(F.sum("size").alias("source_size"))
        ),
        "weights",
    )

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = _with_targets(sources, budget_ratio, max_epochs).withColumns(
        {"epochs": epochs, "rest": F.col("target") - epochs * F.col("source_size")}
    )
    plan = materialize(
        lookup(
            budgets, _compute_cutoff_keys(sampling_keys, budgets), ["source"], "left"
        ),
        "mix",
    )
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)
    return lookup(keyed, plan, ["source"]).select(
        "document.*", "source_size", "target", copies.alias("copies")
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Explode the output of ``mix_sources`` into one row per copy, with a zero-based ``epoch``."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
