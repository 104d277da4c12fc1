"""Exact window calculations and quantiles for groups too large to sort in one task.

Each operator splits the sort range into blocks and sorts rows only within a block. Cross-block state is computed from
one summary row per block and passed to each block as a temporary carry row, which is dropped from the result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.workspace import materialize

# A 64-bit position is split into radix digits. These are their bit widths, lowest first, excluding the leading digit.
_DIGITS_IN_GROUP = (20, 22)
_DIGITS_IN_TABLE = (18, 19, 19)
_LAST_LEADING_DIGIT = 2 ** (63 - sum(_DIGITS_IN_TABLE)) - 1

# Each log-scale block spans about 3% of its values' magnitude, so at most 46,000 blocks cover all doubles.
_BLOCKS_PER_LOG_UNIT = 32


def preceding_rows_window(keys: Sequence[Column | str], order_col: str) -> WindowSpec:
    """Return a window over the rows strictly before the current row, partitioned by ``keys``. Nulls sort first."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value_col`` over the group's rows with a smaller ``position_col``, or null for the first row.

    If ``keys`` is empty, the whole table is one group. ``position_col`` must be a bigint that is unique within its
    group. Blocks are nested by its radix digits, so no window partition exceeds about four million rows.
    """

    def build_carry_rows(
        summaries: DataFrame, block_col: str, bit_widths: Sequence[int]
    ) -> DataFrame:
        if keys or bit_widths:
            return (
                prefix_scan(summaries, block_col, bit_widths)
                .select(*keys, block_col, F.col(output_col).alias(value_col))
                .dropna(subset=[value_col])
            )
        later_blocks = F.explode(
            F.sequence(F.col(block_col) + 1, F.lit(_LAST_LEADING_DIGIT + 1))
        )
        return summaries.withColumn(block_col, later_blocks)

    def prefix_scan(
        rows: DataFrame, order_col: str, bit_widths: Sequence[int]
    ) -> DataFrame:
        if not bit_widths:
            return rows.withColumn(
                output_col,
                F.max(value_col).over(preceding_rows_window(keys, order_col)),
            )
        block_col = f"_block{len(bit_widths)}"
        rows = rows.withColumn(block_col, F.shiftright(order_col, bit_widths[0]))
        summaries = rows.groupBy(*keys, block_col).agg(
            F.max(value_col).alias(value_col)
        )
        combined = rows.unionByName(
            build_carry_rows(summaries, block_col, bit_widths[1:]),
            allowMissingColumns=True,
        )
        scanned = combined.withColumn(
            output_col,
            F.max(value_col).over(preceding_rows_window([*keys, block_col], order_col)),
        )
        return scanned.dropna(subset=[order_col]).drop(block_col)

    return prefix_scan(df, position_col, _DIGITS_IN_GROUP if keys else _DIGITS_IN_TABLE)


def with_global_lead(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col``, ordering the whole table by the unique key ``order_cols`` with nulls first."""
    # Materialize because Spark samples the range boundaries, so recomputing could produce different partitions.
    partitioned = materialize(
        df.repartitionByRange(*order_cols).withColumn("_block", F.spark_partition_id()),
        "ranges",
    )
    first_rows = (
        partitioned.filter("_block > 0")
        .groupBy("_block")
        .agg(F.min(F.struct(*order_cols, value_col)).alias("head"))
    )
    # Partitions may be empty, so copy each block's first row to all earlier blocks, not just the previous one.
    earlier_blocks = F.explode(F.sequence(F.lit(0), F.col("_block") - 1))
    carry_rows = first_rows.select(
        "head.*", earlier_blocks.alias("_block"), F.lit(True).alias("_carried")
    )
    return (
        partitioned.unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            F.lead(value_col).over(Window.partitionBy("_block").orderBy(*order_cols)),
        )
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below``, the cumulative ``weight`` of smaller values in the group, and ``total``, the group's total weight.

    ``histogram`` must have one row per group and value, and ``value_col`` must contain finite numbers.
    """
    bucketed = histogram.withColumn(
        "_block",
        F.floor(F.signum(value_col) * F.log1p(F.abs(value_col)) * _BLOCKS_PER_LOG_UNIT),
    )
    block_keys = [*keys, "_block"]
    weight_sum = F.sum("weight")
    carry_rows = (
        bucketed.groupBy(block_keys)
        .agg(weight_sum.alias("weight"))
        .select(
            *block_keys,
            F.coalesce(
                weight_sum.over(preceding_rows_window(keys, "_block")), F.lit(0)
            ).alias("weight"),
            weight_sum.over(Window.partitionBy(*keys)).alias("_total"),
        )
    )
    # Put the hash first because sorting is faster when the leading key resolves most comparisons.
    window = preceding_rows_window([F.xxhash64(*block_keys), *block_keys], value_col)
    return (
        bucketed.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(
            {"below": weight_sum.over(window), "total": F.first("_total").over(window)}
        )
        .dropna(subset=[value_col])
        .drop("_block", "_total")
    )


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count equal (``weight``), smaller (``below``) and all (``total``) non-null values per group and value."""
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("weight"))
    )
    return with_cumulative_weights(histogram, keys, value_col)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Per group, the number of values (``total``) and each named quantile, interpolated linearly.

    Unlike ``percentile``, this never holds all values of a group in the memory of one task.
    """

    def value_at(rank: Column) -> Column:
        return F.max(F.when(F.col("below") <= rank, F.col(value_col)))

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("total") - 1) * probability
        lower = value_at(F.floor(rank))
        upper = value_at(F.ceil(rank))
        return lower + (upper - lower) * (rank - F.floor(rank))

    quantiles = [
        interpolate_quantile(probability).alias(name)
        for name, probability in probabilities.items()
    ]
    return value_ranks(df, keys, value_col).groupBy(*keys, "total").agg(*quantiles)
