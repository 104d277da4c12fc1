"""Distributed prefix sums (running totals) within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``amount`` over the preceding rows of each group, ordered by ``block`` and then ``order_by``.

    Rows are only sorted within their block. The total of all preceding blocks is computed from one aggregate row per
    block, and prepended to the block as a temporary offset row. ``block`` must have bounded cardinality, and ``df`` is
    read twice.
    """
    frame = (Window.unboundedPreceding, -1)
    with_blocks = df.withColumns(
        {"_block": block, "_amount": amount.cast("long"), "_is_row": F.lit(True)}
    )
    block_window = Window.partitionBy(*keys).orderBy("_block").rowsBetween(*frame)
    block_offsets = with_blocks.groupBy(*keys, "_block").agg(
        F.coalesce(F.sum(F.sum("_amount")).over(block_window), F.lit(0)).alias(
            "_amount"
        ),
        F.lit(False).alias("_is_row"),
    )
    row_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy("_is_row", *order_by)
        .rowsBetween(*frame)
    )
    return (
        with_blocks.unionByName(block_offsets, allowMissingColumns=True)
        .withColumn(output_col, F.sum("_amount").over(row_window))
        .filter("_is_row")
        .drop("_block", "_amount", "_is_row")
    )
