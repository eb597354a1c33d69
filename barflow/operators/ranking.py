"""Ranks, row numbers and medians within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, col, lit, row_number

from barflow.operators.blocks import BLOCK, Blocks
from barflow.sources.folders import materialize


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `_rank`.

    For limits of up to 1,000 rows, Spark also applies the limit in every task before the shuffle,
    so a large group is never shuffled in full to a single partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("_rank")


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: str, small_groups: bool = False
) -> DataFrame:
    """Add a 1-based row number per group as `position`, and the group size as `position_total`.

    `order_by` must be unique within a group. `df` is scanned several times, so materialize it
    first, unless `small_groups` is set because every group is known to fit in one task.
    """
    blocks = (
        Blocks(tuple(keys), order_by)
        if small_groups
        else Blocks.plan(df, keys, order_by)
    )
    return blocks.running_sums(blocks.spread(blocks.assign(df)), position=lit(1)).drop(
        BLOCK
    )


def with_global_row_numbers(df: DataFrame, order_by: str) -> DataFrame:
    """Like `with_row_numbers`, with the whole table as one group. `df` is scanned only once."""
    materialized = materialize(df.withColumn("_group", lit(0)))
    return with_row_numbers(materialized, ["_group"], order_by).drop("_group")


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the `median` of each group's non-null values without holding a group in memory."""
    cumulative = _cumulative_counts(df, keys, column)
    midpoint = col("up_to_total") / 2
    middle = cumulative.filter(
        midpoint.between(col("up_to") - col("count"), col("up_to"))
    )
    return middle.groupBy(*keys).agg(avg(column).alias("median"))


def _cumulative_counts(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    counts = materialize(
        df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    )
    blocks = Blocks.plan(counts, keys, column)
    return blocks.running_sums(blocks.assign(counts), up_to=col("count"))
