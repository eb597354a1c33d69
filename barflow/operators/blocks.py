"""Exact window computations over series that are too long for one task.

A window partitioned by symbol sends a whole series to one task, and with skewed data one symbol may
hold a third of the table. `Blocks` splits long series into consecutive blocks, each of which is a
separate window partition:

* lags and sliding windows use `overlap`, which replicates adjacent rows into each block;
* running totals use `running_sums` and related methods, which merge in other blocks' aggregates.

Like `repartitionByRange`, planning takes one pass over the key columns to choose the boundaries
(cuts). They only affect how the work is distributed: every row is processed, and results are the
same up to rounding error.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    greatest,
    lit,
    product,
    rand,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barflow.functions.numeric import flag
from barflow.functions.windows import Columns, SeriesWindow

BLOCK = "_block"
OWNED = "_owned"

BLOCK_ROWS_SETTING = "spark.barflow.blockRows"
DEFAULT_BLOCK_ROWS = 32_768

TASK_ROWS_SETTING = "spark.barflow.taskRows"
DEFAULT_TASK_ROWS = 262_144

# The block size grows once a table would need more blocks than this. That limits the data collected
# or broadcast here to a few megabytes, regardless of table size.
MAX_BLOCKS = 131_072

# Landmarks are hash-sampled rows, so they are randomly spaced. A block spans this many of them,
# which keeps block sizes roughly equal.
LANDMARKS_PER_BLOCK = 32

# A lookback spans enough landmarks that the probability of having too few rows is below 2 ** -64.
_LOG_SHORTFALL_PROBABILITY = -64 * math.log(2)


def rows_per_block(spark: SparkSession, table_rows: int) -> int:
    """Return the target number of rows per block for a table of `table_rows` rows."""
    configured = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    return max(configured, math.ceil(table_rows / MAX_BLOCKS))


def estimate_num_partitions(spark: SparkSession, table_rows: int) -> int | None:
    """Return the partition count for `table_rows` rows, or None if one per core is enough.

    Spark sizes partitions by shuffle bytes, a poor estimate of the memory that narrow rows need
    once sorted, hashed or widened, and never exceeds `spark.sql.shuffle.partitions`.
    """
    num_partitions = math.ceil(
        table_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return (
        min(num_partitions, MAX_BLOCKS)
        if num_partitions > spark.sparkContext.defaultParallelism
        else None
    )


@dataclass(frozen=True)
class Blocks:
    """A plan for splitting series into blocks. A series is rows sharing `keys`, sorted by `order`.

    `cuts` has one row per split series, or is None if no series is split. Its `_cuts` array holds
    the first `order` value of every block after the first, and `_lead_ins` the value at which that
    block's lookback starts. `piled` is true if some row has enough duplicates to overload a task.
    `tasks` is the result of `estimate_num_partitions` for the table.
    """

    keys: tuple[str, ...]
    order: str
    cuts: DataFrame | None = None
    most_cuts: int = 0
    piled: bool = False
    tasks: int | None = None

    @classmethod
    def plan(
        cls, rows: DataFrame, keys: Sequence[str], order: str, lead_in: int = 0
    ) -> "Blocks":
        """Choose boundaries that give each block a lookback of at least `lead_in` distinct rows.

        The plan is valid for `rows` and any table with a superset of its key and `order` values.
        """
        base_plan = cls(tuple(keys), order)

        def block_size(table_rows: int) -> int:
            return max(rows_per_block(rows.sparkSession, table_rows), 2 * lead_in)

        min_spacing = _landmark_spacing(block_size(0))
        samples = base_plan._probes(rows, min_spacing).persist()
        try:
            sizes = samples.groupBy(*keys).agg(
                (count_if("_drawn") * min_spacing).alias("rows")
            )
            total_rows, max_series_rows = sizes.agg(
                F.sum("rows"), F.max("rows")
            ).first()
            plan = base_plan
            if total_rows and max_series_rows > 2 * block_size(total_rows):
                plan = base_plan._cut_at_landmarks(
                    samples,
                    min_spacing,
                    _landmark_spacing(block_size(total_rows)),
                    lead_in,
                )
            return replace(
                plan, tasks=estimate_num_partitions(rows.sparkSession, total_rows or 0)
            )
        finally:
            samples.unpersist()

    @cached_property
    def window(self) -> SeriesWindow:
        """Window expressions over one block."""
        return SeriesWindow((*self.keys, BLOCK), (self.order,))

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `BLOCK`, the index of the row's block within its series."""
        if self.cuts is None:
            return rows.withColumn(BLOCK, lit(0))
        return self._locate(rows).drop("_cuts", "_lead_ins")

    def spread(self, rows: DataFrame) -> DataFrame:
        """Repartition rows that already have `BLOCK` so that no `window` task is overloaded."""
        # Spark drops constants from a window's partition spec, which would cause an extra shuffle.
        partition_cols = self.keys if self.cuts is None else (*self.keys, BLOCK)
        return rows.repartition(self.tasks, *partition_cols) if self.tasks else rows

    def without_piles(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by keys and order, but only if duplicates would skew a shuffle on them."""
        return rows.dropDuplicates([*self.keys, self.order]) if self.piled else rows

    def overlap(self, rows: DataFrame) -> DataFrame:
        """Assign each distinct row to its block, and replicate it to adjacent blocks that need it.

        A block also receives its lookback rows and the one row after it. Compute over `window`,
        then filter on `OWNED`. Rows with equal keys and order are deduplicated within the same
        shuffle, or before it if there are enough duplicates to cause skew.
        """
        rows = self.without_piles(rows)
        order_col = col(self.order)
        if self.cuts is None:
            assigned = rows.withColumns({BLOCK: lit(0), OWNED: lit(True)})
        else:
            owner_block = col("_home")
            first_block = owner_block - flag(order_col == get("_cuts", owner_block - 1))
            last_block = owner_block + flag(order_col >= get("_lead_ins", owner_block))
            assigned = (
                self._locate(rows)
                .withColumnRenamed(BLOCK, "_home")
                .select(
                    *rows.columns,
                    owner_block,
                    explode(sequence(first_block, last_block)).alias(BLOCK),
                )
                .select(*rows.columns, BLOCK, (col(BLOCK) == owner_block).alias(OWNED))
            )
        return self._without_copies(assigned)

    def segments(self, rows: DataFrame) -> DataFrame:
        """Return the distinct rows of the split series, segmented at the start of each lookback.

        Here a `BLOCK` ends with the first row that `overlap` replicates to the next block.
        """
        split_rows = self.without_piles(rows).join(
            broadcast(self.cuts), list(self.keys), "left_semi"
        )
        located = replace(
            self, cuts=self.cuts.withColumn("_cuts", col("_lead_ins"))
        )._locate(split_rows)
        is_last = col(self.order) == get("_cuts", col(BLOCK) - 1)
        segment = (col(BLOCK) - flag(is_last)).alias(BLOCK)
        return self._without_copies(located.select(*rows.columns, segment))

    def running_sums(self, rows: DataFrame, **terms: Column) -> DataFrame:
        """Add each term's running sum as `<name>`, and its series total as `<name>_total`.

        `rows` must have a `BLOCK` column and no overlap rows, and the terms must not be null.
        """
        local_cols, global_cols = {}, {}
        for name, term in terms.items():
            local_cols[name] = F.sum(term).over(self.window.so_far)
            local_cols[f"{name}_total"] = F.sum(term).over(self.window.whole)
            global_cols[name] = col(name) + coalesce(f"_before.{name}", lit(0))
            global_cols[f"{name}_total"] = coalesce(f"_series.{name}", f"{name}_total")
        return self._carry(rows, F.sum, terms, local_cols, global_cols)

    def running_products(self, rows: DataFrame, **factors: Column) -> DataFrame:
        """Add each factor's running product. Same preconditions as `running_sums`."""
        local_cols = {
            name: product(factor).over(self.window.so_far)
            for name, factor in factors.items()
        }
        global_cols = {
            name: col(name) * coalesce(f"_before.{name}", lit(1)) for name in factors
        }
        return self._carry(rows, product, factors, local_cols, global_cols)

    def running_peaks(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add each value's running maximum. Same preconditions as `running_sums`."""
        local_cols = {
            name: F.max(value).over(self.window.so_far)
            for name, value in values.items()
        }
        global_cols = {name: greatest(name, f"_before.{name}") for name in values}
        return self._carry(rows, F.max, values, local_cols, global_cols)

    def later_products(self, rows: DataFrame, **factors: Column) -> DataFrame:
        """Add each factor's product over all later rows. Same preconditions as `running_sums`."""
        local_cols = {
            name: coalesce(product(factor).over(self.window.later), lit(1.0))
            for name, factor in factors.items()
        }
        global_cols = {
            name: col(name) * coalesce(f"_after.{name}", lit(1)) for name in factors
        }
        return self._carry(rows, product, factors, local_cols, global_cols)

    def _without_copies(self, rows: DataFrame) -> DataFrame:
        is_duplicate = col(self.order).eqNullSafe(self.window.previous(self.order))
        flagged = self.spread(rows).withColumn("_is_copy", is_duplicate)
        return flagged.filter(~col("_is_copy")).drop("_is_copy")

    def _carry(
        self,
        rows: DataFrame,
        aggregate: Callable[[Column | str], Column],
        terms: Columns,
        local_cols: Columns,
        global_cols: Columns,
    ) -> DataFrame:
        """Add the per-block `local_cols`, then replace them with the series-wide `global_cols`.

        `global_cols` can reference the terms' aggregates over the preceding blocks (`_before`),
        the following blocks (`_after`) and the whole series (`_series`).
        """
        local_results = rows.withColumns(local_cols)
        if self.cuts is None:
            return local_results
        window = SeriesWindow(self.keys, (BLOCK,))
        frames = {
            "_before": window.earlier,
            "_after": window.later,
            "_series": window.whole,
        }
        frame_aggs = {
            scope: struct(*(aggregate(name).over(frame).alias(name) for name in terms))
            for scope, frame in frames.items()
        }
        # Only split series are included, so there are at most two rows per boundary.
        per_block = (
            rows.join(broadcast(self.cuts), list(self.keys), "left_semi")
            .groupBy(*self.keys, BLOCK)
            .agg(*(aggregate(term).alias(name) for name, term in terms.items()))
            .withColumns(frame_aggs)
            .drop(*terms)
        )
        joined = local_results.join(broadcast(per_block), [*self.keys, BLOCK], "left")
        return joined.withColumns(global_cols).select(*local_results.columns)

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Count the boundaries at or before each row, using a codegen-compatible binary search."""
        located = rows.join(broadcast(self.cuts), list(self.keys), "left")
        located = located.withColumn(BLOCK, lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            reached_boundary = get("_cuts", col(BLOCK) + (2**bit - 1)) <= col(
                self.order
            )
            located = located.withColumn(
                BLOCK, col(BLOCK) + flag(reached_boundary) * 2**bit
            )
        # The explode is an optimizer barrier. Without it, Catalyst would inline the expression into
        # later filters and joins, doubling its size with every search step.
        block_index = explode(array(BLOCK)).alias(BLOCK)
        return located.select(*rows.columns, "_cuts", "_lead_ins", block_index)

    def _is_landmark(self, spacing: int) -> Column:
        """Hash-sample one in `spacing` distinct rows, including all landmarks of wider spacings."""
        return xxhash64(*self.keys, self.order) >= 2**63 - 2**64 // spacing

    def _probes(self, rows: DataFrame, spacing: int) -> DataFrame:
        """Return the landmarks plus a random sample (`_drawn`) that counts duplicates separately."""
        flagged = rows.select(
            *self.keys, self.order, (rand(seed=0) < 1 / spacing).alias("_drawn")
        )
        return flagged.filter(self._is_landmark(spacing) | col("_drawn"))

    def _cut_at_landmarks(
        self, samples: DataFrame, rows_per_sample: int, spacing: int, lead_in: int
    ) -> "Blocks":
        """Choose boundaries that balance distinct row counts, however `order` is distributed."""
        lookback_landmarks = _landmarks_to_cover(lead_in, spacing)
        stride = max(LANDMARKS_PER_BLOCK, lookback_landmarks)
        sample_counts = samples.groupBy(*self.keys, self.order).agg(
            count_if("_drawn").alias("_draws")
        )
        landmark = when(self._is_landmark(spacing), col(self.order))
        # The spacing grows with the table, so there are at most about four million landmarks.
        per_series = sample_counts.groupBy(*self.keys).agg(
            sort_array(collect_list(landmark)).alias("_marks"),
            (F.max("_draws") * rows_per_sample >= LANDMARKS_PER_BLOCK * spacing).alias(
                "_piled"
            ),
        )

        def landmarks_before_cuts(offset: int) -> Column:
            def is_selected(_: Column, index: Column) -> Column:
                cut_index = index + offset
                return (cut_index % stride == 0) & cut_index.between(
                    1, size("_marks") - 1
                )

            return F.filter("_marks", is_selected)

        cuts = per_series.select(
            *self.keys,
            landmarks_before_cuts(0).alias("_cuts"),
            landmarks_before_cuts(lookback_landmarks).alias("_lead_ins"),
            "_piled",
        )
        return self._with_cuts(cuts.filter((size("_cuts") > 0) | col("_piled")))

    def _with_cuts(self, cuts: DataFrame) -> "Blocks":
        """Collect the boundaries into a small local table, stable across reuse and retries."""
        table = cuts.toArrow()
        max_cuts = pc.max(pc.list_value_length(table["_cuts"])).as_py() or 0
        has_duplicate_skew = bool(pc.any(table["_piled"]).as_py())
        if max_cuts == 0:
            return Blocks(self.keys, self.order, piled=has_duplicate_skew)
        local_cuts = cuts.sparkSession.createDataFrame(table, cuts.schema).drop(
            "_piled"
        )
        return Blocks(self.keys, self.order, local_cuts, max_cuts, has_duplicate_skew)


def deduplicate_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per value of `keys`. The last key is the series' ordering column.

    Large tables are repartitioned first; otherwise each task would hash every row it scans.
    """
    if not rows.isStreaming and (
        num_partitions := estimate_num_partitions(rows.sparkSession, rows.count())
    ):
        rows = (
            Blocks.plan(rows, keys[:-1], keys[-1])
            .without_piles(rows)
            .repartition(num_partitions, *keys)
        )
    return rows.dropDuplicates(list(keys))


def _landmark_spacing(block_rows: int) -> int:
    return max(1, block_rows // LANDMARKS_PER_BLOCK)


def _landmarks_to_cover(num_rows: int, spacing: int) -> int:
    """Return how many landmarks a lookback must span to cover `num_rows` rows.

    The probability of n landmarks within those rows is at most (num_rows / spacing) ** n / n!.
    """
    for count in range(1, num_rows):
        if (
            count * math.log(num_rows / spacing) - math.lgamma(count + 1)
            < _LOG_SHORTFALL_PROBABILITY
        ):
            return count
    return num_rows
