"""Trailing window statistics over an ordered series. Window lengths are in rows, not days."""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    expr,
    floor,
    greatest,
    lead,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

Columns = dict[str, Column]

MAX_TILE_ROWS = 8
DOUBLE_PRECISION_BITS = 53
# How much of a double's exponent range exponentially weighted mean (EWM) weights may span.
MAX_WEIGHT_BITS = 900
# Lower bound on the weight of a mean forward-filled over a long gap, to avoid 0 / 0.
MIN_WEIGHT = 2.0**-100

# Struct column holding the saved `EwmSpec.state` of each EWM. When set on the first row of a
# window partition, it summarises that row and all preceding rows.
RESUMED = "_resumed"


@dataclass(frozen=True)
class SeriesWindow:
    """Window expressions partitioned by `partition` and ordered by `order`."""

    partition: tuple[str, ...]
    order: tuple[str, ...]

    @cached_property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    @cached_property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    @cached_property
    def earlier(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def later(self) -> WindowSpec:
        """All following rows, in reverse because Spark recomputes a shrinking frame per row."""
        descending = Window.partitionBy(*self.partition).orderBy(*map(desc, self.order))
        return descending.rowsBetween(Window.unboundedPreceding, -1)

    @cached_property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def last(self, n_rows: int) -> WindowSpec:
        """Return a trailing frame of `n_rows` rows, including the current row."""
        return self.ordered.rowsBetween(1 - n_rows, Window.currentRow)

    def position(self) -> Column:
        """Return the 1-based row number within the partition."""
        return F.row_number().over(self.ordered)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        """Return `value` lagged by `offset` rows."""
        return F.lag(value, offset).over(self.ordered)

    def following(self, value: Column | str) -> Column:
        """Return `value` from the next row."""
        return lead(value).over(self.ordered)


@dataclass(frozen=True)
class SlidingSum:
    """The sum of a column's last `rows` values, or null if any of them is missing.

    Spark recomputes a sliding frame for every row, whereas a lag is cheap. Only a short sub-window
    (a tile) is therefore aggregated, and the full window is assembled from lagged tiles, which
    windows of different lengths can share. Add the columns from `tile`, then those from
    `earlier_tiles`, then select `value`.
    """

    column: str
    rows: int

    def __post_init__(self) -> None:
        if self.rows < 1:
            raise ValueError(
                f"a sliding window needs at least one row, not {self.rows}"
            )

    @property
    def tile_rows(self) -> int:
        divisors = (
            size for size in range(MAX_TILE_ROWS, 1, -1) if self.rows % size == 0
        )
        return next(divisors, self.rows)

    def tile(self, series: SeriesWindow) -> Columns:
        frame = series.last(self.tile_rows)
        value = col(self.column).cast("double")
        is_complete = count(self.column).over(frame) == self.tile_rows
        return {self._names("sum")[0]: when(is_complete, F.sum(value).over(frame))}

    def earlier_tiles(self, series: SeriesWindow) -> Columns:
        return self._lags(series, "sum")

    def value(self) -> Column:
        return expr(" + ".join(self._names("sum")))

    def _names(self, statistic: str) -> list[str]:
        lags = range(0, self.rows, self.tile_rows)
        return [f"_{self.column}_{statistic}{self.tile_rows}_lag{lag}" for lag in lags]

    def _lags(self, series: SeriesWindow, statistic: str) -> Columns:
        current_name, *lagged_names = self._names(statistic)
        return {
            name: series.previous(current_name, tile_offset * self.tile_rows)
            for tile_offset, name in enumerate(lagged_names, start=1)
        }


class SlidingMean(SlidingSum):
    """The mean of a column's last `rows` values, or null if any of them is missing."""

    def value(self) -> Column:
        return super().value() / self.rows


class SlidingStddev(SlidingSum):
    """The sample standard deviation of a column's last `rows` values; exactly 0 if all are equal.

    Combines within-tile and between-tile squared deviations. Raw squares are never summed, which
    avoids catastrophic cancellation for small changes in a large price.
    """

    def tile(self, series: SeriesWindow) -> Columns:
        variance = var_pop(self.column).over(series.last(self.tile_rows))
        return super().tile(series) | {self._names("variance")[0]: variance}

    def earlier_tiles(self, series: SeriesWindow) -> Columns:
        return super().earlier_tiles(series) | self._lags(series, "variance")

    def value(self) -> Column:
        tile_sums = [col(name) for name in self._names("sum")]
        diffs = [tile_sum - tile_sums[0] for tile_sum in tile_sums]
        diff_sum = reduce(add, diffs)
        between_tiles = reduce(add, (d * d for d in diffs)) - diff_sum * diff_sum * (
            1 / len(diffs)
        )
        within_tiles = expr(" + ".join(self._names("variance")))
        squared_deviations = within_tiles * self.tile_rows + between_tiles * (
            1 / self.tile_rows
        )
        return sqrt(try_divide(squared_deviations, lit(self.rows - 1)))


def ewm_decay(span: int) -> float:
    """Return the per-row weight decay factor of an EWM with the given span."""
    if span < 2:
        raise ValueError(f"an exponential mean needs a span of at least 2, not {span}")
    return (span - 1) / (span + 1)


def ewm_memory(span: int) -> int:
    """Return the number of rows after which a weight is negligible at double precision."""
    return math.ceil(DOUBLE_PRECISION_BITS / -math.log2(ewm_decay(span)))


@dataclass(frozen=True)
class EwmSpec:
    """Specification of an EWM with input column `source` and output column `name`."""

    name: str
    source: str
    span: int

    @property
    def weight(self) -> str:
        """The name of the cumulative weight column, scaled so the current value has weight 1."""
        return f"{self.name}_weight"

    @property
    def state(self) -> tuple[str, str]:
        """The state columns needed to resume the EWM without reading earlier rows."""
        return self.name, self.weight

    def resumed_term(self) -> tuple[Column, Column]:
        """Return a row's value and weight, using saved state if set. Requires `RESUMED`."""
        mean, weight = (col(RESUMED)[name] for name in self.state)
        weight = when(mean.isNull(), 1.0).otherwise(greatest(weight, lit(MIN_WEIGHT)))
        return coalesce(mean, self.source), weight


@dataclass(frozen=True)
class ExponentialMeans:
    """Exponentially weighted means, where the value at lag i has weight `ewm_decay(span) ** i`.

    Using weights that grow with the row number makes an EWM a ratio of two running sums. These
    weights would overflow on a long series, so they reset in each segment of rows (`_stretch`),
    and the previous segment's sums are carried over with decay. Segments have
    `ewm_memory(longest_span)` rows, so older ones are negligible. Add the columns from `stretches`
    before those from `columns`.

    If `resumable` is set, the input needs a `RESUMED` column, and each EWM also outputs its weight.
    """

    series: SeriesWindow
    longest_span: int
    resumable: bool = False

    @cached_property
    def stretched(self) -> SeriesWindow:
        """The same row order as `series`, led by `_stretch` so later windows avoid a re-sort."""
        return SeriesWindow(self.series.partition, ("_stretch", *self.series.order))

    def stretches(self) -> Columns:
        row_number = self.series.position()
        segment_rows = ewm_memory(self.longest_span)
        return {
            "_stretch": floor(row_number / segment_rows),
            "_offset": row_number % segment_rows,
        }

    def columns(self, spec: EwmSpec, has_gaps: bool = True) -> Columns:
        """Return the EWM columns. Nulls advance the decay, add no weight and are forward-filled.

        If the source has only leading nulls, set `has_gaps=False` to skip the forward-fill pass.
        """
        span = spec.span
        segment_rows = ewm_memory(self.longest_span)
        decay = ewm_decay(span)
        if (
            span > self.longest_span
            or -math.log2(decay) * segment_rows > MAX_WEIGHT_BITS
        ):
            raise ValueError(
                f"span {span} cannot share the stretches of span {self.longest_span}"
            )
        partition = self.series.partition
        order = self.series.order
        current_segment = SeriesWindow((*partition, "_stretch"), order).so_far
        previous_segment = (
            Window.partitionBy(*partition).orderBy("_stretch").rangeBetween(-1, -1)
        )

        def running_sum(term: Column) -> Column:
            previous_sum, current_sum = (
                coalesce(F.sum(term).over(frame), lit(0.0))
                for frame in (previous_segment, current_segment)
            )
            return previous_sum * decay**segment_rows + current_sum

        # Scale the weights to sum to less than 1, so that sums of finite values cannot overflow.
        base_weight = exp((segment_rows - col("_offset")) * math.log(decay)) * (
            1 - decay
        )
        value, weight = col(spec.source), base_weight
        if self.resumable:
            value, row_weight = spec.resumed_term()
            weight = base_weight * row_weight
        has_value = value.isNotNull()
        weight = when(has_value, weight)
        mean = when(has_value, running_sum(value * weight) / running_sum(weight))
        if has_gaps:
            mean = F.last(mean, ignorenulls=True).over(self.stretched.so_far)
        weight_columns = (
            {spec.weight: running_sum(weight) / base_weight} if self.resumable else {}
        )
        return {spec.name: mean} | weight_columns
