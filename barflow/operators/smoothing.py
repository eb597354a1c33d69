"""Propagate exponentially weighted mean (EWM) state across the blocks of a long series.

An EWM is forward-filled over missing values, so it can depend on rows beyond any fixed lookback.
However, its state consists only of its current value and accumulated weight, and both can be
reconstructed from a few partial sums per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
    try_divide,
    when,
)

from barflow.functions.windows import (
    RESUMED,
    SeriesWindow,
    EwmSpec,
    ewm_decay,
    ewm_memory,
)
from barflow.operators.blocks import BLOCK, Blocks


def with_carried_means(
    overlapped: DataFrame, df: DataFrame, blocks: Blocks, ewm_specs: Sequence[EwmSpec]
) -> DataFrame:
    """Set `RESUMED` on the first row of each `blocks.overlap(df)` block except the first block."""
    states = _compute_segment_end_states(
        _segment_sums(df, blocks, ewm_specs), blocks, ewm_specs
    )
    # Safe to broadcast: there is one state per block boundary, and `Blocks` caps their number.
    joined = overlapped.join(
        broadcast(states), [*blocks.keys, BLOCK, blocks.order], "left"
    )
    state = col(RESUMED)
    for name in (name for spec in ewm_specs for name in spec.state):
        state = state.withField(name, coalesce(f"_carried.{name}", f"{RESUMED}.{name}"))
    return joined.withColumn(RESUMED, state).select(*overlapped.columns)


def _segment_sums(
    df: DataFrame, blocks: Blocks, ewm_specs: Sequence[EwmSpec]
) -> DataFrame:
    """Compute each segment's row count and each EWM's weighted sums at its last non-null value."""
    numbered = blocks.segments(df).withColumn("_position", blocks.window.position())
    last_positions, sums = {}, []
    for spec in ewm_specs:
        value, weight = spec.resumed_term()
        last_col = f"_last_{spec.name}"
        non_null_position = when(value.isNotNull(), col("_position"))
        last_positions[last_col] = F.max(non_null_position).over(blocks.window.whole)
        decay = ewm_decay(spec.span)
        weight = weight * (1 - decay) * F.pow(decay, col(last_col) - non_null_position)
        fields = {
            "last": F.max(last_col),
            "total": F.sum(value * weight),
            "weight": F.sum(weight),
        }
        sums.append(
            struct(*(field.alias(name) for name, field in fields.items())).alias(
                spec.name
            )
        )
    return (
        numbered.withColumns(last_positions)
        .groupBy(*blocks.keys, BLOCK)
        .agg(count("*").alias("_rows"), F.max(blocks.order).alias(blocks.order), *sums)
    )


def _compute_segment_end_states(
    segments: DataFrame, blocks: Blocks, ewm_specs: Sequence[EwmSpec]
) -> DataFrame:
    """Compute the `_carried` EWM state at each segment's last row, which starts the next block."""
    series = SeriesWindow(blocks.keys, (BLOCK,))
    segments = segments.withColumn("_end", F.sum("_rows").over(series.so_far))
    state = []
    for spec in ewm_specs:
        last_position = col("_end") - col("_rows") + col(spec.name)["last"]
        latest_col, partials_col = f"_latest_{spec.name}", f"_parts_{spec.name}"
        lookback_window = Window.partitionBy(*blocks.keys).orderBy(latest_col)
        lookback_window = lookback_window.rangeBetween(
            -ewm_memory(spec.span), Window.currentRow
        )
        partial = when(
            last_position.isNotNull(), col(spec.name).withField("last", last_position)
        )
        segments = segments.withColumn(
            latest_col, F.max(last_position).over(series.so_far)
        )
        segments = segments.withColumn(
            partials_col, collect_list(partial).over(lookback_window)
        )
        total, weight = (
            _decayed_sum(partials_col, name, latest_col, spec)
            for name in ("total", "weight")
        )
        decay = ewm_decay(spec.span)
        weight_at_end = (
            weight * F.pow(decay, col("_end") - col(latest_col)) / (1 - decay)
        )
        state += [
            try_divide(total, weight).alias(spec.name),
            weight_at_end.alias(spec.weight),
        ]
    next_block = (col(BLOCK) + 1).alias(BLOCK)
    return segments.select(
        *blocks.keys, next_block, blocks.order, struct(*state).alias("_carried")
    )


def _decayed_sum(partials_col: str, field: str, as_of: str, spec: EwmSpec) -> Column:
    def accumulate(acc: Column, partial: Column) -> Column:
        return acc + partial[field] * F.pow(
            ewm_decay(spec.span), col(as_of) - partial["last"]
        )

    return aggregate(partials_col, lit(0.0), accumulate)
