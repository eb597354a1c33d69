"""Add indicator columns to bars with a single shuffle, regardless of the number of indicators."""

from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from barflow.functions.indicators import (
    BollingerBands,
    Calendar,
    Direction,
    Indicator,
    Macd,
    MovingAverages,
    Ranges,
    RelativeStrength,
    Returns,
    Volatility,
    Volume,
)
from barflow.functions.names import quoted
from barflow.functions.numeric import finite_or_null
from barflow.functions.windows import (
    RESUMED,
    Columns,
    ExponentialMeans,
    SeriesWindow,
    EwmSpec,
)
from barflow.operators.bars import nullify_non_finite
from barflow.operators.blocks import OWNED, Blocks
from barflow.operators.smoothing import with_carried_means
from barflow.sources.schemas import BAR_COLUMNS

ALL_INDICATORS = (
    Returns(),
    Volume(),
    Volatility(),
    Ranges(),
    RelativeStrength(),
    MovingAverages(),
    Macd(),
    BollingerBands(),
    Calendar(),
    Direction(),
)

# Struct that holds passthrough columns so they cannot collide with intermediate column names.
PASSTHROUGH = "passed_on"

# The bar columns that the indicators read.
FEATURE_SOURCES = ("high", "low", "close", "volume")

# The columns that the feature table adds to each bar: 38 features and two labels.
FEATURE_COLUMNS = tuple("""
    return_1d return_2d return_5d return_10d return_20d return_cumsum_5d return_cumsum_10d
    volume_ma5 volume_ma10 volume_ma20 volume_ratio_5d volume_ratio_10d volume_ratio_20d
    volume_change volatility_5d volatility_10d volatility_20d high_low_range atr_14 rsi_14
    ma_5 ma_20 ma_50 price_to_ma5 price_to_ma20 price_to_ma50 ma5_ma20_cross ma20_ma50_cross
    macd macd_signal macd_hist bb_middle bb_upper bb_lower bb_position day_of_week month quarter
    future_return target
    """.split())


def evaluate_indicators(
    bars: DataFrame, indicators: Sequence[Indicator], series: SeriesWindow
) -> DataFrame:
    """Add indicator columns to cleaned bars whose `series` partitions are known to be small."""
    layers = _build_column_layers(tuple(indicators), series, RESUMED in bars.columns)
    df = bars
    for layer in layers:
        df = df.withColumns(layer)
    return df.drop(
        *(name for layer in layers for name in layer if name.startswith("_"))
    )


def with_indicators(
    bars: DataFrame,
    indicators: Sequence[Indicator],
    keys: Sequence[str] = ("symbol",),
    previous: Sequence[str] = (),
    only: Sequence[str] | None = None,
    resume_at: Column | None = None,
) -> DataFrame:
    """Deduplicate bars and append the indicator columns after the input columns.

    Bars are partitioned into series by `keys`. The input may be unordered and contain duplicates;
    non-finite prices are treated as null. Each bar or indicator column listed in `previous` gets a
    `previous_<name>` column, lagged by one bar. `only` selects the columns to add. Added columns
    replace input columns of the same name; all others pass through, regardless of their names.

    If `resume_at` is given, the `state_columns` are also added. The condition may hold on the first
    bar of a series, in which case that bar's state columns substitute for all earlier history.
    """
    input_cols = bars.columns
    state_cols = state_columns(indicators)
    df = nullify_non_finite(
        pack_passthrough_columns(
            bars, keys, *_resumed(input_cols, state_cols, resume_at)
        )
    )
    lookback = max(indicator.history for indicator in indicators) + bool(previous)
    blocks = Blocks.plan(df, keys, "ts", lookback)
    ewm_specs = [spec for indicator in indicators for spec in indicator.smoothed()]
    if ewm_specs and blocks.cuts is not None:
        df = with_carried_means(
            blocks.overlap(df), df, blocks, list(dict.fromkeys(ewm_specs))
        )
    else:
        df = blocks.overlap(df.drop(RESUMED) if resume_at is None else df)

    excluded_cols = {*df.columns}
    if resume_at is None:
        excluded_cols |= {spec.weight for spec in _distinct_ewm_specs(indicators)}
    df = evaluate_indicators(df, indicators, blocks.window)
    df = df.withColumns(
        {f"previous_{name}": blocks.window.previous(name) for name in previous}
    )
    added_cols = only or [name for name in df.columns if name not in excluded_cols]
    retained_cols = packed_column_paths(
        [name for name in input_cols if name.lower() not in added_cols], keys
    )
    return df.filter(OWNED).select(*retained_cols, *added_cols)


def with_all_features(bars: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Deduplicate bars and append the `FEATURE_COLUMNS`."""
    return with_indicators(bars, ALL_INDICATORS, keys, only=FEATURE_COLUMNS)


def pack_passthrough_columns(
    bars: DataFrame, keys: Sequence[str] = (), *extra_cols: Column
) -> DataFrame:
    """Keep the keys and bar schema columns, and pack all others into the `PASSTHROUGH` struct."""
    top_level_cols = [name for name in bars.columns if name in (*keys, *BAR_COLUMNS)]
    nested_cols = [quoted(name) for name in bars.columns if name not in top_level_cols]
    return bars.select(
        *top_level_cols,
        *([struct(*nested_cols).alias(PASSTHROUGH)] if nested_cols else []),
        *extra_cols,
    )


def packed_column_paths(names: Sequence[str], keys: Sequence[str] = ()) -> list[str]:
    """Return the paths that select these columns after `pack_passthrough_columns`."""
    top_level_cols = (*keys, *BAR_COLUMNS)
    return [
        name if name in top_level_cols else f"{PASSTHROUGH}.{quoted(name)}"
        for name in names
    ]


def state_columns(indicators: Sequence[Indicator]) -> list[str]:
    """Return the names of the exponential mean and weight columns needed to resume a series."""
    return [name for spec in _distinct_ewm_specs(indicators) for name in spec.state]


def _distinct_ewm_specs(indicators: Sequence[Indicator]) -> list[EwmSpec]:
    spec_groups = (
        indicator.smoothed() + indicator.smoothed_again() for indicator in indicators
    )
    return list(dict.fromkeys(spec for specs in spec_groups for spec in specs))


def _resumed(
    input_cols: Sequence[str], state_cols: Sequence[str], resume_at: Column | None
) -> list[Column]:
    def build_state_field(name: str) -> Column:
        has_state = resume_at is not None and name in input_cols
        value = when(resume_at, col(name)) if has_state else lit(None)
        return value.cast("double").alias(name)

    return (
        [struct(*map(build_state_field, state_cols)).alias(RESUMED)]
        if state_cols
        else []
    )


@lru_cache(maxsize=64)
def _build_column_layers(
    indicators: tuple[Indicator, ...], series: SeriesWindow, resumable: bool
) -> list[Columns]:
    """Build column layers in dependency order. Cached because this takes thousands of JVM calls."""
    spans = [spec.span for spec in _distinct_ewm_specs(indicators)]
    means = ExponentialMeans(series, max(spans, default=0), resumable)
    if spans:
        series = means.stretched
    rolling_stats = _merge_columns(indicator.sliding() for indicator in indicators)
    layers = [
        means.stretches() if spans else {},
        _merge_columns(
            means.columns(spec)
            for indicator in indicators
            for spec in indicator.smoothed()
        )
        | _merge_columns(indicator.neighbours(series) for indicator in indicators),
        _merge_columns(indicator.per_bar() for indicator in indicators),
        _merge_columns(statistic.tile(series) for statistic in rolling_stats.values()),
        _merge_columns(
            statistic.earlier_tiles(series) for statistic in rolling_stats.values()
        ),
        {name: statistic.value() for name, statistic in rolling_stats.items()},
        {name: finite_or_null(name) for name in rolling_stats},
        _merge_columns(
            means.columns(spec, has_gaps=False)
            for indicator in indicators
            for spec in indicator.smoothed_again()
        ),
        _merge_columns(indicator.derived() for indicator in indicators),
    ]
    return [layer for layer in layers if layer]


def _merge_columns(mappings: Iterable[Columns]) -> Columns:
    """Merge column mappings. Columns with the same name are assumed equal and computed once."""
    return {name: expr for mapping in mappings for name, expr in mapping.items()}
