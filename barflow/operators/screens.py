"""Market screens and simple trading rules built on the indicators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from barflow.functions.indicators import (
    Calendar,
    Direction,
    MovingAverages,
    RelativeStrength,
    Returns,
    Volatility,
    Volume,
)
from barflow.functions.numeric import quantize, relative_change
from barflow.functions.signals import compounded_return_pct, is_trade
from barflow.functions.windows import SeriesWindow
from barflow.operators.bars import distinct_closes
from barflow.operators.features import evaluate_indicators, with_indicators
from barflow.operators.ranking import top_per_group
from barflow.sources.schemas import BAR_KEY

SNAPSHOT_INDICATORS = (
    Returns(lags=(20,), sums=()),
    Volatility(lengths=(20,)),
    RelativeStrength(),
    MovingAverages(lengths=(50,)),
)
SNAPSHOT_COLUMNS = ("close", "return_20d", "volatility_20d", "rsi_14", "price_to_ma50")


def get_recent_closes(bars: DataFrame) -> DataFrame:
    """Return the latest distinct closes needed to compute each symbol's snapshot."""
    num_bars = 1 + max(indicator.history for indicator in SNAPSHOT_INDICATORS)
    return top_per_group(
        distinct_closes(bars), ["symbol"], [desc("ts")], num_bars
    ).drop("_rank")


def compute_latest_indicators(recent_closes: DataFrame) -> DataFrame:
    """Compute `SNAPSHOT_COLUMNS` for each symbol's latest bar from `get_recent_closes` output."""
    series = SeriesWindow(("symbol",), ("ts",))
    flagged = recent_closes.withColumn("is_latest", series.following("ts").isNull())
    df = evaluate_indicators(flagged, SNAPSHOT_INDICATORS, series)
    return df.filter("is_latest").select(*BAR_KEY, *SNAPSHOT_COLUMNS)


def find_crossovers(
    bars: DataFrame, averages: MovingAverages = MovingAverages()
) -> DataFrame:
    """Find bars where a fast moving average crosses above the slow one, or back to or below it."""
    has_slow_ma = col("slow_ma").isNotNull() & col("previous_slow_ma").isNotNull()
    direction = when(col("signal") == 1, "up").otherwise("down")
    return (
        _compute_crossover_states(bars, averages)
        .filter(has_slow_ma & (col("signal") != col("previous_signal")))
        .select(
            *BAR_KEY,
            "rule",
            direction.alias("direction"),
            "close",
            "fast_ma",
            "slow_ma",
        )
    )


def compute_crossover_returns(
    bars: DataFrame, averages: MovingAverages = MovingAverages()
) -> DataFrame:
    """Backtest each rule per symbol, staying long only while the fast average exceeds the slow."""
    market_return = relative_change("close", "previous_close")
    return (
        _compute_crossover_states(bars, averages)
        .groupBy("symbol", "rule")
        .agg(
            compounded_return_pct(col("previous_signal") * market_return).alias(
                "strategy_pct"
            ),
            compounded_return_pct(market_return).alias("buy_hold_pct"),
            count_if(is_trade(col("signal"), col("previous_signal"))).alias("trades"),
        )
    )


def find_unusual_volume(
    bars: DataFrame, top_n: int = 10, window_size: int = 20
) -> DataFrame:
    """Return each day's `top_n` symbols by peak ratio of volume to its rolling mean."""
    ratio_col = f"volume_ratio_{window_size}d"
    peaks = (
        with_indicators(
            bars.select(*BAR_KEY, "volume"), [Volume(lengths=(window_size,))]
        )
        .filter(col(ratio_col).isNotNull())
        .groupBy(col("ts").cast("date").alias("day"), "symbol")
        .agg(F.max(ratio_col).alias(ratio_col))
    )
    ranked = top_per_group(
        peaks, ["day"], [quantize(col(ratio_col), 9).desc(), "symbol"], top_n
    )
    return ranked.select("day", col("_rank").alias("rank"), "symbol", ratio_col)


def aggregate_returns_by_calendar(bars: DataFrame) -> DataFrame:
    """Compute the mean next-bar return and share of up moves by weekday, month and quarter."""
    calendar_cols = list(Calendar().derived())
    subtotals = (
        with_indicators(bars.select(*BAR_KEY, "close"), [Calendar(), Direction()])
        .filter(col("future_return").isNotNull())
        .groupBy(*calendar_cols)
        .agg(
            count("*").alias("n"),
            F.sum("target").alias("ups"),
            F.sum("future_return").alias("returns"),
        )
    )
    return (
        subtotals.unpivot(
            ["n", "ups", "returns"], calendar_cols, "field", "field_value"
        )
        .groupBy("field", "field_value")
        .agg(
            F.sum("n").alias("n"),
            (F.sum("ups") / F.sum("n")).alias("up_share"),
            (F.sum("returns") / F.sum("n")).alias("mean_future_return"),
        )
    )


def _compute_crossover_states(bars: DataFrame, averages: MovingAverages) -> DataFrame:
    """Return one row per bar and moving average pair, with its current and previous state."""

    def build_state(rule: str, fast_col: str, slow_col: str) -> Column:
        return struct(
            lit(rule).alias("rule"),
            col(rule).alias("signal"),
            col(f"previous_{rule}").alias("previous_signal"),
            col(fast_col).alias("fast_ma"),
            col(slow_col).alias("slow_ma"),
            col(f"previous_{slow_col}").alias("previous_slow_ma"),
        )

    rules = averages.crosses
    lag_cols = ["close", *rules, *(slow_col for _, slow_col in rules.values())]
    df = with_indicators(bars.select(*BAR_KEY, "close"), [averages], previous=lag_cols)
    states = array(*(build_state(rule, *pair) for rule, pair in rules.items()))
    return df.select(*BAR_KEY, "close", "previous_close", inline(states))
