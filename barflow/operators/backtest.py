"""Backtest trading on predicted probabilities against a buy-and-hold benchmark.

A track is the time series of one model's scores for one symbol. The position taken on a row earns
the return up to the track's next row. Transaction costs are ignored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    product,
    sequence,
    stddev_samp,
    when,
)

from barflow.functions.numeric import flag, relative_change
from barflow.functions.signals import (
    Thresholds,
    compounded_return_pct,
    growth,
    is_trade,
    predicted_direction,
)
from barflow.functions.windows import SeriesWindow
from barflow.operators.blocks import OWNED, Blocks
from barflow.sources.folders import materialize
from barflow.sources.schemas import BAR_KEY

DEFAULT_CAPITAL = 10_000.0

LEDGER_COLUMNS = (
    "prediction",
    "p_up",
    "close",
    "signal",
    "market_return",
    "strategy_return",
    "market_cumulative",
    "strategy_cumulative",
    "market_value",
    "strategy_value",
)


@dataclass(frozen=True)
class Tracks:
    """Scores with their close prices, and the block plan used to partition their tracks."""

    priced: DataFrame
    blocks: Blocks
    joined: bool = False

    @classmethod
    def of(
        cls, scores: DataFrame, keys: Sequence[str], prices: DataFrame | None = None
    ) -> "Tracks":
        """Build tracks from rows with `keys`, `ts` and `p_up`. Duplicates are counted once.

        `close` is joined from `prices` (one row per bar) if given, or else read from `scores`.
        If neither provides it, positions are still computed but returns are null.
        """
        blocks = Blocks.plan(scores, keys, "ts", lead_in=1)
        if prices is not None:
            priced = blocks.without_piles(scores).join(prices, list(BAR_KEY), "left")
            return cls(priced, blocks, joined=True)
        if "close" not in scores.columns:
            scores = scores.withColumn("close", lit(None).cast("double"))
        return cls(scores, blocks)

    @property
    def keys(self) -> tuple[str, ...]:
        return self.blocks.keys

    @property
    def rows(self) -> DataFrame:
        """The deduplicated rows, with `market_return` and the required lag and lead columns."""
        window = self.blocks.window
        lag_lead_cols = {
            "previous_p_up": window.previous("p_up"),
            "previous_close": window.previous("close"),
            "next_close": window.following("close"),
        }
        rows = self.blocks.overlap(self.priced).withColumns(lag_lead_cols).filter(OWNED)
        return rows.withColumn(
            "market_return", relative_change("close", "previous_close")
        )

    def for_running_totals(self) -> "Tracks":
        """Materialize the price join if any track is split, as running totals then read it twice."""
        if self.joined and self.blocks.cuts is not None:
            return Tracks(materialize(self.priced), self.blocks)
        return self

    def traded(self, thresholds: Thresholds = Thresholds()) -> DataFrame:
        """Return the rows with `signal`, `previous_signal`, `is_trade` and `strategy_return`."""
        signal_cols = {
            "signal": thresholds.signal(col("p_up")),
            "previous_signal": thresholds.signal(col("previous_p_up")),
        }
        trade_cols = {
            "is_trade": is_trade(col("signal"), col("previous_signal")),
            "strategy_return": col("previous_signal") * col("market_return"),
        }
        return self.rows.withColumns(signal_cols).withColumns(trade_cols)


def ledger(
    tracks: Tracks,
    thresholds: Thresholds = Thresholds(),
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Add the position, and the strategy and market returns and equity curves, to each row.

    A short position can take the strategy's equity to zero or below. The market's equity is null
    wherever its return is null.
    """
    tracks = tracks.for_running_totals()
    rows = tracks.blocks.running_products(
        tracks.traded(thresholds),
        market_cumulative=growth(col("market_return")),
        strategy_cumulative=growth(col("strategy_return")),
    )
    market_cumulative = when(col("market_return").isNotNull(), col("market_cumulative"))
    rows = rows.withColumns(
        {
            "prediction": predicted_direction(col("p_up")),
            "market_cumulative": market_cumulative,
            "market_value": market_cumulative * capital,
            "strategy_value": col("strategy_cumulative") * capital,
        }
    )
    passthrough_cols = [
        name for name in tracks.priced.columns if name not in LEDGER_COLUMNS
    ]
    return rows.select(
        *dict.fromkeys([*tracks.keys, "ts", *passthrough_cols, *LEDGER_COLUMNS])
    )


def resume_running_totals(
    tracks: Tracks,
    is_finalized: Column,
    thresholds: Thresholds = Thresholds(),
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Return the rows with their `signal`, running `strategy_value` and running `trades` count.

    If `is_finalized` is true for a track's first row, both totals resume from that row's values.
    Otherwise the track starts from `capital`.
    """
    factor = (
        when(is_finalized, col("strategy_value"))
        .when(col("previous_signal").isNull(), capital)
        .otherwise(growth(col("strategy_return")))
    )
    trades = when(is_finalized, col("trades")).otherwise(flag(col("is_trade")))
    rows = tracks.blocks.running_products(
        tracks.traded(thresholds), strategy_value=factor
    )
    return tracks.blocks.running_sums(rows, trades=trades).select(
        *tracks.priced.columns, "signal"
    )


def summarize_performance(
    tracks: Tracks, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each track's total strategy and buy-and-hold returns in percent, and trade count."""
    has_final_return = max_by("market_return", "ts").isNotNull()
    strategy_pct = compounded_return_pct(col("strategy_return"))
    buy_hold_pct = when(has_final_return, compounded_return_pct(col("market_return")))
    return (
        tracks.traded(thresholds)
        .groupBy(*tracks.keys)
        .agg(
            count("*").alias("n_rows"),
            strategy_pct.alias("strategy_pct"),
            buy_hold_pct.alias("buy_hold_pct"),
            (strategy_pct - buy_hold_pct).alias("outperformance"),
            count_if("is_trade").alias("trades"),
        )
    )


def compute_risk_metrics(
    tracks: Tracks, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute each track's exposure, return mean and standard deviation, and maximum drawdowns.

    Drawdown is measured in percent from the equity curve's running peak, including its start value.
    """
    tracks = tracks.for_running_totals()
    curves = tracks.blocks.running_products(
        tracks.traded(thresholds),
        strategy=growth(col("strategy_return")),
        buy_hold=growth(col("market_return")),
    )
    rows = tracks.blocks.running_peaks(
        curves, strategy_peak=col("strategy"), buy_hold_peak=col("buy_hold")
    )

    def max_drawdown(curve: str) -> Column:
        ratio_to_peak = col(curve) / greatest(f"{curve}_peak", lit(1.0))
        return ((1 - F.min(ratio_to_peak)) * 100).alias(f"{curve}_drawdown_pct")

    return rows.groupBy(*tracks.keys).agg(
        avg(F.abs("signal")).alias("exposure"),
        avg("strategy_return").alias("mean_return"),
        stddev_samp("strategy_return").alias("return_std"),
        max_drawdown("strategy"),
        max_drawdown("buy_hold"),
    )


def compute_holding_periods(
    tracks: Tracks, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the return of each consecutive run of one position, numbered within its track."""
    tracks = tracks.for_running_totals()
    rows = tracks.blocks.running_sums(
        tracks.traded(thresholds), spell=flag(col("is_trade"))
    )
    position_return = col("signal") * relative_change("next_close", "close")
    return rows.groupBy(*tracks.keys, "spell", "signal").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("n_rows"),
        (product(growth(position_return)) - 1).alias("spell_return"),
    )


def daily_equity(
    ledger_rows: DataFrame, keys: Sequence[str], capital: float = DEFAULT_CAPITAL
) -> DataFrame:
    """Sum the end-of-day values of each portfolio's symbols, for every day on which it has a row.

    A symbol is worth `capital` before its first row, and is forward-filled on days without one.
    Values are never subtracted, so a large spike leaves no rounding error on later days.
    The windows run over daily rows, so their size is bounded by the number of calendar days.
    """
    value_cols = ("strategy_value", "market_value")
    day = col("day")
    is_last_day = col("until").isNull()
    holdings = (
        _closing_values(ledger_rows, (*keys, "symbol"), value_cols, capital)
        .groupBy(*keys, day.alias("since"), "until")
        .agg(
            count("*").alias("tracks"),
            count_if("opens").alias("opened"),
            *(F.sum(name).alias(name) for name in value_cols),
        )
    )

    def sum_on_first_day(count_col: str) -> Column:
        return F.sum(when(day == col("since"), col(count_col)))

    daily = (
        holdings.withColumn(
            "day", explode(sequence("since", coalesce("until", "since")))
        )
        .groupBy(*keys, "day")
        .agg(
            sum_on_first_day("tracks").alias("n_active"),
            sum_on_first_day("opened").alias("opened"),
            *(F.sum(name).alias(name) for name in value_cols),
            *(
                F.sum(when(is_last_day, col(name))).alias(f"final_{name}")
                for name in value_cols
            ),
        )
        .filter(col("n_active") > 0)
    )
    window = SeriesWindow(tuple(keys), ("day",))
    num_not_started = F.sum("opened").over(window.whole) - F.sum("opened").over(
        window.so_far
    )

    def portfolio_total(name: str) -> Column:
        ended_value = coalesce(F.sum(f"final_{name}").over(window.earlier), lit(0.0))
        return (col(name) + ended_value + num_not_started * capital).alias(name)

    return daily.select(*keys, "day", "n_active", *map(portfolio_total, value_cols))


def _closing_values(
    ledger_rows: DataFrame,
    track_keys: tuple[str, ...],
    value_cols: Sequence[str],
    capital: float,
) -> DataFrame:
    """Return each track's last non-null values per day, with their last valid day as `until`."""
    last_known = [max_by(name, when(isnotnull(name), col("ts"))) for name in value_cols]
    daily = ledger_rows.groupBy(*track_keys, col("ts").cast("date").alias("day")).agg(
        *(value.alias(name) for name, value in zip(value_cols, last_known))
    )
    window = SeriesWindow(track_keys, ("day",))
    forward_filled = {
        name: coalesce(last(name, ignorenulls=True).over(window.so_far), lit(capital))
        for name in value_cols
    }
    return daily.withColumns(
        forward_filled
        | {
            "until": date_sub(window.following("day"), 1),
            "opens": window.position() == 1,
        }
    )
