"""Backtests of logged forecasts: long above a probability of 0.6, short below 0.4, otherwise flat.

Each model and symbol pair is backtested as an independent track with starting capital of 10,000.
Forecasts are first filtered to valid probabilities and deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow.functions.signals import Thresholds
from barflow.operators import backtest, screens
from barflow.operators.backtest import DEFAULT_CAPITAL, Tracks
from barflow.operators.bars import distinct_closes
from barflow.operators.outcomes import (
    FORECAST_KEY,
    MODEL_KEY,
    TRACK_KEY,
    labelled_closes,
    filter_valid_forecasts,
)
from barflow.operators.ranking import top_per_group
from barflow.operators.thresholds import sweep_thresholds, tune_thresholds
from barflow.sources.folders import output_folder, write_table
from barflow.sources.tables import read_table


def trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast's trade signal and whether it differs from the previous signal."""
    tracks = Tracks.of(
        filter_valid_forecasts(read_table(spark, data_dir, "forecasts")), TRACK_KEY
    )
    return tracks.traded().select(
        *FORECAST_KEY, "p_up", "signal", "previous_signal", "is_trade"
    )


def backtest_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    capital: float = DEFAULT_CAPITAL,
) -> DataFrame:
    """Write each track's positions, returns, equity and buy-and-hold benchmark to `ledger`."""
    forecasts_df = filter_valid_forecasts(read_table(spark, data_dir, "forecasts"))
    labels_df = labelled_closes(read_table(spark, data_dir, "price_bars"))
    ledger_df = backtest.ledger(
        Tracks.of(forecasts_df, TRACK_KEY, labels_df), capital=capital
    )
    return write_table(
        ledger_df, output_folder(spark, "backtest_ledger", out_dir), "ledger"
    )


def backtest_summary(
    spark: SparkSession,
    data_dir: str,
    buy_above: float = Thresholds.buy_above,
    sell_below: float = Thresholds.sell_below,
) -> DataFrame:
    """Summarize each track's total return, buy-and-hold return, excess return and trade count."""
    return backtest.summarize_performance(
        _load_priced_tracks(spark, data_dir), Thresholds(buy_above, sell_below)
    )


def strategy_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's exposure, volatility, and maximum drawdown versus buy-and-hold."""
    return backtest.compute_risk_metrics(_load_priced_tracks(spark, data_dir))


def position_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holding period of each position, with its duration and return."""
    return backtest.compute_holding_periods(_load_priced_tracks(spark, data_dir))


def portfolio_equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's daily equity across all its tracks, with a buy-and-hold benchmark."""
    return backtest.daily_equity(
        backtest.ledger(_load_priced_tracks(spark, data_dir)), MODEL_KEY
    )


def top_outperformers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return each model's top symbols, ranked by excess return over buy-and-hold."""
    summary_df = backtest_summary(spark, data_dir).filter(
        col("outperformance").isNotNull()
    )
    order_by = [F.round("outperformance", 6).desc(), "symbol"]
    return top_per_group(summary_df, MODEL_KEY, order_by, top).select(
        *MODEL_KEY,
        col("_rank").alias("rank"),
        "symbol",
        "strategy_pct",
        "buy_hold_pct",
        "outperformance",
        "trades",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean return and trade count for 25 pairs of buy and sell thresholds."""
    return sweep_thresholds(_load_priced_tracks(spark, data_dir), MODEL_KEY)


def threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each model's thresholds by hill climbing on mean return, in percentage-point steps."""
    return tune_thresholds(_load_priced_tracks(spark, data_dir), MODEL_KEY)


def crossover_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the two moving-average crossover rules as a model-free baseline."""
    return screens.compute_crossover_returns(read_table(spark, data_dir, "price_bars"))


def _load_priced_tracks(spark: SparkSession, data_dir: str) -> Tracks:
    closes_df = distinct_closes(read_table(spark, data_dir, "price_bars"))
    return Tracks.of(
        filter_valid_forecasts(read_table(spark, data_dir, "forecasts")),
        TRACK_KEY,
        closes_df,
    )
