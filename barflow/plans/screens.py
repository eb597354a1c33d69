"""Market-wide screens based on technical indicators."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import screens
from barflow.sources.tables import read_table


def latest_indicator_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest close, with its momentum, volatility, RSI and trend position."""
    recent_closes_df = screens.get_recent_closes(
        read_table(spark, data_dir, "price_bars")
    )
    return screens.compute_latest_indicators(recent_closes_df)


def crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with a 5/20-bar or 20/50-bar moving-average crossover."""
    return screens.find_crossovers(read_table(spark, data_dir, "price_bars"))


def unusual_volume_top(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return each day's top symbols by volume relative to their own trailing 20 bars."""
    return screens.find_unusual_volume(read_table(spark, data_dir, "price_bars"), top)


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate next-bar up rates and returns by weekday, month and quarter."""
    return screens.aggregate_returns_by_calendar(
        read_table(spark, data_dir, "price_bars")
    )
