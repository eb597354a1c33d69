"""Resample stored bars to daily frequency and adjust them for corporate actions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    max_by,
    min_by,
    product,
    struct,
    when,
)

from barflow.functions.numeric import finite_or_null, safe_divide
from barflow.operators.bars import clean_bars, nullify_non_finite
from barflow.operators.blocks import OWNED, Blocks
from barflow.sources.folders import materialize
from barflow.sources.schemas import BAR_COLUMNS, BAR_KEY

PRICE_COLUMNS = ("open", "high", "low", "close")


def aggregate_daily_bars(bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per symbol and calendar day; `n_bars` counts the distinct input bars.

    Nulls are ignored, and an aggregate is null if all of its inputs are null. Volume is also null
    if it overflows 64 bits.
    """

    def ts_if_not_null(name: str) -> Column:
        return when(isnotnull(name), col("ts"))

    split_ratio = product(when(col("stock_splits") > 0, col("stock_splits")))
    aggregations = {
        "open": min_by("open", ts_if_not_null("open")),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", ts_if_not_null("close")),
        "volume": F.sum(col("volume").cast("decimal(20)")).try_cast("long"),
        "dividends": finite_or_null(F.sum("dividends")),
        "stock_splits": when(
            count("stock_splits") > 0, finite_or_null(coalesce(split_ratio, lit(0.0)))
        ),
        "n_bars": count("*"),
    }
    day_start = col("ts").cast("date").cast("timestamp_ntz")
    return (
        clean_bars(bars.select(*BAR_COLUMNS))
        .groupBy("symbol", day_start.alias("day"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .withColumnRenamed("day", "ts")
    )


def adjust_for_corporate_actions(bars: DataFrame) -> DataFrame:
    """Deduplicate bars and back-adjust them for splits and dividends, adding both factors.

    `split_factor` is the product of all later split ratios. `price_factor` is the product of all
    later dividend factors divided by `split_factor`. A dividend factor is one minus the dividend
    as a fraction of the last positive close before it.
    """
    bars = nullify_non_finite(bars.select(*BAR_COLUMNS))
    blocks = Blocks.plan(bars, ["symbol"], "ts", lead_in=1)
    previous_close = col("previous_close")
    df = blocks.overlap(bars).withColumn(
        "previous_close", blocks.window.previous("close")
    )
    df = blocks.running_peaks(
        df.filter(OWNED),
        last_positive=when(previous_close > 0, struct("ts", previous_close)),
    )
    if blocks.cuts is not None:
        df = materialize(df)

    split_ratio = when(col("stock_splits") > 0, col("stock_splits")).otherwise(1.0)
    raw_factor = 1 - col("dividends") * split_ratio / col(
        "last_positive.previous_close"
    )
    dividend_factor = when(
        (col("dividends") > 0) & (raw_factor > 0), raw_factor
    ).otherwise(1.0)
    df = blocks.later_products(df, splits=split_ratio, after_dividends=dividend_factor)
    price_factor = safe_divide("after_dividends", "splits")
    return df.select(
        *BAR_KEY,
        *(
            finite_or_null(col(name) * price_factor).alias(name)
            for name in PRICE_COLUMNS
        ),
        finite_or_null(col("volume") * col("splits")).alias("volume"),
        finite_or_null("splits").alias("split_factor"),
        price_factor.alias("price_factor"),
    )
