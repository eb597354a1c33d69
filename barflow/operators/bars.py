"""Cleaning, period filtering and data quality metrics for bars."""

import re
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    make_ym_interval,
    trunc,
)

from barflow.functions.indicators import MovingAverages
from barflow.functions.numeric import finite_or_null
from barflow.functions.times import timestamp_ntz_lit
from barflow.operators.blocks import deduplicate_by_key
from barflow.sources.schemas import BAR_KEY, BAR_VALUES

DEFAULT_PERIOD = "3y"

# The longest sliding window: a shorter series has no bar with all its features.
WARM_UP_BARS = max(MovingAverages().lengths)


def nullify_non_finite(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in the price columns present in `bars`."""
    price_cols = [
        name for name, dtype in bars.dtypes if name in BAR_VALUES and dtype == "double"
    ]
    return bars.withColumns({name: finite_or_null(name) for name in price_cols})


def clean_bars(bars: DataFrame) -> DataFrame:
    """Replace non-finite values with null and deduplicate by bar key."""
    return deduplicate_by_key(nullify_non_finite(bars), BAR_KEY)


def distinct_closes(bars: DataFrame) -> DataFrame:
    """Return the key and close price of each cleaned, deduplicated bar."""
    return clean_bars(bars.select(*BAR_KEY, "close"))


def validate_period(period: str) -> None:
    """Raise unless `period` is a lookback such as '3y' or '6mo', or is 'ytd' or 'max'."""
    if not re.fullmatch(r"[1-9][0-9]{0,2}(y|mo)|ytd|max", period):
        raise ValueError(
            f"period must be like '3y' or '6mo', or 'ytd' or 'max', not {period!r}"
        )


def latest_time(bars: DataFrame) -> Column:
    """Return the latest bar timestamp across all symbols, used in place of the current time."""
    return timestamp_ntz_lit(bars.agg(F.max("ts").cast("string")).first()[0])


def in_trailing_months(months: Column, as_of: Column) -> Column:
    """Return whether `ts` is in the interval (`as_of` - `months`, `as_of`]."""
    return (col("ts") > as_of - make_ym_interval(months=months)) & (col("ts") <= as_of)


def trailing_period(
    bars: DataFrame, period: str = DEFAULT_PERIOD, as_of: datetime | str | None = None
) -> DataFrame:
    """Filter bars to the period ending at `as_of`, which defaults to the latest bar timestamp."""
    validate_period(period)
    end = latest_time(bars) if as_of is None else timestamp_ntz_lit(as_of)
    if period == "max":
        return bars.filter(col("ts") <= end)
    if period == "ytd":
        year_start = trunc(end.cast("date"), "year").cast("timestamp_ntz")
        return bars.filter(col("ts").between(year_start, end))
    months = int(period[:-2]) if period.endswith("mo") else 12 * int(period[:-1])
    return bars.filter(in_trailing_months(lit(months), end))


def bar_quality(bars: DataFrame) -> DataFrame:
    """Count each symbol's rows, distinct bars and the quality issues that reduce its model rows."""
    high = finite_or_null("high")
    low = finite_or_null("low")
    close = finite_or_null("close")
    volume = col("volume")
    checks = {
        "n_missing": high.isNull() | low.isNull() | close.isNull() | volume.isNull(),
        "n_zero_volume": volume == 0,
        "n_bad_close": close <= 0,
        "n_inverted": high < low,
    }
    per_bar = bars.groupBy(*BAR_KEY).agg(
        count("*").alias("copies"),
        *(bool_or(condition).alias(name) for name, condition in checks.items()),
    )
    return per_bar.groupBy("symbol").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_bars"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        *(count_if(name).alias(name) for name in checks),
        (count("*") < WARM_UP_BARS).alias("too_short"),
    )
