"""Technical indicators and labels for a bar series.

An indicator defines its columns in steps, each of which may reference columns from earlier steps.
`operators.features` evaluates each step for all selected indicators at once, so they share passes
over the sorted rows. Columns prefixed with an underscore are intermediates for later steps.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, month, quarter, weekday, when

from barflow.functions.numeric import finite_or_null, flag, safe_divide, relative_change
from barflow.functions.windows import (
    Columns,
    SeriesWindow,
    SlidingMean,
    SlidingStddev,
    SlidingSum,
    EwmSpec,
    ewm_memory,
)

Statistics = dict[str, SlidingSum]

# Tolerance relative to the slow moving average; smaller differences are floating-point error.
CROSS_TOLERANCE = 1e-12


class Indicator:
    """A group of columns computed from a bar and nearby bars. Steps run in the order below."""

    @property
    def history(self) -> int:
        """The lookback in bars, excluding any history needed by `smoothed`."""
        return 0

    def smoothed(self) -> tuple[EwmSpec, ...]:
        """Return specs for exponentially weighted means (EWMs) of the input columns."""
        return ()

    def neighbours(self, series: SeriesWindow) -> Columns:
        """Return lag and lead columns."""
        return {}

    def per_bar(self) -> Columns:
        """Return row-level expressions over the bar and its lag and lead columns."""
        return {}

    def sliding(self) -> Statistics:
        """Return sliding-window statistics over a fixed number of bars."""
        return {}

    def smoothed_again(self) -> tuple[EwmSpec, ...]:
        """Return EWM specs for computed columns that have no nulls after their first value."""
        return ()

    def derived(self) -> Columns:
        """Return columns derived from the statistics."""
        return {}


def _lagged_closes(series: SeriesWindow, *lags: int) -> Columns:
    return {f"_close_lag{lag}": series.previous("close", lag) for lag in lags}


def _returns(*lags: int) -> Columns:
    return {
        f"return_{lag}d": relative_change("close", f"_close_lag{lag}") for lag in lags
    }


@dataclass(frozen=True)
class Returns(Indicator):
    """Momentum: multi-bar returns and uncompounded sliding sums of one-bar returns."""

    lags: tuple[int, ...] = (1, 2, 5, 10, 20)
    sums: tuple[int, ...] = (5, 10)

    @property
    def history(self) -> int:
        return max((1, *self.lags, *self.sums))

    def neighbours(self, series: SeriesWindow) -> Columns:
        return _lagged_closes(series, *sorted({1, *self.lags}))

    def per_bar(self) -> Columns:
        return _returns(*sorted({1, *self.lags}))

    def sliding(self) -> Statistics:
        return {f"return_cumsum_{n}d": SlidingSum("return_1d", n) for n in self.sums}


@dataclass(frozen=True)
class Volume(Indicator):
    """Volume moving averages, the ratio of volume to each, and the one-bar volume change."""

    lengths: tuple[int, ...] = (5, 10, 20)

    @property
    def history(self) -> int:
        return max(1, max(self.lengths) - 1)

    def neighbours(self, series: SeriesWindow) -> Columns:
        return {"_volume_lag1": series.previous("volume")}

    def per_bar(self) -> Columns:
        return {"volume_change": relative_change("volume", "_volume_lag1")}

    def sliding(self) -> Statistics:
        return {f"volume_ma{n}": SlidingMean("volume", n) for n in self.lengths}

    def derived(self) -> Columns:
        return {
            f"volume_ratio_{n}d": safe_divide("volume", f"volume_ma{n}")
            for n in self.lengths
        }


@dataclass(frozen=True)
class Volatility(Indicator):
    """Sliding sample standard deviation of one-bar returns, not annualised."""

    lengths: tuple[int, ...] = (5, 10, 20)

    @property
    def history(self) -> int:
        return max(self.lengths)

    def neighbours(self, series: SeriesWindow) -> Columns:
        return _lagged_closes(series, 1)

    def per_bar(self) -> Columns:
        return _returns(1)

    def sliding(self) -> Statistics:
        return {f"volatility_{n}d": SlidingStddev("return_1d", n) for n in self.lengths}


@dataclass(frozen=True)
class Ranges(Indicator):
    """High-low range relative to the close, true range, and its simple moving average (ATR)."""

    length: int = 14

    @property
    def history(self) -> int:
        return self.length

    def neighbours(self, series: SeriesWindow) -> Columns:
        return _lagged_closes(series, 1)

    def per_bar(self) -> Columns:
        high = col("high")
        low = col("low")
        prev_close = col("_close_lag1")
        true_range = greatest(
            high - low, F.abs(high - prev_close), F.abs(low - prev_close)
        )
        return {
            "high_low_range": safe_divide(high - low, "close"),
            "true_range": finite_or_null(true_range),
        }

    def sliding(self) -> Statistics:
        return {f"atr_{self.length}": SlidingMean("true_range", self.length)}


@dataclass(frozen=True)
class RelativeStrength(Indicator):
    """RSI: recent gains as a percentage of gains plus losses. Null price changes count as zero."""

    length: int = 14

    @property
    def history(self) -> int:
        return self.length

    def neighbours(self, series: SeriesWindow) -> Columns:
        return _lagged_closes(series, 1)

    def per_bar(self) -> Columns:
        change = col("close") - col("_close_lag1")
        zero = lit(0.0)
        return {"_gain": greatest(zero, change), "_loss": greatest(zero, -change)}

    def sliding(self) -> Statistics:
        n = self.length
        return {
            f"_gains{n}": SlidingSum("_gain", n),
            f"_losses{n}": SlidingSum("_loss", n),
        }

    def derived(self) -> Columns:
        gains = col(f"_gains{self.length}")
        losses = col(f"_losses{self.length}")
        return {f"rsi_{self.length}": safe_divide(gains, gains + losses) * 100}


@dataclass(frozen=True)
class MovingAverages(Indicator):
    """Simple moving averages of the close, price-to-average ratios, and fast-above-slow flags."""

    lengths: tuple[int, ...] = (5, 20, 50)

    @property
    def history(self) -> int:
        return max(self.lengths) - 1

    @property
    def crosses(self) -> dict[str, tuple[str, str]]:
        """A mapping from each crossover flag column to its fast and slow average columns."""
        return {
            f"ma{fast}_ma{slow}_cross": (f"ma_{fast}", f"ma_{slow}")
            for fast, slow in pairwise(sorted(self.lengths))
        }

    def sliding(self) -> Statistics:
        return {f"ma_{n}": SlidingMean("close", n) for n in self.lengths}

    def derived(self) -> Columns:
        columns = {
            f"price_to_ma{n}": safe_divide("close", f"ma_{n}") for n in self.lengths
        }
        for name, (fast, slow) in self.crosses.items():
            columns[name] = flag(col(fast) - col(slow) > F.abs(slow) * CROSS_TOLERANCE)
        return columns


@dataclass(frozen=True)
class Macd(Indicator):
    """Fast and slow EWMs of the close, with the MACD line, signal line and histogram."""

    fast: int = 12
    slow: int = 26
    signal: int = 9

    @property
    def history(self) -> int:
        return ewm_memory(self.signal)

    def smoothed(self) -> tuple[EwmSpec, ...]:
        return tuple(
            EwmSpec(f"ewm_{span}", "close", span) for span in (self.fast, self.slow)
        )

    def per_bar(self) -> Columns:
        return {"macd": col(f"ewm_{self.fast}") - col(f"ewm_{self.slow}")}

    def smoothed_again(self) -> tuple[EwmSpec, ...]:
        return (EwmSpec("macd_signal", "macd", self.signal),)

    def derived(self) -> Columns:
        return {"macd_hist": col("macd") - col("macd_signal")}


@dataclass(frozen=True)
class BollingerBands(Indicator):
    """Bands `deviations` standard deviations around the moving average, and the close's %B."""

    length: int = 20
    deviations: float = 2.0

    @property
    def history(self) -> int:
        return self.length - 1

    def sliding(self) -> Statistics:
        return {
            "_band_mean": SlidingMean("close", self.length),
            "_band_stddev": SlidingStddev("close", self.length),
        }

    def derived(self) -> Columns:
        close = col("close")
        half_width = col("_band_stddev") * self.deviations
        # Constant closes have a stddev of exactly zero, but their mean may have rounding error.
        middle = when(col("_band_stddev") == 0, close).otherwise(col("_band_mean"))
        return {
            "bb_middle": middle,
            "bb_upper": middle + half_width,
            "bb_lower": middle - half_width,
            "bb_position": safe_divide(close - col("_band_mean"), half_width * 2) + 0.5,
        }


@dataclass(frozen=True)
class Calendar(Indicator):
    """Weekday (Monday is 0), month and quarter of the bar's timezone-naive timestamp."""

    def derived(self) -> Columns:
        return {
            "day_of_week": weekday("ts"),
            "month": month("ts"),
            "quarter": quarter("ts"),
        }


@dataclass(frozen=True)
class Direction(Indicator):
    """The next bar's return and a binary label: 1 if positive, 0 if negative, zero or null."""

    def neighbours(self, series: SeriesWindow) -> Columns:
        return {"_next_close": series.following("close")}

    def per_bar(self) -> Columns:
        return {"future_return": relative_change("_next_close", "close")}

    def derived(self) -> Columns:
        return {"target": flag(col("future_return") > 0)}
