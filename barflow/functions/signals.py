"""Expressions that turn up-move probabilities into predictions, trade signals and returns."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, product, when


def is_probability(p_up: Column) -> Column:
    """Return whether a logged score is in [0, 1]; false for NaN."""
    return p_up.between(0.0, 1.0)


def predicted_direction(p_up: Column) -> Column:
    """Return 1 if `p_up` exceeds 0.5, otherwise 0, or null if it is null."""
    return (p_up > 0.5).cast("int")


def trade_signal(
    p_up: Column, buy_above: Column | float, sell_below: Column | float
) -> Column:
    """Return 1 (long), -1 (short), 0 (flat), or null for a null score. Thresholds are exclusive."""
    return (
        when(p_up > buy_above, 1).when(p_up < sell_below, -1).when(p_up.isNotNull(), 0)
    )


@dataclass(frozen=True)
class Thresholds:
    """Probability thresholds for taking a long or short position."""

    buy_above: float = 0.6
    sell_below: float = 0.4

    def __post_init__(self) -> None:
        if not self.sell_below <= self.buy_above:
            raise ValueError(f"sell_below must not exceed buy_above: {self}")

    def signal(self, p_up: Column) -> Column:
        return trade_signal(p_up, self.buy_above, self.sell_below)


def is_trade(signal: Column, previous_signal: Column) -> Column:
    """Return whether the position changes. The initial position counts, even if it is flat."""
    return ~signal.eqNullSafe(previous_signal)


def growth(period_return: Column) -> Column:
    """Return the growth factor `1 + period_return`, treating a null return as zero."""
    return coalesce(period_return + 1, lit(1.0))


def compounded_return_pct(period_return: Column) -> Column:
    """Aggregate period returns into a compounded total return, in percent."""
    return (product(growth(period_return)) - 1) * 100
