"""Grid search and tuning of buy and sell thresholds. Each search scans the tracks only once."""

from collections.abc import Sequence
from itertools import product

import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    rint,
    sequence,
    signum,
    struct,
    transform,
)

from barflow.functions.numeric import flag
from barflow.functions.signals import (
    Thresholds,
    compounded_return_pct,
    growth,
    is_trade,
    trade_signal,
)
from barflow.operators.backtest import Tracks

SWEEP_GRID = tuple(
    Thresholds(buy_above, sell_below)
    for buy_above, sell_below in product(
        (0.5, 0.55, 0.6, 0.65, 0.7), (0.3, 0.35, 0.4, 0.45, 0.5)
    )
)

# Thresholds are tuned in whole percentage points, at a margin of 0 to 50 on either side of 50%.
NEUTRAL_THRESHOLD_PCT = 50
# (buy, sell) threshold offsets. Ties resolve to the first entry, so the no-op is listed first.
NEIGHBOR_OFFSETS = ((0, 0), (-1, 0), (1, 0), (0, -1), (0, 1))


def sweep_thresholds(
    tracks: Tracks, keys: Sequence[str], grid: Sequence[Thresholds] = SWEEP_GRID
) -> DataFrame:
    """Compute the mean track return in percent and the trade count per group and threshold pair.

    Rows are exploded per pair right before partial aggregation, so the copies are never shuffled.
    """
    grid_sql = ", ".join(
        f"struct({pair.buy_above}D AS buy_above, {pair.sell_below}D AS sell_below)"
        for pair in dict.fromkeys(grid)
    )
    threshold_cols = (col("buy_above"), col("sell_below"))
    signal, previous_signal = (
        trade_signal(col(score_col), *threshold_cols)
        for score_col in ("p_up", "previous_p_up")
    )
    per_track_df = (
        tracks.rows.select("*", inline(expr(f"array({grid_sql})")))
        .groupBy(*tracks.keys, *threshold_cols)
        .agg(
            compounded_return_pct(previous_signal * col("market_return")).alias(
                "strategy_pct"
            ),
            count_if(is_trade(signal, previous_signal)).alias("trades"),
        )
    )
    return per_track_df.groupBy(*keys, *threshold_cols).agg(
        count("*").alias("n_symbols"),
        avg("strategy_pct").alias("mean_strategy_pct"),
        F.sum("trades").alias("trades"),
    )


def tune_thresholds(
    tracks: Tracks, keys: Sequence[str], buy_pct: int = 60, sell_pct: int = 40
) -> DataFrame:
    """Tune each group's thresholds by hill climbing until the mean return stops improving.

    Each step moves one threshold by one percentage point. A single aggregation precomputes the mean
    returns of all 51 x 51 pairs, so the search only does lookups and never rescans the tracks.
    """
    if not 0 <= sell_pct <= NEUTRAL_THRESHOLD_PCT <= buy_pct <= 100:
        raise ValueError(
            f"need 0 <= sell_pct <= 50 <= buy_pct <= 100, not {sell_pct}, {buy_pct}"
        )
    grid = list(
        product(range(NEUTRAL_THRESHOLD_PCT, 101), range(NEUTRAL_THRESHOLD_PCT, -1, -1))
    )

    def hill_climb(group_pdf: pd.DataFrame) -> pd.DataFrame:
        scores = dict(zip(grid, group_pdf["scores"].iloc[0].tolist()))
        path = [(buy_pct, sell_pct)]
        while True:
            buy, sell = path[-1]
            neighbors = [
                (buy + buy_offset, sell + sell_offset)
                for buy_offset, sell_offset in NEIGHBOR_OFFSETS
            ]
            best = max(
                (pair for pair in neighbors if pair in scores),
                key=lambda pair: round(scores[pair], 6),
            )
            if best == path[-1]:
                return group_pdf.drop(columns="scores").assign(
                    buy_pct=buy,
                    sell_pct=sell,
                    moves=len(path) - 1,
                    start_score=scores[path[0]],
                    final_score=scores[best],
                )
            path.append(best)

    surfaces_df = _score_surfaces(tracks, keys)
    result_ddl = (
        "buy_pct int, sell_pct int, moves int, start_score double, final_score double"
    )
    schema = f"{surfaces_df.select(*keys).schema.toDDL()}, {result_ddl}"
    return surfaces_df.groupBy(*keys).applyInPandas(hill_climb, schema)


def _score_surfaces(tracks: Tracks, keys: Sequence[str]) -> DataFrame:
    """Compute each group's mean track return in percent for every pair of buy and sell margins.

    Long returns depend only on the buy threshold and short returns only on the sell threshold, so
    a track's growth factor for any pair is the product of its long and short growth factors.
    """
    previous_p_up = col("previous_p_up")
    side = signum(previous_p_up - 0.5)
    nearest_pct = rint(previous_p_up * 100)
    n_margins_exceeded = F.abs(nearest_pct - NEUTRAL_THRESHOLD_PCT) + flag(
        side * (previous_p_up - nearest_pct / 100) > 0
    )
    per_track_df = (
        tracks.rows.groupBy(
            *tracks.keys, (side * n_margins_exceeded).cast("int").alias("conviction")
        )
        .agg(F.product(growth(side * col("market_return"))).alias("growth"))
        .groupBy(*tracks.keys)
        .agg(collect_list(struct("conviction", "growth")).alias("levels"))
    )

    def compute_growth_by_margin(direction: int) -> Column:
        def compound_growth(margin: Column) -> Column:
            traded_levels = F.filter(
                "levels", lambda level: level.conviction * direction > margin
            )
            return aggregate(
                traded_levels, lit(1.0), lambda acc, level: acc * level.growth
            )

        return transform(sequence(lit(0), lit(NEUTRAL_THRESHOLD_PCT)), compound_growth)

    def compute_returns_by_sell_margin(long_growth: Column) -> Column:
        return transform(
            "short", lambda short_growth: (long_growth * short_growth - 1) * 100
        )

    surface = flatten(transform("long", compute_returns_by_sell_margin))
    # Average as one vector so that threshold pairs with the same trades get bit-identical scores.
    return (
        per_track_df.withColumns(
            {"long": compute_growth_by_margin(1), "short": compute_growth_by_margin(-1)}
        )
        .groupBy(*keys)
        .agg(vector_to_array(Summarizer.mean(array_to_vector(surface))).alias("scores"))
    )
