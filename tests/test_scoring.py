"""Test metrics and backtests against known values, and tuning and sketches against brute force."""

from math import prod

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from barflow.functions.signals import Thresholds
from barflow.operators import backtest
from barflow.operators.backtest import Tracks
from barflow.plans.backtests import threshold_tuning
from barflow.plans.datasets import feature_quantiles_approx, split_cutoff_approx
from barflow.plans.evaluation import roc_auc_approx, roc_curve_approx
from barflow.sources.tables import create_local_df
from tests.comparing import column, run_reference_query
from tests.markets import DAY, START

KEY = ["symbol"]


def make_track_df(spark, closes, scores, targets=None, symbol="TINY", start=START):
    values = zip(closes, scores, targets or [0] * len(closes))
    rows = [(symbol, start + i * DAY, *row) for i, row in enumerate(values)]
    schema = "symbol string, ts timestamp_ntz, close double, p_up double, target int"
    return create_local_df(spark, rows, schema)


@pytest.fixture
def tiny(spark):
    """Return a track with tied scores, a score at each threshold, and a long-to-short reversal."""
    return make_track_df(
        spark,
        closes=[100, 125, 100, 110, 88, 110, 121, 121, 96.8, 72.6],
        scores=[0.9, 0.7, 0.7, 0.3, 0.6, 0.4, 0.5, 0.55, 0.2, 0.1],
        targets=[1, 0, 1, 0, 1, 1, 0, 0, 0, 0],
    )


def test_ledger_and_summary_match_hand_computed_values(tiny):
    tracks = Tracks.of(tiny, KEY)
    expected = {
        "signal": [1, 1, 1, -1, 0, 0, 0, 0, -1, -1],
        "strategy_return": [None, 0.25, -0.2, 0.1, 0.2, 0, 0, 0, 0, 0.25],
        "market_cumulative": [None, 1.25, 1, 1.1, 0.88, 1.1, 1.21, 1.21, 0.968, 0.726],
        "strategy_value": [100, 125, 100, 110, 132, 132, 132, 132, 132, 165],
    }
    rows = backtest.ledger(tracks, capital=100).orderBy("ts").collect()
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values), name
    assert backtest.summarize_performance(tracks).first()[1:] == pytest.approx(
        (10, 65, -27.4, 92.4, 4)
    )
    holding_returns = column(
        backtest.compute_holding_periods(tracks), "spell_return", "spell"
    )
    assert holding_returns == pytest.approx([0.1, 0.2, 0, 0.25])


def test_always_long_equals_buy_and_hold(tiny):
    summary = backtest.summarize_performance(
        Tracks.of(tiny, KEY), Thresholds(0, 0)
    ).first()
    assert (summary.outperformance, summary.trades) == (0, 1)


def test_short_squeeze_makes_equity_negative(spark):
    ledger = backtest.ledger(
        Tracks.of(make_track_df(spark, [100, 250, 125], [0.1, 0.9, 0.5]), KEY)
    )
    assert column(ledger, "strategy_cumulative") == [1, -0.5, -0.25]


def test_rejects_inverted_thresholds():
    with pytest.raises(ValueError, match="sell_below"):
        Thresholds(buy_above=0.4, sell_below=0.6)


def test_portfolio_value_keeps_precision_after_price_spike(spark):
    spike_df = make_track_df(spark, [1, 2.0**50, 1, 1], [0.9] * 4, symbol="SPIKE")
    late_df = make_track_df(spark, [3, 4], [0.9] * 2, symbol="LATE", start=START + DAY)
    ledger = backtest.ledger(Tracks.of(spike_df.unionAll(late_df), KEY)).withColumn(
        "fund", lit("all")
    )
    values = column(backtest.daily_equity(ledger, ["fund"]), "strategy_value", "day")
    assert values == pytest.approx([2e4, 2.0**50 * 1e4, 7e4 / 3, 7e4 / 3], rel=1e-12)


def test_threshold_tuning_matches_reference_hill_climb(spark, odd_market, as_at_scale):
    ledger = (
        run_reference_query("backtest_ledger", odd_market).to_pandas().sort_values("ts")
    )
    actual = {row[0]: row[1:] for row in threshold_tuning(spark, odd_market).collect()}
    assert set(actual) == set(ledger.model_name)
    assert max(num_steps for _, _, num_steps, _, _ in actual.values()) > 1
    for model, model_ledger in ledger.groupby("model_name"):
        assert actual[model] == pytest.approx(reference_hill_climb(model_ledger)), model


def reference_hill_climb(ledger):
    def score(thresholds):
        returns = []
        for _, pdf in ledger.groupby("symbol"):
            signal = (pdf.p_up > thresholds[0] / 100) * 1 - (
                pdf.p_up < thresholds[1] / 100
            ) * 1
            returns.append(
                100 * (prod(1 + (signal.shift() * pdf.market_return).fillna(0)) - 1)
            )
        return float(np.mean(returns))

    (buy, sell), num_steps = (60, 40), 0
    while True:
        neighbors = [(buy - 1, sell), (buy + 1, sell), (buy, sell - 1), (buy, sell + 1)]
        scores = {
            pair: round(score(pair), 6)
            for pair in neighbors
            if 0 <= pair[1] <= 50 <= pair[0] <= 100
        }
        if max(scores.values()) <= round(score((buy, sell)), 6):
            return buy, sell, num_steps, score((60, 40)), score((buy, sell))
        (buy, sell), num_steps = max(scores, key=scores.get), num_steps + 1


@pytest.fixture(scope="module")
def awkward_scores(spark):
    """Return scores for four models: uniform, within a 1e-9 range, tied, and class-imbalanced."""
    rng = np.random.default_rng(0)
    p_up = rng.random(40_000)
    target = (rng.random(40_000) < p_up).astype("int32")
    models = {
        "spread": (p_up, target),
        "squeezed": (0.5 + p_up * 1e-9, target),
        "tied": (np.round(p_up, 1), target),
        "rare": (p_up, target * (np.arange(40_000) < 7)),
    }
    model_pdfs = [
        pd.DataFrame({"model": name, "p_up": scores, "target": labels})
        for name, (scores, labels) in models.items()
    ]
    return spark.createDataFrame(pd.concat(model_pdfs)).repartition(6).checkpoint()


def assert_roc_within_tolerance(approx, exact, tolerance=0.001):
    approx = approx.sort_values("fpr_pct")
    exact = exact.sort_values("point")
    assert approx.fpr_pct.tolist() == list(range(101))
    assert approx.tpr.is_monotonic_increasing and approx.tpr.between(0, 1).all()
    assert approx.tpr.iloc[-1] == 1
    fpr = approx.fpr_pct / 100
    assert (
        approx.tpr >= np.interp(fpr - tolerance, exact.fpr, exact.tpr) - tolerance
    ).all()
    assert (
        approx.tpr <= np.interp(fpr + tolerance, exact.fpr, exact.tpr) + tolerance
    ).all()
