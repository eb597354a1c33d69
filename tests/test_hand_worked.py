"""Test jobs on small datasets with hand-computed expected results."""

from datetime import date
from math import nan
from statistics import stdev

import numpy as np
import pytest

from barflow.plans import backtests, datasets, evaluation, loading, reports, screens
from tests.markets import DAY, HOUR, START, make_forecasts, series, write_tables

# Monday, 26 June, so that seven daily bars extend into July.
MONDAY = START + 25 * DAY


def assert_rows(df, expected):
    actual = sorted(map(tuple, df.collect()), key=str)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected, key=str)):
        assert row == tuple(
            pytest.approx(x) if isinstance(x, float) else x for x in expected_row
        )


@pytest.fixture(scope="module")
def week(tmp_path_factory):
    """Write bars with returns of +10%, -10%, 0, +100%, -50% and +10% (labels 1 0 0 1 0 1 0).

    Model `sharp` signals long, short, flat, long, long, short, flat. `blunt` is always long.
    """
    bars = series("W", [100.0, 110.0, 99.0, 99.0, 198.0, 99.0, 108.9], MONDAY)
    forecasts = [
        *make_forecasts("sharp", bars, [0.95, 0.15, 0.55, 0.95, 0.65, 0.35, 0.45]) * 2,
        *make_forecasts("blunt", bars, [0.75] * 7),
        *make_forecasts(
            "unusable", [bars[0], {"symbol": "X", "ts": START}], [55.0, nan]
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("week"), price_bars=bars, forecasts=forecasts
    )


@pytest.fixture(scope="module")
def climb(tmp_path_factory):
    """Write bars with closes 1 to 59, then 58, and volume 100 (last bar 600): 11 model rows."""
    bars = [
        bar | {"volume": 100} for bar in series("C", [*map(float, range(1, 60)), 58.0])
    ]
    bars[-1]["volume"] = 600
    return write_tables(tmp_path_factory.mktemp("climb"), price_bars=bars)


def test_bar_quality(spark, tmp_path):
    bars = series("Q", [1.0, nan, 0.0, 2.0])
    bars[3] |= {"volume": 0, "high": 1.0}
    report = loading.bar_quality_report(
        spark, write_tables(tmp_path, price_bars=bars + bars[2:])
    )
    assert_rows(report, [("Q", 6, 4, START, START + 3 * DAY, 1, 1, 1, 1, True)])


def test_daily_bars(spark, tmp_path):
    bars = series(
        "D", [None, 3.0, 2.0, nan, None, 7.0, 8.0], START + 4 * HOUR, 6 * HOUR
    )
    bars[0] |= dict.fromkeys(["open", "high", "low"]) | {
        "stock_splits": 2.0,
        "dividends": 0.5,
    }
    bars[3] |= {"high": 9.0, "low": 1.0, "stock_splits": 3.0, "volume": None}
    bars[4] = {"symbol": "D", "ts": START + 9 * DAY}
    bars[5]["volume"] = 2**63 - 1
    volume = sum(bar["volume"] for bar in bars[:3])
    assert_rows(
        loading.daily_bars(spark, write_tables(tmp_path, price_bars=bars * 2)),
        [
            ("D", START, 3, 9, 1, 2, volume, 0.5, 6, 4),
            ("D", START + DAY, 7, bars[6]["high"], bars[5]["low"], 8, None, 0, 0, 2),
            ("D", START + 9 * DAY, *[None] * 7, 1),
        ],
    )


def test_adjusted_bars(spark, tmp_path):
    bars = [bar | {"volume": 10} for bar in series("A", [100.0, None, 45.0, 45.0])]
    bars[0]["dividends"], bars[3]["dividends"] = 1.0, 99.0
    bars[2] |= {"stock_splits": 2.0, "dividends": 5.0}
    actual = loading.adjusted_bars(spark, write_tables(tmp_path, price_bars=bars))
    assert_rows(
        actual.select("ts", "close", "volume", "split_factor", "price_factor"),
        [
            (START, 45.0, 20, 2, 0.45),
            (START + DAY, None, 20, 2, 0.45),
            (START + 2 * DAY, 45, 10, 1, 1),
            (START + 3 * DAY, 45, 10, 1, 1),
        ],
    )


def test_class_balance_and_split_sizes(spark, climb):
    assert_rows(
        datasets.class_balance(spark, climb), [("C", 11, 9, 2, 900 / 11, 200 / 11)]
    )
    assert_rows(
        datasets.split_sizes(spark, climb),
        [
            ("C", "train", 8, START + 49 * DAY, START + 56 * DAY, 1),
            ("C", "test", 3, START + 57 * DAY, START + 59 * DAY, 1 / 3),
        ],
    )


def test_audit_lists_features_missing_during_warm_up(spark, climb):
    audit = {
        row.position: row
        for row in datasets.incomplete_rows_audit(spark, climb).collect()
    }
    assert sorted(audit) == list(range(1, 50))
    assert {row.cause for row in audit.values()} == {"warm_up"}
    assert audit[20].missing == ["return_20d", "volatility_20d", "price_to_ma50"]
    assert audit[21].missing == audit[49].missing == ["price_to_ma50"]


def test_feature_auc_and_correlations_on_alternating_prices(spark, tmp_path):
    data_dir = write_tables(tmp_path, price_bars=series("Z", [10.0, 11.0] * 30))
    aucs = {
        row.feature: row[1:]
        for row in datasets.single_feature_auc(spark, data_dir).collect()
    }
    assert (aucs["return_1d"], aucs["return_2d"], aucs["month"]) == (
        (8, 0),
        (8, 0.5),
        (8, 0.5),
    )
    correlations = {
        row[:2]: row[2:]
        for row in datasets.feature_correlations(spark, data_dir).collect()
    }
    assert len(correlations) == 406 and correlations["return_1d", "return_2d"] == (
        8,
        None,
        None,
    )
    assert correlations["return_1d", "price_to_ma20"] == pytest.approx((8, 1, 1))


def test_feature_shift(spark, climb):
    shifts = {
        row[0]: row[1:]
        for row in datasets.train_test_feature_shift(spark, climb).collect()
    }
    train, test = [3, 4, 5, 6, 0, 1, 2, 3], [4, 5, 6]
    assert shifts["day_of_week"] == pytest.approx((3, stdev(train), 5, stdev(test), 1))
    assert shifts["month"] == (7, 0, 7, 0, None)


def test_snapshot_and_unusual_volume(spark, climb):
    volatility = stdev([*(1 / close for close in range(40, 59)), -1 / 59])
    ma_50 = (sum(range(11, 60)) + 58) / 50
    assert_rows(
        screens.latest_indicator_snapshot(spark, climb),
        [("C", START + 59 * DAY, 58, 0.45, volatility, 1300 / 14, 58 / ma_50)],
    )
    ratios = [1.0] * 40 + [600 / 125]
    expected = [
        ((START + i * DAY).date(), 1, "C", ratio) for i, ratio in enumerate(ratios, 19)
    ]
    assert_rows(screens.unusual_volume_top(spark, climb), expected)


def test_crossover_events_and_backtest(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, price_bars=series("X", [10.0] * 20 + [20.0, 4.0, 2.0, 5.0])
    )
    assert_rows(
        screens.crossover_events(spark, data_dir),
        [
            ("X", START + 20 * DAY, "ma5_ma20_cross", "up", 20, 12.0, 10.5),
            ("X", START + 22 * DAY, "ma5_ma20_cross", "down", 2, 9.2, 9.8),
        ],
    )
    assert_rows(
        backtests.crossover_rule_backtest(spark, data_dir),
        [
            ("X", "ma5_ma20_cross", -90.0, -50.0, 3),
            ("X", "ma20_ma50_cross", 0, -50.0, 1),
        ],
    )


def test_calendar_effects(spark, week):
    returns = [0.1, -0.1, 0.0, 1.0, -0.5, 0.1]
    by_weekday = [
        ("day_of_week", day, 1, int(ret > 0), ret) for day, ret in enumerate(returns)
    ]
    june, july = (5, 0.4, 0.1), (1, 1, 0.1)
    by_month_and_quarter = [
        ("month", 6, *june),
        ("month", 7, *july),
        ("quarter", 2, *june),
        ("quarter", 3, *july),
    ]
    assert_rows(
        screens.calendar_effects(spark, week), by_weekday + by_month_and_quarter
    )


def test_forecast_outcomes(spark, tmp_path):
    bars = series("O", [1.0, 2.0, nan])
    forecasts = make_forecasts(
        "m", [*bars, {"symbol": "o", "ts": START}], [0.5, 7.0, 0.9, 0.6]
    )
    data_dir = write_tables(tmp_path, price_bars=bars, forecasts=forecasts * 2)
    assert_rows(
        evaluation.forecast_outcomes(spark, data_dir).drop("model_name"),
        [
            ("O", START, 0.5, 0, 1, 1, "ok"),
            ("O", START + DAY, None, None, 2, 0, "bad_score"),
            ("O", START + 2 * DAY, 0.9, 1, None, 0, "ok"),
            ("o", START, 0.6, 1, None, None, "no_bar"),
        ],
    )


def test_accuracy_by_month_and_by_fold(spark, week):
    june, july = date(2023, 6, 1), date(2023, 7, 1)
    assert_rows(
        evaluation.monthly_accuracy(spark, week),
        [
            ("sharp", june, 5, 0.6, 0.4),
            ("sharp", july, 2, 0.5, 0.5),
            ("blunt", june, 5, 0.4, 0.4),
            ("blunt", july, 2, 0.5, 0.5),
        ],
    )
    assert_rows(
        evaluation.fold_accuracy_summary(spark, week),
        [
            ("sharp", "W", 1, [0, 1, 0, 0, 1], 0.4, 0.24**0.5),
            ("blunt", "W", 1, [0, 1, 0, 1, 0], 0.4, 0.24**0.5),
        ],
    )


def test_hit_rates_and_calibration(spark, week):
    assert_rows(
        evaluation.signal_hit_rates(spark, week),
        [
            ("sharp", 1, 3, 2, 3 / 7, 2 / 3),
            ("sharp", -1, 2, 1, 2 / 7, 0.5),
            ("sharp", 0, 2, 0, 2 / 7, None),
            ("blunt", 1, 7, 3, 1, 3 / 7),
        ],
    )
    assert_rows(
        evaluation.forecast_calibration(spark, week).filter("band >= 6"),
        [
            ("sharp", 6, 1, 0.65, 0, 0.65**2),
            ("sharp", 9, 2, 0.95, 1, 0.05**2),
            ("blunt", 7, 7, 0.75, 3 / 7, (3 * 0.25**2 + 4 * 0.75**2) / 7),
        ],
    )


def test_returns_risk_and_rankings(spark, week):
    """`sharp` returns +10%, +10%, 0, +100%, -50% and -10%: 8.9% in total, matching buy-and-hold."""
    returns = {
        "sharp": [0.1, 0.1, 0, 1, -0.5, -0.1],
        "blunt": [0.1, -0.1, 0, 1, -0.5, 0.1],
    }
    assert_rows(
        backtests.strategy_risk(spark, week),
        [
            ("sharp", "W", 5 / 7, 0.1, stdev(returns["sharp"]), 55.0, 50.0),
            ("blunt", "W", 1, 0.1, stdev(returns["blunt"]), 50.0, 50.0),
        ],
    )
    assert_rows(
        reports.model_leaderboard(spark, week),
        [(1, "sharp", 1, 4 / 7, 9 / 12, 0.0), (2, "blunt", 1, 3 / 7, 0.5, 0.0)],
    )
    sweep = (
        backtests.threshold_sweep(spark, week).filter("model_name = 'sharp'").collect()
    )
    by_thresholds = {row[1:3]: row[3:] for row in sweep}
    assert len(by_thresholds) == 25 and by_thresholds[0.6, 0.4] == pytest.approx(
        (1, 8.9, 6)
    )
    assert by_thresholds[0.65, 0.35] == pytest.approx((1, 142, 5))


def test_top_outperformers(spark, tmp_path):
    closes = {"UP": 120.0, "DOWN": 50.0, "ALSO": 50.0, "GONE": None}
    bars = [
        bar
        for symbol, close in closes.items()
        for bar in series(symbol, [100.0, close])
    ]
    data_dir = write_tables(
        tmp_path, price_bars=bars, forecasts=make_forecasts("m", bars, [0.1] * 8)
    )
    assert_rows(
        backtests.top_outperformers(spark, data_dir).drop("model_name"),
        [
            (1, "ALSO", 50, -50, 100, 1),
            (2, "DOWN", 50, -50, 100, 1),
            (3, "UP", -20.0, 20.0, -40.0, 1),
        ],
    )


@pytest.mark.parametrize("length", [1, 10])
def test_ensemble_handles_empty_or_single_class_training_set(spark, tmp_path, length):
    """With all-zero features only the intercept b matters; it converges to b = n * (1 - p)."""
    bars = series("R", [1.0 + i for i in range(length)])
    data_dir = write_tables(
        tmp_path, price_bars=bars, forecasts=make_forecasts("m", bars, [0.5] * 10)
    )
    (p_up,) = {
        row.p_up for row in evaluation.ensemble_scores(spark, data_dir).collect()
    }
    assert np.log(p_up / (1 - p_up)) == pytest.approx(int(0.8 * length) * (1 - p_up))
