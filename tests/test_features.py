"""Test indicators against hand-computed values, against pandas, and on edge-case series."""

from datetime import datetime
from math import nan

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    cos,
    desc,
    expr,
    lit,
    signum,
    sin,
    size,
    when,
)

from barflow.functions import indicators
from barflow.operators.blocks import (
    BLOCK,
    BLOCK_ROWS_SETTING,
    DEFAULT_BLOCK_ROWS,
    Blocks,
)
from barflow.operators.dataset import MODEL_INPUTS, has_all_inputs, model_rows
from barflow.operators.features import with_all_features, with_indicators
from tests.comparing import assert_same_rows
from tests.markets import (
    DAY,
    HOUR,
    START,
    shuffle_with_duplicates,
    make_df,
    series,
    generate_random_walk,
    write_tables,
)


def test_indicators_match_hand_computed_values(spark):
    input_columns = {
        "ts": [
            datetime(2024, *day)
            for day in ((3, 27), (3, 28), (4, 1), (4, 2), (4, 3), (4, 4))
        ],
        "high": [102, 126, 104, 100, 151, 140],
        "low": [98, 120, 96, 100, 130, 118],
        "close": [100, 125, 100, 100, 150, 120],
        "volume": [100, 200, 0, 0, 300, 150],
    }
    expected = {
        "return_1d": [None, 0.25, -0.2, 0, 0.5, -0.2],
        "return_cumsum_3d": [None, None, None, 0.05, 0.3, 0.3],
        "volume_ratio_3d": [None, None, 0, 0, 3, 1],
        "volume_change": [None, 1, -1, None, None, -0.5],
        "volatility_3d": [None, None, None, 0.225462, 0.360555, 0.360555],
        "true_range": [4, 26, 29, 0, 51, 32],
        "atr_3": [None, None, 19.666667, 18.333333, 26.666667, 27.666667],
        "rsi_3": [None, None, 50, 50, 66.666667, 62.5],
        "ma_3": [None, None, 108.333333, 108.333333, 116.666667, 123.333333],
        "ewm_3": [100, 116.666667, 107.142857, 103.333333, 127.419355, 123.650794],
        "bb_position": [None, None, 0.355662, 0.355662, 0.788675, 0.466887],
        "day_of_week": [2, 3, 0, 1, 2, 3],
        "quarter": [1, 1, 2, 2, 2, 2],
        "target": [1, 0, 0, 1, 0, 0],
    }
    short_indicators = [
        indicators.Returns(lags=(1,), sums=(3,)),
        indicators.Volume((3,)),
        indicators.Volatility((3,)),
        indicators.Ranges(3),
        indicators.RelativeStrength(3),
        indicators.MovingAverages((3,)),
        indicators.Macd(fast=3, slow=5, signal=2),
        indicators.BollingerBands(3),
        indicators.Calendar(),
        indicators.Direction(),
    ]
    bars = [
        dict(zip(input_columns, row), symbol="TINY")
        for row in zip(*input_columns.values())
    ]
    rows = (
        with_indicators(make_df(spark, "price_bars", bars), short_indicators)
        .orderBy("ts")
        .collect()
    )
    for name, values in expected.items():
        assert [row[name] for row in rows] == pytest.approx(values, abs=1e-6), name


@pytest.fixture(scope="module")
def edges(spark):
    """Return a pandas DataFrame of features per edge-case symbol, indexed by 1-based position."""
    missing_close = series("hole", generate_random_walk(150, 1))
    zero_volume = series("zero_volume", generate_random_walk(80, 2))
    missing_close[69]["close"], zero_volume[59]["volume"] = nan, 0
    extreme = generate_random_walk(400, 5)
    extreme[100:102], extreme[200:203] = [1.7e308, 1.7e308], [1e-200, 1e-30, 1e150]
    bars = [
        *missing_close,
        *zero_volume,
        *series("rising", [10.0 + i for i in range(60)]),
        *series("falling", [90.0 - i for i in range(60)]),
        *series("flat", [0.1] * 60),
        *series("too_short", generate_random_walk(49, 3)),
        *series("just_enough", generate_random_walk(50, 4)),
        *series("extreme", extreme),
    ]
    features = with_all_features(make_df(spark, "price_bars", bars)).withColumns(
        {
            "complete": has_all_inputs(),
            "n_inputs": size(array_compact(array(*MODEL_INPUTS))),
        }
    )
    groups = features.orderBy("ts").toPandas().groupby("symbol")
    return {symbol: pdf.set_index(np.arange(1, len(pdf) + 1)) for symbol, pdf in groups}


def test_rsi_reaches_bounds_on_monotonic_series(edges):
    assert edges["rising"].rsi_14.loc[:13].isna().all()
    assert set(edges["rising"].rsi_14.loc[14:]) == {100}
    assert set(edges["falling"].rsi_14.loc[14:]) == {0}


def test_constant_series_has_no_rounding_error(edges):
    flat = edges["flat"].loc[21:]
    assert flat.rsi_14.isna().all() and flat.bb_position.isna().all()
    assert set(flat[["bb_lower", "bb_middle", "bb_upper"]].to_numpy().flat) == {0.1}
    assert set(
        flat[["ma5_ma20_cross", "ma20_ma50_cross", "volatility_20d"]].to_numpy().flat
    ) == {0}


@pytest.mark.parametrize(
    ("symbol", "positions"),
    [
        ("rising", [*range(50, 61)]),
        ("flat", []),
        ("too_short", []),
        ("just_enough", [50]),
        ("zero_volume", [*range(50, 61), *range(62, 81)]),
        ("hole", [*range(50, 70), *range(120, 151)]),
    ],
)
def test_complete_rows_are_at_expected_positions(edges, symbol, positions):
    assert edges[symbol].query("complete").index.tolist() == positions


def test_model_rows_are_exactly_those_with_all_inputs_finite(edges):
    for symbol, pdf in edges.items():
        finite_counts = np.isfinite(pdf[list(MODEL_INPUTS)]).sum(axis=1)
        assert finite_counts.tolist() == pdf.n_inputs.tolist(), symbol
        assert pdf.complete.equals(pdf.n_inputs == len(MODEL_INPUTS)), symbol


def test_macd_matches_pandas_on_long_series_with_long_gaps(spark, configure):
    configure(BLOCK_ROWS_SETTING, 1_500)
    closes = [None] * 3 + generate_random_walk(20_000, 6)
    for gap_start, gap_length in ((470, 20), (3_000, 300), (6_000, 2_500)):
        closes[gap_start : gap_start + gap_length] = [None] * gap_length
    bars = make_df(spark, "price_bars", series("long", closes, step=HOUR))
    actual = with_indicators(bars, [indicators.Macd()]).orderBy("ts").toPandas()
    close = pd.Series(closes)
    macd_line = close.ewm(span=12).mean() - close.ewm(span=26).mean()
    np.testing.assert_allclose(actual.macd, macd_line, rtol=0, atol=1e-11)
    np.testing.assert_allclose(
        actual.macd_signal, macd_line.ewm(span=9).mean(), rtol=0, atol=1e-11
    )


def test_sparse_series_is_split_into_bounded_blocks(spark, monkeypatch):
    """Block sizes stay bounded across segments with 10%, 1%, 0% and 10% non-null closes."""
    row_id = col("id")
    stride = (
        when(row_id < 200_000, 10)
        .when(row_id < 400_000, 100)
        .when(row_id >= 700_000, 10)
    )
    bars = spark.range(800_000).select(
        concat(lit("sparse"), signum(row_id + 1)).alias("symbol"),
        expr("timestamp_ntz'2020-01-01' + make_dt_interval(0, 0, 0, id)").alias("ts"),
        when(row_id % stride == 3, 100 + 10 * sin(row_id / 777) + cos(row_id)).alias(
            "close"
        ),
    )
    block_sizes, original_overlap = [], Blocks.overlap

    def overlap_spy(self, rows):
        block_sizes.extend(
            original_overlap(self, rows).groupBy(BLOCK).count().toPandas()["count"]
        )
        return original_overlap(self, rows)

    monkeypatch.setattr(Blocks, "overlap", overlap_spy)
    actual = (
        with_indicators(bars, [indicators.Macd()]).toArrow().sort_by("ts").to_pandas()
    )
    assert len(actual) == 800_000 and max(block_sizes) < 2 * DEFAULT_BLOCK_ROWS
    macd_line = actual.close.ewm(span=12).mean() - actual.close.ewm(span=26).mean()
    np.testing.assert_allclose(actual.macd, macd_line, rtol=0, atol=1e-10)
    np.testing.assert_allclose(
        actual.macd_signal, macd_line.ewm(span=9).mean(), rtol=0, atol=1e-10
    )


def test_stddev_keeps_precision_for_small_changes_in_large_prices(spark):
    closes = [5e8 + i % 7 / 64 for i in range(40)]
    bars = make_df(spark, "price_bars", series("dear", closes))
    last = (
        with_indicators(bars, [indicators.BollingerBands()]).orderBy(desc("ts")).first()
    )
    assert last.bb_upper - last.bb_middle == pytest.approx(
        2 * np.std(closes[-20:], ddof=1), 1e-5
    )


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    closes=st.lists(st.floats(0.01, 1e4), min_size=30, max_size=60),
    gaps=st.sets(st.integers(0, 29), max_size=2),
    length=st.integers(2, 24),
)
def test_rolling_windows_of_any_length_match_numpy(spark, closes, gaps, length):
    closes = [nan if i in gaps else close for i, close in enumerate(closes)]
    bars = make_df(spark, "price_bars", series("any", closes))
    actual = (
        with_indicators(bars, [indicators.BollingerBands(length)])
        .orderBy("ts")
        .toPandas()
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        [nan] * (length - 1) + closes, length
    )
    np.testing.assert_allclose(
        actual.bb_upper, windows.mean(axis=1) + 2 * windows.std(axis=1, ddof=1)
    )


def test_features_ignore_future_bars_other_symbols_row_order_and_duplicates(spark):
    base_bars = series("own", generate_random_walk(90, 7))
    future_bars = series("own", [7.0] * 9, START + 90 * DAY)
    mixed_bars = shuffle_with_duplicates(
        base_bars + future_bars + series("other", generate_random_walk(60, 8))
    )
    base_df, mixed_df = (
        model_rows(make_df(spark, "price_bars", bars))
        for bars in (base_bars, mixed_bars)
    )
    matched_df = mixed_df.join(base_df, ["symbol", "ts"], "left_semi")
    assert_same_rows(matched_df.drop("target"), base_df.drop("target"), tolerance=0)
