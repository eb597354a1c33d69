"""Tests for per-series and market-wide holdout splits and cross-validation folds."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from barflow.operators.splits import (
    Timeline,
    approximate_cutoff,
    expanding_folds,
    split_by_series,
)
from tests.markets import DAY, START, make_df, series


def keys(spark, **lengths):
    bars = [
        bar
        for symbol, length in lengths.items()
        for bar in series(symbol, [1.0] * length)
    ]
    return make_df(spark, "price_bars", bars).select("symbol", "ts")


def sizes(df, *group_cols):
    return {row[:-1]: row[-1] for row in df.groupBy(*group_cols).count().collect()}


def test_split_sizes_and_fold_boundaries_for_three_year_series(spark, as_at_scale):
    split_df = split_by_series(keys(spark, years=703, single=1, few=7))
    assert sizes(split_df, "symbol", "split") == {
        ("years", "train"): 562,
        ("years", "test"): 141,
        ("few", "train"): 5,
        ("few", "test"): 2,
        ("single", "test"): 1,
    }
    folds = expanding_folds(split_df).groupBy("symbol", "fold", "role")
    assert set(
        map(tuple, folds.agg(F.min("position"), F.max("position")).collect())
    ) == {
        ("years", fold, *span)
        for fold, train_end in enumerate((97, 190, 283, 376, 469))
        for span in (("train", 1, train_end), ("test", train_end + 1, train_end + 93))
    }


def test_split_point_uses_double_precision(spark):
    assert (
        sizes(split_by_series(keys(spark, one=90), test_size=0.3), "split")[("train",)]
        == 62
    )


@pytest.mark.parametrize("test_size", [0, 1, -0.2, 20, float("nan")])
def test_rejects_invalid_test_size(spark, test_size):
    with pytest.raises(ValueError, match="test_size"):
        split_by_series(keys(spark, one=3), test_size=test_size)


def test_timeline_counts_distinct_timestamps_not_rows(spark, as_at_scale):
    df = keys(spark, long=100, early=30)
    timeline = Timeline(df)
    splits = [timeline.holdout(), *timeline.folds(timeline.training_length())]
    counts = df.agg(
        *(count_if(predicate) for split in splits for predicate in split)
    ).first()
    assert list(counts) == [110, 20, 30, 26, 56, 15, 71, 13, 84, 13, 97, 13]


def test_single_timestamp_goes_to_test_set_and_yields_no_folds(spark):
    df = keys(spark, first=1, second=1)
    timeline = Timeline(df)
    assert [df.where(predicate).count() for predicate in timeline.holdout()] == [0, 2]
    assert timeline.folds(timeline.length) == []


def test_approximate_cutoff_counts_rows_and_keeps_equal_timestamps_together(spark):
    df = keys(spark, **{f"s{i}": 100 * i for i in range(1, 21)}).repartition(5)
    timestamps = df.toPandas().ts
    result = approximate_cutoff(df).first()
    assert (result.n, result.n_train) == (
        len(timestamps),
        (timestamps <= result.cutoff_ts).sum(),
    )
    assert result.n_test == result.n - result.n_train
    assert (
        timestamps < result.cutoff_ts
    ).mean() <= 0.8001 and result.n_train / result.n >= 0.7999
    assert (result.cutoff_ts - START) % DAY == 0 * DAY
    assert approximate_cutoff(df.limit(0)).isEmpty()
