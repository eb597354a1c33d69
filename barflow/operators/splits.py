"""Chronological train/test splits, with no random shuffling and no gap between the two sets.

Each series can be split independently. A model shared by many series needs the same cutoff
timestamps for all of them to avoid temporal leakage; use `Timeline` for that.
"""

import math
from collections.abc import Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    percentile_approx,
    struct,
    when,
)

from barflow.functions.times import timestamp_ntz_lit
from barflow.operators.joins import join_lookup
from barflow.operators.ranking import with_row_numbers, with_global_row_numbers

DEFAULT_TEST_SIZE = 0.2
DEFAULT_FOLDS = 5

TRAIN = "train"
TEST = "test"


def train_fraction(test_size: float) -> float:
    """Validate `test_size` and return the fraction of the data used for training."""
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    return 1 - test_size


def split_by_series(
    df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    test_size: float | Column = DEFAULT_TEST_SIZE,
    fits_in_one_task: bool = False,
) -> DataFrame:
    """Add each row's `position` in its series, its `split`, and that split's size as `side_rows`.

    `df` is scanned several times, so materialize it first, unless every series is known to be
    small enough for a single task and `fits_in_one_task` is set.
    """
    return with_split_columns(
        with_row_numbers(df, keys, "ts", fits_in_one_task), test_size
    )


def split_like(
    df: DataFrame, split_df: DataFrame, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add the `split` from a `split_by_series` result to `df` by joining one cutoff per series."""
    series_key = struct(*keys).alias("_series")
    cutoffs_df = (
        split_df.filter(col("split") == TRAIN)
        .groupBy(series_key)
        .agg(F.max("ts").alias("_end"))
    )
    split_col = when(col("ts") <= col("_end"), TRAIN).otherwise(TEST).alias("split")
    joined_df = join_lookup(df.select("*", series_key), cutoffs_df, ["_series"], "left")
    return joined_df.select(*df.columns, split_col)


def with_split_columns(numbered_df: DataFrame, test_size: float | Column) -> DataFrame:
    """Add `split` and `side_rows` to rows already numbered by `with_row_numbers`."""
    train_ratio = (
        1 - test_size if isinstance(test_size, Column) else train_fraction(test_size)
    )
    n_total = col("position_total")
    n_train = floor(n_total * train_ratio)
    is_train = col("position") <= n_train
    split_cols = {
        "split": when(is_train, TRAIN).otherwise(TEST),
        "side_rows": when(is_train, n_train).otherwise(n_total - n_train),
    }
    return numbered_df.withColumns(split_cols).drop("position_total")


def fold_size(row_count_col: str, folds: int) -> Column:
    """Return the number of test rows per fold, given the column holding the series' row count."""
    if folds < 1:
        raise ValueError(f"there must be at least one fold, not {folds}")
    return expr(f"{row_count_col} div {folds + 1}")


def expanding_folds(
    split_df: DataFrame, folds: int = DEFAULT_FOLDS, final: int | None = None
) -> DataFrame:
    """Explode the training rows of `split_by_series` into one row per `fold`, with its `role`.

    The test windows are equally sized, and the last one ends where the training set does. Each fold
    trains on all rows before its window and omits those after it. A series needs more training
    rows than folds to get any. If set, `final` is the index of an extra fold that contains every
    row, with its `split` as its role.
    """
    window_size = fold_size("side_rows", folds)
    position = col("position")
    train_end = col("side_rows") - (folds - col("fold")) * window_size
    fold_ids = list(range(folds))
    is_in_fold = (
        (col("split") == TRAIN)
        & (window_size > 0)
        & (position <= train_end + window_size)
    )
    role = when(position <= train_end, TRAIN).otherwise(TEST)
    if final is not None:
        fold_ids.append(final)
        is_in_fold |= col("fold") == final
        role = when(col("fold") == final, col("split")).otherwise(role)
    exploded_df = split_df.withColumn("fold", explode(lit(fold_ids)))
    return exploded_df.filter(is_in_fold).withColumn("role", role)


class TrainTestFilters(NamedTuple):
    """Predicates on `ts` that select the training and test rows."""

    train: Column
    test: Column


class Timeline:
    """An ordered index of a dataset's distinct timestamps."""

    def __init__(self, df: DataFrame) -> None:
        self._times = with_global_row_numbers(df.select("ts").distinct(), "ts")

    @cached_property
    def length(self) -> int:
        return self._times.count()

    def training_length(self, test_size: float = DEFAULT_TEST_SIZE) -> int:
        """Return the number of distinct timestamps in the training set."""
        return math.floor(self.length * train_fraction(test_size))

    def split(self, df: DataFrame, test_size: float = DEFAULT_TEST_SIZE) -> DataFrame:
        """Add each row's 1-based `time_index` and its `split`."""
        index_df = self._times.select("ts", col("position").alias("time_index"))
        is_train = col("time_index") <= self.training_length(test_size)
        joined_df = join_lookup(df, index_df, ["ts"]).select(*df.columns, "time_index")
        return joined_df.withColumn("split", when(is_train, TRAIN).otherwise(TEST))

    def holdout(self, test_size: float = DEFAULT_TEST_SIZE) -> TrainTestFilters:
        """Return filters that select the same training and test sets as `split`, without a join."""
        (cutoff,) = self._moments([self.training_length(test_size)])
        return TrainTestFilters(
            col("ts") <= cutoff, cutoff.isNull() | (col("ts") > cutoff)
        )

    def folds(self, length: int, folds: int = DEFAULT_FOLDS) -> list[TrainTestFilters]:
        """Return expanding-window folds over the first `length` timestamps, or none if too few."""
        window_size = length // (folds + 1)
        if window_size == 0:
            return []
        cutoffs = self._moments(
            range(length - folds * window_size, length + 1, window_size)
        )
        ts = col("ts")
        return [
            TrainTestFilters(ts <= train_end, (ts > train_end) & (ts <= test_end))
            for train_end, test_end in zip(cutoffs, cutoffs[1:])
        ]

    def _moments(self, positions: Iterable[int]) -> list[Column]:
        """Return the timestamps at the given positions as literals, with null for position 0."""
        positions = list(positions)
        selected_df = self._times.filter(col("position").isin(positions))
        ts_by_position = dict(
            selected_df.select("position", col("ts").cast("string")).collect()
        )
        return [
            timestamp_ntz_lit(ts_by_position.get(position)) for position in positions
        ]


def approximate_cutoff(
    df: DataFrame, test_size: float = DEFAULT_TEST_SIZE, accuracy: int = 10_000
) -> DataFrame:
    """Return the cutoff timestamp holding out about `test_size` of the rows, and exact split sizes.

    Uses a quantile sketch to avoid a sort, with a relative rank error of at most 1/`accuracy`.
    `df` is scanned twice, so materialize it first.
    """
    cutoff = df.agg(
        percentile_approx("ts", train_fraction(test_size), accuracy)
    ).scalar()
    flagged_df = df.select("ts", (col("ts") <= cutoff).alias("trains"))
    return flagged_df.agg(
        count("*").alias("n"),
        F.max(when(col("trains"), col("ts"))).alias("cutoff_ts"),
        count_if("trains").alias("n_train"),
        count_if(~col("trains")).alias("n_test"),
    ).filter(col("n") > 0)
