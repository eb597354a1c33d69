"""Test that limiting storage, shuffles and row counting does not change the trained forests."""

import time
from contextlib import ExitStack
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from barflow.operators.dataset import MODEL_INPUTS
from barflow.operators.splits import TrainTestFilters
from barflow.session import SHUFFLE_CLEANUP_SETTING, enabled_by_default
from barflow.sources.folders import materialize
from tests.markets import HOUR, series, generate_random_walk, write_tables

NUM_ROWS = 20_000
# Each row takes an 8-byte hash plus one byte per feature.
DATASET_COPY_BYTES = (8 + len(MODEL_INPUTS)) * NUM_ROWS


def make_random_model_rows(spark, num_rows: int, num_partitions: int):
    """Generate random model rows whose label is mostly determined by the sign of `macd`."""
    feature_exprs = [
        f"float(randn({seed})) AS {name}" for seed, name in enumerate(MODEL_INPUTS)
    ]
    df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "'one' AS symbol", "id AS ts", *feature_exprs
    )
    return materialize(df.withColumn("target", expr("int(macd + randn(99) > 0)")))


def make_train_test_filters(train_size: int, test_size: int = 200) -> TrainTestFilters:
    return TrainTestFilters(
        col("ts") < train_size,
        col("ts").between(train_size, train_size + test_size - 1),
    )


@pytest.fixture(scope="module")
def dataset(spark):
    return make_random_model_rows(spark, NUM_ROWS, 2)


@pytest.fixture(scope="module")
def bars() -> list[dict]:
    histories = (
        series(f"S{seed}", generate_random_walk(NUM_ROWS // 10, seed), step=HOUR)
        for seed in range(10)
    )
    volumes = iter(np.random.default_rng(0).integers(1, 10**6, NUM_ROWS).tolist())
    return [bar | {"volume": next(volumes)} for history in histories for bar in history]


@pytest.fixture(scope="module")
def market(bars, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("market"), price_bars=bars)


def test_setting_stays_enabled_until_last_overlapping_context_exits(spark):
    with ExitStack() as first_context:
        first_context.enter_context(enabled_by_default(spark, SHUFFLE_CLEANUP_SETTING))
        with enabled_by_default(spark, SHUFFLE_CLEANUP_SETTING):
            first_context.close()
            assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is None
