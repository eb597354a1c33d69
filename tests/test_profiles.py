"""Test that rank-based feature statistics are exact without shuffling one row per value."""

import numpy as np
import pandas as pd
import pytest

from barflow.operators import profiles
from barflow.operators.blocks import BLOCK_ROWS_SETTING

FEATURE_COLUMNS = ("smooth", "echo", "tied", "flag", "wild", "constant")
NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def samples() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    signal, noise = rng.normal(size=(2, NUM_ROWS)).round(6)
    return pd.DataFrame(
        {
            "smooth": signal,
            "echo": (signal + noise).round(3),
            "tied": np.where(np.abs(noise) < 1, np.sign(noise) * 1e-12, signal),
            "flag": (signal > 1) * 1.0,
            "wild": (np.sign(noise) * np.exp(8 * signal)).round(),
            "constant": 0.1,
            "target": (signal + rng.normal(size=NUM_ROWS) > 0).astype("int32"),
            "symbol": "one",
            "ts": np.arange(NUM_ROWS),
        }
    )


def test_correlations_are_exact_with_bounded_shuffle(
    spark, samples, configure, executed_plans
):
    configure(BLOCK_ROWS_SETTING, 200)
    with executed_plans() as executed:
        actual = profiles.input_correlations(
            spark.createDataFrame(samples), FEATURE_COLUMNS
        ).toPandas()
    assert len(actual) == 15 and set(actual.n) == {NUM_ROWS}
    for method in ("pearson", "spearman"):
        corr_matrix = samples[list(FEATURE_COLUMNS)].round(8).corr(method)
        expected = [
            corr_matrix[a][b] for a, b in zip(actual.feature_a, actual.feature_b)
        ]
        np.testing.assert_allclose(actual[method], expected, atol=1e-12)
    assert executed.rows_shuffled < NUM_ROWS / 5


def test_auc_is_exact_with_bounded_shuffle(spark, samples, configure, executed_plans):
    configure(BLOCK_ROWS_SETTING, 200)
    with executed_plans() as executed:
        actual = profiles.input_auc(
            spark.createDataFrame(samples), FEATURE_COLUMNS
        ).toPandas()
    num_pos = int(samples.target.sum())
    rank_sums = (
        samples[list(FEATURE_COLUMNS)].round(8).rank()[samples.target == 1].sum()
    )
    expected = (rank_sums - num_pos * (num_pos + 1) / 2) / (
        num_pos * (NUM_ROWS - num_pos)
    )
    assert sorted(actual.feature) == sorted(FEATURE_COLUMNS) and set(actual.n) == {
        NUM_ROWS
    }
    np.testing.assert_allclose(actual.roc_auc, expected[actual.feature], rtol=1e-12)
    assert executed.rows_shuffled < NUM_ROWS / 5
