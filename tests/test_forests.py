"""Test that forests learn a known signal, avoid test-set leakage, and are deterministic."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit
from barflow.models.grouped import TASK_ROWS_SETTING, fit_groups, score_groups
from barflow.operators.dataset import MODEL_INPUTS
from barflow.plans import evaluation
from tests.comparing import assert_same_rows, pairwise_auc, run_reference_query
from tests.markets import START, series, write_tables


@pytest.fixture(scope="module")
def planted(spark):
    """Return random features with a constant `month`, labelled by the sign of `macd`."""
    pdf = pd.DataFrame(
        np.random.default_rng(0).normal(size=(1_200, 29)), columns=MODEL_INPUTS
    )
    pdf = pdf.assign(
        month=6.0,
        target=(pdf.macd > 0).astype("int32"),
        symbol=np.resize(["long", "long", "long", "short"], 1_200),
        ts=pd.date_range(START, periods=1_200).astype(str),
        split=np.where(pdf.index < 900, "train", "test"),
    )
    return spark.createDataFrame(pdf).withColumn("ts", col("ts").cast("timestamp_ntz"))


@pytest.fixture(scope="module")
def dataset(reversing_market):
    """Return the model rows from the reference SQL, with calendar and chronological splits."""
    model_dataset, calendar_split, chrono_split = (
        run_reference_query(name, reversing_market).to_pandas()
        for name in ("model_dataset", "calendar_split", "chrono_split")
    )
    return model_dataset.merge(calendar_split).merge(
        chrono_split.rename(columns={"split": "own_split"})
    )


def assert_scores_cover(scores, expected, auc_tolerance):
    """Assert that exactly the expected rows are scored, with AUC near the reversal baseline."""
    joined = scores.merge(expected, on=["symbol", "ts", "target"])
    assert len(joined) == len(scores) == len(expected)
    assert joined.p_up.between(0, 1).all()
    min_auc = pairwise_auc(joined.target, -joined.return_1d) - auc_tolerance
    assert pairwise_auc(joined.target, joined.p_up) >= min_auc > 0.6


def test_forests_are_independent_of_block_size_and_reusable_for_scoring(
    planted, configure
):
    baseline = fit_groups(planted, ["symbol"], keep=lit(True))
    scores = baseline.scores.toPandas()
    assert len(scores) == 300 and (scores.prediction == scores.target).mean() > 0.95
    assert set(baseline.ranked_importances().where("rank = 1").toPandas().feature) == {
        "macd"
    }

    # The groups have 900 and 300 rows.
    for max_task_rows in (899, 130):
        configure(TASK_ROWS_SETTING, max_task_rows)
        blockwise = fit_groups(planted, ["symbol"], keep=lit(True))
        assert_same_rows(blockwise.scores, baseline.scores, tolerance=0)
        assert sorted(blockwise.forests.collect()) == sorted(baseline.forests.collect())
    rescored = score_groups(
        baseline.forests, planted.where("split = 'test'"), ["symbol"]
    )
    assert_same_rows(rescored.select(*scores.columns), baseline.scores, tolerance=0)


def test_ensemble_minimizes_regularized_log_loss(spark, odd_market):
    scored = run_reference_query("scored_forecasts", odd_market).to_pandas()
    wide = scored.pivot(
        index=["symbol", "ts", "target"], columns="model_name", values="p_up"
    )
    samples = wide.index.to_frame(index=False).assign(
        n_models=wide.count(axis=1).to_numpy()
    )
    features = (wide - 0.5).fillna(0).assign(intercept=1.0).to_numpy()
    timestamps = np.unique(samples.ts)
    is_train = (samples.ts < timestamps[int(len(timestamps) * 0.8)]).to_numpy()
    x = features[is_train]
    y = samples.target[is_train].to_numpy()
    weights = np.zeros(features.shape[1])
    for _ in range(20_000):
        weights -= (x.T @ (1 / (1 + np.exp(-x @ weights)) - y) + weights) / len(x)
    expected = samples.assign(expected=1 / (1 + np.exp(-features @ weights)))[~is_train]
    actual = evaluation.ensemble_scores(spark, odd_market).toPandas()
    joined = actual.merge(expected)
    assert len(joined) == len(actual) == len(expected)
    np.testing.assert_allclose(joined.p_up, joined.expected, atol=1e-7)
