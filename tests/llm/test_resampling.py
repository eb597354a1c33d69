"""Tests that importance resampling keeps target-like documents and samples by weight."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from barflow.llm import jobs
from barflow.llm.resampling import ImportanceModel, resample
from barflow.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    with_clashing_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
SCORES_SCHEMA = "doc_id long, n_grams long, log_ratio double"


def test_log_ratio_matches_hand_computed_values(spark):
    target_df = documents(spark, [(1, "a b")])
    raw_df = documents(spark, [(1, "a b"), (2, "c")])
    model = ImportanceModel.fit(target_df, raw_df, buckets=10_000, prior_grams=2)
    raw_prob = 2 / 10_004
    expected = {
        1: (3, math.log((1 + 2 * raw_prob) / 5 / raw_prob)),
        2: (1, math.log(2 / 5)),
    }
    for row in model.score(raw_df).collect():
        assert (row.n_grams, row.log_ratio) == pytest.approx(expected[row.doc_id])


def test_gumbel_top_k_sample_is_weighted_and_reproducible(spark):
    scores_df = create_local_df(
        spark, [(n, 1, math.log(3) * (n % 2)) for n in range(40_000)], SCORES_SCHEMA
    )
    result = resample(scores_df, k=1_000, example_grams=1).toPandas()
    assert result.kept.sum() == 1_000
    assert result.gumbel_key[result.kept].min() > result.gumbel_key[~result.kept].max()
    assert (result.doc_id[result.kept] % 2).mean() == pytest.approx(0.75, abs=0.04)
    for seed, should_match in ((0, True), (1, False)):
        rerun = resample(
            scores_df.repartition(5), k=1_000, example_grams=1, seed=seed
        ).toPandas()
        assert (
            set(rerun.doc_id[rerun.kept]) == set(result.doc_id[result.kept])
        ) == should_match


@pytest.mark.parametrize(
    ("k", "kept"), [(0, []), (1, [1, 1]), (3, [1, 1, 2]), (9, [1, 1, 2])]
)
def test_handles_ties_and_boundary_sample_sizes(spark, k, kept):
    scores_df = create_local_df(
        spark, [(1, 5, 1.0), (1, 5, 1.0), (2, 5, 0.0), (3, 0, None)], SCORES_SCHEMA
    )
    assert (
        sorted(row.doc_id for row in resample(scores_df, k).collect() if row.kept)
        == kept
    )


def test_empty_target_rejects_only_blank_texts(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "a"), (None, "no id")]
    labels_df = with_clashing_columns(
        create_local_df(spark, [(4, None), (None, 1), (5, 0)], LABELS_SCHEMA)
    )
    actual = jobs.resample_by_quality_labels(
        documents(spark, rows), labels_df
    ).collect()
    assert len(actual) == len(rows)
    assert sorted(row.doc_id for row in actual if not row.kept) == [0, 1, 2, 3]
    assert (
        jobs.resample_by_quality_labels(documents(spark, []), labels_df).collect() == []
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [(n, generate_text(n, 5 + n)) for n in range(300)])
    labels_df = create_local_df(
        spark, [(n, 1) for n in range(0, 300, 3)], LABELS_SCHEMA
    )
    assert (
        jobs.resample_by_quality_labels(docs_df, labels_df).where("kept").count() == 300
    )


def test_selection_agrees_with_held_out_labels_on_sample_data(spark, samples):
    labels_df = jobs.read(spark, samples, "labels").where(col("doc_id") % 2 == 0)
    resampled_df = jobs.resample_by_quality_labels(
        jobs.read(spark, samples, "documents"), labels_df
    )
    kept_by_id = dict(resampled_df.select("doc_id", "kept").collect())
    held_out = [
        (doc_id, quality)
        for doc_id, quality in sample(samples, "labels", "doc_id", "quality")
        if doc_id % 2
    ]
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in held_out if quality]) >= 0.99
    )
    assert (
        np.mean([kept_by_id[doc_id] for doc_id, quality in held_out if not quality])
        <= 0.1
    )
