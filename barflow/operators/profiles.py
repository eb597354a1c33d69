"""Profile the model inputs: distributions, drift and univariate predictive power."""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    shiftleft,
    spark_partition_id,
    stddev_samp,
    try_divide,
    when,
)

from barflow.functions.windows import SeriesWindow
from barflow.operators import rank_tasks
from barflow.operators.blocks import rows_per_block
from barflow.operators.dataset import MODEL_INPUTS, input_array, input_names
from barflow.operators.splits import TrainTestFilters
from barflow.sources.folders import materialize
from barflow.sources.tables import create_local_df

cloudpickle.register_pickle_by_value(rank_tasks)

DEFAULT_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# An input with a training standard deviation below this is constant up to rounding error.
MIN_DEVIATION = 1e-9

# Values equal to this many decimal places differ only by rounding error and are treated as ties.
TIED_DECIMALS = 8

# A ranking task holds either all inputs for a chunk of rows, or one value range of a single input.
_BLOCKS_PER_CHUNK = 4
_BLOCKS_PER_RANGE = 48


def input_auc(dataset: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Compute the exact ROC AUC of each input as a score. Values equal to eight decimals tie."""
    ranges = _group_by_range(*_compute_value_counts(dataset, inputs, paired=False))
    pair_counts = ranges.applyInArrow(rank_tasks.count_pairs, rank_tasks.PAIRS_SCHEMA)
    downs_below = F.sum("downs").over(SeriesWindow(("position",), ("range",)).earlier)
    concordant_pairs = col("pairs") + col("ups") * coalesce(downs_below, lit(0.0))
    ups, downs = F.sum("ups"), F.sum("downs")
    auc = try_divide(F.sum("pairs"), ups.cast("double") * downs)
    metrics = (
        pair_counts.withColumn("pairs", concordant_pairs)
        .groupBy("position")
        .agg((ups + downs).alias("n"), auc.alias("roc_auc"))
    )
    return _with_feature_names(metrics, inputs).select("feature", "n", "roc_auc")


def input_shift(
    dataset: DataFrame, split: TrainTestFilters, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute each input's mean and standard deviation on the train and test sets.

    `shift` is the change in the mean, measured in training standard deviations.
    """
    moments = [
        agg_func(when(col(subset), col("value"))).alias(f"{subset}_{name}")
        for subset in ("train", "test")
        for name, agg_func in (("mean", avg), ("std", stddev_samp))
    ]
    values = dataset.select(
        _explode_inputs(inputs), split.train.alias("train"), split.test.alias("test")
    )
    mean_diff = col("test_mean") - col("train_mean")
    train_std = col("train_std")
    return (
        input_names(dataset.sparkSession, inputs)
        .join(values.groupBy("position").agg(*moments), "position", "left")
        .withColumn("shift", when(train_std >= MIN_DEVIATION, mean_diff / train_std))
        .drop("position")
    )


def input_quantiles(
    dataset: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate each input's percentiles with mergeable sketches (rank error <= 1/`accuracy`)."""
    probabilities = [pct / 100 for pct in percentiles]
    sketches = (
        dataset.select(_explode_inputs(inputs))
        .groupBy("position")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", probabilities, accuracy).alias("found"),
        )
    )
    pairs = inline(arrays_zip(lit(list(percentiles)), "found")).alias(
        "pct", "quantile_value"
    )
    quantiles = _with_feature_names(sketches, inputs).select("feature", "n", pairs)
    return quantiles.select("feature", "pct", "n", "quantile_value")


def input_correlations(
    dataset: DataFrame, inputs: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations; null if either input is constant.

    Ranks are exact, and ties get their average rank. `dataset` is scanned once.
    """
    schema = (
        "feature_a string, feature_b string, n bigint, pearson double, spearman double"
    )
    chunks, row_count = _compute_value_counts(dataset, inputs, paired=True)
    if not row_count:
        return create_local_df(dataset.sparkSession, [], schema)
    ranks = _group_by_range(chunks, row_count).applyInArrow(
        rank_tasks.rank_pieces, rank_tasks.RANKS_SCHEMA
    )
    rank_moments = (
        chunks.select("chunk", "position", "places")
        .groupBy("chunk")
        .cogroup(ranks.groupBy("chunk"))
        .applyInArrow(rank_tasks.rank_moments, "moments binary")
    )
    pearson, spearman = (
        _correlation_matrix(df, len(inputs)) for df in (chunks, rank_moments)
    )
    pairs = [
        (inputs[a], inputs[b], row_count, pearson[a, b], spearman[a, b])
        for a, b in combinations(range(len(inputs)), 2)
    ]
    return create_local_df(dataset.sparkSession, pairs, schema)


def _correlation_matrix(chunks: DataFrame, num_inputs: int) -> np.ndarray:
    moments = chunks.select("moments").dropna().rdd.map(lambda row: row.moments)
    merged_moments = moments.treeReduce(partial(rank_tasks.add_moments, num_inputs))
    matrix = rank_tasks.correlation_matrix(num_inputs, merged_moments)
    return np.where(np.isnan(matrix), None, matrix)


def _compute_value_counts(
    dataset: DataFrame, inputs: Sequence[str], paired: bool
) -> tuple[DataFrame, int]:
    """Return the materialized `rank_tasks.tally_chunks` of complete rows, and their row count."""
    df = dataset.select(
        input_array(inputs).alias("inputs"), *([] if paired else ["target"])
    )
    chunk_rows = _BLOCKS_PER_CHUNK * rows_per_block(dataset.sparkSession, 0)
    count_values = partial(rank_tasks.tally_chunks, chunk_rows, TIED_DECIMALS, paired)
    chunk_id = shiftleft(spark_partition_id().cast("long"), 32) + col("chunk")
    chunks = df.mapInArrow(count_values, rank_tasks.CHUNKS_SCHEMA).withColumn(
        "chunk", chunk_id
    )
    chunks = materialize(chunks, large_rows=True)
    return chunks, chunks.filter("position = 0").agg(F.sum("size")).first()[0] or 0


def _group_by_range(chunks: DataFrame, row_count: int) -> GroupedData:
    """Slice value counts and group them by input and range. Bounds only affect load balancing."""
    num_bounds = (
        row_count
        // (_BLOCKS_PER_RANGE * rows_per_block(chunks.sparkSession, row_count))
        + 1
    )
    probabilities = [(i + 1) / (num_bounds + 1) for i in range(num_bounds)]
    quantiles = percentile_approx("mark", probabilities, 100 * num_bounds)
    bounds = (
        chunks.select("position", explode("marks").alias("mark"))
        .groupBy("position")
        .agg(array_distinct(quantiles).alias("bounds"))
    )
    value_counts = chunks.select("chunk", "position", "tally").join(
        broadcast(bounds), "position"
    )
    slices = value_counts.mapInArrow(rank_tasks.cut_tallies, rank_tasks.PIECES_SCHEMA)
    return slices.groupBy("position", "range")


def _explode_inputs(inputs: Sequence[str]) -> Column:
    return posexplode(input_array(inputs)).alias("position", "value")


def _with_feature_names(df: DataFrame, inputs: Sequence[str]) -> DataFrame:
    return df.withColumn("feature", get(lit(list(inputs)), "position"))
