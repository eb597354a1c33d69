"""Jobs that build, split, profile and audit the training dataset.

A model row is a bar that has all 29 features. Bars with missing features, due to indicator warm-up
or data quality issues, are excluded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from barflow.operators import profiles
from barflow.operators.dataset import (
    incomplete_rows,
    input_array,
    input_names,
    label_balance,
    model_labels,
    model_rows,
)
from barflow.operators.splits import (
    DEFAULT_FOLDS,
    DEFAULT_TEST_SIZE,
    Timeline,
    approximate_cutoff,
    expanding_folds,
    split_by_series,
    split_like,
)
from barflow.sources.folders import (
    COMPRESSION_OPTIONS,
    leaves_no_scratch,
    materialize,
    output_folder,
    write_table,
)
from barflow.sources.schemas import BAR_KEY
from barflow.sources.tables import read_table


def model_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the model rows, with their ordered feature columns and label, to `dataset`."""
    output_path = output_folder(spark, "model_dataset", out_dir)
    return write_table(
        _load_model_rows(spark, data_dir), output_path, "dataset", **COMPRESSION_OPTIONS
    )


def incomplete_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars excluded from the dataset, with the features each one is missing."""
    return incomplete_rows(read_table(spark, data_dir, "price_bars"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model row count and class distribution for each symbol."""
    return label_balance(_load_model_labels(spark, data_dir))


def chrono_split(
    spark: SparkSession, data_dir: str, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Split each symbol's model rows chronologically, holding out the latest rows for testing."""
    return split_by_series(
        _materialize_model_keys(spark, data_dir), test_size=test_size
    )


def split_sizes(
    spark: SparkSession, data_dir: str, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Compute the row count, time range and positive class rate per symbol and split."""
    labels_df = materialize(_load_model_labels(spark, data_dir))
    return (
        split_by_series(labels_df, test_size=test_size)
        .groupBy("symbol", "split")
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            avg("target").alias("up_share"),
        )
    )


def calendar_split(
    spark: SparkSession, data_dir: str, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Split all model rows at one cutoff, holding out `test_size` of the distinct timestamps."""
    keys_df = _materialize_model_keys(spark, data_dir)
    return Timeline(keys_df).split(keys_df, test_size)


def split_cutoff_approx(
    spark: SparkSession, data_dir: str, test_size: float = DEFAULT_TEST_SIZE
) -> DataFrame:
    """Estimate the cutoff timestamp that holds out `test_size` of all model rows, by row count."""
    return approximate_cutoff(
        materialize(_load_model_labels(spark, data_dir).select("ts")), test_size
    )


def time_series_folds(
    spark: SparkSession,
    data_dir: str,
    test_size: float = DEFAULT_TEST_SIZE,
    folds: int = DEFAULT_FOLDS,
) -> DataFrame:
    """Assign each symbol's training rows to expanding-window folds for walk-forward validation."""
    split_df = chrono_split(spark, data_dir, test_size)
    return expanding_folds(split_df, folds).select("symbol", "fold", "ts", "role")


@leaves_no_scratch
def design_matrix_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_size: float = DEFAULT_TEST_SIZE,
) -> DataFrame:
    """Write features and labels to `matrix`, partitioned by split, and feature names to `inputs`."""
    output_path = output_folder(spark, "design_matrix_export", out_dir)
    features = input_array().alias("features")
    vectors_df = _load_model_rows(spark, data_dir).select(*BAR_KEY, features, "target")
    split_df = split_like(vectors_df, chrono_split(spark, data_dir, test_size))
    write_table(input_names(spark).coalesce(1), output_path, "inputs")
    matrix_df = split_df.select(*BAR_KEY, "split", "features", "target")
    return write_table(matrix_df, output_path, "matrix", partition_by="split")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC over the market-wide training period."""
    return profiles.input_auc(_load_training_rows(spark, data_dir))


def train_test_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's mean shift between the market-wide training and test periods."""
    dataset_df = materialize(_load_model_rows(spark, data_dir))
    return profiles.input_shift(dataset_df, Timeline(dataset_df).holdout())


@leaves_no_scratch
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and rank correlations per feature pair over the market-wide training period."""
    return profiles.input_correlations(_load_training_rows(spark, data_dir))


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven approximate percentiles per feature over all model rows in a single pass."""
    return profiles.input_quantiles(_load_model_rows(spark, data_dir))


def _load_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_rows(read_table(spark, data_dir, "price_bars"))


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the model rows of the training period for single-pass use.

    Rereading the bars to find the cutoff avoids materializing every feature.
    """
    split_filters = Timeline(_load_model_labels(spark, data_dir)).holdout()
    return _load_model_rows(spark, data_dir).filter(split_filters.train)


def _load_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_labels(read_table(spark, data_dir, "price_bars"))


def _materialize_model_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(_load_model_labels(spark, data_dir).select(*BAR_KEY))
