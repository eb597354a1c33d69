"""Jobs that evaluate logged forecasts against actual price moves.

Forecasts are deduplicated, and scored only if `p_up` is a valid probability and a matching bar
exists. A `p_up` above 0.5 predicts an up move; the symbol's next close gives the actual direction.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, size, trunc

from barflow.models import ensemble
from barflow.operators import metrics, roc
from barflow.operators.outcomes import (
    MODEL_KEY,
    TRACK_KEY,
    join_forecast_outcomes,
    labelled_closes,
    scored_forecasts,
)
from barflow.operators.splits import Timeline
from barflow.sources.folders import materialize
from barflow.sources.tables import read_table


def forecast_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast to its bar's close and actual direction, or report why it has none."""
    labels_df = labelled_closes(read_table(spark, data_dir, "price_bars"))
    return join_forecast_outcomes(read_table(spark, data_dir, "forecasts"), labels_df)


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy and exact ROC AUC per model and symbol."""
    return roc.evaluate(_load_scored_forecasts(spark, data_dir), TRACK_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support by class, with averages, per model and symbol."""
    return metrics.class_report(_load_scored_forecasts(spark, data_dir), TRACK_KEY)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's forecasts by actual and predicted direction across all symbols."""
    return metrics.confusion_rows(_load_scored_forecasts(spark, data_dir), MODEL_KEY)


def monthly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and the positive class rate per model and month."""
    month = trunc(col("ts").cast("date"), "month").alias("month_start")
    return (
        _load_scored_forecasts(spark, data_dir)
        .groupBy(*MODEL_KEY, month)
        .agg(
            count("*").alias("n"),
            metrics.accuracy().alias("accuracy"),
            avg("target").alias("up_share"),
        )
    )


def fold_accuracy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how accuracy varies across five consecutive folds, per model and symbol."""
    return metrics.accuracy_by_fold(_load_scored_forecasts(spark, data_dir), TRACK_KEY)


def signal_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and hit rate of each model's long and short signals."""
    return metrics.hit_rates(_load_scored_forecasts(spark, data_dir), MODEL_KEY)


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed up rates in ten equal-width probability bins."""
    return metrics.calibration(_load_scored_forecasts(spark, data_dir), MODEL_KEY)


def roc_curve_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve per model and symbol."""
    return roc.roc_curve(_load_scored_forecasts(spark, data_dir), TRACK_KEY)


def roc_curve_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC curve pooled across all symbols, for any number of scores."""
    return roc.roc_curve(_load_scored_forecasts(spark, data_dir), MODEL_KEY)


def roc_auc_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC pooled across all symbols."""
    return roc.evaluate(_load_scored_forecasts(spark, data_dir), MODEL_KEY).select(
        *MODEL_KEY,
        (col("tp") + col("fn")).alias("n_up"),
        (col("tn") + col("fp")).alias("n_down"),
        "roc_auc",
    )


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pooled AUC per model to within 0.001 from quantile sketches, for cheap monitoring."""
    return roc.approximate_auc(_load_scored_forecasts(spark, data_dir), MODEL_KEY)


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's pooled ROC curve at 101 points from quantile sketches, for charts."""
    return roc.approximate_roc_curve(_load_scored_forecasts(spark, data_dir), MODEL_KEY)


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weighted ensemble of all models on the training period and score the test period."""
    samples_df = materialize(
        ensemble.build_samples(_load_scored_forecasts(spark, data_dir))
    )
    split_filters = Timeline(samples_df).holdout()
    p_up = ensemble.Ensemble.fit(samples_df.filter(split_filters.train)).probability()
    return samples_df.filter(split_filters.test).select(
        "symbol", "ts", size("inputs").alias("n_models"), "target", p_up.alias("p_up")
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    labels_df = labelled_closes(read_table(spark, data_dir, "price_bars"))
    return scored_forecasts(read_table(spark, data_dir, "forecasts"), labels_df)
