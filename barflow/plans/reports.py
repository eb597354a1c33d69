"""Reports that combine evaluation metrics and backtest performance for logged forecasts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, isnull, lit, struct

from barflow.operators import backtest, roc
from barflow.operators.backtest import Tracks
from barflow.operators.metrics import confusion_rows
from barflow.operators.outcomes import (
    FORECAST_KEY,
    MODEL_KEY,
    TRACK_KEY,
    join_forecast_outcomes,
    labelled_closes,
    filter_valid_forecasts,
)
from barflow.operators.ranking import exact_median, with_global_row_numbers
from barflow.sources.folders import (
    leaves_no_scratch,
    materialize,
    output_folder,
    write_tables,
)
from barflow.sources.tables import read_table


@leaves_no_scratch
def report_tables_write(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each track's `confusion`, `roc` and `equity` chart data and return the counts written."""
    output_path = output_folder(spark, "report_tables_write", out_dir)
    scored_df, tracks = _load_scored_forecasts_and_tracks(spark, data_dir)
    reports = {
        "confusion": confusion_rows(scored_df, TRACK_KEY),
        "roc": roc.roc_curve(scored_df, TRACK_KEY),
        "equity": backtest.ledger(tracks).select(
            *FORECAST_KEY, "market_value", "strategy_value"
        ),
    }
    written_dfs = [
        df.select(lit(name).alias("report"), *TRACK_KEY)
        for name, df in write_tables(reports, output_path).items()
    ]
    return (
        reduce(DataFrame.unionByName, written_dfs)
        .groupBy("report", *MODEL_KEY)
        .agg(count("*").alias("n_rows"), count_distinct("symbol").alias("n_symbols"))
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by mean per-symbol AUC, so symbols with many forecasts don't dominate."""
    scored_df, tracks = _load_scored_forecasts_and_tracks(spark, data_dir)
    performance_df = backtest.summarize_performance(tracks).select(
        *TRACK_KEY, "outperformance"
    )
    per_track_df = materialize(
        roc.evaluate(scored_df, TRACK_KEY).join(performance_df, list(TRACK_KEY))
    )
    per_model_df = (
        per_track_df.groupBy(*MODEL_KEY)
        .agg(
            count("*").alias("n_symbols"),
            avg("accuracy").alias("mean_accuracy"),
            avg("roc_auc").alias("mean_auc"),
        )
        .join(
            exact_median(per_track_df, MODEL_KEY, "outperformance"),
            list(MODEL_KEY),
            "left",
        )
        .withColumnRenamed("median", "median_outperformance")
    )
    sort_key = struct(isnull("mean_auc"), -F.round("mean_auc", 9), *MODEL_KEY)
    ranked_df = with_global_row_numbers(
        per_model_df.withColumn("standing", sort_key), "standing"
    )
    return ranked_df.select(
        col("position").cast("int").alias("rank"), *per_model_df.columns
    )


def _load_scored_forecasts_and_tracks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Tracks]:
    """Load the scored forecasts and the backtest tracks from a single join to the bars."""
    forecasts_df = filter_valid_forecasts(read_table(spark, data_dir, "forecasts"))
    labels_df = labelled_closes(read_table(spark, data_dir, "price_bars"))
    outcomes_df = materialize(
        join_forecast_outcomes(forecasts_df, labels_df).drop("prediction", "status")
    )
    return outcomes_df.filter(col("target").isNotNull()), Tracks.of(
        outcomes_df, TRACK_KEY
    )
