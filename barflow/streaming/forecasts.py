"""Streaming jobs that track model accuracy and strategy value as forecasts arrive.

Price bars are static. Each job writes the bar data it needs to a lookup table in its output
directory once, then queries that table in each micro-batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from barflow.operators.backtest import Tracks, resume_running_totals
from barflow.operators.bars import distinct_closes
from barflow.operators.metrics import is_right
from barflow.operators.outcomes import (
    FORECAST_KEY,
    MODEL_KEY,
    TRACK_KEY,
    labelled_closes,
    scored_forecasts,
    filter_valid_forecasts,
)
from barflow.operators.updates import rows_to_recompute, unseen_rows
from barflow.sources.folders import materialize
from barflow.sources.schemas import BAR_KEY
from barflow.sources.stored import Store, StoredTable
from barflow.sources.tables import read_table, table_path
from barflow.streaming.batches import process_new_files, open_store

_TRACK_KEY_DDL = "model_name string, symbol string"
SEEN_SCHEMA = f"{_TRACK_KEY_DDL}, ts timestamp_ntz"
DAILY_SCHEMA = "model_name string, day date, n bigint, n_right bigint"
TRACK_ROW_SCHEMA = (
    f"{SEEN_SCHEMA}, p_up double, close double, strategy_value double, trades bigint"
)
POSITION_SCHEMA = f"{_TRACK_KEY_DDL}, last_ts timestamp_ntz, signal int, strategy_value double, trades bigint"


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily accuracy per model in `daily`, counting late forecasts by event date.

    The keys of scored forecasts are stored in `seen` to deduplicate across micro-batches.
    """
    store = open_store(
        spark, "stream_forecast_accuracy", out_dir, data_dir, "price_bars"
    )
    labels = _open_bar_lookup_table(
        store, data_dir, "labels", "target int", labelled_closes
    )
    seen = store.table("seen", SEEN_SCHEMA, FORECAST_KEY)
    daily = store.table("daily", DAILY_SCHEMA, (*MODEL_KEY, "day"), time="day")

    def update_daily_counts(
        forecasts: DataFrame, _batch_id: int
    ) -> dict[str, DataFrame]:
        unseen_df = unseen_rows(seen, filter_valid_forecasts(forecasts))
        scored_df = materialize(scored_forecasts(unseen_df, labels.beside(forecasts)))
        batch_counts = scored_df.groupBy(
            *MODEL_KEY, col("ts").cast("date").alias("day")
        ).agg(count("*").alias("n"), count_if(is_right()).alias("n_right"))
        sum_exprs = [F.sum(name).alias(name) for name in ("n", "n_right")]
        daily_counts = (
            daily.beside(batch_counts)
            .unionByName(batch_counts)
            .groupBy(*daily.keys)
            .agg(*sum_exprs)
        )
        return {"seen": seen.upserted(scored_df), "daily": daily_counts}

    process_new_files(store, data_dir, "forecasts", update_daily_counts)
    return daily.read().withColumn("accuracy", col("n_right") / col("n"))


def stream_strategy_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest position, value and trade count per model and symbol in `positions`.

    `tracks` stores the running totals for every row, so a micro-batch only recomputes each track
    from its earliest new forecast onward.
    """
    store = open_store(spark, "stream_strategy_value", out_dir, data_dir, "price_bars")
    closes = _open_bar_lookup_table(
        store, data_dir, "closes", "close double", distinct_closes
    )
    tracks = store.table("tracks", TRACK_ROW_SCHEMA, FORECAST_KEY)
    positions = store.table("positions", POSITION_SCHEMA, TRACK_KEY, time=None)

    def update_positions(forecasts: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        unseen_df = unseen_rows(tracks, filter_valid_forecasts(forecasts))
        priced_df = materialize(
            unseen_df.join(closes.beside(forecasts), list(BAR_KEY), "left")
        )
        recompute_df = rows_to_recompute(tracks, priced_df, lead_in=1)
        is_resume_point = col("ts") == col("_last_intact")
        updated_df = materialize(
            resume_running_totals(Tracks.of(recompute_df, TRACK_KEY), is_resume_point)
        )
        latest_df = updated_df.groupBy(*TRACK_KEY).agg(
            F.max("ts").alias("last_ts"),
            *(
                max_by(name, "ts").alias(name)
                for name in ("signal", "strategy_value", "trades")
            ),
        )
        return {
            "tracks": tracks.upserted(updated_df),
            "positions": positions.upserted(latest_df),
        }

    process_new_files(store, data_dir, "forecasts", update_positions)
    return positions.read()


def _open_bar_lookup_table(
    store: Store,
    data_dir: str,
    name: str,
    column_ddl: str,
    transform: Callable[[DataFrame], DataFrame],
) -> StoredTable:
    return store.fixed_table(
        name,
        f"symbol string, ts timestamp_ntz, {column_ddl}",
        BAR_KEY,
        table_path(data_dir, "price_bars"),
        lambda: transform(read_table(store.spark, data_dir, "price_bars")),
    )
