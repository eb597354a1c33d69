"""Streaming ingestion of price bars from raw rows, downloaded history files and corrections."""

from pyspark.sql import DataFrame, SparkSession

from barflow.operators.bars import clean_bars
from barflow.operators.updates import (
    VERSION_DDL,
    merged_versions,
    update_versions,
    with_keyless_updates,
)
from barflow.sources import history
from barflow.sources.folders import materialize, write_tables
from barflow.sources.schemas import BAR_DDL, BAR_KEY, TABLE_SCHEMAS
from barflow.streaming.batches import process_new_files, open_store

LOAD_REPORT_SCHEMA = (
    "symbol string, n_files bigint, n_useless bigint, n_good bigint, n_bad bigint,"
    " last_ts timestamp_ntz"
)


def stream_bars_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean incoming bars and load them into `bars`, deduplicating with no lateness limit."""
    store = open_store(spark, "stream_bars_ingest", out_dir, data_dir, "price_bars")
    bars = store.table("bars", BAR_DDL, BAR_KEY)

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        return {"bars": clean_bars(bars.beside(batch_df).unionByName(batch_df))}

    process_new_files(store, data_dir, "price_bars", ingest_batch)
    return bars.read()


def stream_bar_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each bar's latest version into `bars`; route updates missing a key to `quarantine`."""
    store = open_store(spark, "stream_bar_upserts", out_dir, data_dir, "bar_updates")
    bars = store.table("bars", f"{BAR_DDL}, {VERSION_DDL}", BAR_KEY)
    quarantine = store.table(
        "quarantine", TABLE_SCHEMAS["bar_updates"], ["update_id"], "fetched_at"
    )

    def upsert_batch(updates: DataFrame, _batch_id: int) -> dict[str, DataFrame]:
        return {
            "bars": merged_versions(bars, update_versions(updates)),
            "quarantine": with_keyless_updates(quarantine, updates),
        }

    process_new_files(store, data_dir, "bar_updates", upsert_batch)
    return bars.read().drop("in_history")


def stream_history_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming history files into `lines` and `quarantine`, with a load `report` per symbol.

    `lines` and `quarantine` are partitioned by batch ID, so a replayed batch overwrites its own
    output.
    """
    store = open_store(
        spark, "stream_history_files", out_dir, data_dir, "history_files"
    )
    report = store.table("report", LOAD_REPORT_SCHEMA, ["symbol"], time=None)

    def load_batch(files_df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        parsed_df = materialize(history.parse_history_files(files_df))
        partitions = {
            f"lines/batch={batch_id}": history.get_valid_lines(parsed_df),
            f"quarantine/batch={batch_id}": history.get_invalid_lines(parsed_df),
        }
        write_tables(partitions, store.folder)
        reports_df = report.beside(parsed_df).unionByName(
            history.build_load_report(parsed_df)
        )
        return {"report": history.merge_load_reports(reports_df)}

    process_new_files(store, data_dir, "history_files", load_batch)
    return report.read()
