"""Jobs that ingest bars from the stored price history, downloaded files and later corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, when

from barflow.operators.bars import (
    DEFAULT_PERIOD,
    bar_quality,
    clean_bars,
    trailing_period,
)
from barflow.operators.ranking import first_per_group
from barflow.operators.requests import check_requests, requested_bars
from barflow.operators.restating import (
    adjust_for_corporate_actions,
    aggregate_daily_bars,
)
from barflow.operators.updates import (
    VERSION_DDL,
    history_versions,
    merged_versions,
    update_versions,
    with_keyless_updates,
)
from barflow.sources.folders import (
    leaves_no_scratch,
    materialize,
    output_folder,
    write_table,
)
from barflow.sources.history import (
    get_invalid_lines,
    get_valid_lines,
    parse_history_files,
    get_rejects,
)
from barflow.sources.runs import unmerged_rows
from barflow.sources.schemas import BAR_COLUMNS, BAR_DDL, BAR_KEY, TABLE_SCHEMAS
from barflow.sources.stored import Store
from barflow.sources.tables import read_table, table_path


def requested_bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full cleaned history of every requested symbol."""
    bars_df = read_table(spark, data_dir, "price_bars").select(*BAR_COLUMNS)
    return clean_bars(
        requested_bars(bars_df, read_table(spark, data_dir, "run_requests"))
    )


def trailing_period_bars(
    spark: SparkSession, data_dir: str, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """Load the cleaned bars of the lookback `period`, ending at the latest bar of any symbol."""
    bars_df = read_table(spark, data_dir, "price_bars").select(*BAR_COLUMNS)
    return clean_bars(trailing_period(bars_df, period))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample hourly and 24-hour market bars to daily bars for next-day forecasting."""
    return aggregate_daily_bars(read_table(spark, data_dir, "price_bars"))


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each price history for splits and dividends so they don't appear as price moves."""
    return adjust_for_corporate_actions(read_table(spark, data_dir, "price_bars"))


def request_bar_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request, apply its defaults and count the bars it would load."""
    requests_df = read_table(spark, data_dir, "run_requests")
    return check_requests(requests_df, read_table(spark, data_dir, "price_bars")).drop(
        "period"
    )


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each symbol's loaded bars and those with data quality issues that drop model rows."""
    return bar_quality(read_table(spark, data_dir, "price_bars"))


@leaves_no_scratch
def history_files_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest downloaded CSV histories into the `bars` table, routing invalid lines to `quarantine`.

    Overlapping bars are deduplicated by latest download, then highest file ID, then last line.
    Both tables are fully rewritten, so an interrupted run is safe to retry.
    """
    output_path = output_folder(spark, "history_files_ingest", out_dir)
    parsed_df = materialize(
        parse_history_files(read_table(spark, data_dir, "history_files"))
    )
    write_table(get_invalid_lines(parsed_df), output_path, "quarantine")
    order_by = [desc(col_name) for col_name in ("fetched_at", "file_id", "line_no")]
    bars_df = first_per_group(get_valid_lines(parsed_df), BAR_KEY, order_by)
    return write_table(bars_df.select(*BAR_COLUMNS, "file_id"), output_path, "bars")


def history_files_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid lines and empty files that need to be downloaded again."""
    return get_rejects(
        parse_history_files(read_table(spark, data_dir, "history_files"))
    )


def bars_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert bar updates into the stored `bars` table, keeping the latest version of each bar.

    Each run processes only the price history and update files not yet merged into its output
    directory, so both can arrive out of order, in batches or more than once. `action` records
    whether a bar was inserted, updated or kept relative to the price history. Updates with a
    missing key are written to `quarantine`.
    """
    output_path = output_folder(spark, "bars_upsert", out_dir)
    store = Store.open(spark, output_path, table_path(data_dir, "price_bars"))
    bars_table = store.table("bars", f"{BAR_DDL}, {VERSION_DDL}", BAR_KEY)
    quarantine_table = store.table(
        "quarantine", TABLE_SCHEMAS["bar_updates"], ["update_id"], "fetched_at"
    )
    with (
        unmerged_rows(spark, data_dir, "price_bars", output_path) as history_df,
        unmerged_rows(spark, data_dir, "bar_updates", output_path) as updates_df,
    ):
        versions_df = history_versions(history_df.select(*BAR_COLUMNS)).union(
            update_versions(updates_df)
        )
        store.update(
            lambda: {
                "bars": merged_versions(bars_table, versions_df),
                "quarantine": with_keyless_updates(quarantine_table, updates_df),
            }
        )
    action = (
        when(~col("in_history"), "inserted")
        .when(col("update_id").isNull(), "kept")
        .otherwise("updated")
    )
    return bars_table.read().select(*BAR_COLUMNS, "update_id", action.alias("action"))
