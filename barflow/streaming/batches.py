"""Process the files of an input table in micro-batches."""

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from barflow.sources.folders import join_path, output_folder, scratch_scope
from barflow.sources.schemas import TABLE_SCHEMAS
from barflow.sources.stored import PartitionContents, Store
from barflow.sources.tables import read_table, table_path

FILES_PER_BATCH_SETTING = "spark.barflow.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1_000


def open_store(
    spark: SparkSession,
    job: str,
    out_dir: str | None,
    data_dir: str,
    largest_table: str,
) -> Store:
    """Open a streaming job's store, with a bucket count sized for its largest input table."""
    return Store.open(
        spark, output_folder(spark, job, out_dir), table_path(data_dir, largest_table)
    )


def process_new_files(
    store: Store,
    data_dir: str,
    table: str,
    build_updates: Callable[[DataFrame, int], dict[str, DataFrame | PartitionContents]],
) -> None:
    """Update `store` with all unprocessed files, blocking until they are done.

    `build_updates` takes a micro-batch and its ID, and returns the data for `Store.update`. An
    interrupted batch is replayed with the same rows and the same ID.
    """
    spark = store.spark
    _check_source(spark, data_dir, table)
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    # Use a glob so that the path can be either a single file or a folder.
    path_glob = table_path(
        re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir)), f"{{{table}}}"
    )
    stream_df = (
        spark.readStream.schema(TABLE_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        # By default a file is skipped if it is a week older than the newest one seen.
        .option("maxFileAge", "36500d")
        .parquet(path_glob)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            store.update(lambda: build_updates(batch_df, batch_id), batch_id)

    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", join_path(store.folder, "progress"))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _check_source(spark: SparkSession, data_dir: str, table: str) -> None:
    """Raise on a missing table or column, which a stream would silently read as empty or null."""
    try:
        read_table(spark, data_dir, table)
    except AnalysisException as error:
        is_empty_source = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_empty_source:
            raise
