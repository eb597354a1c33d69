"""Partitioned Parquet tables that are updated incrementally and recover from failure at any point.

Tables are partitioned by month and symbol bucket, and any Parquet reader can read them. A batch
reads only the partitions that it affects, and dynamic partition overwrite replaces just those.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, month, pmod, year
from pyspark.sql.types import IntegerType, StructField, StructType

from barflow.session import SHUFFLE_CLEANUP_SETTING, enabled_by_default, run_in_parallel
from barflow.sources.folders import (
    SUCCESS_MARKER,
    join_path,
    exists,
    parquet_writer,
    read_text_file,
    scratch_scope,
    size_in_bytes,
    staging_folder,
    write_note,
    write_tables,
)
from barflow.sources.runs import files_digest
from barflow.sources.tables import create_local_df

# Partition columns: a month such as 202403, and the hash of a symbol modulo the number of buckets.
MONTH, BUCKET = "year_month", "symbol_bucket"

BUCKETS_SETTING = "spark.barflow.symbolBuckets"
_MIN_BUCKETS = 4
_INPUT_BYTES_PER_BUCKET = 2**33
_SMALL_STORE_BYTES = 2**28
# Files below this size are compacted whenever their partition is rewritten.
_SETTLED_FILE_BYTES = 2**22

# Marker files: the latest batch ID with its staging folder, and the last staging folder published.
_BEGUN, _FINISHED = "_begun", "_finished"


def year_month(time: Column | str) -> Column:
    """Return the `MONTH` partition value of a timestamp or date."""
    return year(time) * 100 + month(time)


class PartitionContents(NamedTuple):
    """New partition contents: `settled` rows are already partitioned; `loose` need a shuffle."""

    settled: DataFrame
    loose: DataFrame


@dataclass(frozen=True)
class StoredTable:
    """A table that is unique on `keys`, partitioned by the month of `time` and by symbol bucket.

    The month partition is omitted if `time` is None, and the bucket if `keys` has no symbol. The
    table is treated as empty until the `marker` file exists.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    time: str | None
    buckets: int
    marker: str

    @property
    def partitioning(self) -> dict[str, Column]:
        """Partition column expressions, keyed by column name."""
        columns = {MONTH: year_month(self.time)} if self.time else {}
        if "symbol" in self.keys:
            columns[BUCKET] = pmod(F.hash("symbol"), lit(self.buckets))
        return columns

    def is_new(self) -> bool:
        """Return True if no write has completed yet."""
        return not exists(self.spark, self.marker)

    def read(self, partition_filter: Column | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that match `partition_filter`."""
        if self.is_new():
            return create_local_df(self.spark, [], self.schema.toDDL())
        partition_fields = [
            StructField(name, IntegerType()) for name in self.partitioning
        ]
        df = self.spark.read.schema(
            StructType([*self.schema, *partition_fields])
        ).parquet(self.path)
        return (df if partition_filter is None else df.filter(partition_filter)).select(
            *self.schema.names
        )

    def beside(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the partitions that `df` affects. All others are pruned."""
        return self.read(self._folders_of(df))

    def contents_beside(self, df: DataFrame) -> PartitionContents:
        """Like `beside`, but separate out large files, which can be copied without a shuffle."""
        is_affected = self._folders_of(df)
        is_large = col("_metadata.file_size") >= _SETTLED_FILE_BYTES
        return PartitionContents(
            self.read(is_affected & is_large), self.read(is_affected & ~is_large)
        )

    def upserted(self, updates: DataFrame) -> DataFrame:
        """Return the affected partitions after upserting `updates`, which must be materialized."""
        unchanged_df = self.beside(updates).join(updates, list(self.keys), "left_anti")
        return unchanged_df.unionByName(updates.select(*self.schema.names))

    def write(self, partitioned_df: DataFrame) -> None:
        """Overwrite the affected partitions, or the whole table if no write has completed yet."""
        mode = "static" if self.is_new() else "dynamic"
        writer = parquet_writer(partitioned_df).option("partitionOverwriteMode", mode)
        writer.save(self.path, mode="overwrite", partitionBy=list(self.partitioning))

    def _folders_of(self, df: DataFrame) -> Column:
        if self.is_new():
            return lit(False)
        partition_expr = f"concat_ws('/', {', '.join(self.partitioning)})"
        # Safe to collect: the result is bounded by the number of months times buckets.
        partitions = (
            df.withColumns(self.partitioning)
            .selectExpr(partition_expr)
            .distinct()
            .collect()
        )
        literals = ", ".join(["NULL", *(f"'{name}'" for (name,) in partitions)])
        return expr(f"{partition_expr} IN ({literals})")


@dataclass(frozen=True)
class Store:
    """The tables that a job maintains in its folder. Supports only one writer at a time."""

    spark: SparkSession
    folder: str
    buckets: int
    is_small: bool
    tables: dict[str, StoredTable] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str, input_path: str) -> "Store":
        """Open a store. The first run fixes the bucket count by `BUCKETS_SETTING` or input size."""
        buckets_path = join_path(folder, "_buckets")
        input_bytes = size_in_bytes(spark, input_path)
        if not read_text_file(spark, buckets_path):
            default_buckets = max(_MIN_BUCKETS, input_bytes // _INPUT_BYTES_PER_BUCKET)
            write_note(
                spark,
                buckets_path,
                spark.conf.get(BUCKETS_SETTING, str(default_buckets)),
            )
        is_small = (
            input_bytes < _SMALL_STORE_BYTES
            and size_in_bytes(spark, folder) < _SMALL_STORE_BYTES
        )
        return cls(spark, folder, int(read_text_file(spark, buckets_path)), is_small)

    def table(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        time: str | None = "ts",
    ) -> StoredTable:
        """Register a table that `update` maintains."""
        self.tables[name] = self._described(name, schema, keys, time, _FINISHED)
        return self.tables[name]

    def fixed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        source_path: str,
        build: Callable[[], DataFrame],
    ) -> StoredTable:
        """Return a static lookup table, built once for the files at `source_path`."""
        name = join_path(name, f"from-{files_digest(self.spark, source_path)}")
        table = self._described(
            name, schema, keys, "ts", join_path(name, SUCCESS_MARKER)
        )
        if table.is_new():
            table.write(self._arranged(table, build()))
        return table

    def update(
        self,
        build_updates: Callable[[], dict[str, DataFrame | PartitionContents]],
        batch: int | None = None,
    ) -> None:
        """Overwrite the partitions that `build_updates` returns, in all registered tables or none.

        The first update writes in place. Later ones stage their rows before modifying any table,
        and after a failure the next update first finishes publishing them. Replaying the last
        `batch` ID does not apply it twice.
        """
        begun_path, finished_path = (
            join_path(self.folder, marker) for marker in (_BEGUN, _FINISHED)
        )
        is_initial_load = not exists(self.spark, finished_path)
        last_batch, _, staging_name = read_text_file(self.spark, begun_path).partition(
            " "
        )
        if staging_name and staging_name != read_text_file(self.spark, finished_path):
            self._publish(staging_name)
        if not is_initial_load and batch is not None and last_batch == str(batch):
            return
        if is_initial_load:
            with self._prepared(build_updates) as partitioned_dfs:
                self._write(partitioned_dfs)
            write_note(self.spark, begun_path, str(batch))
            write_note(self.spark, finished_path, "")
            return
        with staging_folder(self.spark, self.folder) as staging_name:
            with self._prepared(build_updates) as partitioned_dfs:
                write_tables(partitioned_dfs, join_path(self.folder, staging_name))
            write_note(self.spark, begun_path, f"{batch} {staging_name}")
            self._publish(staging_name)

    @contextmanager
    def _prepared(
        self, build_updates: Callable[[], dict]
    ) -> Iterator[dict[str, DataFrame]]:
        """Yield each table's rows for a single write, then clean up scratch and shuffle files."""
        with scratch_scope(self.spark), enabled_by_default(
            self.spark, SHUFFLE_CLEANUP_SETTING
        ):
            updates = build_updates()
            yield {
                name: self._arranged(self.tables[name], data)
                for name, data in updates.items()
            }

    def _arranged(
        self, table: StoredTable, data: DataFrame | PartitionContents
    ) -> DataFrame:
        """Add the partition columns, then cluster and sort the rows for writing.

        Rebalancing splits large partitions, but would coalesce a small store into a single task.
        """
        partition_cols = table.partitioning
        *partitioned_dfs, shuffle_df = (
            df.select(*table.schema.names).withColumns(partition_cols)
            for df in (data if isinstance(data, PartitionContents) else [data])
        )
        if self.is_small:
            shuffle_df = shuffle_df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        else:
            shuffle_df = shuffle_df.hint("rebalance", *partition_cols)
        return reduce(
            DataFrame.union, partitioned_dfs, shuffle_df
        ).sortWithinPartitions(*partition_cols, *table.keys)

    def _publish(self, staging_name: str) -> None:
        read_parquet = self.spark.read.parquet
        self._write(
            {
                name: read_parquet(join_path(self.folder, staging_name, name))
                for name in self.tables
            }
        )
        write_note(self.spark, join_path(self.folder, _FINISHED), staging_name)

    def _write(self, partitioned_dfs: dict[str, DataFrame]) -> None:
        writes = [
            partial(table.write, partitioned_dfs[name])
            for name, table in self.tables.items()
        ]
        run_in_parallel(self.spark, writes)

    def _described(
        self,
        name: str,
        schema: StructType | str,
        keys: Sequence[str],
        time: str | None,
        marker: str,
    ) -> StoredTable:
        spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        path = join_path(self.folder, name)
        marker = join_path(self.folder, marker)
        return StoredTable(
            self.spark, path, spark_schema, tuple(keys), time, self.buckets, marker
        )
