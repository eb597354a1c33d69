"""Helpers for output and intermediate tables on the cluster's shared file system."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import partial, wraps
from typing import TypeVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from barflow.functions.names import quoted
from barflow.session import run_in_parallel

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SUCCESS_MARKER = "_SUCCESS"

# Write options for high-cardinality numeric data, which the default codec barely compresses.
COMPRESSION_OPTIONS = {"compression": "zstd"}

# Parquet is read one row group at a time, and by default only checks group size after 100 rows.
_LARGE_ROW_OPTIONS = {
    "parquet.block.size": str(2**23),
    "parquet.page.size.row.check.min": "1",
}

Job = TypeVar("Job", bound=Callable)

_scoped_scratch: ContextVar[list[str]] = ContextVar("scoped_scratch")


def join_path(folder: str, *parts: str) -> str:
    """Append path segments to `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local sessions fall back to the warehouse."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return folder or spark.conf.get("spark.sql.warehouse.dir")


def output_folder(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Return `out_dir` if given, otherwise a unique folder path named after the job."""
    return str(
        out_dir
        or join_path(shared_folder(spark), "barflow", f"{job}-{uuid.uuid4().hex}")
    )


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer that writes a success marker on completion."""
    writer = rows.write.format("parquet").option("partitionOverwriteMode", "static")
    for column, dtype in rows.dtypes:
        # Computed doubles rarely repeat, so dictionary encoding only slows down writes and reads.
        if dtype in ("float", "double", "array<double>"):
            column_path = (
                f"{column}.list.element" if dtype == "array<double>" else column
            )
            writer = writer.option(f"parquet.enable.dictionary#{column_path}", False)
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: str | Sequence[str] | None = None,
    **options: str,
) -> DataFrame:
    """Write `rows` as the Parquet table `name` in `folder`, and return the table read back.

    Overwrites any previous write of that table; the rest of the folder is untouched.
    """
    path = join_path(folder, name)
    parquet_writer(rows).save(
        path, mode="overwrite", partitionBy=partition_by, **options
    )
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*map(quoted, rows.columns)) if partition_by else stored_df


def write_new_table(
    rows: DataFrame, folder: str, name: str, **options: str
) -> DataFrame:
    """Like `write_table`, but fail if the table already exists."""
    path = join_path(folder, name)
    parquet_writer(rows).save(path, mode="errorifexists", **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables in parallel with `write_table`."""
    writes = [partial(write_table, df, folder, name) for name, df in tables.items()]
    spark = next(iter(tables.values())).sparkSession
    return dict(zip(tables, run_in_parallel(spark, writes)))


def materialize(rows: DataFrame, large_rows: bool = False, **options: str) -> DataFrame:
    """Write `rows` to a scratch table to avoid recomputing them in plans that reuse them.

    The table survives executor loss and allows column pruning on later reads. It gets a unique
    folder, which is deleted when the application ends or the enclosing `scratch_scope` exits.
    With `large_rows`, row groups are kept small so that a task reads only a few rows at a time.
    """
    folder = output_folder(rows.sparkSession, "scratch")
    _scoped_scratch.get([]).append(folder)
    options |= _LARGE_ROW_OPTIONS if large_rows else {}
    stored_df = write_new_table(rows, folder, "rows", **options)
    fs, hadoop_path = _locate(rows.sparkSession, folder)
    fs.deleteOnExit(hadoop_path)
    return stored_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that `materialize` created inside the block."""
    scratch_folders: list[str] = []
    token = _scoped_scratch.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in scratch_folders:
            fs, hadoop_path = _locate(spark, folder)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def leaves_no_scratch(job: Job) -> Job:
    """Wrap a job in a `scratch_scope`. Its result must read only tables that it has published."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs):
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging folder in `parent` and yield its name. It is deleted only on success."""
    name = f"_staged-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, join_path(parent, name))
    fs.mkdirs(hadoop_path)
    yield name
    fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or of all files under a folder, or 0 if the path is missing."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength() if exists(spark, path) else 0


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the stripped contents of a small text file, or an empty string if it is missing."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode().strip()


def write_note(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line text file to be read with `read_text_file`."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(f"{line}\n".encode())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains the success marker of a completed write."""
    return exists(spark, join_path(path, SUCCESS_MARKER))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for `path`; PySpark has no wrapper for either."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
