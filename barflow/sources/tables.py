"""Input table readers with schema validation."""

from collections.abc import Collection, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.sources.folders import join_path
from barflow.sources.schemas import TABLE_SCHEMAS, check_schema


def table_path(data_dir: str, table: str) -> str:
    """Return the path of `<table>.parquet`, which may be a single file or a folder."""
    return join_path(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and validate its schema, keeping duplicates, bad values and extra columns."""
    df = spark.read.parquet(table_path(data_dir, table))
    check_schema(df.schema, table)
    return df


def scan_bars(
    spark: SparkSession,
    path: str,
    symbols: Collection[str] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read bars from Parquet, ORC or CSV (with header) files, optionally filtered by symbol."""
    reader = spark.read.format(file_format)
    if file_format == "csv":
        reader = reader.schema(TABLE_SCHEMAS["price_bars"]).options(
            header=True, enforceSchema=False, mode="FAILFAST"
        )
    bars = reader.load(path)
    check_schema(bars.schema, "price_bars")
    return bars if symbols is None else bars.where(col("symbol").isin(list(symbols)))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has a known size and needs no Python worker to read."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
