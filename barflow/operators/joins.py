"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from barflow.functions.names import quoted
from barflow.operators.blocks import rows_per_block
from barflow.sources.folders import materialize

BROADCAST_BYTES_SETTING = "spark.barflow.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_FIELD = 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that has few rows per join key and no map columns.

    The lookup table is broadcast if its estimated size is within the threshold. Otherwise both
    sides are shuffled, and each hot key of `df` is salted in proportion to its row count. `how` is
    'inner', 'left', 'left_semi' or 'left_anti'.
    """
    return join_materialized_lookup(df, materialize(lookup), keys, how)


def join_materialized_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `join_lookup`, but avoid rewriting a lookup table that is already materialized."""
    if _is_broadcastable(lookup):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, list(keys), how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small. For joins without key skew."""
    return broadcast(df) if _is_broadcastable(df) else df


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = df.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    return _size_in_bytes(df) <= int(threshold)


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on the DataFrame's in-memory size."""
    field_sizes = [
        _value_bytes(col(quoted(field.name)), field.dataType) for field in df.schema
    ]
    return df.agg(F.sum(sum(field_sizes) + _BYTES_PER_FIELD)).first()[0] or 0


def _value_bytes(value: Column, dtype: DataType) -> Column:
    size = lit(0).cast("long")
    if isinstance(dtype, (StringType, BinaryType)):
        size = octet_length(value).cast("long")
    elif isinstance(dtype, StructType):
        size = sum(
            (_value_bytes(value[field.name], field.dataType) for field in dtype), size
        )
    elif isinstance(dtype, ArrayType):
        size = aggregate(
            value, size, lambda acc, x: acc + _value_bytes(x, dtype.elementType)
        )
    return coalesce(size, lit(0)) + _BYTES_PER_FIELD


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key of `df` to spread it over several tasks."""
    key_counts = materialize(df.groupBy(*keys).count())
    block_size = rows_per_block(
        df.sparkSession, key_counts.agg(F.sum("count")).first()[0] or 0
    )
    # The block size grows with the table, so fewer than `MAX_BLOCKS` keys can exceed it.
    hot_keys = broadcast(
        key_counts.filter(col("count") > block_size).select(
            *keys, ceil(col("count") / block_size).alias("_salts")
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Unlike a random salt, a hash is deterministic across task retries. The partition ID separates
    # duplicate rows. Rows with a null join key never match, so they can go to any partition.
    hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
    row_hash = xxhash64(*hashable_cols, spark_partition_id())
    has_null_key = reduce(or_, map(isnull, keys))
    salted = df.join(hot_keys, keys, "left").select(
        *df.columns,
        when(has_null_key, row_hash).otherwise(pmod(row_hash, num_salts)).alias("_salt")
    )
    replicated_lookup = lookup.join(hot_keys, keys, "left").select(
        *lookup.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
