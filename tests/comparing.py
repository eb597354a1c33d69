"""Helpers for order-independent table comparison and for running the jobs' reference SQL."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barflow import plain_sql
from barflow.sources.schemas import TABLE_SCHEMAS


def run_reference_query(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE TABLE {table} AS FROM read_parquet(?)", [str(files)]
                )
        return conn.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order.

    `tolerance` is both the absolute and the relative tolerance for floating-point values.
    """
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: NaN in place of null"
        else:
            assert actual_col.equals(expected_col), name


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def column(df: DataFrame, name: str, order_by: str = "ts") -> list:
    """Collect a column's values into a list, sorted by `order_by`."""
    return [row[name] for row in df.orderBy(order_by).collect()]


def pairwise_auc(target, scores) -> float:
    """Compute ROC AUC by comparing every pair of positive (up) and negative (down) examples."""
    target = np.asarray(target)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[target == 1], scores[target == 0])
    return (np.sign(score_diffs).mean() + 1) / 2


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
