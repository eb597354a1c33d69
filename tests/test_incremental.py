"""Test that incremental updates match a full recompute, regardless of arrival order or restarts."""

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from barflow.cli import jobs
from barflow.plans.loading import bars_upsert
from barflow.sources.schemas import SchemaError
from barflow.streaming.ingest import stream_bars_ingest
from tests.comparing import assert_same_rows, run_reference_query
from tests.markets import DAY, START, make_df, make_edge_case_tables, write_tables


def split_into_three_batches(rows: list[dict]) -> list[list[dict]]:
    """Split rows into an earlier batch, a later batch, and late arrivals or duplicates."""
    sorted_rows = sorted(
        rows, key=lambda row: (row.get("ts") or START, row.get("fetched_at"))
    )
    on_time = [row for i, row in enumerate(sorted_rows) if i % 7]
    split_index = len(on_time) * 3 // 4
    return [on_time[:split_index], on_time[split_index:], sorted_rows[::7]]


@pytest.mark.parametrize("job", [stream_bars_ingest, bars_upsert])
def test_single_new_bar_avoids_full_state_scan(
    spark, data_root, tmp_path, executed_plans, job
):
    data_dir = write_tables(tmp_path, price_bars=[], bar_updates=[])
    out_dir = str(tmp_path / "out")
    history_path = data_root / "sf0.1" / "price_bars.parquet"
    (tmp_path / "price_bars.parquet" / "history.parquet").write_bytes(
        history_path.read_bytes()
    )
    initial_count = job(spark, data_dir, out_dir).count()
    latest = pd.read_parquet(history_path).nlargest(1, "ts").to_dict("records")[0]
    write_tables(
        tmp_path,
        part=1,
        price_bars=[latest | {"ts": latest["ts"] + pd.Timedelta("1s")}],
    )
    with executed_plans() as executed:
        result = job(spark, data_dir, out_dir)
    assert result.count() == initial_count + 1
    assert 0 < executed.rows_read < initial_count / 10


def test_stream_accepts_empty_directory_but_rejects_missing_table_or_column(
    spark, tmp_path
):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_bars_ingest(spark, str(tmp_path))
    table_dir = tmp_path / "price_bars.parquet"
    table_dir.mkdir()
    assert stream_bars_ingest(spark, str(tmp_path)).isEmpty()
    make_df(spark, "price_bars", []).drop("close").write.parquet(
        str(table_dir), mode="append"
    )
    with pytest.raises(SchemaError, match="close"):
        stream_bars_ingest(spark, str(tmp_path))


def run_with_out_of_order_updates(job, spark, tmp_path):
    """Run a job on the later updates, then on an overlapping batch of earlier updates.

    A few historical bars arrive late, in a new file for the second run. One of them has already
    been updated by then.
    """
    tables = make_edge_case_tables()
    late_keys = {("CALM", START + day * DAY) for day in (100, 200)} | {("ÉTÉ", START)}
    for part, fetch_hours in enumerate((range(3, 24), range(4))):
        bars = [
            row
            for row in tables["price_bars"]
            if ((row["symbol"], row["ts"]) in late_keys) == part
        ]
        updates = [
            row
            for row in tables["bar_updates"]
            if row["fetched_at"].hour in fetch_hours
        ]
        write_tables(tmp_path / "in", part, price_bars=bars)
        data_dir = write_tables(tmp_path / "in", bar_updates=updates)
        result = job(spark, data_dir, str(tmp_path / "out"))
    return result


def test_upsert_is_order_independent_and_idempotent(spark, odd_market, tmp_path):
    bars = run_with_out_of_order_updates(bars_upsert, spark, tmp_path)
    assert_same_rows(bars, run_reference_query("bars_upsert", odd_market))
    rerun_bars = bars_upsert(spark, odd_market, str(tmp_path / "out"))
    assert_same_rows(rerun_bars, run_reference_query("bars_upsert", odd_market))
    assert sorted(pd.read_parquet(tmp_path / "out" / "quarantine").update_id) == [7, 8]
