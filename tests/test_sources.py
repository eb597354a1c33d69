"""Test schema validation, file ingestion, requests, and job output directories and tables."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from barflow.operators.bars import trailing_period
from barflow.operators.dataset import MODEL_INPUTS
from barflow.plans import backtests, datasets, reports
from barflow.plans.loading import history_files_ingest, request_bar_counts
from barflow.sources import stored
from barflow.sources.folders import materialize, scratch_scope, shared_folder
from barflow.sources.history import parse_history_files
from barflow.sources.schemas import SchemaError
from barflow.sources.stored import BUCKETS_SETTING, Store
from barflow.sources.tables import read_table, scan_bars, create_local_df
from tests.comparing import assert_same_rows, column, physical_plan
from tests.markets import (
    HEADER,
    HOUR,
    START,
    make_forecasts,
    make_df,
    series,
    generate_random_walk,
    write_tables,
)


def test_schema_error_lists_missing_and_mistyped_columns(spark, tmp_path):
    bars = make_df(spark, "price_bars", series("one", [1.0]))
    invalid_df = bars.drop("close").withColumn("volume", lit("many"))
    invalid_df.write.parquet(str(tmp_path / "price_bars.parquet"))
    with pytest.raises(
        SchemaError, match=r"close \(double\) is missing.*volume is string"
    ):
        read_table(spark, str(tmp_path), "price_bars")


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv"])
def test_symbol_filter_is_pushed_down_for_each_format(spark, tmp_path, file_format):
    expected = series("one", [1.5, None, 2.25])
    path = str(tmp_path / "bars")
    bars = make_df(spark, "price_bars", expected + series("two", [3.0]))
    bars.write.save(path, file_format, header=True)
    scanned = scan_bars(spark, path, ["one"], file_format)
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,one)]" in physical_plan(
        scanned
    )
    assert_same_rows(scanned, make_df(spark, "price_bars", expected))


def test_trailing_year_ending_on_leap_day_starts_after_feb_28(spark):
    cutoff = datetime(2023, 2, 28, 12)
    leap_day = datetime(2024, 2, 29, 12)
    rows = series("old", [1.0] * 2, cutoff, HOUR) + series("new", [1.0], leap_day)
    bars = make_df(spark, "price_bars", rows)
    assert column(trailing_period(bars, "1y"), "ts") == [cutoff + HOUR, leap_day]
    assert column(trailing_period(bars, "1y", as_of=cutoff), "ts") == [cutoff]
    with pytest.raises(ValueError, match="period"):
        trailing_period(bars, "three years")


@pytest.mark.parametrize(
    ("period", "first_day"),
    [
        ("1mo", (2024, 3, 1)),
        ("6mo", (2023, 10, 1)),
        ("ytd", (2024, 1, 1)),
        ("max", (2023, 6, 1)),
    ],
)
def test_trailing_period_bounds(spark, period, first_day):
    bars = make_df(spark, "price_bars", series("one", [1.0] * 400))
    timestamps = column(trailing_period(bars, period, as_of="2024-03-31"), "ts")
    assert (timestamps[0], timestamps[-1]) == (
        datetime(*first_day),
        datetime(2024, 3, 31),
    )


def test_request_statuses(spark, odd_market):
    statuses = column(request_bar_counts(spark, odd_market), "status", "request_id")
    assert statuses == ["ok"] * 8 + ["no_data"] * 3 + ["invalid"] * 12


def test_parser_enforces_strict_line_format(spark):
    # Synthetic lines, most of them deliberately malformed.
    expected_reasons = {
        "2024-02-29,1,2.5,-3,NaN,,0,0": None,
        "2024-02-29 23:59:59+14:00,,,,,999999999999999999,,": None,
        "2023-02-29,1,1,1,1,1,0,0": "bad_date",
        "2024-2-9,1,1,1,1,1,0,0": "bad_date",
        "2024-02-09+01:00,1,1,1,1,1,0,0": "bad_date",
        "2024-02-09T10:00:00,1,1,1,1,1,0,0": "bad_date",
        "2024-02-09 24:00:00,x,1,1,1,1,0,0": "bad_date",
        "2024-02-09,1.,1,1,1,1,0,0": "bad_number",
        "2024-02-09,+1,1,1,1,1,0,0": "bad_number",
        "2024-02-09, 1,1,1,1,1,0,0": "bad_number",
        '2024-02-09,"1",1,1,1,1,0,0': "bad_number",
        "2024-02-09,nan,1,1,1,1,0,0": "bad_number",
        "2024-02-09,1,1,1,1,-1,0,0": "bad_number",
        "2024-02-09,1,1,1,1,1000000000000000000,0,0": "bad_number",
        "2024-02-09,1,1,1,1,1,0,0\r": "bad_number",
        "2024-02-09,1,1,1,1,1,0,0 ": "bad_number",
        "2024-02-09,1,1,1,1,1,0,0,": "field_count",
        " ": "field_count",
    }
    content = "\r\n".join([HEADER, "", *expected_reasons]) + "\r"
    download = {"file_id": 1, "symbol": "one", "fetched_at": START, "content": content}
    parsed = parse_history_files(make_df(spark, "history_files", [download]))
    lines = parsed.orderBy("line_no").collect()
    assert {row.line: row.reason for row in lines} == expected_reasons
    assert [row.line_no for row in lines] == list(range(3, 3 + len(expected_reasons)))
    assert lines[0][-8:] == (datetime(2024, 2, 29), 1, 2.5, -3, None, None, 0, 0)
    assert (lines[1].ts, lines[1].volume) == (
        datetime(2024, 2, 29, 23, 59, 59),
        10**18 - 1,
    )


def test_ingest_is_idempotent_for_bars_and_quarantine(spark, odd_market, tmp_path):
    for _ in range(2):
        bars = history_files_ingest(spark, odd_market, str(tmp_path))
    assert column(bars.where("symbol = 'AAA'"), "close") == [1.8, 2]
    quarantine = spark.read.parquet(str(tmp_path / "quarantine"))
    assert dict(quarantine.groupBy("reason").count().collect()) == {
        "field_count": 3,
        "bad_date": 1,
        "bad_number": 2,
    }


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    def create_scratch_file():
        (uri,) = materialize(spark.range(1).coalesce(1)).inputFiles()
        return Path(urlparse(uri).path)

    unscoped = create_scratch_file()
    with scratch_scope(spark):
        scoped = create_scratch_file()
        assert (
            scoped.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scoped.exists()
        )
    assert unscoped.exists() and not scoped.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_falls_back_to_warehouse_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/w"}, sparkContext=context
    )
    assert shared_folder(session) == "file:/w"


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (datasets.model_dataset, ["dataset"]),
        (datasets.design_matrix_export, ["matrix"]),
        (backtests.backtest_ledger, ["ledger"]),
        (reports.report_tables_write, ["confusion", "roc", "equity"]),
    ],
)
def test_rerun_overwrites_tables_and_cleans_up_scratch_files(
    spark, tmp_path, job, tables
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.glob("barflow/*"))
    for symbol in ("first", "second"):
        bars = series(symbol, generate_random_walk(60, 1))
        forecasts = make_forecasts("model", bars, [0.3, 0.7] * 30)
        job(
            spark,
            write_tables(tmp_path, price_bars=bars, forecasts=forecasts),
            str(tmp_path / "out"),
        )
    for table in tables:
        assert set(pd.read_parquet(tmp_path / "out" / table).symbol) == {"second"}
    assert set(checkpoint_dir.glob("barflow/*")) == scratch_before


def test_design_matrix_export_partitions_by_split_and_writes_feature_names(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, price_bars=series("one", generate_random_walk(59, 1))
    )
    datasets.design_matrix_export(spark, data_dir, str(tmp_path))
    train, test = (
        pd.read_parquet(tmp_path / f"matrix/split={split}")
        for split in ("train", "test")
    )
    assert (len(train), len(test)) == (8, 2) and train.ts.max() < test.ts.min()
    assert pd.read_parquet(tmp_path / "inputs").to_dict("list") == {
        "position": list(range(29)),
        "feature": list(MODEL_INPUTS),
    }


VALUES_SCHEMA = "symbol string, ts timestamp_ntz, value int"
JUNE = datetime(2023, 6, 1)
JULY = datetime(2023, 7, 1)


@pytest.mark.parametrize("is_small", [True, False])
def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, configure, is_small):
    def upsert(*rows):
        store = replace(
            Store.open(spark, str(tmp_path), str(tmp_path)), is_small=is_small
        )
        table = store.table("values", VALUES_SCHEMA, ["symbol", "ts"])
        store.update(
            lambda: {
                "values": table.upserted(create_local_df(spark, rows, VALUES_SCHEMA))
            }
        )
        return set(tmp_path.rglob("*.parquet"))

    files_before = upsert(("a", JUNE, 1), ("a", JULY, 2), ("a", JULY + HOUR, 3))
    configure(BUCKETS_SETTING, 1_000)
    files_after = upsert(("a", JULY, None))
    assert len(files_before) == len(files_after) == 2
    assert [path.parts[-3] for path in files_before & files_after] == [
        "year_month=202306"
    ]
    assert column(spark.read.parquet(str(tmp_path / "values")), "value") == [1, None, 3]


def test_interrupted_first_batch_leaves_table_empty(spark, tmp_path, monkeypatch):
    store = Store.open(spark, str(tmp_path), str(tmp_path))
    table = store.table("values", VALUES_SCHEMA, ["symbol", "ts"])
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(stored, "write_note", None)
        store.update(
            lambda: {"values": create_local_df(spark, [("a", JUNE, 1)], VALUES_SCHEMA)},
            0,
        )
    assert table.read().isEmpty()
    store.update(
        lambda: {"values": create_local_df(spark, [("a", JULY, 2)], VALUES_SCHEMA)}, 0
    )
    assert column(table.read(), "value") == [2]


@pytest.mark.parametrize("note", ["_begun", "_finished", None])
def test_batch_is_applied_exactly_once_regardless_of_failure_point(
    spark, tmp_path, monkeypatch, note
):
    store = Store.open(spark, str(tmp_path), str(tmp_path))
    table = store.table("values", VALUES_SCHEMA, ["symbol", "ts"])
    store.update(
        lambda: {
            "values": create_local_df(
                spark, [("a", JUNE, 1), ("a", JULY, 5)], VALUES_SCHEMA
            )
        },
        0,
    )
    original_write_note = stored.write_note

    def increment_values():
        return {"values": table.read().withColumn("value", col("value") + 1)}

    def fail_during_marker_write(spark, path, line):
        original_write_note(spark, path, "" if path.endswith(note) else line)
        if path.endswith(note):
            raise RuntimeError("killed")

    if note:
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="killed"
        ):
            patch.setattr(stored, "write_note", fail_during_marker_write)
            store.update(increment_values, 1)
    if note == "_finished":
        # Simulate a crash partway through overwriting a partition.
        next(tmp_path.glob("values/year_month=202307/*/*.parquet")).write_bytes(b"")
    for _ in range(2):
        store.update(increment_values, 1)
    assert column(table.read(), "value") == [2, 6]
