"""End-to-end tests for study statuses, output tables, restarts and the CLI."""

import numpy as np
import pandas as pd
import pytest

from barflow import cli
from barflow.plans import studies
from tests.comparing import pairwise_auc
from tests.markets import series, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


def count_trees(saved_trees) -> int:
    return len(set(saved_trees["id"] >> 32))


def assert_tables_agree(result, out_dir, join_keys):
    """Assert that each result row's metrics match those recomputed from the output tables."""
    for row in result.itertuples():
        tables = {
            name: pd.read_parquet(out_dir / name).merge(
                result.loc[[row.Index], join_keys]
            )
            for name in ("ledger", "confusion", "report", "roc")
        }
        ledger = tables["ledger"].sort_values("ts")
        roc_curve = tables["roc"].sort_values("point")
        assert row.n_test == len(ledger) == tables["confusion"].n.sum()
        assert row.accuracy == pytest.approx(
            (ledger.prediction == ledger.target).mean()
        )
        assert row.accuracy == tables["report"].set_index("label").f1["accuracy"]
        assert row.roc_auc == pytest.approx(pairwise_auc(ledger.target, ledger.p_up))
        assert row.roc_auc == pytest.approx(np.trapezoid(roc_curve.tpr, roc_curve.fpr))
        assert row.strategy_pct == pytest.approx(
            ledger.strategy_value.iloc[-1] / 100 - 100
        )
        assert row.buy_hold_pct == pytest.approx(
            ledger.market_value.iloc[-1] / 100 - 100
        )
        assert row.trades == ledger.signal.ne(ledger.signal.shift()).sum()


def test_unknown_ticker_returns_no_data_status(spark, reversing_market):
    (row,) = studies.ticker_study(spark, reversing_market, "NOSUCH").summary.collect()
    assert (row.status, row.accuracy) == ("no_data", None)


def test_cli_runs_study_and_writes_output(spark, reversing_market, tmp_path, capsys):
    dir_args = ["--data-dir", reversing_market, "--out-dir", str(tmp_path)]
    cli.main(
        [
            "ticker_study",
            *dir_args,
            "--ticker",
            "s1",
            "--test-size",
            "0.5",
            "--n-trees",
            "7",
        ]
    )
    assert "roc_auc" in capsys.readouterr().out
    (result,) = pd.read_parquet(tmp_path / "result").itertuples()
    assert (result.status, result.n_train, result.n_test) == ("ok", 225, 226)
    assert count_trees(pd.read_parquet(tmp_path / "forests").trees[0]) == 7
    with pytest.raises(SystemExit, match="period must be"):
        cli.main(["ticker_study", *dir_args, "--ticker", "s1", "--period", "forever"])
