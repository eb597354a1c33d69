"""Input tables for the tests. All symbols, prices, files and requests are synthetic."""

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barflow.operators.blocks import BLOCK_ROWS_SETTING
from barflow.operators.joins import BROADCAST_BYTES_SETTING
from barflow.sources.schemas import TABLE_SCHEMAS

# Force small test tables through the large-table code paths: block splitting and salted joins.
AT_SCALE_SETTINGS = {BLOCK_ROWS_SETTING: "16", BROADCAST_BYTES_SETTING: "0"}

START = datetime(2023, 6, 1)
DAY = timedelta(days=1)
HOUR = timedelta(hours=1)
HEADER = "Date,Open,High,Low,Close,Volume,Dividends,Stock Splits"


def generate_random_walk(length: int, seed: int, reversal: float = 0.6) -> list[float]:
    """Generate closes with negatively autocorrelated returns, so models have a signal to learn."""
    log_returns = np.random.default_rng(seed).normal(0, 0.01, length)
    for i in range(1, length):
        log_returns[i] -= reversal * log_returns[i - 1]
    return np.round(100 * np.exp(np.cumsum(log_returns)), 2).tolist()


def series(
    symbol: str, closes: list, start: datetime = START, step: timedelta = DAY
) -> list[dict]:
    """Build OHLCV bars from the given closes, with varying high-low ranges and volumes."""
    bars = []
    for i, close in enumerate(closes):
        base_price = close if close is not None and np.isfinite(close) else 100.0
        bars.append(
            {
                "symbol": symbol,
                "ts": start + i * step,
                "open": base_price,
                "high": base_price * (1.002 + i % 5 / 1000),
                "low": base_price * (0.998 - i % 3 / 1000),
                "close": close,
                "volume": 1000 + i * 7919 % 907,
                "dividends": 0.0,
                "stock_splits": 0.0,
            }
        )
    return bars


def make_forecasts(model_name: str, bars: list[dict], scores: list) -> list[dict]:
    return [
        {
            "model_name": model_name,
            "symbol": bar["symbol"],
            "ts": bar["ts"],
            "p_up": score,
        }
        for bar, score in zip(bars, scores)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, part: int = 0, **tables: list[dict]) -> str:
    """Write or overwrite one numbered Parquet part file for each given table in `folder`."""
    for table_name, rows in tables.items():
        path = folder / f"{table_name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows), path / f"part-{part}.parquet"
        )
    return str(folder)


def shuffle_with_duplicates(rows: list[dict], seed: int = 0) -> list[dict]:
    """Shuffle the rows after duplicating every ninth row and adding 150 copies of the first."""
    with_duplicates = rows + rows[::9] + rows[:1] * 150
    return [
        with_duplicates[i]
        for i in np.random.default_rng(seed).permutation(len(with_duplicates))
    ]


def make_mean_reverting_bars() -> list[dict]:
    """Build six regular series and three edge cases: null last close, too short, always rising."""
    return [
        *(
            bar
            for i in range(6)
            for bar in series(f"S{i}", generate_random_walk(500, seed=20 + i))
        ),
        *series("GAPPY", [*generate_random_walk(479, seed=30), None]),
        *series("BRIEF", generate_random_walk(20, seed=31)),
        *series("RISING", [10.0 + i for i in range(60)]),
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    bars = make_edge_case_bars()
    return {
        "price_bars": shuffle_with_duplicates(bars),
        "forecasts": shuffle_with_duplicates(_make_edge_case_forecasts(bars)),
        "bar_updates": shuffle_with_duplicates(_make_edge_case_updates(bars)),
        "history_files": _make_edge_case_files(),
        "run_requests": _make_edge_case_requests(),
    }


def make_edge_case_bars() -> list[dict]:
    # Hourly series spanning a DST gap, with a run of null closes longer than any lookback window.
    hourly_closes = generate_random_walk(3600, seed=1)
    hourly_closes[900:1700] = [None] * 800
    faulty_bars = series("FAULTY", generate_random_walk(330, seed=2))
    overrides = {
        0: {"close": None},
        70: {"close": nan},
        130: {"volume": 0},
        135: {"volume": None},
        160: {"high": inf, "open": -inf},
        165: {"high": None, "low": nan, "dividends": nan},
        190: {"close": 0.0},
        230: {"high": 1.0},
        240: {"volume": 2**40},
        250: {"close": 420.0},
        329: {"close": None},
    }
    for i, override in overrides.items():
        faulty_bars[i] |= override
    return [
        *series("BUSY", hourly_closes, datetime(2024, 1, 1, 0, 30), HOUR),
        *faulty_bars,
        *series("CALM", generate_random_walk(260, seed=3)),
        *series("calm", generate_random_walk(70, seed=4)),
        *series(
            "HALTED",
            [
                *generate_random_walk(60, seed=5),
                *[0.1] * 60,
                *generate_random_walk(40, seed=6),
            ],
        ),
        *series("RISING", [10.0 + i for i in range(70)]),
        *series("SHORT", generate_random_walk(49, seed=7)),
        *series("JUST", generate_random_walk(50, seed=8)),
        *series("ÉTÉ", [5.0]),
        *series("OLD", generate_random_walk(90, seed=9), datetime(2019, 1, 1)),
        *series(
            "SPARSE",
            generate_random_walk(150, seed=10),
            datetime(2020, 2, 29),
            10 * DAY,
        ),
    ]


def _make_edge_case_forecasts(bars: list[dict]) -> list[dict]:
    rng = np.random.default_rng(11)
    unmatched_bars = series("UNLISTED", [1.0] * 8) + series(
        "CALM", [1.0] * 3, START + 100 * DAY + HOUR
    )
    matched_bars = [
        bar for bar in bars if rng.random() < (0.15 if bar["symbol"] == "BUSY" else 0.8)
    ]
    continuous_scores = rng.random(len(matched_bars) + len(unmatched_bars)).tolist()
    continuous_scores[5:200:40] = [None, nan, -1.0, 55.0, inf]
    discrete_scores = rng.choice(
        [0.0, 0.35, 0.4, 0.5, 0.55, 0.6, 0.7, 1.0], len(matched_bars)
    ).tolist()
    rising_bars = [bar for bar in bars if bar["symbol"] == "RISING"][:20]
    return [
        *make_forecasts("smooth", matched_bars + unmatched_bars, continuous_scores),
        *make_forecasts("coarse", matched_bars[::2], discrete_scores),
        *make_forecasts("constant", matched_bars[-120:], [0.5] * 120),
        *make_forecasts("one_class", rising_bars, continuous_scores[-20:]),
        *make_forecasts("unmatched", unmatched_bars, continuous_scores[-11:]),
        *make_forecasts("broken", matched_bars[:3], [None, nan, 2.0]),
    ]


def _make_edge_case_updates(bars: list[dict]) -> list[dict]:
    def get_bar(symbol: str, index: int) -> dict:
        return [bar for bar in bars if bar["symbol"] == symbol][index]

    # (bar version, fetch hour) pairs.
    versions = [
        (get_bar("BUSY", 3300) | {"close": 90.0}, 5),
        (get_bar("BUSY", 3300) | {"close": 91.0}, 2),
        (get_bar("CALM", 200) | {"close": 80.0}, 3),
        (get_bar("CALM", 200) | {"close": 81.0, "open": None}, 3),
        (get_bar("FAULTY", 70) | {"close": 99.0, "high": nan}, 1),
        (get_bar("JUST", 49), 1),
        (get_bar("SPARSE", 20) | {"ts": datetime(2020, 3, 1)}, 1),
        (get_bar("OLD", 3) | {"symbol": None}, 1),
        (get_bar("OLD", 4) | {"ts": None}, 1),
        *(
            (bar, 4)
            for bar in series(
                "CALM", generate_random_walk(6, seed=12), START + 260 * DAY
            )
        ),
        *(
            (bar, 4)
            for bar in series(
                "BUSY", generate_random_walk(9, seed=13), datetime(2024, 7, 1), HOUR
            )
        ),
        *(
            (bar, 4)
            for bar in series(
                "SHORT", generate_random_walk(3, seed=14), START + 49 * DAY
            )
        ),
        *((bar, 4) for bar in series("NEWLY", generate_random_walk(55, seed=15))),
    ]
    return [
        bar | {"update_id": update_id, "fetched_at": datetime(2024, 8, 1, hour)}
        for update_id, (bar, hour) in enumerate(versions)
    ]


def _make_edge_case_files() -> list[dict]:
    # The corrupt lines are deliberate.
    valid_line = "2024-03-10 02:30:00-05:00,1.5,2,-1,1.75,100,0.0,0.0"
    missing_values_line = "2024-03-11,1,1,1,NaN,,0,0"
    contents = [
        (
            "AAA",
            1,
            f"{HEADER}\n{valid_line}\n{missing_values_line}\n\n{HEADER}\n2024-03-11,2,2,2,2,2,,",
        ),
        (
            "AAA",
            1,
            f"{HEADER}\r\n{valid_line.replace('1.75', '1.8')}\r\n2024-02-30,1,1,1,1,1,0,0\r\n",
        ),
        (
            "AAA",
            0,
            f"{valid_line.replace('1.75', '1.9')}\n2024-03-12,1,5,1,1,1,1,0,0\n2024-03-13,1,1",
        ),
        (
            "aaa",
            0,
            f"{valid_line}\n2024-03-14,1e3,1,1,1,1,0,0\n2024-03-15,1,1,1,1,٣,0,0\n",
        ),
        ("BBB", 0, "<html>Too Many Requests</html>"),
        ("BBB", 0, f"{HEADER}\r\n"),
        ("CCC", 0, ""),
        ("CCC", 0, None),
    ]
    return [
        {
            "file_id": file_id,
            "symbol": symbol,
            "fetched_at": START + hour * HOUR,
            "content": content,
        }
        for file_id, (symbol, hour, content) in enumerate(contents)
    ]


def _make_edge_case_requests() -> list[dict]:
    arguments = [
        ("CALM", "3y", 0.2),
        ("  calm ", None, None),
        ("CALM", "1y", 0.3),
        ("BUSY", "1y", 0.2),
        ("SPARSE", "2y", 0.25),
        ("RISING", "3y", 0.2),
        ("SHORT", "3y", 0.2),
        ("JUST", "3y", 0.2),
        ("OLD", "3y", 0.2),
        ("été", "3y", 0.2),
        ("\tCALM", "3y", 0.2),
        (None, "3y", 0.2),
        (" ", "3y", 0.2),
        *(("FAULTY", period, 0.2) for period in ("0y", "10y", "3", "3Y", "3y\n", "")),
        *(("FAULTY", "3y", test_size) for test_size in (0.0, 1.0, -0.2, nan)),
    ]
    return [
        {
            "request_id": request_id,
            "ticker": ticker,
            "period": period,
            "test_size": test_size,
        }
        for request_id, (ticker, period, test_size) in enumerate(arguments)
    ]
