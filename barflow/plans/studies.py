"""End-to-end studies: load a period, build features, split, train, validate, evaluate, backtest.

A study writes these tables to its output folder: `importances`, `fold_scores`, `report` (by class),
`confusion`, `roc`, `ledger`, `forests` (the models), and finally `summary`. A rerun with the same
folder, input files and arguments reuses the completed steps and overwrites the tables.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from barflow.models.forest import (
    Forest,
    ForestSettings,
    TrainingDataError,
    require_both_classes,
)
from barflow.models.grouped import (
    GroupForests,
    fit_groups,
    repartition_small_groups,
    get_max_task_rows,
)
from barflow.models.studies import Studies
from barflow.models.validation import cross_validate
from barflow.operators import backtest, metrics, roc
from barflow.operators.bars import (
    DEFAULT_PERIOD,
    validate_period,
    latest_time,
    trailing_period,
)
from barflow.operators.dataset import MODEL_INPUTS, model_rows, to_single_precision
from barflow.operators.features import FEATURE_SOURCES
from barflow.operators.joins import join_lookup
from barflow.operators.ranking import with_row_numbers
from barflow.operators.requests import (
    PERIOD_KEY,
    STUDY_KEY,
    check_requests,
    distinct_studies,
    period_bars,
    period_years,
    requested_symbol,
)
from barflow.operators.splits import (
    DEFAULT_FOLDS,
    DEFAULT_TEST_SIZE,
    TEST,
    TRAIN,
    Timeline,
    expanding_folds,
    train_fraction,
    with_split_columns,
)
from barflow.operators.updates import history_versions, newest_versions, update_versions
from barflow.session import run_in_parallel
from barflow.sources.folders import (
    join_path,
    leaves_no_scratch,
    materialize,
    write_table,
    write_tables,
)
from barflow.sources.runs import Run
from barflow.sources.schemas import BAR_COLUMNS, BAR_KEY
from barflow.sources.tables import read_table, create_local_df, table_path

# Sentinel fold number for a study's final forest, which is fitted together with its CV folds.
FINAL_FIT_FOLD = -1

# Studies are fitted in batches of about this many rows. A failure loses only the current batch.
BATCH_ROWS_SETTING = "spark.barflow.studyLotRows"
DEFAULT_BATCH_ROWS = 10_000_000
_MAX_BATCHES = 32

METRIC_COLUMNS = (
    "cv_mean",
    "cv_std",
    "accuracy",
    "roc_auc",
    "strategy_pct",
    "buy_hold_pct",
    "trades",
)


@leaves_no_scratch
def ticker_study(
    spark: SparkSession,
    data_dir: str,
    ticker: str,
    period: str = DEFAULT_PERIOD,
    test_size: float = DEFAULT_TEST_SIZE,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> Studies:
    """Run a study for a single ticker and return its forest and output tables.

    `period` is a lookback such as '3y' or '6mo', or is 'ytd' or 'max'. The `summary` is one row
    with the same schema as the result of `requested_ticker_studies`.
    """
    if not ticker.strip(" "):
        raise ValueError("ticker must not be blank")
    _validate_arguments(period, test_size)
    bars = _load_bars(spark, data_dir)
    input_paths = [table_path(data_dir, "price_bars")]
    run = Run.open(
        spark,
        "ticker_study",
        out_dir,
        input_paths,
        (ticker, period, test_size, settings),
    )
    symbol = requested_symbol(lit(ticker))
    ticker_bars = trailing_period(bars, period).filter(col("symbol") == symbol)
    status = "no_data" if ticker_bars.isEmpty() else "ok"
    request = create_local_df(
        spark,
        [(0, status, period, test_size)],
        "request_id bigint, status string, period string, test_size double",
    ).withColumn("symbol", symbol)
    ticker_bars = ticker_bars.withColumn("period", lit(period))
    return _run_requested_studies(
        run, lambda: request, request.select(*STUDY_KEY), ticker_bars, settings
    )


def requested_ticker_studies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return one row per request, with metrics for a forest trained only on its ticker and period.

    Requests with the same resolved arguments share one study, and the output tables are keyed by
    those: symbol, period and test_size. `status` is 'ok', or says why a request has no results:
    'invalid' arguments, 'no_data' in the period, or 'too_few' rows to train, validate and test on.
    """
    return requested_studies(spark, data_dir, out_dir, settings).summary


@leaves_no_scratch
def requested_studies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> Studies:
    """Like `requested_ticker_studies`, but return the forests and all output tables."""
    requests = read_table(spark, data_dir, "run_requests")
    bars = _load_bars(spark, data_dir)
    input_paths = [
        table_path(data_dir, table) for table in ("run_requests", "price_bars")
    ]
    run = Run.open(spark, "requested_ticker_studies", out_dir, input_paths, settings)
    studies = distinct_studies(requests)
    study_bars = period_bars(bars, studies, latest_time(bars))
    return _run_requested_studies(
        run,
        lambda: materialize(check_requests(requests, bars)),
        studies,
        study_bars,
        settings,
    )


def study_forward_test(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each requested study's test ledger, plus a forward test of its forest on new bars.

    `phase` is 'test' or 'new', and each starts with a capital of 10,000. New bars are those that
    `bar_updates` adds after a symbol's stored history. Their features reflect all corrections, but
    the forest is not retrained. No training runs at all if `out_dir` holds the completed studies.
    """
    studies = requested_studies(spark, data_dir, out_dir, settings)
    history = read_table(spark, data_dir, "price_bars").select(*BAR_COLUMNS)
    updates = update_versions(read_table(spark, data_dir, "bar_updates"))
    versions = period_bars(
        history_versions(history).union(updates), studies.forests, latest_time(history)
    )
    bars = materialize(
        newest_versions(versions, PERIOD_KEY).select(
            *PERIOD_KEY, "ts", *FEATURE_SOURCES
        )
    )
    history_ends = history.groupBy("symbol").agg(F.max("ts").alias("history_end"))
    dataset = join_lookup(
        model_rows(bars, PERIOD_KEY, keep=["close"]), history_ends, ["symbol"]
    )
    scores = studies.score(dataset.filter(col("ts") > col("history_end")))
    scores = materialize(scores.drop("history_end", *MODEL_INPUTS))
    forward_ledger = backtest.ledger(backtest.Tracks.of(scores, STUDY_KEY)).withColumn(
        "phase", lit("new")
    )
    return forward_ledger.unionByName(
        studies.ledger.withColumn("phase", lit("test"))
    ).select(
        "symbol",
        period_years(col("period")).alias("years"),
        *(
            "test_size",
            "ts",
            "phase",
            "close",
            "target",
            "p_up",
            "prediction",
            "signal",
        ),
        *("market_value", "strategy_value"),
    )


@leaves_no_scratch
def pooled_market_study(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    period: str = DEFAULT_PERIOD,
    test_size: float = DEFAULT_TEST_SIZE,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a single forest on all symbols and return one row of metrics per tested symbol."""
    _validate_arguments(period, test_size)
    bars = read_table(spark, data_dir, "price_bars")
    if bars.isEmpty():
        raise TrainingDataError("there are no bars to study")
    input_paths = [table_path(data_dir, "price_bars")]
    run = Run.open(
        spark,
        "pooled_market_study",
        out_dir,
        input_paths,
        (period, test_size, settings),
    )

    def build_dataset() -> DataFrame:
        return to_single_precision(
            model_rows(trailing_period(bars, period), keep=["close"])
        )

    dataset = run.step("dataset", build_dataset)
    timeline = Timeline(dataset)
    holdout = timeline.holdout(test_size)
    folds = timeline.folds(timeline.training_length(test_size))
    if not folds:
        raise TrainingDataError(
            f"{DEFAULT_FOLDS} folds need {DEFAULT_FOLDS + 1} training times"
        )
    train_df = dataset.filter(holdout.train)
    test_df = dataset.filter(holdout.test)
    require_both_classes(train_df)

    def train() -> Forest:
        folder = join_path(run.steps_folder, "forest")
        return Forest.load_or_fit(spark, folder, lambda: Forest.fit(train_df, settings))

    def validate() -> DataFrame:
        return run.step("fold_scores", lambda: cross_validate(dataset, folds, settings))

    forest, fold_scores = run_in_parallel(spark, [train, validate])
    scores = run.step("scores", lambda: forest.score(test_df).drop(*MODEL_INPUTS))

    forest.save(spark, join_path(run.folder, "forests", "shared"))
    tables = {
        "importances": forest.importance_table(spark).coalesce(1),
        "fold_scores": fold_scores,
    }
    outputs = write_tables(tables | _build_test_reports(scores, ["symbol"]), run.folder)
    cv_stats = outputs["fold_scores"].first()
    summary = (
        _compute_test_metrics(outputs["ledger"], ["symbol"])
        .join(_count_split_sizes(dataset, ["symbol"], holdout.train), "symbol")
        .withColumns({name: lit(cv_stats[name]) for name in ("cv_mean", "cv_std")})
        .select("symbol", "n_train", "n_test", *METRIC_COLUMNS)
    )
    return write_table(summary, run.folder, "summary")


def _load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_bars").select(*BAR_KEY, *FEATURE_SOURCES)


def _validate_arguments(period: str, test_size: float) -> None:
    """Fail fast if `period` or `test_size` is invalid."""
    validate_period(period)
    train_fraction(test_size)


def _run_requested_studies(
    run: Run,
    get_validated_requests: Callable[[], DataFrame],
    studies: DataFrame,
    bars: DataFrame,
    settings: ForestSettings,
) -> Studies:
    """Run the distinct `studies` for the validated requests. `bars` must include `PERIOD_KEY`."""
    is_trainable = (
        (col("n_train") > DEFAULT_FOLDS) & (col("n_test") > 0) & col("both_classes")
    )

    def build_split_dataset() -> DataFrame:
        dataset = materialize(model_rows(bars, PERIOD_KEY, keep=["close"]))
        study_df = join_lookup(
            with_row_numbers(dataset, PERIOD_KEY, "ts"), studies, PERIOD_KEY
        )
        return with_split_columns(study_df, col("test_size"))

    def fit_and_evaluate() -> DataFrame:
        split_df = run.step("split", build_split_dataset)
        sizes = materialize(
            _count_split_sizes(split_df, STUDY_KEY, col("split") == TRAIN)
        )
        scores, forests = _fit_in_batches(
            run, split_df, sizes.filter(is_trainable), settings
        )
        study_metrics = _write_study_tables(run.folder, split_df, scores, forests)
        return sizes.join(study_metrics, list(STUDY_KEY), "left")

    results, requests = run_in_parallel(
        run.spark, [fit_and_evaluate, get_validated_requests]
    )
    has_bars = col("status") == "ok"
    status = when(has_bars & col("accuracy").isNull(), "too_few").otherwise(
        col("status")
    )
    summary = join_lookup(requests, results, STUDY_KEY, "left").select(
        "request_id",
        status.alias("status"),
        *(
            when(has_bars, coalesce(name, lit(0))).alias(name)
            for name in ("n_train", "n_test")
        ),
        *METRIC_COLUMNS,
    )
    write_table(summary, run.folder, "summary")
    return Studies(run.spark, run.folder)


def _fit_in_batches(
    run: Run, split_df: DataFrame, studies: DataFrame, settings: ForestSettings
) -> list[DataFrame]:
    """Fit CV folds and final models in batches. Return scores and forests, keeping final models."""
    rows_per_batch = int(
        run.spark.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS))
    )
    n_batches = min(max(math.ceil(split_df.count() / rows_per_batch), 1), _MAX_BATCHES)
    n_small_batches, batch_col = _assign_batches(studies, n_batches)

    def fit_batch(batch_id: int, names: Sequence[str]) -> dict[str, DataFrame]:
        fitted = _fit_with_folds(
            split_df,
            studies.filter(batch_col == batch_id),
            settings,
            batch_id < n_small_batches,
        )
        return dict(zip(names, (fitted.scores, fitted.forests)))

    batch_results = []
    for batch_id in range(n_batches):
        step = f"lot-{batch_id}-of-{n_batches}-with-{n_small_batches}-short"
        names = [f"{step}/{table}" for table in ("scores", "forests")]
        batch_results.append(
            run.steps(names, partial(fit_batch, batch_id, names)).values()
        )
    return [reduce(DataFrame.unionByName, tables) for tables in zip(*batch_results)]


def _assign_batches(studies: DataFrame, n_batches: int) -> tuple[int, Column]:
    """Return the number of leading batches with only small studies, and each study's batch ID."""
    n_rows = col("n_train") + col("n_test")
    key_hash = xxhash64(*STUDY_KEY)
    is_large = n_rows > get_max_task_rows(studies.sparkSession)
    large_fraction = studies.agg(F.sum(when(is_large, n_rows)) / F.sum(n_rows)).first()[
        0
    ]
    n_small_batches = (
        min(math.ceil(n_batches * (1 - large_fraction)), n_batches - 1)
        if large_fraction
        else n_batches
    )
    if n_small_batches in (0, n_batches):
        return n_small_batches, pmod(key_hash, lit(n_batches))
    large_batch_id = n_small_batches + pmod(key_hash, lit(n_batches - n_small_batches))
    return n_small_batches, when(is_large, large_batch_id).otherwise(
        pmod(key_hash, lit(n_small_batches))
    )


def _fit_with_folds(
    split_df: DataFrame, studies: DataFrame, settings: ForestSettings, all_small: bool
) -> GroupForests:
    """Fit each study's CV folds and final model.

    Rows of small studies are shuffled once, then replicated per fold within the task.
    """
    df = to_single_precision(join_lookup(split_df, studies, STUDY_KEY, "left_semi"))
    folds = expanding_folds(
        repartition_small_groups(df, STUDY_KEY) if all_small else df,
        final=FINAL_FIT_FOLD,
    )
    folds = folds.drop("split", "position", "side_rows").withColumnRenamed(
        "role", "split"
    )
    return fit_groups(
        folds, (*STUDY_KEY, "fold"), settings, col("fold") == FINAL_FIT_FOLD, all_small
    )


def _write_study_tables(
    folder: str, split_df: DataFrame, scores: DataFrame, forests: DataFrame
) -> DataFrame:
    """Write the output tables of the fitted studies and return `METRIC_COLUMNS` per study."""
    is_final = col("fold") == FINAL_FIT_FOLD
    final_fits = GroupForests(
        STUDY_KEY,
        scores.filter(is_final).drop("fold"),
        forests.filter(is_final).drop("fold"),
    )
    fold_scores = (
        scores.filter(~is_final)
        .groupBy(*STUDY_KEY, "fold")
        .agg(count("*").alias("n_test"), metrics.accuracy().alias("accuracy"))
    )
    tables = {
        "forests": final_fits.forests,
        "importances": final_fits.ranked_importances(),
        "fold_scores": fold_scores,
        "test_rows": split_df.filter(col("split") == TEST).drop(
            "position", "split", "side_rows"
        ),
    }
    outputs = write_tables(
        _build_test_reports(final_fits.scores, STUDY_KEY) | tables, folder
    )
    cv_stats = (
        outputs["fold_scores"].groupBy(*STUDY_KEY).agg(*metrics.fold_statistics())
    )
    return _compute_test_metrics(outputs["ledger"], STUDY_KEY).join(
        cv_stats, list(STUDY_KEY)
    )


def _count_split_sizes(
    df: DataFrame, keys: Sequence[str], is_train: Column
) -> DataFrame:
    train_label = when(is_train, col("target"))
    return df.groupBy(*keys).agg(
        count_if(is_train).alias("n_train"),
        count_if(~is_train).alias("n_test"),
        (F.min(train_label) < F.max(train_label)).alias("both_classes"),
    )


def _build_test_reports(scores: DataFrame, keys: Sequence[str]) -> dict[str, DataFrame]:
    return {
        "ledger": backtest.ledger(backtest.Tracks.of(scores, keys)),
        "roc": roc.roc_curve(scores, keys),
        "report": metrics.class_report(scores, keys),
        "confusion": metrics.confusion_rows(scores, keys),
    }


def _compute_test_metrics(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute test metrics from the persisted ledger so that the two are always consistent."""
    performance = backtest.summarize_performance(backtest.Tracks.of(ledger, keys))
    return roc.evaluate(ledger, keys).join(performance, list(keys))
