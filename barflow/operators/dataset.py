"""Build the training dataset: the model inputs and label of every bar with no missing input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, split, when

from barflow.operators.bars import WARM_UP_BARS
from barflow.operators.features import (
    ALL_INDICATORS,
    FEATURE_SOURCES,
    with_all_features,
    with_indicators,
)
from barflow.operators.ranking import with_row_numbers
from barflow.sources.folders import materialize
from barflow.sources.tables import create_local_df

# The model inputs grouped by family, listed in feature vector order.
INPUT_FAMILIES = {
    "returns": (
        "return_1d",
        "return_2d",
        "return_5d",
        "return_10d",
        "return_20d",
        "return_cumsum_5d",
        "return_cumsum_10d",
    ),
    "volume": (
        "volume_ratio_5d",
        "volume_ratio_10d",
        "volume_ratio_20d",
        "volume_change",
    ),
    "volatility": (
        "volatility_5d",
        "volatility_10d",
        "volatility_20d",
        "high_low_range",
        "atr_14",
    ),
    "indicators": (
        "rsi_14",
        "price_to_ma5",
        "price_to_ma20",
        "price_to_ma50",
        "ma5_ma20_cross",
        "ma20_ma50_cross",
        "macd",
        "macd_signal",
        "macd_hist",
        "bb_position",
    ),
    "calendar": ("day_of_week", "month", "quarter"),
}
MODEL_INPUTS = tuple(name for family in INPUT_FAMILIES.values() for name in family)

# These are non-null whenever the close is, which other inputs already require. The exponential
# moving averages therefore do not affect which bars become model rows.
_IMPLIED_INPUTS = ("macd", "macd_signal", "macd_hist")


def has_all_inputs() -> Column:
    """Return whether all model inputs are non-null in a row of the feature table."""
    required_cols = [name for name in MODEL_INPUTS if name not in _IMPLIED_INPUTS]
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def complete_rows(features: DataFrame) -> DataFrame:
    """Drop rows with a missing model input.

    A plain filter would be pushed below the projections with every feature expression inlined,
    producing a method too large for the JVM to compile. Exploding a null array drops the row
    without predicate pushdown.
    """
    complete_marker = explode(when(has_all_inputs(), array(lit(True))))
    return features.withColumn("_complete", complete_marker).drop("_complete")


def model_rows(
    bars: DataFrame, keys: Sequence[str] = ("symbol",), keep: Sequence[str] = ()
) -> DataFrame:
    """Return the keys, timestamp, inputs and label of complete rows, plus the columns in `keep`."""
    features = with_all_features(bars.select(*keys, "ts", *FEATURE_SOURCES), keys)
    return complete_rows(features).select(*keys, "ts", *MODEL_INPUTS, "target", *keep)


def model_labels(bars: DataFrame) -> DataFrame:
    """Return only the symbol, timestamp and label of complete rows."""
    window_indicators = [
        indicator for indicator in ALL_INDICATORS if not indicator.smoothed()
    ]
    features = with_indicators(
        bars.select("symbol", "ts", *FEATURE_SOURCES), window_indicators
    )
    return complete_rows(features).select("symbol", "ts", "target")


def input_array(inputs: Sequence[str] = MODEL_INPUTS, dtype: str = "double") -> Column:
    """Assemble the inputs into an array of `dtype`, without scaling or encoding."""
    return array(*inputs).cast(f"array<{dtype}>")


def to_single_precision(dataset: DataFrame) -> DataFrame:
    """Cast double inputs to float to halve their size. Trees read floats, so they are unaffected."""
    double_cols = [
        name
        for name, dtype in dataset.dtypes
        if name in MODEL_INPUTS and dtype == "double"
    ]
    return dataset.withColumns({name: col(name).cast("float") for name in double_cols})


def input_names(spark: SparkSession, inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Return a lookup table from zero-based feature vector position to feature name."""
    return create_local_df(spark, enumerate(inputs), "position int, feature string")


def label_balance(dataset: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return each group's row count and class distribution (up versus not up)."""
    n, n_up = count("*"), F.sum("target")
    return dataset.groupBy(*keys).agg(
        n.alias("n"),
        n_up.alias("n_up"),
        (n - n_up).alias("n_down"),
        (n_up * 100 / n).alias("up_pct"),
        ((n - n_up) * 100 / n).alias("down_pct"),
    )


def incomplete_rows(bars: DataFrame) -> DataFrame:
    """Return bars excluded from the dataset, with their position, cause and `missing` inputs."""
    null_checks_sql = ", ".join(
        f"IF({name} IS NULL, '{name}', NULL)" for name in MODEL_INPUTS
    )
    missing = expr(f"concat_ws(',', {null_checks_sql})").alias("missing")
    audited = materialize(with_all_features(bars).select("symbol", "ts", missing))
    cause = when(col("position") < WARM_UP_BARS, "warm_up").otherwise("mid_series")
    return (
        with_row_numbers(audited, ["symbol"], "ts")
        .filter(col("missing") != "")
        .withColumns({"cause": cause, "missing": split("missing", ",")})
        .select("symbol", "ts", "position", "cause", "missing")
    )
