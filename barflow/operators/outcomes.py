"""Join logged forecasts to their realized price outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barflow.functions.indicators import Direction
from barflow.functions.signals import is_probability, predicted_direction
from barflow.operators.features import with_indicators
from barflow.sources.schemas import BAR_KEY

MODEL_KEY = ("model_name",)
# A track is the series of forecasts for one model and symbol.
TRACK_KEY = (*MODEL_KEY, "symbol")
FORECAST_KEY = (*TRACK_KEY, "ts")


def filter_valid_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts whose score is a valid probability, without deduplicating them."""
    return forecasts.select(*FORECAST_KEY, "p_up").filter(is_probability(col("p_up")))


def labelled_closes(bars: DataFrame) -> DataFrame:
    """Return each distinct bar's `close`, with a `target` label for whether the next is higher."""
    return with_indicators(bars.select(*BAR_KEY, "close"), [Direction()]).drop(
        "future_return"
    )


def scored_forecasts(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Deduplicate valid forecasts and inner join them to `labels` to add `target`."""
    matched = filter_valid_forecasts(forecasts).distinct().join(labels, list(BAR_KEY))
    return matched.select(*FORECAST_KEY, "p_up", "target")


def join_forecast_outcomes(forecasts: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join distinct forecasts to outcomes; `status` shows whether each can be evaluated."""
    p_up = col("p_up")
    cleaned = forecasts.select(
        *FORECAST_KEY, when(is_probability(p_up), p_up).alias("p_up")
    )
    status = (
        when(p_up.isNull(), "bad_score")
        .when(col("target").isNull(), "no_bar")
        .otherwise("ok")
    )
    return (
        cleaned.distinct()
        .join(labels, list(BAR_KEY), "left")
        .withColumns({"prediction": predicted_direction(p_up), "status": status})
        .select(*FORECAST_KEY, "p_up", "prediction", "close", "target", "status")
    )
