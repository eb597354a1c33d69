"""Parse downloaded CSV price histories, validating each line against the bar schema.

Spark's CSV reader trims, unquotes and accepts numbers such as `1e3` or `Infinity`. This parser
enforces the exact format instead, and records the line number and reason for every rejected line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    inline_outer,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DoubleType, LongType

from barflow.functions.numeric import finite_or_null
from barflow.sources.schemas import BAR_COLUMNS, BAR_VALUES, TABLE_SCHEMAS

HEADER_PREFIX = "Date,"

# The first field: a date, or a timestamp with an optional UTC offset, which is ignored.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_OFFSET_PATTERN = r"[+-][0-9]{2}:[0-9]{2}"
_LOCAL_TIMESTAMP_PATTERN = rf"\A({_DATE_PATTERN}(?=,)|{_DATE_PATTERN} {_TIME_PATTERN}(?=(?:{_OFFSET_PATTERN})?,))"

# Patterns for the remaining fields, by column type. Any of them may also be empty or NaN.
_NUMBER_PATTERNS = {DoubleType(): r"-?[0-9]+(?:\.[0-9]+)?", LongType(): r"[0-9]{1,18}"}
_VALUE_TYPES = {name: TABLE_SCHEMAS["price_bars"][name].dataType for name in BAR_VALUES}
_VALUES_PATTERN = "".join(
    f",(?:{_NUMBER_PATTERNS[dtype]}|NaN)?" for dtype in _VALUE_TYPES.values()
)


def parse_history_files(files: DataFrame) -> DataFrame:
    """Return one row per data line: its `line_no`, text, and typed values or rejection `reason`.

    Blank lines and headers are skipped but count toward line numbers. A file with no data lines
    produces one row, with line number 0 and the reason 'no_data'.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < parallelism:
        # The text compresses well, so even a small input has enough work for every core.
        files = files.repartition(parallelism, "file_id")
    lines = files.select(
        "file_id", "symbol", "fetched_at", inline_outer(_extract_data_lines("content"))
    )
    line = col("line")
    lines = lines.withColumns(
        {
            "fields": split(line, ","),
            "ts": regexp_extract(line, _LOCAL_TIMESTAMP_PATTERN, 1).try_cast(
                "timestamp_ntz"
            ),
        }
    )
    reason = (
        when(line.isNull(), "no_data")
        .when(size("fields") != 1 + len(BAR_VALUES), "field_count")
        .when(col("ts").isNull(), "bad_date")
        .when(~line.rlike(rf"\A[^,]*{_VALUES_PATTERN}\z"), "bad_number")
    )
    return lines.select(
        "file_id",
        "fetched_at",
        coalesce("line_no", lit(0)).cast("long").alias("line_no"),
        "line",
        reason.alias("reason"),
        "symbol",
        "ts",
        *(_parse_field(index, name) for index, name in enumerate(BAR_VALUES, start=1)),
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the bars from valid lines, with their source file, fetch time and line number."""
    valid_df = parsed_df.filter(col("reason").isNull())
    return valid_df.select(*BAR_COLUMNS, "file_id", "fetched_at", "line_no")


def get_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, plus one row for each file with no data lines."""
    rejected_df = parsed_df.filter(col("reason").isNotNull())
    return rejected_df.select("file_id", "line_no", "symbol", "reason", "line")


def get_invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines, excluding the 'no_data' placeholder rows."""
    return get_rejects(parsed_df).filter(col("line").isNotNull())


def build_load_report(parsed_df: DataFrame) -> DataFrame:
    """Return file counts, line counts and the latest valid bar timestamp per symbol.

    `n_useless` counts the files with no valid lines.
    """
    is_valid = col("reason").isNull()
    file_stats = parsed_df.groupBy("symbol", "file_id").agg(
        lit(1).alias("n_files"),
        (count_if(is_valid) == 0).cast("int").alias("n_useless"),
        count_if(is_valid).alias("n_good"),
        count_if(~is_valid & col("line").isNotNull()).alias("n_bad"),
        F.max(when(is_valid, col("ts"))).alias("last_ts"),
    )
    return merge_load_reports(file_stats)


def merge_load_reports(reports: DataFrame) -> DataFrame:
    """Aggregate load reports that cover different files into one row per symbol."""
    count_columns = ("n_files", "n_useless", "n_good", "n_bad")
    return reports.groupBy("symbol").agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.max("last_ts").alias("last_ts"),
    )


def _extract_data_lines(content_col: str) -> Column:
    numbered_lines = transform(
        split(content_col, r"\r?\n|\r\z"),
        lambda line, index: struct((index + 1).alias("line_no"), line.alias("line")),
    )
    return F.filter(
        numbered_lines,
        lambda row: (row.line != "") & ~row.line.startswith(HEADER_PREFIX),
    )


def _parse_field(index: int, name: str) -> Column:
    value = get("fields", index).try_cast(_VALUE_TYPES[name])
    return (
        finite_or_null(value) if _VALUE_TYPES[name] == DoubleType() else value
    ).alias(name)
