"""Filtering captures by URL lists that change over time. Built-in functions only.

A pattern is a host, optionally with a path: `example.com` covers that host and its subdomains,
and `example.com/forum` only that path and what lies below it. Scheme, user, port, query and
fragment play no part. Hosts are compared in lower case, paths as they are written.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    element_at,
    explode_outer,
    flatten,
    lag,
    lead,
    least,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from barflow.operators.joins import join_materialized_lookup
from barflow.sources.folders import materialize

# Of several entries for one pattern on one list and day, the one named last here counts.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^\s/?#:]*)[^/?#]*([^?#]*)"
)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Dated entries as the periods in which each list blocks or allows a pattern.

    `entries` has `list_name`, `pattern`, `action` (one of `ACTIONS`) and the date `listed_on`. An
    entry holds from the start of its day, `valid_from`, until the list's next different entry for
    the pattern, `valid_to`, which is null while it lasts. An undated entry has always held. Entries
    without a host or a known action are ignored, and repeated ones count once. As a pattern changes
    at most once a day, the calendar bounds its history however often it is listed.
    """
    strength = array_position(lit(list(ACTIONS)), lower(trim("action"))).cast("int")
    history = Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    labels = _host_labels(col("pattern"))
    segments = _path_segments(col("pattern"))
    return (
        entries.filter((strength > 0) & (size(labels) > 0))
        .groupBy(
            "list_name",
            _build_pattern(labels, segments).alias("pattern"),
            col("listed_on").cast("date").alias("valid_from"),
        )
        .agg(element_at(lit(list(ACTIONS)), F.max(strength)).alias("action"))
        .withColumn("unchanged", lag("action").over(history).eqNullSafe(col("action")))
        .filter(~col("unchanged"))
        .withColumn("valid_to", lead("valid_from").over(history))
        .filter(col("action") != "remove")
        .select("list_name", "pattern", "action", "valid_from", "valid_to")
    )


def apply_url_lists(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Judge each `page_id`, `url` and `fetched_at` by the intervals that held when it was fetched.

    The most specific active pattern decides: the longer host, then the longer path, then 'block'
    before 'allow', then the last list name. Adds the `host`, `blocked`, the number of `n_active`
    entries, and the deciding interval's columns, which are null if there is none.

    A capture without a host matches nothing. One without a time is judged by the lists as they
    last stood. Repeated captures give one row, and a null `page_id` is a value like any other.
    """
    histories = materialize(_collect_histories(intervals))
    most_labels, most_segments = histories.agg(
        F.max("labels"), F.max("segments")
    ).first()
    capture = ["page_id", "url", "fetched_at"]
    # Deeper patterns than any list has cannot match, so a very long URL asks for no more of them.
    candidates = captures.select(
        *capture,
        _host_labels(col("url")).alias("host_labels"),
        F.slice(_path_segments(col("url")), 1, most_segments or 0).alias(
            "path_segments"
        ),
    ).select(
        *capture,
        array_join("host_labels", ".").alias("host"),
        explode_outer(
            _candidate_patterns(
                col("host_labels"), col("path_segments"), most_labels or 0
            )
        ).alias("pattern"),
    )
    interval = _as_of(col("history"), col("fetched_at").cast("date"))
    verdict = struct(
        "labels",
        "segments",
        (col("interval.action") == "block").alias("blocked"),
        "list_name",
        "pattern",
        "interval",
    )
    return (
        join_materialized_lookup(candidates, histories, ["pattern"], "left")
        .withColumn("interval", interval)
        .groupBy(*capture, "host")
        .agg(collect_set(when(col("interval").isNotNull(), verdict)).alias("active"))
        .withColumns({"verdict": array_max("active"), "n_active": size("active")})
        .select(
            *capture,
            nullif(col("host"), lit("")).alias("host"),
            coalesce("verdict.blocked", lit(False)).alias("blocked"),
            "n_active",
            "verdict.list_name",
            "verdict.pattern",
            "verdict.interval.action",
            "verdict.interval.valid_from",
            "verdict.interval.valid_to",
        )
    )


def _collect_histories(intervals: DataFrame) -> DataFrame:
    """One row per list and pattern, so that a capture meets a pattern once and not per interval."""
    pattern = col("pattern")
    return (
        intervals.groupBy("list_name", "pattern")
        .agg(collect_set(struct("valid_from", "valid_to", "action")).alias("history"))
        .withColumn("labels", size(_host_labels(pattern)))
        .withColumn("segments", size(_path_segments(pattern)))
    )


def _as_of(history: Column, day: Column) -> Column:
    def holds(interval: Column) -> Column:
        has_begun = coalesce(interval["valid_from"] <= day, lit(True))
        return has_begun & (
            interval["valid_to"].isNull() | (day < interval["valid_to"])
        )

    return array_max(F.filter(history, holds))


def _host_labels(url: Column) -> Column:
    host = lower(regexp_extract(coalesce(url, lit("")), _URL, 1))
    return array_remove(split(host, r"\."), "")


def _path_segments(url: Column) -> Column:
    path = rtrim(regexp_extract(coalesce(url, lit("")), _URL, 2))
    return array_remove(split(path, "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _candidate_patterns(labels: Column, segments: Column, most_labels: int) -> Column:
    """Every ending of the host with every beginning of the path."""
    deepest = least(size(labels), lit(most_labels))
    host_depths = array_remove(sequence(lit(0), deepest), 0)
    path_depths = sequence(lit(0), size(segments))

    def on_host(depth: Column) -> Column:
        host = F.slice(labels, -depth, depth)
        return transform(
            path_depths, lambda n: _build_pattern(host, F.slice(segments, 1, n))
        )

    return flatten(transform(host_depths, on_host))
