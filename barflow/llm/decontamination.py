"""Detection of benchmark contamination in training documents, using a positional index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from barflow.llm.phrase_index import PhraseIndex, extract_terms
from barflow.llm.texts import sanitize_text
from barflow.operators.joins import join_lookup, join_materialized_lookup
from barflow.sources.folders import materialize

WINDOW_WORDS = 10


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the matching benchmark items and overlapping word spans for each document.

    Each item's `text` is split into n-grams of `ngram_size` words; a shorter item is matched whole.
    Returns `doc_id`, `n_words`, the sorted `item_ids` with at least one matching n-gram, and the
    merged `spans` of matched words, from `start` (inclusive) to `end` (exclusive). A nonzero `slop`
    also allows approximate matches, as defined by `PhraseIndex.search`.

    Null and empty texts have no words and never match. Rows with a null `doc_id` are dropped;
    rows with the same `doc_id` are assumed to be duplicates and produce one row. Duplicate items
    count once. An item with a null `item_id` contributes to `spans` but not to `item_ids`.
    """
    ngrams = materialize(_benchmark_ngrams(benchmark, ngram_size))
    phrases = materialize(
        ngrams.select("phrase")
        .distinct()
        .withColumn("phrase_id", monotonically_increasing_id())
    )
    queries = phrases.select("phrase_id", split("phrase", " ").alias("terms"))
    index = PhraseIndex.build(
        docs, vocabulary=queries.select(explode("terms").alias("term"))
    )
    matches = materialize(index.search(queries, slop))

    phrase_items = join_materialized_lookup(ngrams, phrases, ["phrase"]).select(
        "phrase_id", "item_id"
    )
    matched_items = (
        join_lookup(
            matches.select("doc_id", "phrase_id").distinct(),
            phrase_items,
            ["phrase_id"],
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    match_columns = [
        coalesce(name, array()).alias(name) for name in ("item_ids", "spans")
    ]
    return (
        index.lengths()
        .join(matched_items, "doc_id", "left")
        .join(_merge_spans(matches), "doc_id", "left")
        .select("doc_id", "n_words", *match_columns)
    )


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    if ngram_size < 1:
        raise ValueError("a window must have at least one word")
    starts = sequence(lit(1), greatest(size("terms") - ngram_size + 1, lit(1)))
    phrases = transform(
        starts, lambda i: array_join(F.slice("terms", i, ngram_size), " ")
    )
    return (
        benchmark.select("item_id", extract_terms(sanitize_text("text")).alias("terms"))
        .filter(size("terms") > 0)
        .select("item_id", explode(phrases).alias("phrase"))
        .distinct()
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_span = when(col("start") <= prev_max_end, 0).otherwise(1)
    return (
        matches.select("doc_id", "start", "end", is_new_span.alias("opens_span"))
        .withColumn("span", F.sum("opens_span").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
