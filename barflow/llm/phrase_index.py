"""A positional inverted index with phrase and proximity search, using only Spark built-ins.

Postings stay partitioned by document, so building the index requires no shuffle and frequent
terms cause no partition skew.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from barflow.llm.texts import select_texts_with_id
from barflow.operators.joins import join_lookup, join_materialized_lookup
from barflow.sources.folders import join_path, materialize, write_new_table

# ASCII letters and digits, plus all non-ASCII characters.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Sentinel indexed after each document's last word, so its position equals the document length.
END_TERM = ""

_POSTING_COLUMNS = ["term", "doc_id", "position"]
_OCCURRENCE_COLUMNS = ["phrase_id", "doc_id", "start"]


def extract_terms(text: Column) -> Column:
    """Split text into index terms, lowercasing ASCII letters only."""
    return transform(_extract_words(text), _normalize_term)


@dataclass(frozen=True)
class PhraseIndex:
    """An index of stored `postings`: one row of `term`, `doc_id`, 0-based `position` per word."""

    postings: DataFrame

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        vocabulary: DataFrame | None = None,
        folder: str | None = None,
    ) -> "PhraseIndex":
        """Index the full `text` of each row with a `doc_id`, in `folder` or in scratch storage.

        If `vocabulary` is given, only its `term` values are indexed. Original positions are
        preserved, so phrases made of those terms match exactly as they do in the full index.
        """
        words = concat(_extract_words(col("text")), array(lit(END_TERM)))
        postings = (
            select_texts_with_id(docs)
            .select("doc_id", posexplode(words).alias("position", "word"))
            .select(_normalize_term(col("word")).alias("term"), "doc_id", "position")
        )
        if vocabulary is not None:
            sentinel = docs.sparkSession.range(1).select(lit(END_TERM))
            postings = _filter_postings(
                postings, vocabulary.select("term").union(sentinel)
            )
        return cls(
            write_new_table(postings, folder, "postings")
            if folder
            else materialize(postings)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "PhraseIndex":
        """Load the index that `build` wrote to `folder`."""
        return cls(spark.read.parquet(join_path(folder, "postings")))

    def lengths(self) -> DataFrame:
        """Return `doc_id` and `n_words` for each document."""
        sentinels = self.postings.filter(col("term") == END_TERM)
        return sentinels.groupBy("doc_id").agg(
            F.max("position").cast("long").alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of each phrase, given as `phrase_id` and `terms`.

        A match is anchored on the phrase's rarest term. Every other term must be within `slop`
        words of its expected position; with slop, one word may match several repeats of a term.
        Returns `phrase_id`, `doc_id`, the matched word range [`start`, `end`), and `distance`,
        the maximum displacement of any term (0 for an exact match).
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        terms = phrases.select(
            "phrase_id",
            size("terms").alias("length"),
            posexplode("terms").alias("offset", "term"),
        )
        candidates = materialize(self._rarest_two_meet(terms, slop))
        # Read the long posting lists of frequent terms only for candidate documents.
        postings = _filter_postings(
            self.postings, candidates.select("doc_id")
        ).distinct()
        min_encoded_shift = F.min(2 * F.abs("shift") + (col("shift") > 0).cast("int"))
        distance = shiftright("nearest", 1)
        shift = when(col("nearest") % 2 == 1, distance).otherwise(-distance)
        position = col("start") + col("offset") + shift
        return (
            _expected_postings(join_lookup(candidates, terms, ["phrase_id"]), slop)
            .join(postings, _POSTING_COLUMNS, "left_semi")
            .groupBy(*_OCCURRENCE_COLUMNS, "length", "offset")
            .agg(min_encoded_shift.alias("nearest"))
            .groupBy(*_OCCURRENCE_COLUMNS, "length")
            .agg(
                count("*").alias("found"),
                F.min(position).alias("first"),
                F.max(position + 1).alias("end"),
                F.max(distance).alias("distance"),
            )
            .filter(col("found") == col("length"))
            .select(
                "phrase_id", "doc_id", col("first").alias("start"), "end", "distance"
            )
        )

    def _rarest_two_meet(self, terms: DataFrame, slop: int) -> DataFrame:
        """Find candidate starts by positional intersection of each phrase's two rarest terms."""
        frequencies = (
            _filter_postings(self.postings, terms.select("term"))
            .groupBy("term")
            .count()
        )
        terms_by_frequency = sort_array(collect_list(struct("count", "offset", "term")))
        rarest_terms = materialize(
            join_lookup(terms, frequencies, ["term"], "left")
            .groupBy("phrase_id")
            .agg(F.slice(terms_by_frequency, 1, 2).alias("two"))
            .select(
                "phrase_id",
                element_at("two", 1)["term"].alias("term"),
                element_at("two", 1)["offset"].alias("offset"),
                element_at("two", -1)["term"].alias("next_term"),
                element_at("two", -1)["offset"].alias("next_offset"),
            )
        )
        starts = join_materialized_lookup(self.postings, rarest_terms, ["term"]).select(
            "phrase_id",
            "doc_id",
            (col("position") - col("offset")).alias("start"),
            col("next_term").alias("term"),
            col("next_offset").alias("offset"),
        )
        next_postings = _filter_postings(
            self.postings, rarest_terms.select(col("next_term").alias("term"))
        )
        matches = _expected_postings(starts, slop).join(
            next_postings, _POSTING_COLUMNS, "left_semi"
        )
        return matches.select(*_OCCURRENCE_COLUMNS).distinct()


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD), 0)


def _normalize_term(word: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    lowercased = when(octet_length(word) == length(word), lower(word)).otherwise(
        translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )
    # Make the term non-nullable so a join does not evaluate it again for a null check.
    return coalesce(lowercased, lit(END_TERM))


def _filter_postings(postings: DataFrame, join_keys: DataFrame) -> DataFrame:
    return join_lookup(postings, join_keys.distinct(), join_keys.columns, "left_semi")


def _expected_postings(terms: DataFrame, slop: int) -> DataFrame:
    """Expand each term to one posting per position within `slop` of `start` + `offset`."""
    shifted = terms.withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
    return shifted.withColumn("position", col("start") + col("offset") + col("shift"))
