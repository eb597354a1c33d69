"""Select documents similar to a target corpus by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over the same hash buckets, one fitted on the target texts and one on all
raw texts, give each document a likelihood ratio. Adding Gumbel noise to the log weights and taking
the top k samples k documents without replacement, in proportion to their weights.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from barflow.llm.texts import (
    SEPARATOR,
    select_texts,
    byte_classes,
    combine_hashes,
    hash_tokens,
    map_texts,
    slice_batches,
    sanitize_text,
)
from barflow.sources.folders import materialize

BUCKETS = 2**14
MAX_BUCKETS = 2**22

# Tokens are case-sensitive runs of either punctuation or other non-whitespace characters.
_TOKEN_CLASSES = byte_classes(1, {SEPARATOR: string.whitespace, 2: string.punctuation})
# Sentinel for a token equal to the previous one, so repetition of any word maps to one feature.
_DITTO = np.uint64(1)
_SELECTION_BINS = 4096


@dataclass(frozen=True)
class ImportanceModel:
    """Target-to-raw log probability ratios for each bucket of hashed unigrams and bigrams."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        buckets: int = BUCKETS,
        prior_grams: int = 2**14,
    ) -> "ImportanceModel":
        """Fit the model on n-gram counts from the `text` column of both DataFrames.

        The target model is smoothed with `prior_grams` pseudocounts following the raw distribution,
        so no bucket has zero probability and an empty target gives all documents equal weight.
        """
        if not 1 <= buckets <= MAX_BUCKETS or prior_grams <= 0:
            raise ValueError(
                f"buckets must be in 1..{MAX_BUCKETS}, and prior_grams positive"
            )
        raw_counts = _bucket_counts(raw, buckets) + 1
        raw_probs = raw_counts / raw_counts.sum()
        target_counts = _bucket_counts(target, buckets) + prior_grams * raw_probs
        return cls(np.log(target_counts / target_counts.sum() / raw_probs))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_grams` and the mean `log_ratio` (null without n-grams) per row."""
        ratios_bc = docs.sparkSession.sparkContext.broadcast(self.log_ratios)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                bucket_ids, row_indices = hashed_ngrams(
                    batch["text"], len(ratios_bc.value)
                )
                counts = np.bincount(row_indices, minlength=batch.num_rows)
                sums = np.bincount(
                    row_indices, ratios_bc.value[bucket_ids], batch.num_rows
                )
                means = pa.array(sums / np.maximum(counts, 1), mask=counts == 0)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "n_grams": counts, "log_ratio": means}
                )

        return map_texts(
            select_texts(docs),
            score_batches,
            "doc_id long, n_grams long, log_ratio double",
        )


def resample(
    scores: DataFrame,
    k: int | None = None,
    min_ratio: float = 2 / 3,
    example_grams: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add `log_weight`, `gumbel_key` and `kept` (true for the top `k` keys) to scored rows.

    Each document's mean log ratio is scaled to a fixed length of `example_grams` n-grams to avoid
    length bias. `k` defaults to the number of documents whose n-grams are on average at least
    `min_ratio` times as likely under the target model as under the raw model, so a clean corpus is
    retained in full.

    The noise is a hash of `seed` and `doc_id`, so sampling is deterministic. All rows tied with the
    k-th key, such as duplicates, are kept. Rows without n-grams (null or blank text) have a null
    weight and are never kept. Rows with a null ID share the same noise value.
    """
    if min_ratio <= 0 or (k is not None and k < 0):
        raise ValueError("min_ratio must be positive, and k not negative")
    log_weight = col("log_ratio") * example_grams
    weighted = materialize(
        scores.select(
            "doc_id",
            "n_grams",
            "log_ratio",
            log_weight.alias("log_weight"),
            (log_weight + _gumbel_noise(seed)).alias("gumbel_key"),
        )
    )
    if k is None:
        k = weighted.filter(col("log_ratio") >= math.log(min_ratio)).count()
    key = col("gumbel_key")
    return weighted.withColumn(
        "kept", coalesce(key >= _kth_largest(weighted, key, k), lit(False))
    )


def hashed_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and source row index of every unigram and bigram."""
    tokens, offsets = hash_tokens(texts, _TOKEN_CLASSES)
    row_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    same_row = row_indices[1:] == row_indices[:-1]
    tokens[1:][same_row & (tokens[1:] == tokens[:-1])] = _DITTO
    ngrams = np.concatenate([tokens, combine_hashes(tokens[:-1], tokens[1:])[same_row]])
    ngrams %= np.uint64(buckets)
    return ngrams.view(np.int64), np.concatenate(
        [row_indices, row_indices[1:][same_row]]
    )


def _bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in slice_batches(batches):
            counts += np.bincount(
                hashed_ngrams(batch["text"], buckets)[0], minlength=buckets
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = map_texts(
        docs.select(sanitize_text("text")), count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), buckets)


def _gumbel_noise(seed: int) -> Column:
    uniform = (shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 12) + 0.5) / 2.0**52
    return -log(-log(uniform))


def _kth_largest(df: DataFrame, value: Column, k: int) -> float:
    """Find the exact k-th largest value (the minimum if fewer than k) by histogram refinement."""
    low, high, count = df.agg(F.min(value), F.max(value), F.count(value)).first()
    if not k or not count:
        return math.inf
    k = min(k, count)
    while low < high:
        bins = (
            df.filter(value.between(low, high))
            .groupBy(floor((value - low) / (high - low) * _SELECTION_BINS))
            .agg(F.min(value), F.max(value), F.count("*"))
            .collect()
        )
        for _, low, high, count in sorted(bins, reverse=True):
            if count >= k:
                break
            k -= count
    return low
