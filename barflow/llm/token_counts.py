"""Exact token counts from a two-tier lookup of pre-token lengths, without any shuffle."""

from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.llm.pretokens import ID_TYPE, MAX_CACHED_LENGTH, SharedTokenizer
from barflow.llm.texts import select_texts, map_texts, slice_batches

_UNKNOWN = -1
# Sample size for the lookup table: batch slices per partition, and number of partitions.
_PROFILED_SLICES = 4
_PROFILED_PARTITIONS = 4


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_entries: int = 2**16
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for the full `text` of each row.

    Each pre-token's token count is looked up in a broadcast table of frequent pre-tokens, with at
    most `max_entries` keys of up to `MAX_CACHED_LENGTH` bytes. Misses are encoded using the
    worker's cache. The table's contents affect only performance, never the counts.

    No special tokens are added; one that appears literally in the text counts as a single token.
    Null text is treated as empty and has no tokens. Rows with null or duplicate IDs are included.
    """
    texts = select_texts(docs)
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_file)
    lookup_bc = docs.sparkSession.sparkContext.broadcast(
        build_token_length_lookup(texts, tokenizer, max_entries)
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = lookup_bc.value
        for batch in slice_batches(batches):
            pretokens, indices, offsets = tokenizer.split(batch["text"])
            lengths = np.array(
                [lookup.get(pretoken, _UNKNOWN) for pretoken in pretokens], np.int64
            )
            misses = np.flatnonzero(lengths == _UNKNOWN)
            lengths[misses] = _token_lengths(
                tokenizer, [pretokens[i] for i in misses.tolist()]
            )
            byte_sizes = np.array(list(map(len, pretokens)), np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": _segment_sums(byte_sizes[indices], offsets),
                    "n_tokens": _segment_sums(lengths[indices], offsets),
                }
            )

    return map_texts(texts, count_partition, "doc_id long, n_bytes long, n_tokens long")


def build_token_length_lookup(
    texts: DataFrame, tokenizer: SharedTokenizer, max_entries: int
) -> dict[bytes, int]:
    """Map up to `max_entries` frequent pre-tokens from the first partitions to token counts."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = Counter()
        for batch in islice(slice_batches(batches), _PROFILED_SLICES):
            pretokens, indices, _ = tokenizer.split(batch["text"])
            counts = zip(pretokens, np.bincount(indices).tolist())
            frequencies.update(
                {
                    pretoken: n
                    for pretoken, n in counts
                    if len(pretoken) <= MAX_CACHED_LENGTH
                }
            )
        if top_counts := dict(frequencies.most_common(max_entries)):
            pretokens = list(top_counts)
            yield pa.record_batch(
                {
                    "pretokens": [pretokens],
                    "lengths": [_token_lengths(tokenizer, pretokens)],
                    "counts": [list(top_counts.values())],
                }
            )

    schema = "pretokens array<binary>, lengths array<long>, counts array<long>"
    totals = Counter()
    for row in map_texts(texts, profile_partition, schema).take(_PROFILED_PARTITIONS):
        totals.update(
            dict(zip(zip(map(bytes, row.pretokens), row.lengths), row.counts))
        )
    return dict(entry for entry, _ in totals.most_common(max_entries))


def _token_lengths(tokenizer: SharedTokenizer, pretokens: list[bytes]) -> list[int]:
    return [len(ids) // ID_TYPE.itemsize for ids in tokenizer.encode(pretokens)]


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[offsets])
