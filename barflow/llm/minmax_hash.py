"""Min-max hashing of word shingles (Ji et al., 2013) and the exact Jaccard similarity it estimates.

Under a random permutation, a set's maximum is as good a sample as its minimum: two sets agree on
either with probability equal to their Jaccard similarity. Keeping both gives two signature values
per permutation, and lowers the variance because they are sampled without replacement.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from barflow.llm.texts import (
    SEPARATOR,
    byte_classes,
    combine_hashes,
    hash_tokens,
    map_texts,
    positions_within_groups,
    slice_batches,
)

_WORD_CLASSES = byte_classes(1, {SEPARATOR: string.whitespace})


def is_similar(overlap, size, other_size, threshold: Fraction):
    """Check Jaccard similarity >= `threshold` using integer math on scalars, arrays or columns."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes min-max signatures and locality-sensitive hashing (LSH) bands for texts.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A shingle is an n-gram of
    `shingle_words` words, or the whole text if it is shorter. A signature has 2 * `permutations`
    values, which are hashed into bands of `band_values` values each.
    """

    shingle_words: int = 5
    permutations: int = 80
    band_values: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.permutations, self.band_values) < 1:
            raise ValueError(
                "shingle_words, permutations and band_values must be at least 1"
            )
        if self.permutations % self.band_values:
            raise ValueError("permutations must be a multiple of band_values")

    @property
    def bands(self) -> int:
        return 2 * self.permutations // self.band_values

    def miss_probability(self, similarity: float) -> float:
        """Return an upper bound on the probability that two texts this similar share no band."""
        return (1 - similarity**self.band_values) ** self.bands

    def sign(self, texts: DataFrame) -> DataFrame:
        """Compute `n_shingles`, a 128-bit shingle set `digest` and LSH `buckets` per `doc_id`."""

        def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, offsets = self.hashed_sets(batch["text"])
                sizes = np.diff(offsets)
                band_keys = self._band_keys(self.signatures(shingles, offsets))
                bucket_offsets = np.concatenate(
                    [[0], np.cumsum(sizes > 0) * self.bands]
                )
                digests = [
                    xxhash.xxh3_128_digest(shingles[start:end]) if end > start else None
                    for start, end in pairwise(offsets.tolist())
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": sizes,
                        "digest": pa.array(digests, pa.binary()),
                        "buckets": pa.ListArray.from_arrays(
                            bucket_offsets, band_keys.ravel().view(np.int64)
                        ),
                    }
                )

        schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
        return map_texts(texts, sign_batches, schema)

    def explode_shingles(self, texts: DataFrame) -> DataFrame:
        """Explode `text` into one row per distinct `shingle` hash, keeping the other columns."""
        passthrough_schema = texts.drop("text").schema

        def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                shingles, offsets = self.hashed_sets(batch["text"])
                shingle_sets = pa.ListArray.from_arrays(
                    offsets, shingles.view(np.int64)
                )
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_schema.names}
                    | {"set": shingle_sets}
                )

        schema = StructType(
            [*passthrough_schema, StructField("set", ArrayType(LongType()))]
        )
        shingle_sets = map_texts(texts, hash_batches, schema)
        return shingle_sets.select(
            *passthrough_schema.names, explode("set").alias("shingle")
        )

    def shingle_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the unhashed shingle set, for exact comparisons."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, flattened, and n + 1 offsets."""
        word_hashes, word_offsets = hash_tokens(pc.ascii_lower(texts), _WORD_CLASSES)
        n_words = np.diff(word_offsets)
        padding = self.shingle_words - 1
        # Zero-pad each text so shingles never cross texts and a short text still fills one shingle.
        word_hashes = np.insert(word_hashes, np.repeat(word_offsets[1:], padding), 0)
        hashes = word_hashes[: len(word_hashes) - padding]
        for shift in range(1, padding + 1):
            hashes = combine_hashes(hashes, word_hashes[shift : shift + len(hashes)])
        counts = np.maximum(n_words - padding, n_words > 0)
        padded_starts = word_offsets[:-1] + padding * np.arange(len(counts))
        hashes = hashes[
            np.repeat(padded_starts, counts) + positions_within_groups(counts)
        ]

        offsets = np.concatenate([[0], np.cumsum(counts)])
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        unique_indices = np.flatnonzero(is_new[:-1])
        return hashes[unique_indices], np.searchsorted(unique_indices, offsets)

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each nonempty set's signature: its minima under all permutations, then maxima."""
        starts = offsets[:-1][np.diff(offsets) > 0]
        values = shingles.astype(np.uint32)
        extremes = np.empty((2, self.permutations, len(starts)), np.uint32)
        for perm_index in range(self.permutations):
            perm_seed = xxhash.xxh3_64_intdigest(f"{self.seed}/{perm_index}".encode())
            # An odd multiplier makes this a permutation of the 32-bit integers.
            permuted = values * np.uint32(perm_seed >> 32 | 1)
            permuted += np.uint32(perm_seed % 2**32)
            extremes[0, perm_index] = np.minimum.reduceat(permuted, starts)
            extremes[1, perm_index] = np.maximum.reduceat(permuted, starts)
        return extremes.reshape(2 * self.permutations, len(starts)).T

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        values = signatures.reshape(len(signatures), self.bands, self.band_values)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for index in range(self.band_values):
            keys = combine_hashes(keys, values[:, :, index].astype(np.uint64))
        return keys
