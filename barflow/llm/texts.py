"""Helpers for vectorized processing of text columns as flat byte buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

BATCH_SLICE_BYTES = 2**21
SEPARATOR = 0

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# The multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def sanitize_text(name: str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and the sanitized `text` of every row."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text")
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply `select_texts` and drop rows with a null `doc_id`."""
    return select_texts(docs).filter(col("doc_id").isNotNull())


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply `mapInArrow` to text rows, setting the session's Arrow batch size limit if unset.

    A task holds several off-heap copies of a batch, which at Spark's default of 64 MB can
    exhaust an executor's memory overhead.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, str(BATCH_SLICE_BYTES))
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of about `BATCH_SLICE_BYTES` to bound task memory. Texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        split_indices = np.flatnonzero(np.diff(byte_offsets // BATCH_SLICE_BYTES)) + 1
        for start, stop in pairwise([0, *split_indices, batch.num_rows]):
            if stop > start:
                yield batch.slice(start, stop - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the n + 1 offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the segments of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_classes(default: int, chars_by_class: dict[int, str | bytes]) -> bytes:
    """Build a byte-to-class lookup table for `classify_bytes`."""
    table = bytearray([default]) * 256
    for class_id, characters in chars_by_class.items():
        for byte in characters.encode() if isinstance(characters, str) else characters:
            table[byte] = class_id
    return bytes(table)


def classify_bytes(data: np.ndarray, class_table: bytes) -> np.ndarray:
    """Map each byte to its class."""
    return np.frombuffer(data.tobytes().translate(class_table), np.uint8)


def dictionary_encode(values: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct values and the dictionary index of each input value."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def hash_tokens(texts: pa.Array, class_table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all tokens in order, and the n + 1 offsets that delimit the texts.

    A token is a run of bytes of one class other than `SEPARATOR`.
    """
    data, text_offsets = flatten_bytes(texts)
    classes = classify_bytes(data, class_table)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[text_offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(classes[run_offsets[:-1]] != SEPARATOR)
    tokens, indices = dictionary_encode(
        split_at_offsets(data, run_offsets).take(token_runs)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    return hashes[indices], np.searchsorted(run_offsets[token_runs], text_offsets)


def combine_hashes(prefix_hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next value into a 64-bit hash of the extended sequence."""
    mixed = prefix_hashes * _HASH_MULTIPLIERS[0] + next_hashes
    mixed ^= mixed >> np.uint64(27)
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each group size n in `counts`."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
