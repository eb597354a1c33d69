"""Pack tokenized documents into fixed-capacity sequences using the minimum bin slack heuristic.

Pieces of equal length are interchangeable, so packing for the whole corpus is planned on a length
histogram, which has at most `capacity` entries regardless of the number of pieces. Spark then
numbers the pieces of each length and maps each row number to a slot in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from barflow.functions.names import quoted
from barflow.llm.pretokens import ID_TYPE, SharedTokenizer
from barflow.llm.texts import (
    select_texts,
    split_at_offsets,
    map_texts,
    positions_within_groups,
    slice_batches,
)
from barflow.sources.folders import materialize
from barflow.sources.tables import create_local_df

CAPACITY = 2048

# Pieces of each length are numbered in buckets, so a skewed length never lands on a single task.
_MIN_BUCKET_ROWS = 256
_MAX_BUCKETS = 2**16


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_token_id` and split it into pieces that fit a sequence.

    Only documents longer than `capacity` are split, and all their pieces but the first are full.
    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit
    integers). A null or empty text yields only `eos_token_id`. Rows with a null or duplicate id are
    processed like any other.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, token_offsets = tokenizer.token_ids(batch["text"])
            ids = np.insert(ids, token_offsets[1:], eos_token_id)
            doc_lengths = np.diff(token_offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_index = positions_within_groups(piece_counts)
            end = (
                doc_lengths[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            start = np.maximum(end - capacity, 0)
            byte_offsets = (
                np.concatenate([[0], np.cumsum(end - start)]) * ID_TYPE.itemsize
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": start,
                    "length": end - start,
                    "ids": split_at_offsets(ids.view(np.uint8), byte_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(select_texts(docs), tokenize_and_split, schema)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Other columns pass through,
    but an existing `sequence_id` or `offset` is replaced. Duplicate rows each get their own slot.
    The result is independent of row order and partitioning unless hundreds of rows have the same or
    a null id; the lengths in each sequence are always deterministic. Raises `ValueError` if a
    length is null or outside 1..capacity.
    """
    columns = [quoted(name) for name in pieces.drop("sequence_id", "offset").columns]
    df = materialize(
        pieces.select(
            col("length").cast("long").alias("length"),
            xxhash64("doc_id", "piece").alias("draw"),
            monotonically_increasing_id().alias("serial"),
            struct(*columns).alias("row"),
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )

    df = assign_balanced_buckets(df, histogram)
    bucket_window = Window.partitionBy("length", "lot").orderBy("draw")
    slot = col("number") + col("shift")
    return (
        df.withColumn("number", row_number().over(bucket_window) - 1)
        .join(
            broadcast(_slot_ranges_by_bucket(df, histogram, capacity)),
            ["length", "lot"],
        )
        .filter((slot >= 0) & (slot < col("places")))
        .select(
            "row.*",
            expr("first_sequence + (number + shift) div copies").alias("sequence_id"),
            (col("first_offset") + slot % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per `sequence_id`, with `ids` and `pieces` metadata."""
    parts = array_sort(collect_list(struct("offset", "length", "doc_id", "ids")))
    ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    layout = transform("parts", lambda part: part.dropFields("ids"))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", ids.alias("ids"), layout.alias("pieces"))
    )


def minimum_slack_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield bin patterns (piece counts by length) and their repeat counts, covering all pieces.

    Each bin starts with the longest remaining piece, which must be placed anyway, and adds the
    combination that leaves the least slack (Fleszar and Hindi, 2002). A pattern repeats while
    enough pieces remain, which at least halves the count of one of its lengths, so the plan grows
    only logarithmically with the counts.
    """
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = best_subset_sum(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1
        repeats = min(remaining[length] // copies for length, copies in pattern.items())
        for length, copies in pattern.items():
            remaining[length] -= copies * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats


def best_subset_sum(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> Counter:
    """Select the pieces with the largest total length within `capacity`, preferring long ones.

    `lengths` must be sorted. Bit s of `reachable` is set if some combination sums to s. Copies of a
    length are added in chunks of 1, 2, 4 and so on (binary splitting), which can form any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        remaining = min(counts[length], capacity // length)
        chunk_size = 1
        while remaining:
            copies = min(chunk_size, remaining)
            steps.append((reachable, length, copies))
            reachable |= (reachable << length * copies) & capacity_mask
            remaining = remaining - copies
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for prev_reachable, length, copies in reversed(steps):
        if not prev_reachable >> total & 1:
            selected[length] += copies
            total -= length * copies
    return selected


def assign_balanced_buckets(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Split the materialized rows of each `length` into similarly sized buckets, added as `lot`.

    Rows are bucketed by their `draw` hash. Equal hashes would all land in one bucket, so the rows
    of any bucket over twice the target size are redistributed by their unique `serial`.
    """
    bucket_size = max(_MIN_BUCKET_ROWS, sum(histogram.values()) // _MAX_BUCKETS + 1)
    bucket_counts = [
        (length, -(-count // bucket_size)) for length, count in histogram.items()
    ]
    bucket_counts_df = create_local_df(
        df.sparkSession, bucket_counts, "length long, lots long"
    )
    df = df.join(broadcast(bucket_counts_df), "length").withColumn(
        "lot", pmod("draw", "lots")
    )
    # Safe to broadcast: fewer than `_MAX_BUCKETS` buckets can be this large.
    skewed_buckets = (
        df.groupBy("length", "lot").count().filter(col("count") > 2 * bucket_size)
    )
    rehashed_bucket = when(col("count").isNotNull(), pmod(xxhash64("serial"), "lots"))
    return (
        df.join(broadcast(skewed_buckets), ["length", "lot"], "left")
        .withColumn("lot", rehashed_bucket.otherwise(col("lot")))
        .drop("lots", "count")
    )


def _slot_ranges_by_bucket(
    df: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Return the planned slot ranges each bucket overlaps, at most one row per bucket and range."""
    slot_ranges = []
    placed_counts = Counter()
    sequence_id = 0
    for pattern, repeats in minimum_slack_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            slot_ranges.append(
                (
                    length,
                    placed_counts[length],
                    copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            placed_counts[length] += copies * repeats
            offset += length * copies
        sequence_id += repeats
    plan = create_local_df(
        df.sparkSession,
        slot_ranges,
        "length long, first long, places long, copies long, first_sequence long, first_offset long",
    )
    cumulative_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    return (
        df.groupBy("length", "lot")
        .count()
        .withColumn("before_lot", cumulative_count - col("count"))
        .join(broadcast(plan), "length")
        .withColumn("shift", col("before_lot") - col("first"))
        .filter((col("shift") < col("places")) & (col("shift") + col("count") > 0))
        .drop("count", "before_lot", "first")
    )
