"""Exact similarity search within document neighbourhoods, without enumerating candidate pairs.

A neighbourhood's members are split into blocks of bounded size. Each task builds an inverted
shingle index for one block, uses it to compute each query document's overlap with every member,
and emits only the edges that merge groups.
"""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from barflow.llm.minmax_hash import MinMaxHasher, is_similar
from barflow.llm.texts import positions_within_groups
from barflow.operators.joins import join_lookup

BLOCK_SHINGLES_SETTING = "spark.barflow.blockShingles"
DEFAULT_BLOCK_SHINGLES = 2**20

# Per-document overhead in shingles, so the block size also bounds the number of documents.
_SHINGLES_PER_DOCUMENT = 256
# Shingles found in more than 1/N of the members are indexed as bitmaps instead of posting lists.
_MEMBERS_PER_COMMON_SHINGLE = 16


def linked_groups(
    assignments: DataFrame, texts: DataFrame, hasher: MinMaxHasher, threshold: Fraction
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all groups where a query document is similar to a member.

    `assignments` is a materialized table of `doc_id`, `size`, `group`, the neighbourhood key `home`
    and `visits`, which is true for query documents and false for the neighbourhood's members.
    """
    limit = assignments.sparkSession.conf.get(
        BLOCK_SHINGLES_SETTING, str(DEFAULT_BLOCK_SHINGLES)
    )
    is_query = col("visits")

    def count_blocks(side_filter: Column) -> Column:
        return ceil(
            F.sum(when(side_filter, col("size") + _SHINGLES_PER_DOCUMENT)) / int(limit)
        )

    def by_role(query_column: str, member_column: str) -> Column:
        return when(is_query, col(query_column)).otherwise(col(member_column))

    def find_edges(block: pa.Table) -> pa.Table:
        return pa.table(
            list(_find_spanning_edges(block, hasher, threshold).T.copy()), ["a", "b"]
        )

    block_counts = assignments.groupBy("home").agg(
        count_blocks(is_query).alias("visitor_blocks"),
        count_blocks(~is_query).alias("member_blocks"),
    )
    other_block_ids = sequence(lit(0), by_role("member_blocks", "visitor_blocks") - 1)
    return (
        join_lookup(assignments, block_counts.dropna(), ["home"])
        .join(texts, "doc_id")
        .withColumn(
            "own", pmod(xxhash64("doc_id"), by_role("visitor_blocks", "member_blocks"))
        )
        .withColumn("other", explode(other_block_ids))
        .withColumns(
            {"row": by_role("own", "other"), "column": by_role("other", "own")}
        )
        .select("home", "row", "column", "visits", "group", col("text").cast("binary"))
        .groupBy("home", "row", "column")
        .applyInArrow(find_edges, "a long, b long")
    )


class ShingleIndex:
    """An inverted index from shingles to block members, built from `MinMaxHasher.hashed_sets`."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray) -> None:
        self.sizes = np.diff(offsets)
        order = np.argsort(shingles)
        self._owners = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self._shingles, self._counts = np.unique(shingles, return_counts=True)
        self._starts = np.cumsum(self._counts) - self._counts
        self._is_common = self._counts * _MEMBERS_PER_COMMON_SHINGLE > len(self.sizes)
        self._flag_rows = np.cumsum(self._is_common) - 1
        self._flags = np.zeros((self._is_common.sum(), len(self.sizes)), bool)
        in_bitmap = np.repeat(self._is_common, self._counts)
        self._flags[
            np.repeat(self._flag_rows, self._counts)[in_bitmap], self._owners[in_bitmap]
        ] = True

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """Return each member's intersection size with `shingles`, which must be distinct."""
        hits = np.searchsorted(self._shingles, shingles) % len(self._shingles)
        hits = hits[self._shingles[hits] == shingles]
        common = hits[self._is_common[hits]]
        rare = hits[~self._is_common[hits]]
        counts = self._counts[rare]
        postings = self._owners[
            np.repeat(self._starts[rare], counts) + positions_within_groups(counts)
        ]
        bitmap_counts = self._flags[self._flag_rows[common]].sum(axis=0, dtype=np.int32)
        return bitmap_counts + np.bincount(postings, minlength=len(self.sizes))


def _find_spanning_edges(
    block: pa.Table, hasher: MinMaxHasher, threshold: Fraction
) -> np.ndarray:
    """Return a spanning forest of similar groups, verifying each edge against hash collisions."""
    block = block.sort_by("visits")
    texts = block["text"].combine_chunks()
    groups = block["group"].to_numpy()
    n_members = block.num_rows - block["visits"].to_numpy().sum()
    if not n_members:
        return np.empty((0, 2), np.int64)
    shingles, offsets = hasher.hashed_sets(texts.cast(pa.large_string()))
    index = ShingleIndex(shingles[: offsets[n_members]], offsets[: n_members + 1])
    components, edges = groups.copy(), []
    for query, (start, end) in enumerate(pairwise(offsets[n_members:]), n_members):
        candidates = is_similar(
            index.overlaps(shingles[start:end]), end - start, index.sizes, threshold
        )
        while (
            candidates := candidates & (components[:n_members] != components[query])
        ).any():
            member = candidates.argmax()
            candidates[member] = False
            query_set, member_set = (
                hasher.shingle_set(texts[i].as_py()) for i in (query, member)
            )
            if is_similar(
                len(query_set & member_set), len(query_set), len(member_set), threshold
            ):
                components[components == components[member]] = components[query]
                edges.append(groups[[query, member]])
    return np.array(edges, np.int64).reshape(-1, 2)
