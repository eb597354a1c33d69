"""Test that every token is packed exactly once, into a near-minimal number of sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barflow.llm import jobs
from barflow.llm.packing import (
    assign_balanced_buckets,
    best_subset_sum,
    minimum_slack_bins,
    pack_pieces,
    assemble_sequences,
    tokenize_pieces,
)
from barflow.llm.pretokens import tokenizer_path
from barflow.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    sample,
    with_clashing_columns,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"
LENGTH_HISTOGRAMS = st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=7)


def assert_contiguous_packing(rows, capacity):
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for pieces in map(sorted, by_sequence.values()):
        ends = np.cumsum([length for _, length in pieces]).tolist()
        assert [offset for offset, _ in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(by_sequence)


@settings(deadline=None, database=None)
@given(LENGTH_HISTOGRAMS, st.integers(0, 60))
def test_best_subset_sum_is_optimal(histogram, capacity):
    reachable_sums = {0}
    for length in Counter(histogram).elements():
        reachable_sums |= {
            total + length for total in reachable_sums if total + length <= capacity
        }
    subset = best_subset_sum(sorted(histogram), histogram, capacity)
    assert subset <= Counter(histogram) and sum(subset.elements()) == max(
        reachable_sums
    )


@settings(deadline=None, database=None)
@given(LENGTH_HISTOGRAMS)
def test_bins_contain_every_piece_exactly_once(histogram):
    packed_counts = Counter()
    for pattern, n_bins in minimum_slack_bins(histogram, 30):
        assert n_bins > 0 and sum(pattern.elements()) <= 30
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == Counter(histogram)


def test_minimum_slack_outperforms_greedy_packing():
    assert list(minimum_slack_bins({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        (Counter([5, 3, 2]), 1),
        (Counter([4, 4, 2]), 1),
    ]


def test_packing_plan_stays_small_for_a_trillion_pieces():
    histogram = {length: 10**12 // (length + 50) // 3 for length in range(1, 513)}
    assert len(list(minimum_slack_bins(histogram, 512))) < 4 * 512


def test_sequences_preserve_token_ids_for_edge_case_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " a" * 63),
        (21, " a" * 64),
        (None, "no id"),
    ]
    pieces_df = tokenize_pieces(
        documents(spark, rows), tokenizer_path(jobs.PACKING_TOKENIZER), 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = sorted(packed_df.collect(), key=lambda row: row.piece)
    assert_contiguous_packing(packed_rows, 64)
    actual = defaultdict(list)
    for row in packed_rows:
        assert row.start == len(actual[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        actual[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    expected_ids = reference_token_ids(
        jobs.PACKING_TOKENIZER, [text for _, text in rows]
    )
    assert actual == {
        doc_id: [*token_ids, 0] for (doc_id, _), token_ids in zip(rows, expected_ids)
    }
    assert [
        [row.length for row in packed_rows if row.doc_id == n] for n in (20, 21)
    ] == [[64], [1, 64]]


def test_packing_is_deterministic_with_skewed_lengths_and_duplicate_rows(spark):
    rows = [(n, 0, 7 if n % 2 else 1 + n % 40) for n in range(3_000)] + [(5, 0, 7)] * 3
    pieces_df = with_clashing_columns(create_local_df(spark, rows, PIECES_SCHEMA))
    packed_rows = pack_pieces(pieces_df, 40).collect()
    assert (
        assert_contiguous_packing(packed_rows, 40)
        <= 1.05 * sum(length for *_, length in rows) / 40
    )
    assert Counter(
        (row.doc_id, row.piece, row.length) for row in packed_rows
    ) == Counter(rows)
    assert {(row["lot"], row["a.b"]) for row in packed_rows} == {("own lot", "own a.b")}
    assert sorted(pack_pieces(pieces_df.repartition(5), 40).collect()) == sorted(
        packed_rows
    )


def test_rows_with_duplicate_or_null_ids_are_packed_without_skew(spark):
    rows = [((None, 5, n)[n % 3], 0, 8) for n in range(6_000)]
    packed_rows = pack_pieces(create_local_df(spark, rows, PIECES_SCHEMA), 40).collect()
    assert assert_contiguous_packing(packed_rows, 40) == 6_000 / 5
    assert Counter(
        (row.doc_id, row.piece, row.length) for row in packed_rows
    ) == Counter(rows)
    skewed_df = spark.range(6_000).selectExpr(
        "8 AS length", "id % 2 AS draw", "id AS serial"
    )
    bucket_sizes = (
        assign_balanced_buckets(skewed_df, {8: 6_000}).groupBy("lot").count().collect()
    )
    assert max(size for _, size in bucket_sizes) < 6_000 / 10


def test_empty_input_and_invalid_lengths(spark):
    assert jobs.build_packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            create_local_df(
                spark, [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)], PIECES_SCHEMA
            ),
            8,
        )


def test_job_packs_sample_data_near_optimally(spark, samples):
    packed_rows = jobs.sequence_packing(spark, samples).collect()
    doc_ids, texts = zip(*sample(samples, "documents", "doc_id", "text"))
    tokens_by_doc = {
        n: [*token_ids, 0]
        for n, token_ids in zip(
            doc_ids, reference_token_ids(jobs.PACKING_TOKENIZER, texts)
        )
    }
    for row in packed_rows:
        piece = np.array(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert row.ids_crc32 == zlib.crc32(piece)
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(row.length for row in packed_rows) == total_tokens
    assert assert_contiguous_packing(packed_rows, 2048) <= 1.005 * total_tokens / 2048
