"""Test that near-duplicate detection matches the all-pairs reference without enumerating pairs."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from barflow.llm import jobs, near_duplicates, plain_sql
from barflow.llm.block_search import BLOCK_SHINGLES_SETTING, ShingleIndex, linked_groups
from barflow.llm.components import TASK_LINKS_SETTING, connected_components
from barflow.llm.minmax_hash import MinMaxHasher
from barflow.llm.near_duplicates import find_duplicate_groups
from barflow.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    replace_random_words,
    reference_duplicate_groups,
    reference_component_roots,
    plain_shingles,
    generate_text,
    sample,
)


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def assert_groups_match_reference(actual, input_rows):
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    expected = reference_duplicate_groups(input_rows)
    assert len(actual) == len(expected)
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == expected


def test_hashed_and_exact_shingle_counts_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d",
        "a b c d e",
        "A a a a a a A",
        "",
    ]
    expected = [len(plain_shingles(text)) for text in texts]
    assert np.diff(MinMaxHasher().hashed_sets(pa.array(texts))[1]).tolist() == expected
    assert [
        len(MinMaxHasher().shingle_set(text.encode())) for text in texts
    ] == expected


def test_min_and_max_hashes_estimate_jaccard_similarity():
    hasher = MinMaxHasher()
    paired_texts = [
        numbered_words(f"p{n}_", start, start + 74)
        for n in range(500)
        for start in (0, 10)
    ]
    signatures = hasher.signatures(*hasher.hashed_sets(pa.array(paired_texts)))
    hash_matches = signatures[::2] == signatures[1::2]
    assert signatures.shape == (1000, 2 * hasher.permutations)
    assert [half.mean() for half in np.hsplit(hash_matches, 2)] == pytest.approx(
        [0.75] * 2, abs=0.01
    )
    band_matches = hash_matches.reshape(500, hasher.bands, -1).all(axis=2)
    assert (
        band_matches.mean() == pytest.approx(0.75**4, abs=0.015)
        and band_matches.any(axis=1).all()
    )
    assert hasher.miss_probability(0.75) < 1e-6


@pytest.mark.parametrize("task_links", [3, 1_000])
def test_connected_components_of_chain_and_star_graphs(spark, configure, task_links):
    configure(TASK_LINKS_SETTING, task_links)
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, n) for n in range(100, 160))]
    edges += [(70, 70), (80, 81), (81, 80)]
    actual = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    assert actual == {node: root for node, root in roots.items() if node != root}


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(
    spark, as_at_scale
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, start=20),
        (40, numbered_words("t", 0, 74)),
        (41, numbered_words("t", 10, 84)),
        (42, numbered_words("u", 0, 74)),
        (43, numbered_words("u", 11, 85)),
        *(
            (60 - step, numbered_words("c", 8 * step, 8 * step + 74))
            for step in range(8)
        ),
        (-1, "Two  WORDS"),
        (71, "two\nwords"),
        (71, "two\nwords"),
        (72, "É b"),
        (73, "é b"),
    ]
    actual = find_duplicate_groups(
        documents(spark, [*rows, (None, "two words")])
    ).collect()
    assert_groups_match_reference(actual, rows)
    groups = {row.doc_id: row.component_id for row in actual}
    assert [groups[n] for n in (20, 22, 24, 41, 43, 60, 71, 73)] == [
        20,
        22,
        4,
        40,
        43,
        53,
        -1,
        73,
    ]
    assert {row.doc_id for row in actual if row.n_rows > 1} == {71}


def test_duplicate_rows_are_compared_once(spark, monkeypatch):
    text = generate_text(1, 130)
    rows = [(n, replace_random_words(text, n, 1)) for n in range(6)]
    edge_counts = []

    def connected_components_spy(edges_df):
        edge_counts.append(edges_df.count())
        return connected_components(edges_df)

    monkeypatch.setattr(
        near_duplicates, "connected_components", connected_components_spy
    )
    actual = find_duplicate_groups(documents(spark, rows * 100)).collect()
    assert_groups_match_reference(actual, rows)
    assert {row.n_rows for row in actual} == {100}
    assert 0 < sum(edge_counts) <= 6 * 5 / 2


def test_shingle_index_returns_exact_overlap_counts():
    texts = [
        (
            replace_random_words(generate_text(1, 60), n, n % 4)
            if n % 3
            else generate_text(n % 12, 30)
        )
        for n in range(60)
    ]
    shingles, offsets = MinMaxHasher().hashed_sets(pa.array(texts))
    index = ShingleIndex(shingles[: offsets[50]], offsets[:51])
    shingle_sets = list(map(plain_shingles, texts))
    for query_set, hashes in zip(shingle_sets, np.split(shingles, offsets[1:-1])):
        assert index.overlaps(hashes).tolist() == [
            len(query_set & indexed_set) for indexed_set in shingle_sets[:50]
        ]


def test_large_groups_and_shared_passages_avoid_pair_enumeration(
    spark, monkeypatch, configure
):
    """Cover near duplicates, edits of those duplicates, shared passages and exact duplicates."""
    configure(BLOCK_SHINGLES_SETTING, 20_000)
    text = generate_text(1, 130)
    passage = generate_text(2, 100)
    rows = [
        *((n, replace_random_words(text, n, 1 + n % 5)) for n in range(300)),
        *(
            (n, replace_random_words(replace_random_words(text, n % 7, 3), n, 2))
            for n in range(300, 400)
        ),
        *((n, f"{passage} {generate_text(n, 10 + n % 50)}") for n in range(400, 700)),
        *((n, text) for n in range(700, 900)),
    ]
    row_counts = []

    def linked_groups_spy(roles, *args):
        row_counts.append(roles.count())
        return linked_groups(roles, *args)

    monkeypatch.setattr(near_duplicates, "linked_groups", linked_groups_spy)
    assert_groups_match_reference(
        find_duplicate_groups(documents(spark, rows)).collect(), rows
    )
    assert 0 < sum(row_counts) < 5 * len(rows)


def test_block_search_connects_similar_docs_with_bounded_edge_count(spark, configure):
    configure(BLOCK_SHINGLES_SETTING, 15_000)
    rows = [
        (n, replace_random_words(generate_text(n % 2, 130), n, n % 5))
        for n in range(120)
    ]
    roles = [(n, 126, n, 0, is_probe) for n, _ in rows for is_probe in (False, True)]
    roles = create_local_df(
        spark, roles, "doc_id long, size long, group long, home int, visits boolean"
    )
    texts_df = create_local_df(spark, rows, "doc_id long, text string")
    edges = linked_groups(roles, texts_df, MinMaxHasher(), Fraction(3, 4)).collect()
    assert reference_component_roots(dict(rows), edges) == {
        n: root for n, (_, root) in reference_duplicate_groups(rows).items()
    }
    # With four blocks per side, each document is in eight tasks. Each task emits fewer edges
    # than it has documents.
    assert len(edges) < 8 * len(rows)


def test_empty_input_and_invalid_parameters(spark):
    assert find_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_duplicate_groups(documents(spark, []), threshold=0)
    with pytest.raises(ValueError, match="multiple"):
        MinMaxHasher(permutations=10, band_values=4)


def test_job_matches_reference_on_sample_data(spark, samples):
    actual = jobs.near_duplicates(spark, samples).collect()
    assert_groups_match_reference(
        actual, sample(samples, "documents", "doc_id", "text")
    )
    assert sorted(map(tuple, actual)) == run_duckdb_query(
        plain_sql.NEAR_DUPLICATES, samples
    )
    assert not all(row.kept for row in actual)
