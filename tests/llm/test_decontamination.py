"""Test that the phrase index finds the same passages as a brute-force scan."""

import hashlib

from barflow.llm import jobs, plain_sql
from barflow.llm.decontamination import benchmark_overlap
from barflow.llm.phrase_index import PhraseIndex
from barflow.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    documents,
    reference_overlap,
    generate_text,
    sample,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def test_persisted_index_matches_phrases_within_slop(spark, tmp_path):
    rows = [
        (1, "The quick, brown FOX; the quick brown fox."),
        (2, "the very quick brown old fox"),
        (3, "brown quick fox"),
        (4, "the quick brown and then much later a fox"),
        (5, "quick quick brown brown"),
    ]
    PhraseIndex.build(documents(spark, rows), folder=str(tmp_path))
    index = PhraseIndex.open(spark, str(tmp_path))
    assert dict(index.lengths().collect()) == {1: 8, 2: 6, 3: 3, 4: 9, 5: 4}
    phrases = [
        (1, ["quick", "brown", "fox"]),
        (2, ["very"]),
        (3, ["absent", "fox"]),
        (4, []),
    ]
    matches_df = index.search(
        create_local_df(spark, phrases, "phrase_id int, terms array<string>"), slop=1
    )
    assert sorted(map(tuple, matches_df.collect())) == [
        (1, 1, 1, 4, 0),
        (1, 1, 5, 8, 0),
        (1, 2, 2, 6, 1),
        (1, 3, 0, 3, 1),
        (2, 2, 1, 2, 0),
    ]


def test_overlap_handles_edge_cases_without_broadcast(spark, as_at_scale):
    passage = generate_text(1, 25)
    words = passage.split()
    items = [
        (10, passage),
        (10, passage),
        (9, " ".join(words[5:17])),
        (2, "Straße É"),
        (3, "w5 w6 w7"),
        (4, "la " * 12),
        (None, "nameless item"),
        (5, None),
        (6, "?!"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (
            20,
            f"{generate_text(2, 30)} {passage.upper().replace(' ', ' -- ')} {generate_text(3, 30)}",
        ),
        (21, " ".join(words[:9])),
        (22, " ".join([*words[:10], "gap", *words[15:]])),
        (23, "STRAßE É, but not straße é"),
        (24, "la " * 40),
        (25, "a nameless item"),
        (25, "a nameless item"),
    ]
    benchmark = with_clashing_columns(create_local_df(spark, items, ITEMS_SCHEMA))
    actual = benchmark_overlap(
        documents(spark, [*rows, (None, passage)]), benchmark
    ).collect()
    expected = reference_overlap(rows, items)
    assert len(actual) == len(expected)
    for row in actual:
        actual_positions = [position for span in row.spans for position in range(*span)]
        n_words, positions, item_ids = expected[row.doc_id]
        assert (row.n_words, actual_positions, row.item_ids) == (
            n_words,
            sorted(positions),
            sorted(item_ids),
        )
    assert {row.doc_id for row in actual if row.spans} == {11, 20, 22, 23, 24, 25}


def test_empty_tables(spark):
    overlap_df = benchmark_overlap(
        documents(spark, [(1, "two words")]), create_local_df(spark, [], ITEMS_SCHEMA)
    )
    assert list(map(tuple, overlap_df.collect())) == [(1, 2, [], [])]
    assert benchmark_overlap(
        documents(spark, []), create_local_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


def test_job_matches_reference_using_only_builtin_functions(
    spark, samples, executed_plans
):
    with executed_plans() as plans:
        actual = jobs.benchmark_contamination(spark, samples).toArrow().to_pylist()
    assert plans.python_steps() == plans.unscalable_steps() == []
    expected = reference_overlap(
        sample(samples, "documents", "doc_id", "text"),
        sample(samples, "benchmark", "item_id", "text"),
    )
    assert len(actual) == len(expected) and any(row["contaminated"] for row in actual)
    for row in actual:
        n_words, positions, item_ids = expected[row["doc_id"]]
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        assert list(row.values())[1:6] == [
            n_words,
            len(positions),
            len(item_ids),
            digest,
            bool(positions),
        ]
    rows = sorted(tuple(row.values()) for row in actual)
    assert rows == run_duckdb_query(plain_sql.BENCHMARK_CONTAMINATION, samples)
