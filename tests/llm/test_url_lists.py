"""Tests for matching captures against URL lists as of fetch time. All sites are fictional."""

import random
from datetime import date, datetime, timedelta

from barflow.llm.url_lists import ACTIONS, apply_url_lists, validity_intervals
from barflow.sources.tables import create_local_df
from tests.llm.corpora import with_clashing_columns

ENTRIES_SCHEMA = "list_name string, pattern string, action string, listed_on date"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day(day_of_month):
    return date(2024, 3, day_of_month)


def make_timestamp(day_of_month, seconds=0):
    return datetime(2024, 3, day_of_month) + timedelta(seconds=seconds)


def run_judge_captures(spark, captures, entries):
    intervals_df = validity_intervals(
        with_clashing_columns(create_local_df(spark, entries, ENTRIES_SCHEMA))
    )
    return apply_url_lists(
        with_clashing_columns(create_local_df(spark, captures, CAPTURES_SCHEMA)),
        intervals_df,
    )


def test_converts_entries_to_validity_intervals(spark):
    entries = [
        ("x", "A.test.", "block", day(2)),
        ("x", "https://a.test/", "Block", day(3)),
        *[("x", "a.test", "remove", day(5))] * 2,
        ("x", "a.test", "remove", day(8)),
        ("x", "a.test", "block", day(8)),
        ("x", "a.test", "allow", day(9)),
        (None, "b.test/Path/", "block", None),
        ("x", "c.test", "remove", day(1)),
        ("x", None, "block", day(1)),
        ("x", "d.test", None, day(1)),
    ]
    assert set(
        map(
            tuple,
            validity_intervals(
                create_local_df(spark, entries, ENTRIES_SCHEMA)
            ).collect(),
        )
    ) == {
        ("x", "a.test", "block", day(2), day(5)),
        ("x", "a.test", "block", day(8), day(9)),
        ("x", "a.test", "allow", day(9), None),
        (None, "b.test/Path", "block", None, None),
    }


def test_interval_boundaries_pattern_precedence_and_edge_case_captures(
    spark, executed_plans
):
    entries = [
        ("x", "a.test", "block", day(10)),
        ("x", "a.test", "remove", day(20)),
        ("y", "a.test/free", "allow", day(1)),
        ("y", "ok.a.test", "allow", day(1)),
        (None, "old.test", "block", None),
        ("z", "old.test", "allow", day(1)),
    ]
    cases = [
        ("http://a.test/", make_timestamp(10, -1), False),
        ("http://a.test/", make_timestamp(10), True),
        ("http://a.test/", make_timestamp(20, -1), True),
        ("http://a.test/", make_timestamp(20), False),
        ("http://a.test/", None, False),
        (" HTTPS://me@WWW.A.test.:8080/x?q=/free#f", make_timestamp(15), True),
        ("http://a.test/free/page", make_timestamp(15), False),
        ("http://a.test/freedom", make_timestamp(15), True),
        ("http://ok.a.test/", make_timestamp(15), False),
        ("http://nota.test/a.test", make_timestamp(15), False),
        ("http://a.test@other.test/", make_timestamp(15), False),
        (f"http://{'x.' * 5_000}a.test{'/y' * 5_000}", make_timestamp(15), True),
        ("old.test", make_timestamp(15), True),
        ("old.test", None, True),
        ("", make_timestamp(15), False),
        (None, None, False),
    ]
    captures = [
        (page_id or None, url, fetched_at)
        for page_id, (url, fetched_at, _) in enumerate(cases)
    ]
    with executed_plans() as plans:
        actual = run_judge_captures(spark, captures * 2, entries).toArrow().to_pylist()
    assert plans.python_steps() == plans.unscalable_steps() == []
    actual.sort(key=lambda row: row["page_id"] or 0)
    assert [row["blocked"] for row in actual] == [blocked for *_, blocked in cases]
    expected_match = ["www.a.test", True, 1, "x", "a.test", "block", day(10), day(20)]
    assert list(actual[5].values())[3:] == expected_match
    assert (actual[6]["n_active"], actual[6]["pattern"]) == (2, "a.test/free")
    assert actual[-1]["host"] is None


def test_skewed_host_matches_sequential_replay_of_entries(spark, as_at_scale):
    rng = random.Random(3)
    by_specificity = [
        "hot.test",
        "hot.test/a",
        "hot.test/a/b",
        "m.hot.test",
        "m.hot.test/a",
    ]
    entries = [
        (
            rng.choice("xy"),
            rng.choice(by_specificity),
            rng.choice(ACTIONS),
            day(n % 28 + 2),
        )
        for n in range(120)
    ]
    url_prefixes = [
        rng.choice(["", "m."]) + rng.choice(by_specificity[:3]) for _ in range(600)
    ]
    captures = [
        (n, f"http://{prefix}/p", make_timestamp(1, n * 4_400))
        for n, prefix in enumerate(url_prefixes)
    ]
    actual = run_judge_captures(spark, captures, entries).collect()
    assert len(actual) == len(captures)
    sorted_entries = sorted(
        entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
    )
    for row in actual:
        latest_actions = {
            (list_name, pattern): action
            for list_name, pattern, action, listed_on in sorted_entries
            if listed_on <= row.fetched_at.date() and f"{pattern}/" in row.url
        }
        active_rules = [
            (by_specificity.index(pattern), action == "block")
            for (_, pattern), action in latest_actions.items()
            if action != "remove"
        ]
        assert (row.n_active, row.blocked) == (
            len(active_rules),
            max(active_rules, default=(0, False))[1],
        )


def test_empty_tables(spark):
    assert (
        run_judge_captures(spark, [], [("x", "a.test", "block", None)]).collect() == []
    )
    assert [
        row.blocked
        for row in run_judge_captures(spark, [(1, "a.test", None)], []).collect()
    ] == [False]
