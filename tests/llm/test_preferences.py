"""Tests for preference pair prompts, completions and loss masks. All chat turns are synthetic."""

from barflow.llm.preferences import ChatTemplate, format_preferences
from barflow.sources.tables import create_local_df
from tests.llm.corpora import with_clashing_columns

SCHEMA = "pair_id long, side string, turn long, role string, text string"
SHORT = ChatTemplate("<", ">", "$", "|", trained_role="a", unknown_role="?")


def make_pair_rows(pair_id, chosen, rejected):
    """Build the turn rows for a preference pair, alternating between the roles u and a."""
    return [
        (pair_id, side, turn, "ua"[turn % 2], text)
        for side, messages in (("chosen", chosen), ("rejected", rejected))
        for turn, text in enumerate(messages)
    ]


def make_turns_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, SCHEMA).repartition(3))


def get_loss_mask_spans(row, side):
    return [row[side][span["start"] : span["end"]] for span in row[f"{side}_mask"]]


def test_default_template_formats_pairs_without_python_udfs(spark, executed_plans):
    rows = [
        *((1, side, 0, "user", "2+2?") for side in ("chosen", "rejected")),
        (1, "chosen", 1, "assistant", "4"),
        (1, "rejected", 1, "assistant", "five"),
    ]
    with executed_plans() as plans:
        (row,) = format_preferences(make_turns_df(spark, rows)).toArrow().to_pylist()
    assert plans.python_steps() == plans.unscalable_steps() == []
    assert row["prompt"] == "<|im_start|>user\n2+2?<|im_end|>\n"
    assert row["chosen"] == "<|im_start|>assistant\n4<|im_end|>\n"
    assert get_loss_mask_spans(row, "chosen") == ["4<|im_end|>"]
    assert get_loss_mask_spans(row, "rejected") == ["five<|im_end|>"]


def test_splits_pairs_at_divergence_and_handles_edge_cases(spark):
    rows = [
        *make_pair_rows(
            1,
            ["q", "r", "🙂", "good", "more 🙂", "same"],
            ["q", "r", "🙂", "bad", "more 🙂", "same"],
        ),
        *make_pair_rows(2, ["q", "r"], ["q", "r"]) * 2,
        *make_pair_rows(3, ["q", "r"], []),
        *make_pair_rows(4, ["q"], ["q", "x" * 100_000]),
        *make_pair_rows(5, [None, None], ["", "r"]),
        (6, "chosen", None, None, "first"),
        (6, "chosen", 0, "a", "tie 2"),
        (6, "chosen", 0, "a", "tie 1"),
        (None, "chosen", 0, "u", "no pair"),
        (7, None, 0, "u", "no side"),
    ]
    pairs = {
        row.pair_id: row
        for row in format_preferences(make_turns_df(spark, rows), SHORT).collect()
    }
    assert {
        pair_id: (row.prompt, row.chosen, row.rejected)
        for pair_id, row in pairs.items()
    } == {
        1: (
            "<u>q$|<a>r$|<u>🙂$|",
            "<a>good$|<u>more 🙂$|<a>same$|",
            "<a>bad$|<u>more 🙂$|<a>same$|",
        ),
        2: ("<u>q$|<a>r$|", "", ""),
        3: ("", "<u>q$|<a>r$|", ""),
        4: ("<u>q$|", "", f"<a>{'x' * 100_000}$|"),
        5: ("<u>$|", "<a>$|", "<a>r$|"),
        6: ("", "<?>first$|<a>tie 1$|<a>tie 2$|", ""),
    }
    assert get_loss_mask_spans(pairs[1], "chosen") == ["good$", "same$"]
    assert get_loss_mask_spans(pairs[1], "rejected") == ["bad$", "same$"]
    assert (pairs[1].n_prompt_turns, pairs[1].n_chosen_turns) == (3, 3)
    assert pairs[3].n_rejected_turns == 0
    assert pairs[2].chosen_mask == []


def test_long_conversation_parts_concatenate_to_unsplit_result(spark, as_at_scale):
    messages = [f"t{turn}" for turn in range(50)]
    divergence_turns = (0, 7, 8, 21, 49, 50)
    rows = [
        row
        for i in divergence_turns
        for row in make_pair_rows(
            i, messages, [*messages[:i], "other", *messages[i + 1 :]]
        )
    ]
    parts = (
        format_preferences(make_turns_df(spark, rows), SHORT, turns_per_part=8)
        .orderBy("part")
        .collect()
    )
    assert len(parts) == 7 * len(divergence_turns)
    for unsplit in format_preferences(make_turns_df(spark, rows), SHORT).collect():
        pair_parts = [row for row in parts if row.pair_id == unsplit.pair_id]
        assert (
            sum(row.n_prompt_turns for row in pair_parts)
            == unsplit.n_prompt_turns
            == unsplit.pair_id
        )
        for column in ("prompt", "chosen", "rejected"):
            assert "".join(row[column] for row in pair_parts) == unsplit[column]
        mask_spans = [
            text for row in pair_parts for text in get_loss_mask_spans(row, "rejected")
        ]
        assert mask_spans == get_loss_mask_spans(unsplit, "rejected")


def test_empty_input_returns_no_rows(spark):
    assert format_preferences(make_turns_df(spark, [])).collect() == []
