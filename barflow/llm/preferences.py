"""Formatting chosen and rejected conversations for preference training. Built-ins only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from barflow.llm.texts import sanitize_text
from barflow.operators.joins import join_lookup

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 128


@dataclass(frozen=True)
class ChatTemplate:
    """The markers around a turn, by default those of ChatML, and whose turns are trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))

    def render(self, turns: Column) -> Column:
        """An array of turns as one text."""
        rendered = transform(
            turns,
            lambda turn: concat(
                self.header(turn), self.body(turn), lit(self.after_turn)
            ),
        )
        return array_join(rendered, "")

    def loss_mask(self, turns: Column) -> Column:
        """The spans of `render` that count in the loss: trained turns' texts and end markers."""

        def add_turn(so_far: Column, turn: Column) -> Column:
            start = so_far["length"] + length(self.header(turn))
            end = start + length(self.body(turn))
            span = array(struct(start.alias("start"), end.alias("end")))
            spans = when(
                turn["role"] == self.trained_role, concat(so_far["spans"], span)
            )
            return struct(
                (end + len(self.after_turn)).alias("length"),
                spans.otherwise(so_far["spans"]).alias("spans"),
            )

        no_spans = array().cast("array<struct<start:int,end:int>>")
        empty = struct(lit(0).alias("length"), no_spans.alias("spans"))
        return aggregate(turns, empty, add_turn)["spans"]


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Split each pair into the prompt that both sides share and their two masked completions.

    `turns` has `pair_id`, `side` ('chosen' or 'rejected'), `turn`, `role` and `text`. The `prompt`
    is the longest run of leading turns with the same number, role and text on both sides, rendered
    once. `chosen` and `rejected` are the rest. Their `_mask` columns list the code points to train
    on, from `start` to before `end`; the prompt and other roles' turns are masked out.

    A pair with turn numbers below `turns_per_part` is one row, with `part` 0. A longer one goes on
    in further rows, whose texts join up in order of `part`, so that no conversation has to fit a
    task. Masks count from the start of their own row.

    Equal sides are all prompt, and a missing side has no prompt and an empty completion. A null
    text is empty, a null role is `unknown_role`, and a null turn number comes first. Repeated rows
    count once, and different rows with one number are ordered by role and text. Rows without a
    `pair_id` or a known side belong to no pair, and are left out.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    messages = _format_messages(turns, template, turns_per_part)
    # Only pairs that go on after the part in which they fork need to be told about the fork.
    long_pairs = messages.filter(col("part") > 0).select("pair_id").distinct()
    forks = (
        _compare_parts(join_lookup(messages, long_pairs, ["pair_id"], "left_semi"))
        .filter("differs")
        .groupBy("pair_id")
        .agg(F.min("part").alias("fork"))
    )
    shared = when(col("part") > col("fork"), 0).otherwise(col("equal_turns"))
    rest = {side: F.slice(side, shared + 1, size(side)) for side in SIDES}
    return join_lookup(_compare_parts(messages), forks, ["pair_id"], "left").select(
        "pair_id",
        "part",
        template.render(F.slice("chosen", 1, shared)).alias("prompt"),
        *[template.render(rest[side]).alias(side) for side in SIDES],
        *[template.loss_mask(rest[side]).alias(f"{side}_mask") for side in SIDES],
        shared.alias("n_prompt_turns"),
        *[(size(side) - shared).alias(f"n_{side}_turns") for side in SIDES],
    )


def _format_messages(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    number = col("turn").cast("long")
    message = struct(
        number.alias("turn"),
        coalesce(col("role").cast("string"), lit(template.unknown_role)).alias("role"),
        sanitize_text("text"),
    )
    return turns.filter(col("pair_id").isNotNull() & col("side").isin(*SIDES)).select(
        "pair_id",
        "side",
        greatest(floor(number / turns_per_part), lit(0)).alias("part"),
        message.alias("message"),
    )


def _compare_parts(messages: DataFrame) -> DataFrame:
    """Both sides' turns in each part, how many of them are equal at first, and if any `differs`."""
    gathered = [
        sort_array(collect_set(when(col("side") == side, col("message")))).alias(side)
        for side in SIDES
    ]
    first_unequal = array_position(
        zip_with(*SIDES, lambda a, b: a.eqNullSafe(b)), False
    )
    equal_turns = when(col("first_unequal") > 0, col("first_unequal") - 1)
    return (
        messages.groupBy("pair_id", "part")
        .agg(*gathered)
        .withColumn("first_unequal", first_unequal.cast("int"))
        .select(
            "pair_id",
            "part",
            *SIDES,
            equal_turns.otherwise(size("chosen")).alias("equal_turns"),
            (col("first_unequal") > 0).alias("differs"),
        )
    )
