"""Tests that long series and hot keys are distributed across tasks without changing results."""

import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id, when

from barflow.operators import blocks as blocks_module
from barflow.operators.blocks import BLOCK, BLOCK_ROWS_SETTING, OWNED, Blocks
from barflow.operators.joins import BROADCAST_BYTES_SETTING, join_lookup
from barflow.operators.ranking import (
    exact_median,
    with_global_row_numbers,
    top_per_group,
)
from tests.comparing import assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 rows. Hot key 0 holds a third of them, nearly all in a narrow `at` range."""
    row_id = col("id")
    return spark.range(30_000).select(
        when(row_id < 10_000, 0).otherwise(1 + row_id % 400).alias("key"),
        when(row_id < 9_900, row_id).otherwise(row_id * 10**9).alias("at"),
    )


def test_blocks_are_balanced_and_contiguous_on_skewed_data(skewed, configure):
    configure(BLOCK_ROWS_SETTING, 500)
    assigned_df = Blocks.plan(skewed, ["key"], "at").assign(skewed)
    spans = assigned_df.groupBy("key", BLOCK).agg(count("*"), F.min("at"), F.max("at"))
    spans = (
        spans.toDF("key", "block", "rows", "first", "last")
        .orderBy("key", "block")
        .collect()
    )
    hot_key_spans = [span for span in spans if span.key == 0]
    assert max(span.rows for span in spans) <= 1_000
    assert all(
        earlier.last < later.first
        for earlier, later in zip(hot_key_spans, hot_key_spans[1:])
    )
    assert {span.block for span in spans if span.key != 0} == {0}


def test_split_point_count_is_capped_by_max_blocks(skewed, configure, monkeypatch):
    configure(BLOCK_ROWS_SETTING, 10)
    monkeypatch.setattr(blocks_module, "MAX_BLOCKS", 30)
    assert 0 < Blocks.plan(skewed, ["key"], "at").most_cuts <= 30


@pytest.mark.parametrize("lead_in", [1, 60])
def test_block_overlap_includes_lookback_rows_and_one_following_row(
    skewed, configure, lead_in
):
    configure(BLOCK_ROWS_SETTING, 500)
    duplicated_df = skewed.unionAll(skewed)
    overlap_pdf = (
        Blocks.plan(duplicated_df, ["key"], "at", lead_in)
        .overlap(duplicated_df)
        .toPandas()
    )
    assert overlap_pdf[OWNED].sum() == 30_000
    hot_key_pdf = overlap_pdf[overlap_pdf.key == 0].assign(
        place=lambda pdf: pdf["at"].rank(method="dense")
    )
    for block_id, block in hot_key_pdf.groupby(BLOCK):
        owned_ranks = block.place[block[OWNED]]
        assert len(block) == block.place.max() - block.place.min() + 1
        assert block_id == 0 or owned_ranks.min() - block.place.min() >= lead_in
        assert block.place.max() == min(owned_ranks.max() + 1, 10_000)


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, skewed, configure
):
    configure(BLOCK_ROWS_SETTING, 500)
    duplicated_df = skewed.unionAll(spark.range(15_000).select(lit(-1), lit(0)))
    assert not Blocks.plan(skewed, ["key"], "at").piled
    plan = Blocks.plan(duplicated_df, ["key"], "at", lead_in=5)
    assert plan.piled
    assert plan.overlap(duplicated_df).where(OWNED).count() == 30_001


def test_running_sums_accumulate_across_thousands_of_blocks(spark, configure):
    configure(BLOCK_ROWS_SETTING, 1)
    df = spark.range(100_000).withColumn("key", (col("id") < 0).cast("int"))
    plan = Blocks.plan(df, ["key"], "id")
    sums_df = plan.running_sums(plan.assign(df), total=col("id"))
    assert plan.most_cuts > 3_000
    assert (
        sums_df.where("total = id * (id + 1) / 2 AND total_total = 4999950000").count()
        == 100_000
    )


def test_physical_plan_stays_small_at_max_search_depth(skewed, configure):
    configure(BLOCK_ROWS_SETTING, 500)
    plan = replace(
        Blocks.plan(skewed, ["key"], "at", 1), most_cuts=blocks_module.MAX_BLOCKS
    )
    for assigned_df in (plan.assign(skewed), plan.overlap(skewed).where(OWNED)):
        last_rows_df = plan.running_sums(assigned_df, position=lit(1)).where(
            "position = position_total"
        )
        assert len(physical_plan(last_rows_df)) < 50_000
        assert last_rows_df.count() == 401


def test_running_products_propagate_signs_and_zeros(spark, as_at_scale):
    df = spark.range(300).withColumn("key", (col("id") < 0).cast("int"))
    factor = expr("CASE id WHEN 50 THEN -2D WHEN 200 THEN 0D ELSE 1D END")
    plan = Blocks.plan(df, ["key"], "id")
    products = (
        plan.running_products(plan.assign(df), value=factor).orderBy("id").collect()
    )
    assert [row.value for row in products] == [1] * 50 + [-2] * 150 + [0] * 100


def test_global_row_numbering_avoids_single_partition(spark, as_at_scale):
    ranked_df = with_global_row_numbers(spark.range(500), "id")
    assert "SinglePartition" not in physical_plan(ranked_df)
    assert ranked_df.where("position = id + 1 AND position_total = 500").count() == 500


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = physical_plan(top_per_group(skewed, ["key"], ["at"], 3))
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


def test_medians_of_odd_even_tied_and_empty_groups(spark, as_at_scale):
    groups = {
        "odd": [3.0, 1.0, 8.0, None],
        "even": [float(value**2) for value in range(200)],
        "tied": [0.0] * 100 + [1.0, -1.0, 2.0],
        "halves": [1.0, 1.0, 4.0, 4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values] + [
        ("empty", None)
    ]
    df = spark.createDataFrame(rows, "key string, value double")
    assert dict(exact_median(df, ["key"], "value").collect()) == {
        key: statistics.median(value for value in values if value is not None)
        for key, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_at_scale, how):
    df = skewed.unionAll(spark.createDataFrame([(None, 1)], "key long, at long"))
    lookup_df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (7, "c"), (None, "d")], ["key", "tag"]
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize(
    "hot_rows",
    [
        ("key", "at"),
        ("key", "IF(key = 0, 0, at) AS at"),
        ("nullif(key, 0) AS key", "at"),
    ],
    ids=["distinct", "copies", "null keys"],
)
def test_salts_hot_key_when_lookup_is_too_large_to_broadcast(
    skewed, configure, hot_rows
):
    skewed = skewed.selectExpr(*hot_rows).repartition(64).checkpoint()
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BLOCK_ROWS_SETTING, 100)
    lookup_df = skewed.select("key").distinct()
    assert "Exchange hash" not in physical_plan(join_lookup(skewed, lookup_df, ["key"]))
    configure(BROADCAST_BYTES_SETTING, 1_000)
    partition_counts = (
        join_lookup(skewed, lookup_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 30_000 / 5
