"""Train a separate random forest per group of rows, such as a symbol or a fold of a study.

Each group is hash-partitioned into blocks of about `TASK_ROWS_SETTING` rows. Trees are grown level
by level, for all groups at once: each task computes split histograms for a stack of a few blocks,
and the histograms are shuffled and summed per tree. A single-block group needs no aggregation and
is fitted entirely in one task. The block size only affects how the work is distributed: the
resulting forests are bit-identical.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from barflow.functions.names import quoted
from barflow.functions.signals import predicted_direction
from barflow.models import trees
from barflow.models.forest import ForestSettings
from barflow.models.tree_tasks import SAVED_FIELDS, TreeTasks
from barflow.operators.dataset import input_array
from barflow.operators.joins import join_materialized_lookup
from barflow.operators.ranking import top_per_group
from barflow.operators.splits import TRAIN
from barflow.session import run_in_parallel
from barflow.sources.folders import COMPRESSION_OPTIONS, materialize

TASK_ROWS_SETTING = "spark.barflow.forestTaskRows"
DEFAULT_TASK_ROWS = 65_536

# Trees per task for one stack of blocks. Bounds the size of the histograms held in memory.
_TREES_PER_TASK = 50
# Histograms at deep levels are larger than a block, so several blocks share one set of them.
_BLOCKS_PER_STACK = 8
_SAVED_TREES_SCHEMA = ", ".join(
    f"{name}: array<{kind}>" for name, kind in SAVED_FIELDS.items()
)
_FOREST_SCHEMA = f"importances array<double>, trees struct<{_SAVED_TREES_SCHEMA}>"
_TREE_SCHEMA = "tree int, blocks long, splits binary"


@dataclass(frozen=True)
class GroupForests:
    """The result of fitting one forest per group.

    `scores` has the test rows without their features, plus `p_up` and `prediction`. `forests` has
    one row per group with its `inputs`, their `importances` and, if retained, its `trees`.
    """

    keys: tuple[str, ...]
    scores: DataFrame
    forests: DataFrame

    def union(self, other: "GroupForests") -> "GroupForests":
        """Union the scores and forests with those of `other`."""
        scores = self.scores.unionByName(other.scores)
        return GroupForests(self.keys, scores, self.forests.unionByName(other.forests))

    def ranked_importances(self) -> DataFrame:
        """Return one row per group and feature, ranked from 1 by importance and then by name."""
        entries = zip_with(
            "importances",
            "inputs",
            lambda value, name: struct(
                -value, name.alias("feature"), value.alias("importance")
            ),
        )
        ordered = self.forests.select(*self.keys, posexplode(sort_array(entries)))
        rank = (col("pos") + 1).alias("rank")
        return ordered.select(*self.keys, rank, "col.feature", "col.importance")


def fit_groups(
    rows: DataFrame,
    keys: Sequence[str],
    settings: ForestSettings = ForestSettings(),
    keep: Column | None = None,
    small_groups: bool = False,
) -> GroupForests:
    """Fit each group's forest on its rows whose `split` is 'train', and score its other rows.

    `rows` must be materialized, and every group must have a training row and unique `ts` values.
    A group's results depend only on its own rows. `keep` is a predicate on the keys that selects
    the forests to retain for `score_groups`.

    Set `small_groups` if no group exceeds `get_max_task_rows`. `rows` is then read only once, and
    is fitted without a shuffle if it is already partitioned by a subset of the keys.
    """
    settings.check()
    keep = lit(False) if keep is None else keep
    # Spark does not track partitioning through struct fields, so also keep top-level key columns.
    key_aliases = [f"key_{i}" for i in range(len(keys))] if small_groups else []
    packed = rows.select(
        *_pack_columns(rows.drop("split", *settings.inputs), keys, settings.inputs),
        "target",
        (col("split") == TRAIN).alias("trains"),
        keep.alias("keep"),
        *(col(name).alias(alias) for name, alias in zip(keys, key_aliases)),
    )
    fit_jobs = [
        partial(_fit_single_blocks, packed, _make_tree_tasks(settings), key_aliases)
    ]
    if not small_groups and not (sizes := _multi_block_groups(packed)).isEmpty():
        single_block_rows = join_materialized_lookup(
            packed, sizes, ["key"], "left_anti"
        )
        fit_jobs = [
            partial(_fit_single_blocks, single_block_rows, _make_tree_tasks(settings)),
            partial(
                _fit_by_levels,
                _assign_blocks(packed, sizes),
                sizes,
                _make_tree_tasks(settings),
            ),
        ]
    results = zip(*run_in_parallel(rows.sparkSession, fit_jobs))
    scores, forests = (reduce(DataFrame.unionByName, dfs) for dfs in results)
    forests = forests.select("key.*", "importances", "trees").withColumns(
        {"trees": when(keep, col("trees")), "inputs": lit(list(settings.inputs))}
    )
    return GroupForests(tuple(keys), _unpack_scores(scores), forests)


def score_groups(forests: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `p_up` and `prediction` to model rows, using the retained forest with matching `keys`.

    Rows without a matching forest are dropped. `rows` is read twice, so materialize it first.
    """
    first_forest = forests.select("inputs").first()
    settings = (
        ForestSettings(inputs=tuple(first_forest.inputs))
        if first_forest
        else ForestSettings()
    )
    packed = rows.select(
        *_pack_columns(rows.drop("p_up", "prediction"), keys, settings.inputs)
    )
    sizes = materialize(_block_counts(packed))
    saved = forests.filter(isnotnull("trees")).select(
        struct(*keys).alias("key"), "trees"
    )
    return _unpack_scores(
        _score_blocks(
            saved, _assign_blocks(packed, sizes), sizes, _make_tree_tasks(settings)
        )
    )


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that is fitted in a single task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def repartition_small_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition small groups by `keys`, using extra partitions to balance skewed group sizes."""
    return _repartition_for_fit(rows, *keys, tasks_per_core=4)


def _fit_single_blocks(
    rows: DataFrame, tasks: TreeTasks, apart: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    scores_type = ArrayType(
        StructType().add("row", rows.schema["row"].dataType).add("p_up", "double")
    )
    schema = _keyed_schema(rows, _FOREST_SCHEMA).add("scores", scores_type)
    groups = (
        rows.groupBy(*apart)
        if apart
        else repartition_small_groups(rows, ["key"]).groupBy("key")
    )
    fitted = materialize(
        groups.applyInArrow(_as_grouped_udf(tasks.fit_and_score), schema),
        **COMPRESSION_OPTIONS,
    )
    return fitted.select("key", inline("scores")), fitted.drop("scores")


def _fit_by_levels(
    rows: DataFrame, sizes: DataFrame, tasks: TreeTasks
) -> tuple[DataFrame, DataFrame]:
    """Fit all groups with one job per tree level, materializing each level before the next."""
    binned = _bin_training_rows(rows.filter("trains").drop("row"), sizes, tasks)
    num_batches = -(-tasks.n_trees // _TREES_PER_TASK)
    task_keys = ("key", "stack", "batch")
    stacks = _repartition_for_fit(
        binned.withColumn("batch", _explode_range(lit(num_batches))), *task_keys
    )
    counts_schema = _keyed_schema(
        rows, f"{_TREE_SCHEMA}, grower binary, level binary, counts binary"
    )
    level_schema = _keyed_schema(rows, f"{_TREE_SCHEMA}, grows boolean")

    def merge_counts_and_split(
        counts: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tasks.split_level(counts).to_batches()

    finished_trees = []
    active_trees = sizes.withColumns(
        {"tree": _explode_range(lit(tasks.n_trees)), "splits": lit(b"")}
    )
    # Persist the partitioned training rows so that each level shuffles only the trees to them.
    grouped_stacks = stacks.persist().groupBy(*task_keys)
    stack_id = _explode_range(ceil(col("blocks") / _BLOCKS_PER_STACK))
    try:
        for _ in range(tasks.max_depth):
            replicated = active_trees.withColumns(
                {"stack": stack_id, "batch": col("tree") % num_batches}
            )
            cogrouped = grouped_stacks.cogroup(
                _repartition_and_group(replicated, *task_keys)
            )
            counts = cogrouped.applyInArrow(
                _as_cogrouped_udf(tasks.count_block), counts_schema
            )
            updated_trees = counts.groupBy("key", "tree").applyInArrow(
                merge_counts_and_split, level_schema
            )
            updated_trees = materialize(updated_trees)
            finished_trees.append(updated_trees.filter(~col("grows")))
            active_trees = updated_trees.filter("grows")
    finally:
        stacks.unpersist()
    all_trees = reduce(DataFrame.union, finished_trees, active_trees)
    forests = materialize(
        all_trees.groupBy("key").applyInArrow(
            _as_grouped_udf(tasks.join_trees), _keyed_schema(rows, _FOREST_SCHEMA)
        )
    )
    return (
        materialize(_score_blocks(forests, rows.filter("NOT trains"), sizes, tasks)),
        forests,
    )


def _bin_training_rows(
    train_rows: DataFrame, sizes: DataFrame, tasks: TreeTasks
) -> DataFrame:
    """Bin each `stack` in map-side chunks, so that only the binned values are shuffled."""
    bin_edges = (
        top_per_group(train_rows, ["key"], ["hash"], trees.QUANTILE_ROWS)
        .groupBy("key")
        .applyInArrow(
            _as_grouped_udf(tasks.choose_cuts),
            _keyed_schema(train_rows, "grower binary"),
        )
    )
    stacked = train_rows.withColumn("stack", floor(col("block") / _BLOCKS_PER_STACK))
    chunk_schema = _keyed_schema(
        train_rows, "stack long, inputs binary, target binary, hashes binary"
    )
    chunks = stacked.drop("block", "trains", "keep").mapInArrow(
        tasks.cut_pieces, chunk_schema
    )
    schema = _keyed_schema(
        train_rows, "stack long, grower binary, hashes binary, cells binary"
    )
    return join_materialized_lookup(chunks, materialize(bin_edges), ["key"]).mapInArrow(
        tasks.bin_pieces, schema
    )


def _score_blocks(
    forests: DataFrame, rows: DataFrame, sizes: DataFrame, tasks: TreeTasks
) -> DataFrame:
    cogrouped = _cogroup_with_blocks(forests.select("key", "trees"), rows, sizes)
    return cogrouped.applyInArrow(
        _as_cogrouped_udf(tasks.score_block), _keyed_schema(rows, "p_up double", "row")
    )


def _cogroup_with_blocks(per_group: DataFrame, rows: DataFrame, sizes: DataFrame):
    """Cogroup each block of `rows` with its group's row from `per_group`."""
    replicated = per_group.join(sizes, "key").withColumn(
        "block", _explode_range(col("blocks"))
    )
    return _repartition_and_group(replicated, "key", "block").cogroup(
        _repartition_and_group(rows, "key", "block")
    )


def _make_tree_tasks(settings: ForestSettings) -> TreeTasks:
    shape = (settings.n_trees, settings.max_depth, len(settings.inputs))
    return TreeTasks(*shape, settings.inputs_per_split, settings.seed)


def _as_grouped_udf(method: Callable) -> Callable:
    """Wrap a bound method, since Spark would count `self` and also pass the grouping key."""
    return lambda rows: method(rows)


def _as_cogrouped_udf(method: Callable) -> Callable:
    return lambda left, right: method(left, right)


def _pack_columns(
    passthrough: DataFrame, keys: Sequence[str], inputs: Sequence[str]
) -> list[Column]:
    return [
        # Cast to nullable so that the key has the same Arrow type before and after materialization.
        struct(*keys).cast(passthrough.select(*keys).schema.toNullable()).alias("key"),
        struct(*map(quoted, passthrough.drop(*keys).columns)).alias("row"),
        input_array(inputs, "float").alias("inputs"),
        xxhash64("ts").alias("hash"),
    ]


def _unpack_scores(scores: DataFrame) -> DataFrame:
    prediction = predicted_direction(col("p_up")).alias("prediction")
    return scores.select("key.*", "row.*", "p_up", prediction)


def _block_counts(rows: DataFrame) -> DataFrame:
    max_rows = get_max_task_rows(rows.sparkSession)
    return rows.groupBy("key").agg(ceil(F.count("*") / max_rows).alias("blocks"))


def _multi_block_groups(rows: DataFrame) -> DataFrame:
    return materialize(_block_counts(rows).filter(col("blocks") > 1))


def _assign_blocks(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    assigned = join_materialized_lookup(rows, sizes, ["key"]).withColumn(
        "block", pmod("hash", "blocks")
    )
    return assigned.drop("blocks")


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0), count - 1))


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    return _repartition_for_fit(rows, *keys).groupBy(*keys)


def _repartition_for_fit(
    rows: DataFrame, *keys: str, tasks_per_core: int = 1
) -> DataFrame:
    """Repartition to a fixed count. Fitting is compute-heavy, so AQE must not coalesce by size."""
    min_partitions = tasks_per_core * rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    return rows.repartition(num_partitions, *keys)


def _keyed_schema(rows: DataFrame, ddl: str, *passthrough_cols: str) -> StructType:
    return StructType(
        [*rows.select("key", *passthrough_cols).schema, *StructType.fromDDL(ddl)]
    )
