"""Connected components for graphs of any size, using iterative edge contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from barflow.operators.joins import join_materialized_lookup
from barflow.sources.folders import materialize

TASK_LINKS_SETTING = "spark.barflow.componentTaskLinks"
DEFAULT_TASK_LINKS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of the edges (`a`, `b`) to `root`, its component's smallest node.

    Each iteration hooks every node to its smallest neighbour and contracts the resulting trees,
    which at least halves the number of connected nodes every two iterations. Once the edge count
    is within the `TASK_LINKS_SETTING` limit, a single task runs the same algorithm to completion.
    Every iteration is materialized.
    """
    max_task_edges = int(
        edges.sparkSession.conf.get(TASK_LINKS_SETTING, str(DEFAULT_TASK_LINKS))
    )
    edges = materialize(
        edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
    )
    if edges.count() <= max_task_edges:
        return materialize(
            edges.repartition(1).mapInArrow(_contract_edges, "node long, root long")
        )
    roots = _resolve_roots(
        edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("root"))
    )
    contracted = relabel(relabel(edges, "a", roots), "b", roots).distinct()
    return merge_roots(roots, connected_components(contracted))


def relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root from the materialized `roots` table, if any."""
    lookup = roots.select(col("node").alias(column), col("root").alias("_root"))
    joined = join_materialized_lookup(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def merge_roots(roots: DataFrame, root_updates: DataFrame) -> DataFrame:
    """Return the full node-to-root mapping after applying the merges in `root_updates`."""
    return materialize(relabel(roots, "root", root_updates).unionByName(root_updates))


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each node's root by pointer jumping, halving the tree depth on each iteration."""
    parents = materialize(parents)
    while True:
        updated = materialize(
            relabel(parents.withColumn("parent", col("root")), "root", parents)
        )
        parents = updated.drop("parent")
        if updated.filter(col("root") != col("parent")).isEmpty():
            return parents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = nodes[roots] != nodes
    yield pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )
