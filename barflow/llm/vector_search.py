"""Exact top-k inner-product search over a persisted, sharded M-tree index.

Vectors are hash-partitioned into shards by id, so shards are balanced regardless of the vector
distribution. Queries are partitioned into blocks, and each task searches one (shard, block) pair.
Neither side is broadcast or collected, so neither has to fit in memory.

Shards are searched in waves of increasing size, and each query's current k-th best result is its
cutoff for the next wave. Tasks emit only results that beat the cutoff, so the number of rows to
rank grows logarithmically with the shard count.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    forall,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from barflow.llm import mtree
from barflow.llm.texts import positions_within_groups
from barflow.sources.folders import join_path, materialize, write_new_table

_PAGE_SCHEMA = (
    "shard long, page long, is_leaf boolean, targets array<long>, vectors array<array<long>>,"
    " radii array<double>, parent_distances array<double>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score long"
_DEFAULT_CUTOFF = {"last_score": mtree.NO_SCORE, "last_id": 0}


def quantize_embedding(embedding: Column, scale: float) -> Column:
    """Quantize each component as floor(scale * x). Return null if any is null, NaN or infinite."""
    is_finite = forall(
        embedding, lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    return when(
        is_finite, transform(embedding, lambda x: floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An index with one M-tree per shard, persisted in `pages` with one row per `mtree.Page`.

    Rows with a null id, vector or component are dropped from both the index and the queries. Rows
    are deduplicated by id, keeping the lexicographically smallest vector. Short vectors are
    zero-padded.
    """

    pages: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        folder: str | None = None,
        shard_values: int = 2**21,
        page_size: int = 64,
    ) -> "VectorIndex":
        """Index rows of `vec_id` and integer `vector`, writing to `folder` or to scratch storage.

        Each shard holds about `shard_values` components, and each page up to `page_size` entries.
        """
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")

        def build_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
            table = table.sort_by("id")
            pages = mtree.build(
                table["id"].to_numpy(), _to_matrix(table["vector"]), page_size
            )
            return _pages_to_table(key[0].as_py(), pages)

        sharded_df, _ = _partition_vectors(vectors, "vec_id", "shard", shard_values)
        pages = sharded_df.groupBy("shard").applyInArrow(build_shard, _PAGE_SCHEMA)
        return cls(
            write_new_table(pages, folder, "pages") if folder else materialize(pages)
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load the index that `build` wrote to `folder`."""
        return cls(spark.read.parquet(join_path(folder, "pages")))

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = False,
        block_values: int = 2**19,
        wave_growth: int = 16,
    ) -> DataFrame:
        """Return up to k top matches (`rank`, `vec_id`, `score`) for each `query_id` and `vector`.

        Ties are broken by ascending id. `skip_own_id` excludes the row with the query's own id.
        Scores saturate on 64-bit overflow. Each query block holds about `block_values` components.
        The first wave covers `wave_growth` shards, and each later wave multiplies the total shards
        searched by that factor. Neither `block_values` nor `wave_growth` affects the result.
        """
        if k < 1 or wave_growth < 2:
            raise ValueError("k must be at least 1, and wave_growth at least 2")

        def search_shard(page_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            results = dict.fromkeys(
                ["query_id", "vec_id", "score"], np.zeros(0, np.int64)
            )
            if page_rows.num_rows and query_rows.num_rows:
                pages = _pages_from_table(page_rows)
                ids = query_rows["id"].to_numpy()
                vectors = _pad_or_truncate(
                    _to_matrix(query_rows["vector"]), pages[0].vectors.shape[1]
                )
                cutoffs = tuple(query_rows[name].to_numpy() for name in _DEFAULT_CUTOFF)
                top_k = mtree.BestFirstSearch(
                    pages, vectors, ids if skip_own_id else None, k, cutoffs
                )
                hits = np.nonzero(top_k.scores != mtree.NO_SCORE)
                results = dict(
                    zip(results, (ids[hits[0]], top_k.ids[hits], top_k.scores[hits]))
                )
            return pa.table(results)

        queries_df, num_blocks = _partition_vectors(
            queries, "query_id", "block", block_values
        )
        num_shards = (self.pages.agg(F.max("shard")).first()[0] or 0) + 1

        def search_wave(wave_queries: DataFrame, start: int, stop: int) -> DataFrame:
            wave = range(start, min(stop, num_shards))
            pages = self.pages.filter(col("shard").between(wave[0], wave[-1]))
            page_groups = pages.withColumn(
                "block", _explode_range(range(num_blocks))
            ).groupBy("shard", "block")
            query_groups = wave_queries.withColumn(
                "shard", _explode_range(wave)
            ).groupBy("shard", "block")
            return page_groups.cogroup(query_groups).applyInArrow(
                search_shard, _RESULT_SCHEMA
            )

        shards_searched = wave_growth
        top_k_df = _top_k(
            search_wave(_with_top_k_cutoffs(queries_df, None), 0, shards_searched), k
        )
        while shards_searched < num_shards:
            top_k_df = materialize(top_k_df)
            wave_queries = _with_top_k_cutoffs(
                queries_df, top_k_df.filter(col("rank") == k)
            )
            candidates = search_wave(
                wave_queries, shards_searched, shards_searched * wave_growth
            )
            top_k_df = _top_k(top_k_df.drop("rank").unionByName(candidates), k)
            shards_searched *= wave_growth
        return top_k_df


def _top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


def _with_top_k_cutoffs(queries: DataFrame, kth_results: DataFrame | None) -> DataFrame:
    """Add each query's cutoff score and id. A query has no cutoff until it has k results."""
    defaults = {
        name: lit(value).cast("long") for name, value in _DEFAULT_CUTOFF.items()
    }
    if kth_results is None:
        return queries.withColumns(defaults)
    cutoffs = kth_results.select("query_id", "score", "vec_id").toDF("id", *defaults)
    cutoff_columns = {name: coalesce(name, value) for name, value in defaults.items()}
    return queries.join(cutoffs, "id", "left").withColumns(cutoff_columns)


def _partition_vectors(
    vectors: DataFrame, id_column: str, bucket_column: str, bucket_values: int
) -> tuple[DataFrame, int]:
    """Drop invalid vectors, deduplicate by id, and assign each row to a hash bucket.

    Return the DataFrame and the bucket count. Each bucket holds about `bucket_values` components.
    """
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col("vector").cast("array<long>").alias("vector"),
    )
    df = materialize(df).filter(col("id").isNotNull() & ~exists("vector", isnull))
    id_stats = df.groupBy("id").agg(
        count("*").alias("n"), F.max(size("vector")).alias("width")
    )
    num_ids, max_rows_per_id, max_dim = id_stats.agg(
        count("*"), F.max("n"), F.max("width")
    ).first()
    if num_ids and max_rows_per_id > 1:
        # Ids may be heavily skewed, so rely on partial aggregation to deduplicate map-side first.
        df = materialize(df.groupBy("id").agg(F.min("vector").alias("vector")))
    num_buckets = num_ids * (max_dim or 1) // bucket_values + 1
    return (
        df.withColumn(bucket_column, pmod(xxhash64("id"), lit(num_buckets))),
        num_buckets,
    )


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]).cast("long"), lit(numbers[-1])))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    matrix[row_indices, positions_within_groups(lengths)] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate the vectors to `dim` components."""
    return np.pad(vectors[:, :dim], ((0, 0), (0, max(dim - vectors.shape[1], 0))))


def _pages_to_table(shard: int, pages: list[mtree.Page]) -> pa.Table:
    page_offsets = np.cumsum([0, *(len(page.targets) for page in pages)])
    columns = {
        "shard": [shard] * len(pages),
        "page": range(len(pages)),
        "is_leaf": [page.is_leaf for page in pages],
    }
    for name in ("targets", "vectors", "radii", "parent_distances"):
        entries = np.concatenate([getattr(page, name) for page in pages])
        if name == "vectors":
            vector_offsets = np.arange(len(entries) + 1) * entries.shape[1]
            entries = pa.ListArray.from_arrays(vector_offsets, entries.ravel())
        columns[name] = pa.ListArray.from_arrays(page_offsets, entries)
    return pa.table(columns)


def _pages_from_table(table: pa.Table) -> list[mtree.Page]:
    table = table.sort_by("page")
    split_indices = np.cumsum(pc.list_value_length(table["targets"]).to_numpy())[:-1]

    def split_by_page(name: str) -> list[np.ndarray]:
        entries = pc.list_flatten(table[name])
        return np.split(
            _to_matrix(entries) if name == "vectors" else entries.to_numpy(),
            split_indices,
        )

    fields = map(split_by_page, ("targets", "vectors", "radii", "parent_distances"))
    return list(map(mtree.Page, table["is_leaf"].to_pylist(), *fields))
