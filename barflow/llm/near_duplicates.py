"""Near-duplicate detection using LSH on min-max signatures, verified by exact comparison.

Documents that share an LSH bucket are candidates. A bucket can hold any fraction of the corpus, so
its pairs are never enumerated. Instead:

1. Documents with identical shingle sets are deduplicated to one canonical document.
2. Every member of a bucket is compared with its pivot, the most representative member. This takes
   linear work and merges nearly all duplicates.
3. Where a bucket still holds several groups, the shingles that each member shares with any other
   group are counted. That count is an upper bound on the overlap, which prunes most members.
4. The remaining members are compared with their neighbours block by block; see `block_search`.

The resulting groups match an all-pairs comparison of the candidates, with no cap on bucket size.
"""

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    struct,
)

from barflow.llm.block_search import linked_groups
from barflow.llm.components import connected_components, merge_roots, relabel
from barflow.llm.minmax_hash import MinMaxHasher, is_similar
from barflow.llm.texts import select_texts_with_id, map_texts
from barflow.operators.joins import join_lookup, join_materialized_lookup, salted_join
from barflow.sources.folders import materialize

THRESHOLD = 0.75


def find_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Return `n_shingles`, `component_id`, `kept` and the input row count `n_rows` per `doc_id`.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least
    `threshold`. `component_id` is the smallest id in the connected component, and that document is
    kept. There are no false positives. A link is missed with `hasher.miss_probability`: by default
    one in four million at a similarity of 0.75, and one in a billion at 0.8.

    A null text, or one without words, has an empty shingle set and matches nothing. Rows with a
    null id are dropped; rows that share an id are treated as copies and produce one output row.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    texts = select_texts_with_id(docs)
    signatures = _with_canonical_ids(materialize(hasher.sign(texts)))
    candidates = materialize(
        _find_candidates(signatures.filter(col("doc_id") == col("original")))
    )
    texts = materialize(_candidate_texts(candidates, texts))

    members = _assign_pivots(candidates)
    roots = connected_components(
        _link_to_pivots(members, texts, hasher, min_similarity)
    )
    unresolved = materialize(_filter_multi_group_buckets(members, roots))
    if not unresolved.isEmpty():
        block_assignments = materialize(
            _assign_search_blocks(
                _prune_by_overlap_bound(
                    _with_shared_counts(unresolved, texts, hasher), min_similarity
                )
            )
        )
        roots = merge_roots(
            roots,
            connected_components(
                linked_groups(block_assignments, texts, hasher, min_similarity)
            ),
        )

    documents = signatures.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.min("original").alias("component_id"),
        count("*").alias("n_rows"),
    )
    is_kept = (col("doc_id") == col("component_id")).alias("kept")
    return relabel(documents, "component_id", roots).select(
        "doc_id", "n_shingles", "component_id", is_kept, "n_rows"
    )


def _with_canonical_ids(signatures: DataFrame) -> DataFrame:
    """Add `original`, the smallest id among the documents with the same shingle set."""
    canonical_ids = (
        signatures.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last"))
        .filter(col("original") != col("last"))
        .drop("last")
    )
    joined = join_lookup(signatures, canonical_ids, ["digest"], "left")
    return joined.withColumn("original", coalesce("original", "doc_id"))


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Find the documents that share LSH `buckets`.

    `size` is a document's shingle count, and `company` is the total size of its shared buckets.
    """
    members = signatures.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    return (
        join_lookup(members, shared_buckets, ["bucket"])
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("size"),
            F.sum("count").alias("company"),
            collect_set("bucket").alias("buckets"),
            count("*").alias("memberships"),
        )
    )


def _candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the candidates' texts, deduplicated so repeated rows don't multiply comparisons."""
    candidate_texts = join_materialized_lookup(
        texts, candidates.select("doc_id"), ["doc_id"], "left_semi"
    )
    duplicates = candidates.filter(col("memberships") > F.size("buckets"))
    return candidate_texts if duplicates.isEmpty() else candidate_texts.distinct()


def _assign_pivots(candidates: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot members, with the bucket's `pivot` and `pivot_size`.

    The pivot is the member with the largest total bucket size (`company`). Among edited copies of
    a text, that is the copy closest to the source, and the same one in most bands.
    """
    members = candidates.select(
        "doc_id", "size", "company", explode("buckets").alias("bucket")
    )
    top_member = F.min(struct(-col("company"), "doc_id", "size"))
    pivots = members.groupBy("bucket").agg(
        top_member["doc_id"].alias("pivot"), top_member["size"].alias("pivot_size")
    )
    return join_lookup(members, pivots, ["bucket"]).filter(
        col("doc_id") != col("pivot")
    )


def _link_to_pivots(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHasher, min_similarity: Fraction
) -> DataFrame:
    """Return an edge from member `a` to pivot `b` for each pair that reaches `min_similarity`."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_pivot_text, pivot_shingles = None, set()
        for batch in batches:
            match_mask = []
            for text, pivot_text in zip(batch["text"], batch["pivot_text"]):
                if pivot_text != last_pivot_text:
                    last_pivot_text = pivot_text
                    pivot_shingles = hasher.shingle_set(pivot_text.as_py())
                shingles = hasher.shingle_set(text.as_py())
                overlap = len(shingles & pivot_shingles)
                match_mask.append(
                    overlap > 0
                    and is_similar(
                        overlap, len(shingles), len(pivot_shingles), min_similarity
                    )
                )
            yield batch.select(["a", "b"]).filter(pa.array(match_mask, pa.bool_()))

    sizes = col("size"), col("pivot_size")
    pairs = members.filter(is_similar(least(*sizes), *sizes, min_similarity)).select(
        "doc_id", "pivot"
    )
    texts = texts.select("doc_id", col("text").cast("binary").alias("text"))
    pairs = materialize(pairs.distinct()).join(texts, "doc_id")
    text_pairs = salted_join(pairs, texts.toDF("pivot", "pivot_text"), ["pivot"])
    text_pairs = text_pairs.withColumnsRenamed({"doc_id": "a", "pivot": "b"})
    return map_texts(text_pairs, verify_pairs, "a long, b long")


def _filter_multi_group_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` occurs in more than one `group`."""
    keys = df.groupBy(key).agg((F.min("group") != F.max("group")).alias("mixed"))
    return join_lookup(df, keys.filter("mixed").select(key), [key], "left_semi")


def _filter_multi_group_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    members = members.select(
        "bucket", "pivot", "doc_id", "size", col("doc_id").alias("group")
    )
    return _filter_multi_group_keys(relabel(members, "group", roots), "bucket")


def _with_shared_counts(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Add `shared`, the number of a member's shingles that also occur in another group."""
    groups = members.select("doc_id", "group").distinct()
    shingles = hasher.explode_shingles(join_lookup(texts, groups, ["doc_id"]))
    counts = (
        _filter_multi_group_keys(shingles, "shingle")
        .groupBy("doc_id")
        .agg(count("*").alias("shared"))
    )
    return join_lookup(members, counts, ["doc_id"])


def _prune_by_overlap_bound(members: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Keep members whose `shared` count allows a match in their bucket; add its size as `crowd`.

    `visits` marks the members that act as probes. Only those outside the bucket's largest group do,
    so that group is never compared with itself.
    """
    size, shared = col("size"), col("shared")
    members = members.filter(is_similar(shared, size, shared, min_similarity))
    bucket_stats = (
        members.groupBy("bucket", "group")
        .agg(count("*").alias("n"), F.min("size").alias("smallest"))
        .groupBy("bucket")
        .agg(
            F.max(struct("n", "group"))["group"].alias("main_group"),
            F.sum("n").alias("crowd"),
            F.min("smallest").alias("smallest"),
            count("*").alias("groups"),
        )
        .filter(col("groups") > 1)
    )
    return (
        join_lookup(members, bucket_stats, ["bucket"])
        .filter(is_similar(shared, size, col("smallest"), min_similarity))
        .withColumn("visits", col("group") != col("main_group"))
    )


def _assign_search_blocks(members: DataFrame) -> DataFrame:
    """Assign each document to one `home` block, and each probe to its buckets' members' blocks.

    The block key is the pivot of the document's largest bucket. Documents that share many buckets
    usually share a block, so they are compared once rather than once per band.
    """
    doc_cols = ["doc_id", "size", "group"]
    block_key = F.max(struct("crowd", "pivot"))["pivot"].alias("home")
    doc_blocks = members.groupBy(*doc_cols).agg(block_key)
    bucket_blocks = (
        members.join(doc_blocks, doc_cols).select("bucket", "home").distinct()
    )
    probes = join_lookup(members.filter("visits"), bucket_blocks, ["bucket"])
    probes = probes.select(*doc_cols, "home", "visits").distinct()
    return probes.union(doc_blocks.withColumn("visits", lit(False)))
