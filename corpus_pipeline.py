"""Build training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the previous stage's output. The first three only filter rows and leave all
columns unchanged. They also drop rows with a null `doc_id`, since filtering decisions cannot be
traced back to them. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from barflow.functions.names import quoted
from barflow.llm.decontamination import benchmark_overlap
from barflow.llm.jobs import build_packing_plan, read, resample_by_quality_labels
from barflow.llm.near_duplicates import find_duplicate_groups
from barflow.operators.joins import broadcast_if_small
from barflow.sources.folders import (
    materialize,
    output_folder,
    scratch_scope,
    write_new_table,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep non-blank documents selected by importance resampling towards high-quality `labels`."""
    resampled_df = resample_by_quality_labels(docs, read(spark, sf_dir, "labels"))
    return _exclude_docs(docs, resampled_df.filter(~col("kept")))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per duplicate group, by lowest ID. Texts with no words are never grouped."""
    groups = find_duplicate_groups(docs)
    duplicates = materialize(groups.filter(~col("kept") | (col("n_rows") > 1)))
    unique_docs = _exclude_docs(docs, duplicates)
    repeated_ids = duplicates.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_doc_ids(docs, repeated_ids, "left_semi").dropDuplicates(["doc_id"])
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` passage. Null and empty texts are kept."""
    overlap = benchmark_overlap(docs, read(spark, sf_dir, "benchmark"))
    return _exclude_docs(docs, overlap.filter(size("spans") > 0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's token chunks into sequences. Null or empty text yields only the EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages in order on `documents`, writing each to a new table named after the stage."""
    output_dir = output_folder(spark, "corpus_pipeline", out_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_new_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return _filter_by_doc_ids(
        docs.filter(col("doc_id").isNotNull()), excluded_df, "left_anti"
    )


def _filter_by_doc_ids(
    docs: DataFrame, filter_df: DataFrame, join_type: str
) -> DataFrame:
    doc_ids = broadcast_if_small(materialize(filter_df.select("doc_id")))
    return docs.join(doc_ids, "doc_id", join_type).select(*map(quoted, docs.columns))
