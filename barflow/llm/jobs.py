"""Jobs that run the LLM operators on the tables in a data directory, with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from barflow.llm.decontamination import benchmark_overlap
from barflow.llm.main_text import extract_main_text
from barflow.llm.near_duplicates import find_duplicate_groups
from barflow.llm.packing import CAPACITY, pack_pieces, tokenize_pieces
from barflow.llm.pretokens import tokenizer_path
from barflow.llm.resampling import ImportanceModel, resample
from barflow.llm.token_counts import count_tokens
from barflow.llm.vector_search import VectorIndex, quantize_embedding
from barflow.llm.web_archives import (
    read_index_entries,
    list_package_members,
    read_records,
    write_packages,
)
from barflow.operators.joins import broadcast_if_small
from barflow.sources.folders import output_folder
from barflow.sources.tables import table_path

COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(data_dir, table))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the sequence length."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > CAPACITY)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    overlaps = benchmark_overlap(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each piece of each document to a training sequence and offset."""
    return build_packing_plan(read(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing token ids with a checksum to avoid shuffling them."""
    pieces = tokenize_pieces(docs, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep per group."""
    return find_duplicate_groups(read(spark, data_dir, "documents")).drop("n_rows")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article as plain text and add its character count."""
    texts = extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive all pages, writing revisit records for duplicates, then read the records back."""
    archive_dir = output_folder(spark, "archive_round_trip", out_dir)
    packages = write_packages(read(spark, data_dir, "pages"), archive_dir)
    return read_records(read_index_entries(list_package_members(packages))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    scale: float = 256.0,
) -> DataFrame:
    """Find the top-k other vectors by inner product for each id divisible by `query_every`."""
    vectors = read(spark, data_dir, "embeddings").select(
        "vec_id", quantize_embedding(col("embedding"), scale).alias("vector")
    )
    queries = vectors.filter(col("vec_id") % query_every == 0).toDF(
        "query_id", "vector"
    )
    return VectorIndex.build(vectors).search(queries, k, skip_own_id=True)


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute importance weights against the high-quality documents and flag the sampled rows."""
    return resample_by_quality_labels(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )


def resample_by_quality_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample all documents towards those whose `quality` label is 1. Null labels are ignored."""
    high_quality_ids = labels.filter(col("quality") == 1).select("doc_id")
    target = docs.select("doc_id", "text").join(
        broadcast_if_small(high_quality_ids), "doc_id", "left_semi"
    )
    return resample(ImportanceModel.fit(target, raw=docs).score(docs))
