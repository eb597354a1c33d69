"""Small test corpora and brute-force reference implementations of the operators.

All texts are synthetic, and some are intentionally malformed.
"""

import random
import re
import string
from itertools import combinations
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from barflow.llm.pretokens import tokenizer_path
from barflow.sources.tables import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's Tom's, isn't it?  We'll see...\n\n  indented\ttabbed \n",
    "ΟΔΟΣ İstanbul ǅ ẞ é é  ́ 한국어 한 漢字。🙂🙂",
    "no\xa0break \xa0 line  sep　 wide\x85 next\x1c \x00 nul",
    "before <|endoftext|> after<|startoftext|>,<|ENDOFTEXT|>",
    "3.14159 1,000,000 x2 a.b,c;d:e!f?",
    "z" * 5_000,
    " ".join(f"w{i % 997}" for i in range(30_000)),
]

# Column names that the operators use internally or in their output.
CLASHING_NAMES = (
    "count length term position bucket digest kept group size lot row n_tokens n_shingles"
    " sequence_id offset log_ratio part host pattern payload id shard _salt a.b"
).split()

_SYLLABLES = "ba de fi go ku la me ni po su".split()
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, vocab_size: int = 2_000) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    ranks = [int(vocab_size ** rng.random()) for _ in range(n_words)]
    words = ["".join(_SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` random words with tokens unique to the seed and position."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    names = [name for name in CLASHING_NAMES if name not in df.columns]
    return df.select(*(lit(f"own {name}").alias(name) for name in names), "*")


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns operators must ignore."""
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def write(folder: Path, table: str, **columns) -> str:
    pq.write_table(pa.table(columns), folder / f"{table}.parquet")
    return str(folder)


def sample(data_dir: str, table: str, *column_names: str) -> list[tuple]:
    columns = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pydict()
    return list(zip(*(columns[name] for name in column_names)))


def run_duckdb_query(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return the sorted rows."""
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        return sorted(conn.sql(query).fetchall())


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def reference_overlap(
    docs, items, ngram_size: int = 10
) -> dict[int, tuple[int, set, set]]:
    """Map each document ID to its word count, matched positions and matched benchmark item IDs."""
    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize_for_index(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            items_by_ngram.setdefault(
                tuple(words[start : start + ngram_size]), set()
            ).add(item_id)
    lengths = set(map(len, items_by_ngram))
    overlaps = {}
    for doc_id, text in docs:
        words = tokenize_for_index(text)
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        overlaps[doc_id] = (len(words), matched_positions, matched_ids - {None})
    return overlaps


def plain_shingles(text: str | None) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    return {" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_component_roots(nodes, edges) -> dict[int, int]:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def reference_duplicate_groups(docs) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and component ID, using all-pairs Jaccard."""
    shingles = {doc_id: plain_shingles(text) for doc_id, text in docs}
    edges = []
    for (a, set_a), (b, set_b) in combinations(shingles.items(), 2):
        if 4 * min(len(set_a), len(set_b)) >= 3 * max(len(set_a), len(set_b), 1):
            overlap = len(set_a & set_b)
            if 100 * overlap >= 75 * (len(set_a) + len(set_b) - overlap):
                edges.append((a, b))
    return {
        doc_id: (len(shingles[doc_id]), root)
        for doc_id, root in reference_component_roots(shingles, edges).items()
    }
