"""Test that each filter stage drops the expected documents and the rest are packed."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    CLASHING_NAMES,
    documents,
    replace_random_words,
    generate_text,
    write,
)

PASSAGE = generate_text(900, 20)
NO_IDS = pa.array([], pa.int64())
NO_TEXTS = pa.array([], pa.string())


def test_stages_drop_low_quality_duplicate_and_contaminated_docs(spark, tmp_path):
    # Synthetic input: clean text, low-quality and blank text, exact and near duplicates,
    # a contaminated document, repeated rows and a row with a null ID.
    rows = [(n, generate_text(n, 200)) for n in range(120)] + [
        (120, generate_text(120, 4_000))
    ]
    rows += [
        (n, generate_text(n, 300).upper().replace(" ", "!! ")) for n in range(200, 220)
    ]
    rows += [
        (220, None),
        (221, ""),
        (300, rows[1][1]),
        (301, replace_random_words(rows[2][1], 1, 2)),
    ]
    rows += [
        (400, f"{generate_text(400, 90)} {PASSAGE}"),
        rows[3],
        rows[1],
        (None, generate_text(500, 200)),
    ]
    ids, texts = zip(*rows)
    extra_columns = {name: [f"own {name}"] * len(rows) for name in CLASHING_NAMES}
    write(tmp_path, "documents", **extra_columns, doc_id=ids, text=texts)
    write(tmp_path, "labels", doc_id=[*range(80), 200], quality=[1] * 80 + [0])
    data_dir = write(tmp_path, "benchmark", item_id=[1], text=[PASSAGE])

    packed_rows = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out")).collect()
    clean_ids = list(range(121))
    expected_by_stage = [
        sorted([*clean_ids, 1, 3, 300, 301, 400]),
        [*clean_ids, 400],
        clean_ids,
    ]
    for (name, _), expected_ids in zip(corpus_pipeline.STAGES, expected_by_stage):
        stage_output = pq.read_table(tmp_path / "out" / name).to_pydict()
        assert sorted(stage_output["doc_id"]) == expected_ids
        assert list(stage_output) == [*extra_columns, "doc_id", "text"]
        assert all(set(stage_output[name]) == {f"own {name}"} for name in extra_columns)
    assert sorted(row.doc_id for row in packed_rows if row.piece == 0) == clean_ids
    assert {row.doc_id for row in packed_rows if row.piece} == {120}


def test_stages_after_quality_filter_keep_blank_texts(spark, tmp_path):
    data_dir = write(tmp_path, "benchmark", item_id=[1, None], text=[PASSAGE, None])
    docs = documents(spark, [(1, None), (2, None), (3, ""), (None, "no id")])
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = stage(spark, docs, data_dir)
        assert sorted(row.doc_id for row in docs.collect()) == [1, 2, 3]


def test_empty_tables(spark, tmp_path):
    write(tmp_path, "documents", doc_id=NO_IDS, text=NO_TEXTS)
    write(tmp_path, "labels", doc_id=NO_IDS, quality=NO_IDS)
    data_dir = write(tmp_path, "benchmark", item_id=NO_IDS, text=NO_TEXTS)
    assert corpus_pipeline.run(spark, data_dir).collect() == []
