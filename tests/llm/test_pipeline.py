"""Tests for the corpus pipeline, using a synthetic corpus with a test case for each stage."""

import pytest

import corpus_pipeline
from tests.llm.prose import generate_prose

DOCUMENTS_SCHEMA = """
    doc_id long, text string, lang string, source string, n_chars long,
    rejected string, n_lines_removed string, doc string, n_hit string, others string
"""

ITEM = generate_prose(20, "item")
PASSAGE = generate_prose(60, "passage")
ORIGINAL = generate_prose(200, "original")
CLEAN_TEXTS = {doc_id: generate_prose(100, doc_id) for doc_id in range(100, 140)}
CASES = {
    1: None,
    2: "",
    3: generate_prose(100, 0, "θλμπσ"),
    4: f"{PASSAGE}\n{generate_prose(40, 4)}",
    5: f"{generate_prose(40, 5)}\n{PASSAGE}",
    6: ORIGINAL,
    7: ORIGINAL,
    8: f"{ORIGINAL} and more",
    9: f"{generate_prose(80, 9)} {ITEM}",
    10: generate_prose(100_000, "long"),
    None: generate_prose(100, "anonymous"),
}


def write_corpus(spark, folder, records):
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 3 else "xx",
            None,
            len(text or ""),
            *["mine"] * 5,
        )
        for doc_id, text in records
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    folder = write_corpus(
        spark, tmp_path, [*CLEAN_TEXTS.items(), *CASES.items(), (100, CLEAN_TEXTS[100])]
    )
    docs_df, dropped_ids_by_stage = (
        spark.read.parquet(f"{folder}/documents.parquet"),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        previous_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        assert docs_df.dtypes == previous_df.dtypes
        dropped_ids_by_stage[name] = sorted(
            doc_id
            for (doc_id,) in previous_df.select("doc_id")
            .exceptAll(docs_df.select("doc_id"))
            .collect()
        )
    assert dropped_ids_by_stage == {
        "language_id": [1, 2, 3],
        "line_dedup": [7],
        "near_dedup": [8, 100],
        "decontamination": [9],
    }
    rows_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert (rows_by_id[5].text, rows_by_id[5].n_chars) == (
        generate_prose(40, 5),
        len(generate_prose(40, 5)),
    )
    assert all(rows_by_id[doc_id].text == text for doc_id, text in CLEAN_TEXTS.items())
    assert {row[5:] for row in rows_by_id.values()} == {("mine",) * 5}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, tmp_path, name, stage):
    folder = write_corpus(spark, tmp_path, [(1, None), (2, ""), (None, None)])
    assert (
        stage(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).count()
        == 3
    )


def test_sample_corpus_tokenization_round_trips(spark, sample_corpus):
    rows = (
        corpus_pipeline.run(spark, sample_corpus)
        .select("n_tokens", "round_trip")
        .collect()
    )
    assert 850 < len(rows) < 930
    assert all(row.n_tokens > 0 and row.round_trip for row in rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
