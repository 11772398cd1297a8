"""Tests for CLI commands chained through files. All texts, turns and credentials are synthetic."""

import os

import pytest
from pyspark.sql import functions as F

from cartpath.llm.cli import main
from cartpath.llm.queries import MULTILINGUAL_RANKS
from cartpath.llm.secrets.scan import SecretDetector
from tests.llm.prose import generate_prose, sha256


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and returns its output path.

    DataFrame options are first written to Parquet and passed as paths.
    """

    def run_command(command, **options):
        argv = [command]
        output_path = str(tmp_path / "out" / command)
        for name, value in {**options, "out": output_path}.items():
            if hasattr(value, "write"):
                df, value = value, str(tmp_path / command / name)
                df.write.parquet(value)
            argv += [f"--{name.replace('_', '-')}", str(value)]
        main(argv)
        return output_path

    return run_command


@pytest.fixture
def rows_at(spark):
    def read_rows(path, *expressions):
        return sorted(
            map(tuple, spark.read.parquet(path).selectExpr(*expressions).collect())
        )

    return read_rows


def test_saved_language_model_classifies_new_corpus(spark, run, rows_at, documents):
    rows = [
        (lang, generate_prose(30, n, lang))
        for lang in ("abcde", "klmno")
        for n in range(20)
    ]
    model = run(
        "train-languages",
        labelled=spark.createDataFrame(rows, "lang string, text string"),
    )
    docs = documents(
        [generate_prose(30, "new", "klmno"), generate_prose(30, "new", "abcde"), None]
    )
    predictions = run("identify-languages", docs=docs, model=model)
    expected = [(0, "klmno", False), (1, "abcde", False), (2, "und", True)]
    assert rows_at(predictions, "doc_id", "lang_pred", "rejected") == expected
    with pytest.raises(ValueError, match="is no secret detector"):
        SecretDetector.load(model)


def test_detector_trained_on_labelled_candidates_finds_secrets(
    spark, run, rows_at, documents
):
    def make_texts(seeds):
        return [
            f"{('bearer', 'checksum')[n % 2]} {sha256(str(n))[:24].upper()}"
            for n in seeds
        ]

    candidates = spark.read.parquet(
        run("secret-candidates", docs=documents(make_texts(range(400))))
    )
    findings = candidates.withColumn("is_secret", F.col("before") == "bearer ")
    model = run("train-secrets", findings=findings, recall=0.9)
    scanned = run("scan-secrets", docs=documents(make_texts([1000, 1001])), model=model)
    assert rows_at(scanned, "doc_id", "findings.start") == [(0, [7]), (1, [])]


def test_chains_dedup_decontamination_and_tokenization(spark, run, rows_at, documents):
    shared = generate_prose(20, "shared")
    unique = generate_prose(20, "own")
    item = generate_prose(6, "item")
    benchmark = spark.createDataFrame(
        [(1, f"{item} and more")], "item_id long, text string"
    )
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/{MULTILINGUAL_RANKS}"
    docs = run("dedup-lines", docs=documents([shared, f"{unique}\n{shared}", item]))
    docs = run("decontaminate", docs=docs, benchmark=benchmark, words=6)
    tokens = run("encode", docs=docs, vocabulary=vocabulary)
    decoded = run("decode", tokens=tokens, vocabulary=vocabulary)
    assert rows_at(decoded, "doc_id", "string(decoded)") == [(0, shared), (1, unique)]


def test_archived_page_payloads_round_trip(spark, run, rows_at):
    rows = [(1, "http://a.example/", "same"), (2, "http://b.example/", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    captures = run("captures", archives=run("archive", pages=pages))
    actual = rows_at(
        captures, "response.record_type", "string(original.response.payload)"
    )
    assert actual == [("response", "same"), ("revisit", "same")]


def test_does_not_overwrite_existing_output(spark, run, rows_at):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 0, "guide", "hello")], schema)
    formatted = run("format-chats", turns=turns, trained_role="guide")
    with pytest.raises(SystemExit, match="exists already"):
        run("format-chats", turns="elsewhere")
    assert rows_at(formatted, "size(loss_spans)") == [(1,)]
