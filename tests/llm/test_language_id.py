"""Tests for language identification: held-out accuracy, rejection and edge cases."""

import pytest
from pyspark.sql import functions as F

from cartpath.llm import queries
from cartpath.llm.language_id import (
    drop_rejected,
    identify_languages,
    train_language_model,
)
from tests.llm.prose import generate_prose

# Synthetic languages. One uses two scripts, so a single centroid cannot represent it.
SCRIPTS = [("plain", "abcde"), ("double", "klmno"), ("double", "бвгде")]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_prose(30, n, alphabet))
        for lang, alphabet in SCRIPTS
        for n in range(40)
    ]
    edge_case_rows = [
        (None, generate_prose(30, 0, "xyz")),
        ("silent", None),
        ("silent", "123"),
        *rows[:1] * 50,
    ]
    return spark.createDataFrame(rows + edge_case_rows, "lang string, text string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_per_language=30)


def test_held_out_accuracy_on_sample_corpus(spark, sample_corpus, sample_rows):
    ground_truth = {
        row[0]: row[1:] for row in sample_rows("documents", "doc_id", "lang", "n_chars")
    }
    rows = queries.predicted_languages(spark, sample_corpus).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(ground_truth) and 0.15 < len(held_out) / len(rows) < 0.25
    assert sum(
        row.lang_pred == ground_truth[row.doc_id][0] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in rows) <= 0.01 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_learns_separate_centroids_for_each_script(documents, labelled, model):
    docs_df = documents(
        [generate_prose(30, "new", alphabet).upper() for _, alphabet in SCRIPTS]
    )
    rows = identify_languages(docs_df, model).collect()
    single_centroid_rows = identify_languages(
        docs_df, train_language_model(labelled, 1)
    ).collect()
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        (lang, False) for lang, _ in SCRIPTS
    ]
    assert min(rows[n].score - single_centroid_rows[n].score for n in (1, 2)) > 0.1


def test_unknown_language_is_rejected_but_still_gets_a_prediction(documents, model):
    [row] = identify_languages(
        documents([generate_prose(30, 0, "xyzθλ")]), model
    ).collect()
    assert row.rejected and row.lang_pred in ("plain", "double")


def test_handles_edge_case_rows_long_texts_and_column_collisions(documents, model):
    mixed_language_text = (
        generate_prose(500, 0, "klmno") + " " + generate_prose(200_000, 0, "abcde")
    )
    texts = [None, "", "12 + 3!", "abc dea", "abc dea", mixed_language_text]
    docs_df = documents(
        texts, [1, 2, None, 3, 3, 4], lang="double", score="old", rejected="mine"
    )
    rows = (
        identify_languages(docs_df, model)
        .select("lang_pred", "score", "rejected")
        .collect()
    )
    assert list(map(tuple, rows[:3])) == [("und", 0.0, True)] * 3
    assert rows[3] == rows[4] and {row.lang_pred for row in rows[3:]} == {"plain"}
    assert drop_rejected(docs_df, model).collect() == docs_df.collect()[3:]


def test_empty_model_predicts_undetermined_without_distance_rejection(
    documents, labelled
):
    empty_model = train_language_model(labelled.where(F.col("lang").isNull()))
    [row] = identify_languages(documents(["some words"]), empty_model).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("und", 0.0, False)
    assert identify_languages(documents([]), empty_model).collect() == []
