"""Tests for benchmark decontamination against a brute-force n-gram index."""

import os
import random
import re
from collections import defaultdict

import pytest

from cartpath.llm import queries
from cartpath.llm.decontamination import (
    find_contamination,
    longest_matches,
    remove_contaminated,
)
from tests.llm.prose import generate_prose, sha256, words


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, window=10):
    """Yield the word count, contaminated word count and matching item IDs for each text."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = split(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tuple(tokens[start : start + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, ngram_index))
    for tokens in map(split, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if ids := ngram_index.get(tuple(tokens[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(tokens), len(matched_positions), sorted(matched_ids)


@pytest.fixture
def benchmark_of(spark):
    return lambda items: spark.createDataFrame(items, "item_id long, text string")


def assert_matches_brute_force(docs_df, benchmark_df, window=10, **options):
    rows = find_contamination(docs_df, benchmark_df, window, **options).collect()
    expected = list(
        brute_force_contamination(
            [row.text for row in docs_df.collect()], benchmark_df.collect(), window
        )
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected
    return rows


def test_sample_corpus_report_matches_brute_force(spark, sample_corpus, sample_rows):
    ids, texts = zip(*sample_rows("documents", "doc_id", "text"))
    contamination = brute_force_contamination(
        texts, sample_rows("benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            word_count,
            hit_count,
            len(item_ids),
            sha256(",".join(item_ids)),
            hit_count > 0,
        )
        for doc_id, (word_count, hit_count, item_ids) in zip(ids, contamination)
    ]
    assert any(row[-1] for row in expected)
    assert (
        sorted(map(tuple, queries.benchmark_overlap(spark, sample_corpus).collect()))
        == expected
    )


def test_match_requires_ten_words_and_ignores_case_and_punctuation(
    documents, benchmark_of
):
    item_words = words(30, "item")
    quoted_text = "Well: " + ", ".join(item_words[5:15]).upper() + "! Indeed"
    texts = [quoted_text, " ".join(item_words[:9]), " ".join(item_words[9:18])]
    rows = assert_matches_brute_force(
        documents(texts).coalesce(1), benchmark_of([(7, " ".join(item_words))])
    )
    assert [list(map(tuple, row.hit_spans)) for row in rows] == [[(1, 11)], [], []]


def test_finds_dense_matches_across_shards_and_benchmark_blocks(
    documents, benchmark_of
):
    rng = random.Random(0)

    def generate_random_text(min_words, max_words):
        return " ".join(
            rng.choices(
                ["a", "b", "c", "É", "é", "d1"], k=rng.randint(min_words, max_words)
            )
        )

    benchmark_df = benchmark_of(
        [(item_id, generate_random_text(5, 9)) for item_id in range(5000)]
    )
    assert_matches_brute_force(
        documents([generate_random_text(0, 40) for _ in range(80)]),
        benchmark_df,
        window=7,
        shard_bytes=300,
    )


def test_handles_edge_case_rows_long_texts_and_column_collisions(
    documents, benchmark_of
):
    item_text = generate_prose(12, "item")
    benchmark_df = benchmark_of(
        [
            (10, item_text),
            (9, item_text),
            (9, item_text),
            (None, "so short"),
            (3, None),
            (4, "..."),
        ]
    )
    texts = [
        None,
        "",
        "?!",
        item_text,
        item_text,
        "So, SHORT",
        f"{generate_prose(100_000, 0)} {item_text}",
        "so " * 50_000,
    ]
    docs_df = documents(texts, [1, 2, 3, 4, 4, None, 5, 6], n_hit="mine", hits="mine")
    assert assert_matches_brute_force(docs_df, benchmark_df)[3].item_ids == ["10", "9"]
    clean_rows = remove_contaminated(docs_df, benchmark_df).collect()
    assert clean_rows == [
        row for row in docs_df.collect() if row.doc_id in (1, 2, 3, 6)
    ]


def test_handles_empty_inputs(documents, benchmark_of):
    assert_matches_brute_force(documents([]), benchmark_of([(1, "some words")]))
    assert_matches_brute_force(documents(["some words"]), benchmark_of([]))


def test_finds_longest_matches_and_their_offsets(documents, benchmark_of):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abc", k=40)) for _ in range(30)]
    item_words = [*rng.choices("abc", k=15), "unseen", *texts[17].split()[3:25]]
    rows = longest_matches(
        documents(texts), benchmark_of([(1, " ".join(item_words))]), 200
    ).collect()
    suffixes = [text.split()[start:] for text in texts for start in range(40)]
    assert sorted(row.item_word for row in rows) == [
        start for start in range(len(item_words)) if start != 15
    ]
    for row in rows:
        item_suffix = item_words[row.item_word :]
        assert row.n_words == max(
            len(os.path.commonprefix([item_suffix, suffix])) for suffix in suffixes
        )
        assert (
            texts[row.doc_id].split()[row.doc_word :][: row.n_words]
            == item_suffix[: row.n_words]
        )
