"""Tests for external-memory suffix sorting and exact substring deduplication."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartpath.llm import queries
from cartpath.llm.repeats.anchors import split_by_anchor, find_hot_anchors
from cartpath.llm.repeats.dedup import (
    QUEUE_MEMORY_BYTES,
    _find_repeated_spans,
    remove_repeats,
)
from cartpath.llm.repeats.external import RadixQueue, Workspace, sorted_by_key
from cartpath.llm.repeats.induced_sort import sorted_suffixes
from cartpath.llm.support.documents import select_keyed_texts
from cartpath.llm.support.texts import Texts
from tests.llm.prose import generate_prose, sha256


def brute_force_repeats(texts, window):
    """Yield the removed spans and remaining bytes for each text by counting every window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_starts = [range(len(content) - window + 1) for content in encoded_texts]
    counts = Counter(
        hash(content[start : start + window])
        for content, starts in zip(encoded_texts, window_starts)
        for start in starts
    )
    for content, starts in zip(encoded_texts, window_starts):
        removed_mask = np.zeros(len(content), bool)
        for start in starts:
            if counts[hash(content[start : start + window])] > 1:
                removed_mask[start : start + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            content, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_brute_force(docs_df, window=200, **options):
    rows = remove_repeats(docs_df, window, **options).collect()
    assert len(rows) == docs_df.count()
    actual = [(list(map(tuple, row.removed_spans)), row.kept_bytes) for row in rows]
    assert actual == list(brute_force_repeats([row.text for row in rows], window))
    return rows


def assert_sorted(symbols, depth, workspace):
    blocks = sorted_suffixes(
        np.array(symbols, np.uint16), max(symbols) + 1, depth, workspace
    )
    positions, lcp_lengths = (np.concatenate(part).tolist() for part in zip(*blocks))
    prefixes = [symbols[start : start + depth] for start in positions]
    assert sorted(positions) == list(range(len(symbols)))
    assert prefixes == sorted(prefixes, reverse=True)
    assert lcp_lengths == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 4), max_size=40),
    st.integers(1, 3),
    st.sampled_from([1, 2, 7, 1000]),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, pattern, repetitions, depth, block_size
):
    with Workspace(str(tmp_path_factory.getbasetemp()), 600, block_size) as workspace:
        assert_sorted([*pattern * repetitions, 0], depth, workspace)


def test_sort_exceeding_memory_budget_spills_to_disk_and_cleans_up(tmp_path):
    text = generate_prose(6000, 1) + generate_prose(2000, 2) * 3
    with Workspace(str(tmp_path), memory_bytes=16_000, block_size=1024) as workspace:
        assert_sorted([*text.encode(), 0], 200, workspace)
        assert workspace.spilled_bytes > 100 * 16_000
    assert not list(tmp_path.iterdir())


def test_radix_queue_is_stable_across_spills(tmp_path):
    keys = np.random.default_rng(0).integers(5000, size=4000) // 100 * 100
    records = np.array([keys, np.arange(4000)])
    with Workspace(str(tmp_path), 2000, block_size=32) as workspace:
        queue = RadixQueue(workspace, 5000)
        for batch in np.split(records, 40, axis=1):
            queue.push(sorted_by_key(batch))
        assert np.hstack(list(queue.drain())).T.tolist() == sorted(records.T.tolist())


def test_sample_corpus_report_matches_brute_force(spark, sample_corpus, sample_rows):
    ids, texts = zip(*sample_rows("documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            ids, texts, brute_force_repeats(texts, 200)
        )
    ]
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, sample_corpus).collect()))
        == expected
    )


def test_repeats_require_a_full_window_within_one_document(documents):
    first_passage, second_passage, split_passage = (
        generate_prose(60, seed)[:200] for seed in range(3)
    )
    texts = [
        f"A{first_passage}B",
        f"C{first_passage}D",
        f"E{second_passage[1:]}F",
        f"G{second_passage[1:]}H",
        split_passage[:99],
        split_passage[99:],
        split_passage,
    ]
    rows = assert_matches_brute_force(
        documents([*texts, "a" * 200, "b" * 201]).coalesce(1)
    )
    assert {row.doc_id for row in rows if row.removed_spans} == {0, 1, 8}


@pytest.mark.parametrize("window", [1, 12, 40])
def test_removes_dense_and_overlapping_repeats(documents, window):
    rng = random.Random(window)
    fragments = ["ab", "é", "ba", "aab", "abababab", "日"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(60)]
    assert_matches_brute_force(documents(texts), window, memory_bytes=20_000)


def test_handles_edge_case_rows_long_texts_and_column_collisions(documents):
    shared_text = generate_prose(50, "shared")
    long_text = generate_prose(120_000, "long")
    texts = [
        None,
        "",
        shared_text,
        shared_text,
        generate_prose(50, 1),
        generate_prose(50, 2),
        long_text + long_text[:900],
        "xy" * 40_000,
    ]
    docs_df = documents(
        texts,
        [1, 2, 3, 3, 3, None, None, -5],
        doc="mine",
        KEPT_BYTES="old",
        attached="x",
    )
    rows = assert_matches_brute_force(docs_df)
    assert rows[0].__fields__ == [
        "doc_id",
        "text",
        "doc",
        "attached",
        "removed_spans",
        "kept_bytes",
    ]
    assert {row.doc for row in rows} == {"mine"}


def test_empty_input_returns_no_rows(documents):
    assert remove_repeats(documents([])).collect() == []


def test_removes_passage_repeated_in_many_contexts_without_anchor_skew(documents):
    texts = [
        f"{generate_prose(40, n)} {generate_prose(60, 'passage')} {generate_prose(40, -n - 1)}"
        for n in range(400)
    ]
    text_batch = Texts.of(pa.array(texts))

    def get_max_variants_per_anchor(hot_anchors):
        segments = split_by_anchor(text_batch, 200, hot_anchors)
        distinct_segments = set(
            zip(segments.anchor, segments.bytes_in(text_batch).to_arrow().to_pylist())
        )
        return max(Counter(anchor for anchor, _ in distinct_segments).values())

    assert get_max_variants_per_anchor(np.zeros(0, int)) > 100
    assert (
        get_max_variants_per_anchor(find_hot_anchors(text_batch, 200, limit=10)) <= 10
    )
    assert_matches_brute_force(documents(texts))


def test_frequent_periodic_text_is_not_split_into_single_windows():
    texts = [
        f"{generate_prose(40, n)} {'word pairs ' * 80}{generate_prose(40, -n - 1)}"
        for n in range(200)
    ]
    text_batch = Texts.of(pa.array(texts))
    segments = split_by_anchor(
        text_batch, 200, find_hot_anchors(text_batch, 200, limit=10)
    )
    assert len(segments.row) / len(texts) < 680 / 3


def count_repeated_spans(docs_df):
    return _find_repeated_spans(
        select_keyed_texts(docs_df), 200, QUEUE_MEMORY_BYTES
    ).count()


def test_emits_spans_once_per_passage_occurrence(documents):
    assert (
        count_repeated_spans(documents(["".join(f"{n:04d}" for n in range(50))] * 30))
        == 30
    )


@pytest.mark.parametrize("unit", ["word pairs ", "a somewhat longer refrain "])
def test_span_count_does_not_scale_with_periodic_text_length(documents, unit):
    def create_corpus_df(repetitions):
        return documents(
            [
                f"{generate_prose(9, n)} {unit * repetitions}{generate_prose(9, -n - 1)}"
                for n in range(40)
            ]
        )

    assert count_repeated_spans(create_corpus_df(1200)) < 1.5 * count_repeated_spans(
        create_corpus_df(300)
    )
    assert_matches_brute_force(create_corpus_df(300))
