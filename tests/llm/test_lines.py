"""Tests for patience diff alignment and line-level deduplication."""

import random
from collections import defaultdict
from itertools import combinations
from string import ascii_letters

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cartpath.llm import queries
from cartpath.llm.lines.dedup import LineDedupConfig, remove_aligned_lines
from cartpath.llm.lines.patience import patience_matches, add_moved_matches
from tests.llm.prose import generate_prose


def page(names):
    """Build a document with one line per character, expanding each letter to eight words."""
    return "\n".join(
        generate_prose(8, name) if name.isalpha() else name for name in names
    )


def get_cleaned_texts(docs_df, rules=LineDedupConfig()):
    return [
        row.text
        for row in remove_aligned_lines(docs_df, rules).orderBy("doc_id").collect()
    ]


def test_alignment_anchors_on_unique_items_and_fills_gaps_with_repeated_items():
    assert patience_matches("xa}}b}y", "z}a}}bw") == [(1, 2), (2, 3), (3, 4), (4, 5)]
    assert patience_matches("cdeab", "abcde") == [(0, 2), (1, 3), (2, 4)]


@settings(database=None)
@given(st.text("abcdefgh", max_size=30), st.text("abcdefgh", max_size=30))
def test_matches_pair_equal_items_in_increasing_order(left, right):
    matches = patience_matches(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(
        i < next_i and j < next_j
        for (i, j), (next_i, next_j) in zip(matches, matches[1:])
    )
    assert len(patience_matches(left, left)) == len(left)


def test_removes_duplicate_blocks_from_later_documents_only(documents):
    inputs = ["a}bcd", "xa} by", "}z", "cdpqrstuv", "uvw", "a}bcd"]
    expected = ["a}bcd", "xy", "}z", "pqrstuv", "w", ""]
    rows = (
        remove_aligned_lines(documents(list(map(page, inputs))))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == list(map(page, expected))
    assert [row.n_lines_removed for row in rows] == [0, 3, 0, 2, 2, 5]
    blocks = [list(map(tuple, rows[i].removed_blocks)) for i in (0, 1, 4)]
    assert blocks == [[], [(1, 3, 0)], [(0, 1, 3)]]


@settings(database=None)
@given(st.text("abcdefgh", max_size=30), st.text("abcdefgh", max_size=30))
def test_moved_matches_cover_all_common_items_and_preserve_alignment(left, right):
    aligned = patience_matches(left, right)
    common = {index: item for index, item in enumerate(left) if item in right}
    matches = add_moved_matches(common, dict(enumerate(right)), aligned)
    assert [i for i, _ in matches] == list(common)
    assert set(aligned) <= set(matches) and all(left[i] == right[j] for i, j in matches)


def test_removes_reordered_and_repeated_blocks_including_short_lines(documents):
    inputs = ["{ab}{cde}", "{cde}x{ab}", "{ab}y{ab}z{ab}}", "edcba"]
    expected = ["{ab}{cde}", "x", "yz}", ""]
    assert get_cleaned_texts(documents(list(map(page, inputs)))) == list(
        map(page, expected)
    )


def test_keeps_rare_lines_only_in_first_document_regardless_of_line_order(documents):
    rng = random.Random(0)
    inputs = [
        "".join(rng.choices(ascii_letters, k=rng.randint(1, 12))) for _ in range(25)
    ]
    expected = [
        [name for name in names if name not in "".join(inputs[:index])]
        for index, names in enumerate(inputs)
    ]
    assert get_cleaned_texts(documents(list(map(page, inputs)))) == list(
        map(page, expected)
    )


def test_keeps_only_first_occurrence_of_frequent_lines_passages_and_full_texts(
    documents,
):
    boilerplate = page("m")
    passage = page("abcdef")
    duplicate_text = page("k")
    unique_lines = [generate_prose(8, seed) for seed in range(60)]
    texts = [
        f"{shared}\n{unique_lines.pop()}"
        for shared in (boilerplate, passage)
        for _ in range(30)
    ] + [duplicate_text] * 30
    actual = get_cleaned_texts(documents(texts))
    assert (actual[0], actual[30]) == (texts[0], texts[30])
    assert actual[1:30] == [
        text.removeprefix(f"{boilerplate}\n") for text in texts[1:30]
    ]
    assert actual[31:60] == [text.removeprefix(f"{passage}\n") for text in texts[31:60]]
    assert actual[60:] == [duplicate_text] + [""] * 29


@pytest.mark.parametrize("holders", [100, 101, 3000])
def test_removes_duplicate_lines_regardless_of_document_frequency(documents, holders):
    inputs, expected = [], []
    for size in (30, 53, 199):
        shared_line = "x" * size
        unique_lines = [generate_prose(8, (size, index)) for index in range(holders)]
        inputs += [f"{line}\n{shared_line}" for line in unique_lines]
        expected += [f"{unique_lines[0]}\n{shared_line}", *unique_lines[1:]]
    assert get_cleaned_texts(documents(inputs)) == expected


def test_removes_short_line_blocks_of_at_least_thirty_bytes(documents):
    at_min = "aaaaaaaaaa\nbbbbbbbbbb\ncccccccccc"
    below_min = "dddddddddd\neeeeeeeeee\nfffffffff"
    inputs = [
        f"p\n{at_min}\nq",
        f"r\n{at_min}\ns",
        f"t\n{below_min}\nu",
        f"v\n{below_min}\nw",
    ]
    assert get_cleaned_texts(documents(inputs)) == [inputs[0], "r\ns", *inputs[2:]]


def test_removes_short_lines_repeated_with_long_line_but_absent_from_its_first_document(
    documents,
):
    inputs = ["a", "xa}", "ya}", "{av", "{aw"]
    expected = ["a", "x}", "y", "{v", "w"]
    assert get_cleaned_texts(documents(list(map(page, inputs)))) == list(
        map(page, expected)
    )


def test_line_deduplication_matches_brute_force_reference(documents):
    rng = random.Random(0)
    line_pool = [
        char * size for char, size in zip("abcdefgh", (1, 4, 7, 10, 10, 15, 29, 30))
    ]
    inputs = [rng.choices(line_pool, k=rng.randint(1, 25)) for _ in range(200)]
    seen, expected = set(), []
    for lines in inputs:
        spans = combinations(range(len(lines) + 1), 2)
        runs = {
            (i, j): tuple(lines[i:j])
            for i, j in spans
            if len("".join(lines[i:j])) >= 30
        }
        removed_indices = {
            i for span, run in runs.items() if run in seen for i in range(*span)
        }
        expected.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
        seen.update(runs.values())
    assert get_cleaned_texts(documents(list(map("\n".join, inputs)))) == expected


def test_deduplicates_long_lines_in_sample_corpus_and_keeps_first_occurrences(
    spark, sample_corpus, sample_rows
):
    def build_inverted_index(rows):
        doc_ids_by_line = defaultdict(set)
        for doc_id, text, *_ in rows:
            for line in filter(None, map(bytes.strip, text.encode().split(b"\n"))):
                doc_ids_by_line[line].add(doc_id)
        return doc_ids_by_line

    def count_long_line_duplicates(doc_ids_by_line):
        return sum(
            len(ids) - 1 for line, ids in doc_ids_by_line.items() if len(line) >= 30
        )

    before = build_inverted_index(sample_rows("documents", "doc_id", "text"))
    after = build_inverted_index(
        queries.deduplicated_lines(spark, sample_corpus).collect()
    )
    assert all(min(ids) in after[line] <= ids for line, ids in before.items())
    assert after.keys() == before.keys()
    assert (
        count_long_line_duplicates(before) > 100
        and count_long_line_duplicates(after) == 0
    )


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(documents):
    long_doc_lines = [generate_prose(8, seed) for seed in range(20_000)]
    texts = [
        None,
        "",
        "\n \n",
        page("ab"),
        page("ab"),
        page("bc"),
        "\n".join(long_doc_lines),
        "\r\n".join(long_doc_lines[5:]),
    ]
    docs_df = documents(
        texts,
        [1, 2, 3, 4, 4, None, 5, 6],
        doc="mine",
        remainder="mine",
        removed_blocks="old",
    )
    result_df = remove_aligned_lines(docs_df)
    assert get_cleaned_texts(docs_df) == [page("c"), *texts[:5], texts[6], ""]
    assert result_df.columns == [
        "doc_id",
        "text",
        "doc",
        "remainder",
        "removed_blocks",
        "n_lines_removed",
    ]


def test_empty_input_returns_no_rows(documents):
    assert get_cleaned_texts(documents([])) == []
