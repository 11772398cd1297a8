"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from cartpath.llm import queries
from cartpath.llm.near_duplicates.forest import LshForest
from cartpath.llm.near_duplicates.groups import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cartpath.llm.near_duplicates.prefix_filter import find_candidate_pairs
from cartpath.llm.near_duplicates.shingles import JaccardSimilarity
from cartpath.llm.support.documents import KEY_TYPE
from tests.llm.prose import generate_prose, words


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return {
        hash(tuple(tokens[start : start + 5]))
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def are_similar(left, right):
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def brute_force_clusters(texts):
    shingle_sets, roots = list(map(shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if roots[a] != roots[b] and are_similar(shingle_sets[a], shingle_sets[b]):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


def groups(docs_df, **options):
    return sorted(map(tuple, find_near_duplicate_groups(docs_df, **options).collect()))


def apply_random_edits(original_words, num_edits, seed):
    edited_words = list(original_words)
    for index, word in zip(
        random.Random(seed).sample(range(len(edited_words)), num_edits),
        words(num_edits, seed),
    ):
        edited_words[index] = word
    return " ".join(edited_words)


def test_sample_corpus_report_matches_brute_force(spark, sample_corpus, sample_rows):
    expected = brute_force_clusters(
        [text for (text,) in sample_rows("documents", "text")]
    )
    actual = queries.near_duplicate_documents(spark, sample_corpus).collect()
    assert sorted(map(tuple, actual)) == expected


def test_similarity_threshold_is_inclusive_and_clustering_is_transitive(documents):
    pairs = [
        " ".join(words(104, n)[:size]) for n in range(200) for size in (104, 79 - n % 2)
    ]
    chain = [
        " ".join(words(400, "chain")[start : start + 100])
        for start in range(290, -1, -10)
    ]
    actual = groups(documents(pairs + chain))
    assert actual == brute_force_clusters(pairs + chain)
    assert sum(is_kept for *_, is_kept in actual) == 100 + 200 + 1


def test_clusters_many_duplicates_near_duplicates_and_templated_pages(documents):
    original_words = words(120, "original")
    template = generate_prose(70, "template")
    texts = [apply_random_edits(original_words, 1 + n % 5, n) for n in range(400)]
    texts += [f"{template} {generate_prose(10 + n % 20, n)}" for n in range(300)] + [
        generate_prose(30, "copy")
    ] * 300
    random.Random(0).shuffle(texts)
    assert groups(documents(texts)) == brute_force_clusters(texts)


def test_exact_search_finds_similar_pairs_in_oversized_lsh_bucket(documents):
    # The two near-duplicate documents share only the template and are never adjacent in ID order.
    texts = [
        f"{generate_prose(64, 'template')} {generate_prose(10 if n in (0, 299) else 12, n)}"
        for n in range(300)
    ]
    actual = groups(documents(texts), forest=LshForest(max_depth=4))
    assert [row for row in actual if not row[-1]] == [(299, 70, 0, False)]


def test_prefix_filter_keeps_all_similar_cross_group_pairs_and_prunes_most_others(
    spark,
):
    rng = random.Random(0)
    shingle_sets = [
        {*rng.sample(range(14), 11), *range(100 * n, 100 * n + n % 4)}
        for n in range(1, 120)
    ]
    shingles_df = spark.createDataFrame(
        [
            (n, n % 40, sorted(shingle_set))
            for n, shingle_set in enumerate(shingle_sets)
        ],
        "doc int, root int, shingles array<long>",
    ).withColumns({name: F.col(name).cast(KEY_TYPE) for name in ("doc", "root")})
    candidate_pairs = {
        (int(a), int(b))
        for b, a in find_candidate_pairs(shingles_df, JaccardSimilarity()).collect()
    }
    cross_group_pairs = {
        (a, b) for a, b in combinations(range(len(shingle_sets)), 2) if (a - b) % 40
    }
    assert (
        {
            (a, b)
            for a, b in cross_group_pairs
            if are_similar(shingle_sets[a], shingle_sets[b])
        }
        <= candidate_pairs
        <= cross_group_pairs
    )
    assert len(candidate_pairs) < len(cross_group_pairs) / 2


def test_handles_edge_case_rows_long_texts_and_column_collisions(documents):
    long_text = generate_prose(100_000, 0)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words",
        "two",
        "É",
        "é",
        long_text,
        long_text[9:],
    ]
    ids = [1, 2, 3, 4, -5, 6, None, 6, 7, 8, 2**63 - 1, 9]
    docs_df = documents([*texts, "É"], [*ids, 7], doc="mine", root="mine", kept="mine")
    rows = find_near_duplicate_groups(docs_df).collect()
    assert len(rows) == 13
    dropped = {(row.doc_id, row.component_id) for row in rows if not row.kept}
    assert dropped == {(6, -5), (None, -5), (2**63 - 1, 9)}
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        -5,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
    ]


def test_empty_input_returns_no_rows(documents):
    assert groups(documents([])) == []
