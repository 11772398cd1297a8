"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import base64
import os
import random
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cartpath.llm import queries
from cartpath.llm.bpe.merging import RankBitmap
from cartpath.llm.bpe.splitting import SPLIT_PATTERN, pre_tokenize
from cartpath.llm.bpe.tokenizer import Tokenizer, decode, encode
from tests.llm.prose import generate_prose, sha256


def create_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return queries.load_multilingual_tokenizer()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return create_tiktoken_encoder(ranks).encode_ordinary


def test_splitting_matches_tiktoken_for_all_scripts(tokenizer, expected_ids):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [f"{character}'s" for character in characters]
    actual = tokenizer.encode(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != expected_ids(text)] == []


@pytest.mark.parametrize("pattern", [SPLIT_PATTERN, r"\p{L}{1,2}|\P{L}"])
def test_pre_tokenize_matches_regex_findall_on_short_texts(pattern):
    compiled = regex.compile(pattern)
    texts = [
        "".join(text) for size in range(6) for text in product(" \n'lreé1", repeat=size)
    ]
    texts += ["I'm", "'d've", "'t", "'s", "'S", "it", "'", "s"]
    pre_tokens, offsets = pre_tokenize(pa.array(texts), compiled)
    actual = pa.ListArray.from_arrays(offsets, pre_tokens.cast(pa.string()))
    assert actual.to_pylist() == list(map(compiled.findall, texts))


def test_bitmap_pops_ranks_in_ascending_order():
    ranks = random.Random(0).sample(range(300_000), 2000)
    bitmap = RankBitmap(300_000)
    for rank in ranks:
        bitmap.add(rank)
    assert [bitmap.pop_lowest() for _ in ranks] == sorted(ranks)
    assert not bitmap


def test_sample_corpus_report_matches_tiktoken(
    spark, sample_corpus, sample_rows, expected_ids
):
    expected = [
        (
            doc_id,
            len(ids := expected_ids(text)),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    assert (
        sorted(map(tuple, queries.token_round_trip(spark, sample_corpus).collect()))
        == expected
    )


_ASSIGNED_CHARS = st.characters(exclude_categories=["Cs", "Cn"])
_EDGE_CASE_CHARS = st.sampled_from(" \n\t\x1c\x85\xa0 's1e")


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.text(_ASSIGNED_CHARS | _EDGE_CASE_CHARS, max_size=60),
        min_size=1,
        max_size=20,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    tokenizer, expected_ids, texts
):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("seed", range(20))
def test_matches_tiktoken_with_non_monotonic_merge_ranks(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(50)})
    rng.shuffle(tokens)
    ranks = {
        token: n for n, token in enumerate([*(bytes([b]) for b in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 60))) for _ in range(50)]
    expected = create_tiktoken_encoder(ranks).encode_ordinary_batch(
        texts, num_threads=1
    )
    assert Tokenizer(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_handles_edge_cases_long_pre_tokens_and_column_collisions(
    documents, tokenizer, expected_ids
):
    long_words = [
        "a" * 100_001,
        generate_prose(20_000, 0).replace(" ", ""),
        " " * 5000 + "x",
    ]
    texts = [None, "", "twice", "twice", "<|endoftext|>", *long_words]
    docs = documents(
        texts, [1, 2, 3, 3, None, 4, 5, 6], token_ids="old", computed="mine"
    )
    rows = decode(encode(docs, tokenizer), tokenizer).collect()
    assert [row.token_ids for row in rows] == [
        expected_ids(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert {row.computed for row in rows} == {"mine"}


def test_unknown_ids_decode_to_null(spark, tokenizer):
    data = [([1, 10**6],), ([-1],), ([None],), (None,), ([],)]
    rows = decode(
        spark.createDataFrame(data, "token_ids array<int>"), tokenizer
    ).collect()
    assert [row.decoded for row in rows] == [None, None, None, None, b""]


def test_empty_input_returns_no_rows(documents, tokenizer):
    assert decode(encode(documents([]), tokenizer), tokenizer).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer({b"a": 0})
