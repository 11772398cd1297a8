"""Byte-level BPE encoding and decoding of documents."""

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from cartpath.llm.bpe.merging import MergeTable, merge_pre_tokens
from cartpath.llm.bpe.splitting import SPLIT_PATTERN, pre_tokenize
from cartpath.llm.support.arrays import list_array
from cartpath.llm.support.files import resolve_filesystem
from cartpath.llm.support.tasks import Columns, slice_batches, with_computed_columns
from cartpath.llm.support.texts import Texts

# Limit the vocabulary size because it is broadcast to every executor.
MAX_VOCABULARY_BYTES = 64 << 20

# BPE merges run once per distinct pre-token in each batch of this size.
_BATCH_BYTES = 4 << 20


class Tokenizer:
    """Byte-level BPE tokenizer defined by token ranks and a pre-tokenization regex."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary has a token for each of the 256 bytes"
            )
        if sum(map(len, ranks)) + 8 * max(ranks.values()) > MAX_VOCABULARY_BYTES:
            raise ValueError("the vocabulary is too large to be sent to every executor")
        self._pattern = regex.compile(pattern)
        self._merges = MergeTable(ranks)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(self._merges.size)), pa.large_binary()
        )

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a tokenizer from a file with one base64-encoded token and its rank per line."""
        filesystem, path = resolve_filesystem(path)
        with filesystem.open_input_stream(path) as file:
            lines = [line.split() for line in file.read().splitlines() if line]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pre_tokens, offsets = pre_tokenize(texts, self._pattern)
        dict_encoded = pre_tokens.dictionary_encode()
        encoded = self._encode_pre_tokens(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return list_array(encoded.offsets.to_numpy()[offsets], encoded.values)

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode pre-tokens, preferring an exact vocabulary match over the BPE merge result."""
        vocab_ids = pc.index_in(pre_tokens, self._tokens)
        merged = merge_pre_tokens(Texts.of(pre_tokens), self._merges)
        return pc.if_else(
            vocab_ids.is_valid(),
            list_array(np.arange(len(vocab_ids) + 1), vocab_ids),
            merged,
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, returning null for a null list or an unknown id."""
        batches = slice_batches([pa.record_batch({"ids": token_ids})])
        decoded = [self._join_tokens(batch["ids"]) for batch in batches]
        return pa.chunked_array(decoded, pa.large_binary()).combine_chunks()

    def _join_tokens(self, token_ids: pa.ListArray) -> pa.Array:
        offsets = token_ids.offsets.to_numpy()
        ids = token_ids.values[offsets[0] : offsets[-1]].fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        separator = pa.scalar(b"", pa.large_binary())
        joined = pc.binary_join(list_array(offsets - offsets[0], tokens), separator)
        return pc.if_else(token_ids.is_valid(), joined, None)


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, decoded: bool = False
) -> DataFrame:
    """Encode ``text`` into ``token_ids`` without truncation, replacing any column of that name.

    Null or empty text produces no tokens, and strings that look like special tokens are encoded as
    ordinary text. Rows are encoded independently without a shuffle, so ids and duplicates do not
    affect the result. Empty input returns no rows. If ``decoded`` is true, the output column of
    :func:`decode` is added in the same pass.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = tokenizer_bc.value.encode(texts)
        return {
            "token_ids": ids,
            "decoded": tokenizer_bc.value.decode(ids) if decoded else None,
        }

    schema = (
        "token_ids array<int>, decoded binary" if decoded else "token_ids array<int>"
    )
    return with_computed_columns(docs, encode_batch, ["text"], schema, _BATCH_BYTES)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null for a null list or unknown id."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_columns(
        df,
        lambda ids: {"decoded": tokenizer_bc.value.decode(ids)},
        ["token_ids"],
        "decoded binary",
    )
