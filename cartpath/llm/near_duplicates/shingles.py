"""Convert documents to sets of word shingles and compute their MinHash signatures."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from cartpath.llm.support.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
    window_hashes,
)
from cartpath.llm.support.texts import WordSplitter

_WORD_SPLITTER = WordSplitter(b" \t\n\v\f\r")


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 75

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with these sizes and overlap meet the similarity threshold."""
        total_size = size.cast("long") + other_size
        return (100 + self.percent) * overlap.cast("long") >= self.percent * total_size

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        words, offsets = _WORD_SPLITTER.split(texts)
        encoded = words.dictionary_encode()
        width = self.shingle_words
        vocabulary_hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()
        )
        word_hashes = np.fromiter(vocabulary_hashes, np.uint64)[
            encoded.indices.to_numpy()
        ]
        # Zero-pad each text so that a short one still fills a complete shingle.
        padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
        lengths = np.diff(offsets)
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = concat_ranges(offsets[:-1] + width * np.arange(len(lengths)), counts)
        shingles = mix64(window_hashes(padded, width)[starts]).view(np.int64)
        return [
            sorted_distinct(doc_shingles)
            for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1])
        ]


def compute_minhash_signatures(
    shingle_sets: list[np.ndarray], count: int, seed: int
) -> np.ndarray:
    """Return the low 16 bits of each set's minimum under each of ``count`` random permutations.

    Empty sets get an all-zero signature.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    permutations = np.random.default_rng(seed).integers(
        1 << 32, size=(count, 2), dtype=np.uint32
    )
    min_hashes = np.empty((count, len(starts)), np.uint32)
    permuted = np.empty_like(shingles)
    for (multiplier, offset), row in zip(permutations, min_hashes):
        np.multiply(shingles, multiplier | 1, out=permuted)
        permuted += offset
        np.minimum.reduceat(permuted, starts, out=row)
    signatures = np.zeros((len(shingle_sets), count), np.uint16)
    signatures[sizes > 0] = min_hashes.T
    return signatures
