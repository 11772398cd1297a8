"""Nearest-centroid language identification with multiple TF-IDF centroids per language.

Each text is represented as an L2-normalized vector of hashed character n-grams, weighted by log
term frequency and inverse document frequency. Training vectors are clustered per language so that
prose, lists and boilerplate get separate centroids. The centroid with the highest cosine similarity
determines the language, and the text is rejected if that similarity is below a threshold.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cartpath.llm.support.arrays import run_start_mask
from cartpath.llm.support.files import load_arrays, save_arrays
from cartpath.llm.support.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    unique_column_name,
    with_computed_columns,
)
from cartpath.llm.support.texts import as_strings, code_points

UNDETERMINED = "und"

# The model is broadcast to every executor and takes 128 KiB per centroid.
MAX_CENTROIDS = 2048

_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_TEXTS_PER_BATCH = 256
_BATCH_BYTES = 256 << 10
_K_MEANS_ITERATIONS = 8
_LENGTH_BUCKETS = 33


@dataclass(frozen=True)
class LanguageModel:
    """Unit-norm centroids (one per column) with their language labels and rejection thresholds.

    Short texts are never close to a centroid, so ``least_scores`` holds a threshold per centroid
    and length bucket. A text's bucket is the bit length of its letter count.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_scores: np.ndarray

    def save(self, path: str) -> None:
        """Save the model to a new file so that later corpora can be scored consistently."""
        save_arrays(path, "language model", **vars(self))

    @classmethod
    def load(cls, path: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        arrays = load_arrays(path, "language model")
        languages = arrays.pop("languages").tolist()
        return cls(languages=languages, **arrays)

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's language, cosine similarity, rejection flag and length bucket."""
        ngram_counts, n_letters = _count_ngrams(texts)
        similarities = ngram_counts.tf_idf(self.idf).times(self.centroids)
        nearest = similarities.argmax(axis=1)
        scores = similarities.max(axis=1).clip(0, 1)
        length_buckets = np.frexp(n_letters)[1]
        return {
            "lang_pred": pc.if_else(
                n_letters > 0, pc.take(self.languages, nearest), UNDETERMINED
            ),
            "score": scores,
            "rejected": (n_letters == 0)
            | (scores < self.least_scores[nearest, length_buckets]),
            "length_class": length_buckets,
        }


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    threshold_ratio: float = 0.5,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    Document frequencies and rejection thresholds use all remaining rows. Only the clustering is
    fitted on a sample, of at most ``sample_per_language`` distinct, untruncated texts. A text is
    rejected if its score is below ``threshold_ratio`` times the mean training score for its
    predicted language and length bucket. With no usable training data, the model predicts ``und``
    for every text and rejects none for low similarity.
    """
    labelled = docs.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    stats_df = labelled.groupBy("lang").agg(
        F.count("*").alias("texts"), F.min(_text_hash_fraction())
    )
    lang_stats = stats_df.take(MAX_CENTROIDS + 1)
    if len(lang_stats) * centroids_per_language > MAX_CENTROIDS:
        raise ValueError(f"the model would have more than {MAX_CENTROIDS} centroids")
    idf = _inverse_document_frequencies(labelled, sum(row.texts for row in lang_stats))

    fit_centroids = partial(_cluster_languages, idf=idf, count=centroids_per_language)
    sample = _sample_by_language(labelled, lang_stats, sample_per_language)
    centroid_rows = sorted(
        map_partitions(sample, fit_centroids, "lang string, centroid binary").collect()
    )
    languages = [lang for lang, _ in centroid_rows] or [UNDETERMINED]
    centroids = [
        np.frombuffer(centroid, np.float32) for _, centroid in centroid_rows
    ] or [0 * idf]
    zero_thresholds = np.zeros((len(languages), _LENGTH_BUCKETS))
    model = LanguageModel(idf, np.column_stack(centroids), languages, zero_thresholds)
    return replace(
        model, least_scores=threshold_ratio * _mean_scores_by_length(labelled, model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (0 to 1) and ``rejected`` columns.

    Predictions depend only on the full ``text``, so duplicate rows get the same result. A rejected
    text is still labelled with its nearest language, and ties are broken by language name. A text
    that is null or has no letters is labelled ``und``, scores 0 and is rejected. Empty input
    returns no rows.
    """
    return _predict(docs, model, "lang_pred string, score double, rejected boolean")


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop rows that :func:`identify_languages` would reject, preserving the input columns."""
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    rejected_col = unique_column_name(docs, "rejected")

    def flag_rejected(texts: pa.Array) -> Columns:
        return {rejected_col: model_bc.value.predict(texts)["rejected"]}

    schema = f"{rejected_col} boolean"
    flagged = with_computed_columns(
        docs, flag_rejected, ["text"], schema, _BATCH_BYTES, _TEXTS_PER_BATCH
    )
    return flagged.where(~F.col(rejected_col)).drop(rejected_col)


def _predict(docs: DataFrame, model: LanguageModel, schema: str) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        return model_bc.value.predict(texts)

    return with_computed_columns(
        docs, predict, ["text"], schema, _BATCH_BYTES, _TEXTS_PER_BATCH
    )


class _Vectors(NamedTuple):
    """A batch of ``count`` sparse vectors in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tf_idf(self, idf: np.ndarray) -> "_Vectors":
        weights = (1 + np.log(self.weights, dtype=np.float32)) * idf[self.features]
        norms = np.sqrt(np.bincount(self.rows, weights * weights, self.count))
        return self._replace(weights=weights / norms.astype(np.float32)[self.rows])

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply by ``matrix``, densifying only the features present in this batch."""
        feature_mask = np.zeros(_FEATURES, bool)
        feature_mask[self.features] = True
        dense = np.zeros((self.count, feature_mask.sum()), np.float32)
        dense[self.rows, (np.cumsum(feature_mask) - 1)[self.features]] = self.weights
        return dense @ matrix[feature_mask]

    def sums_by(self, group_ids: np.ndarray, count: int) -> np.ndarray:
        """Sum the vectors by group, returning one column per group."""
        flat_indices = self.features * count + group_ids[self.rows]
        return np.bincount(flat_indices, self.weights, _FEATURES * count).reshape(
            _FEATURES, count
        )


@cache
def _letter_codes() -> np.ndarray:
    """Build a lookup table from code point to lowercase code point, with 0 for non-letters."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    is_letter = np.strings.isalpha(characters)
    codes = np.zeros(len(characters), np.uint32)
    codes[is_letter] = np.strings.lower(characters[is_letter]).view(np.uint32)
    return codes


def _count_ngrams(column: pa.Array) -> tuple[_Vectors, np.ndarray]:
    """Return counts of hashed 1- to 4-grams around each letter, and each text's letter count."""
    texts = as_strings(column)
    codes = _letter_codes().take(code_points(" " + "  ".join(texts) + "    "))
    is_letter = codes[1:-2] != 0
    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32), [len(text) + 2 for text in texts]
    )
    rows = rows[is_letter]

    keys, hashes = [], np.uint32(0)
    for shifted_codes in (codes[1:-2], codes[2:-1], codes[:-3], codes[3:]):
        hashes = ((hashes ^ hashes >> 15) + shifted_codes[is_letter]) * _HASH_MULTIPLIER
        keys.append((rows << _FEATURE_BITS) | (hashes >> (32 - _FEATURE_BITS)))
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts].astype(np.intp)
    counts = np.diff(run_starts, append=len(keys))
    n_letters = np.diff(
        np.searchsorted(rows, np.arange(len(texts) + 1, dtype=np.uint32))
    )
    vectors = _Vectors(
        len(texts), unique_keys >> _FEATURE_BITS, unique_keys & (_FEATURES - 1), counts
    )
    return vectors, n_letters


def _inverse_document_frequencies(labelled: DataFrame, n_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        doc_freqs = np.zeros(_FEATURES, np.int64)
        for batch in slice_batches(batches, _BATCH_BYTES, _TEXTS_PER_BATCH):
            doc_freqs += np.bincount(
                _count_ngrams(batch["text"])[0].features, minlength=_FEATURES
            )
        yield {
            "feature": np.flatnonzero(doc_freqs),
            "holders": doc_freqs[doc_freqs > 0],
        }

    partial_counts = map_partitions(
        labelled.select("text"), count_doc_freqs, "feature int, holders long"
    )
    doc_freqs = np.zeros(_FEATURES)
    for feature, doc_count in (
        partial_counts.groupBy("feature").sum("holders").collect()
    ):
        doc_freqs[feature] = doc_count
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _text_hash_fraction() -> Column:
    return F.crc32("text") / 2**32


def _sample_by_language(
    labelled: DataFrame, lang_stats: list[Row], limit: int
) -> DataFrame:
    """Sample the texts with the lowest hashes per language, keeping each language in one partition.

    Prefiltering on a hash cutoff keeps most other rows out of the shuffle.
    """
    cutoffs = [
        (lang, min_hash + 2 * limit / n_texts) for lang, n_texts, min_hash in lang_stats
    ]
    cutoff_map = F.create_map(*(F.lit(x) for pair in cutoffs for x in pair)).cast(
        "map<string, double>"
    )
    window = Window.partitionBy("lang").orderBy(_text_hash_fraction(), "text")
    return (
        labelled.where(
            _text_hash_fraction() <= F.try_element_at(cutoff_map, F.col("lang"))
        )
        .distinct()
        .withColumn("place", F.row_number().over(window))
        .where(F.col("place") <= limit)
    )


def _cluster_languages(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray, count: int
) -> Iterator[Columns]:
    vectors_by_lang: dict[str, list[_Vectors]] = {}
    for batch in slice_batches(batches, _BATCH_BYTES, _TEXTS_PER_BATCH):
        for lang in batch["lang"].unique():
            ngram_counts, _ = _count_ngrams(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            vectors_by_lang.setdefault(lang.as_py(), []).append(
                ngram_counts.tf_idf(idf)
            )
    for lang, vector_batches in vectors_by_lang.items():
        centroids = [
            centroid.tobytes()
            for centroid in _spherical_k_means(vector_batches, count).T
        ]
        yield {"lang": [lang] * len(centroids), "centroid": centroids}


def _spherical_k_means(batches: list[_Vectors], count: int) -> np.ndarray:
    """Fit up to ``count`` unit-norm centroids (one per column) using round-robin initialization."""
    end_offsets = np.cumsum([batch.count for batch in batches])
    assignments = np.split(np.arange(end_offsets[-1]) % count, end_offsets[:-1])
    for _ in range(_K_MEANS_ITERATIONS):
        sums = sum(
            batch.sums_by(labels, count) for batch, labels in zip(batches, assignments)
        )
        norms = np.linalg.norm(sums, axis=0)
        centroids = (sums[:, norms > 0] / norms[norms > 0]).astype(np.float32)
        assignments = [batch.times(centroids).argmax(axis=1) for batch in batches]
    return centroids


def _mean_scores_by_length(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute mean scores per predicted language and length bucket, interpolating empty buckets."""
    scored = _predict(
        labelled, model, "lang_pred string, score double, length_class int"
    )
    means = {lang: {0: 0.0} for lang in (*model.languages, UNDETERMINED)}
    bucket_means = scored.groupBy("lang_pred", "length_class").avg("score")
    for lang, bucket, mean in bucket_means.collect():
        means[lang][bucket] = mean
    buckets = np.arange(_LENGTH_BUCKETS)
    return np.array(
        [np.interp(buckets, *zip(*sorted(means[x].items()))) for x in model.languages]
    )
