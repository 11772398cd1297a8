"""Train a secret detector on labelled findings and use it to scan documents."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.llm.secrets.candidates import (
    HIGH_CONFIDENCE_RULES,
    CONTEXT_CHARS,
    LOW_CONFIDENCE_RULES,
    Candidate,
    find_candidates,
)
from cartpath.llm.secrets.network import CharCnn, Sample, fit_network, sigmoid
from cartpath.llm.support.files import load_arrays, save_arrays
from cartpath.llm.support.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    with_computed_columns,
)
from cartpath.llm.support.texts import as_strings

_FOLDS = 4

# Bin the held-out logits so that calibration can use all of them in bounded memory.
_BINS_PER_LOGIT = 16
_MAX_LOGIT = 40.0

# Number of standard errors by which the measured recall must exceed the target.
_SAFETY_MARGIN = 1.645


@dataclass(frozen=True)
class SecretDetector:
    """A trained network with Platt scaling coefficients and per-kind probability thresholds."""

    network: CharCnn
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def save(self, path: str) -> None:
        """Write the weights, calibration and thresholds to a new file."""
        save_arrays(
            path,
            "secret detector",
            calibration=[self.slope, self.intercept],
            kinds=list(self.thresholds),
            thresholds=list(self.thresholds.values()),
            **self.network._asdict(),
        )

    @classmethod
    def load(cls, path: str) -> "SecretDetector":
        """Load a detector written by :meth:`save`."""
        arrays = load_arrays(path, "secret detector")
        network = CharCnn(*(arrays[layer] for layer in CharCnn._fields))
        thresholds = dict(zip(arrays["kinds"].tolist(), arrays["thresholds"].tolist()))
        return cls(network, *arrays["calibration"].tolist(), thresholds)

    def probabilities(self, samples: Sequence[Sample]) -> np.ndarray:
        """Return the probability that each candidate is a secret, calibrated on labelled data."""
        return sigmoid(
            self.slope * self.network.logits(samples).astype(float) + self.intercept
        )

    def scan(self, texts: pa.Array) -> Columns:
        """Return the findings for each text."""
        candidates = [find_candidates(text) for text in as_strings(texts)]
        samples = [
            (span.before, span.candidate, span.after)
            for row in candidates
            for span in row
        ]
        probs = iter(self.probabilities(samples).tolist())
        return {
            "findings": [
                self._accept(row, islice(probs, len(row))) for row in candidates
            ]
        }

    def _accept(
        self, candidates: list[Candidate], probs: Iterator[float]
    ) -> list[tuple]:
        findings, max_stop = [], 0
        for prob, (kind, start, stop, *_) in zip(probs, candidates):
            if kind in HIGH_CONFIDENCE_RULES or (
                prob >= self.thresholds[kind] and stop > max_stop
            ):
                findings.append((kind, start, stop, prob))
                max_stop = max(max_stop, stop)
        return findings


def extract_review_candidates(docs: DataFrame) -> DataFrame:
    """Extract one row per candidate in ``text``, ready to be labelled for training."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            texts = enumerate(as_strings(batch["text"]))
            if matches := [
                (row, *span) for row, text in texts for span in find_candidates(text)
            ]:
                rows, *fields = map(list, zip(*matches))
                yield {
                    "doc_id": batch["doc_id"].take(rows),
                    **dict(zip(Candidate._fields, fields)),
                }

    return map_partitions(
        docs.select("doc_id", "text"),
        extract,
        "doc_id long, kind string, start long, stop long,"
        " before string, candidate string, after string",
    )


def train_secret_detector(
    labelled_df: DataFrame,
    recall: float = 0.98,
    max_samples_per_label: int = 8000,
    max_chars: int = 1024,
    steps: int = 800,
) -> SecretDetector:
    """Train on findings with ``kind``, ``before``, ``candidate``, ``after`` and ``is_secret``.

    The network is fitted on at most ``max_samples_per_label`` candidates per class, each up to
    ``max_chars`` characters long. A quarter of the candidates are held out by hash, so duplicates
    fall in the same split. All held-out candidates, regardless of length, are used to calibrate
    probabilities (Platt, 1999) and to set each kind's threshold: 0.5, or lower if needed to reach
    the target ``recall`` for that kind.

    Unlabelled findings are ignored and null texts are treated as empty. Unless the held-out set
    contains both classes, the detector reports only matches of the high-confidence rules.
    """
    before, candidate, after = (
        F.coalesce(name, F.lit("")) for name in ("before", "candidate", "after")
    )
    findings = labelled_df.where(F.col("is_secret").isNotNull()).select(
        F.when(F.col("kind").isin(*LOW_CONFIDENCE_RULES), F.col("kind")).alias("kind"),
        F.col("is_secret").cast("boolean"),
        F.right(before, F.lit(CONTEXT_CHARS)).alias("before"),
        candidate.alias("candidate"),
        F.left(after, F.lit(CONTEXT_CHARS)).alias("after"),
    )
    is_held_out = F.crc32("candidate") % _FOLDS == 0
    network = _fit_on_sample(
        findings.where(~is_held_out), max_samples_per_label, max_chars, steps
    )
    return _calibrate(network, findings.where(is_held_out), recall)


def scan_secrets(docs: DataFrame, detector: SecretDetector) -> DataFrame:
    """Scan each ``text`` in full and add or replace the ``findings`` column.

    Each finding has a ``kind``, ``start`` and exclusive ``stop`` offsets in code points, and the
    network's ``probability``. Findings are sorted by start, then kind. High-confidence matches are
    always reported. Other candidates must meet their threshold and not be contained in an earlier
    finding. Null and empty texts have no findings. Rows are scanned independently, regardless of
    ID, so duplicate rows get identical results and an empty input returns no rows.
    """
    schema = "findings array<struct<kind: string, start: long, stop: long, probability: double>>"
    return with_computed_columns(docs, detector.scan, ["text"], schema)


def _fit_on_sample(
    findings: DataFrame, max_per_label: int, max_chars: int, steps: int
) -> CharCnn:
    cols = ["before", "candidate", "after"]
    eligible = findings.where(F.length("candidate") <= max_chars)
    positives, negatives = (
        eligible.where(label)
        .select(cols)
        .distinct()
        .orderBy(F.xxhash64(*cols))
        .take(max_per_label)
        for label in (F.col("is_secret"), ~F.col("is_secret"))
    )
    labels = np.repeat([1.0, 0.0], [len(positives), len(negatives)])
    return fit_network([*positives, *negatives], labels, steps)


def _calibrate(
    network: CharCnn, held_out_df: DataFrame, recall: float
) -> SecretDetector:
    def compute_binned_logits(*texts: pa.Array) -> Columns:
        logits = network.logits(list(zip(*map(as_strings, texts))))
        bin_indices = np.floor(logits.clip(-_MAX_LOGIT, _MAX_LOGIT) * _BINS_PER_LOGIT)
        return {"logit": bin_indices / _BINS_PER_LOGIT}

    scored_df = with_computed_columns(
        held_out_df,
        compute_binned_logits,
        ["before", "candidate", "after"],
        "logit double",
    )
    bins = scored_df.groupBy("logit", "is_secret", "kind").count().collect()
    if len({row.is_secret for row in bins}) < 2:
        return SecretDetector(
            network, 0.0, 0.0, dict.fromkeys(LOW_CONFIDENCE_RULES, math.inf)
        )

    logits, labels, kinds, counts = map(
        np.array, zip(*sorted(bins, key=lambda row: row.logit))
    )
    slope, intercept = platt_scaling(logits, labels, counts)
    probs = sigmoid(slope * logits + intercept)
    thresholds = {}
    for kind in LOW_CONFIDENCE_RULES:
        kind_positives = labels & (kinds == kind)
        positives = kind_positives if kind_positives.any() else labels
        thresholds[kind] = min(
            0.5, threshold_for_recall(probs[positives], counts[positives], recall)
        )
    return SecretDetector(network, slope, intercept, thresholds)


def platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the logits, using Newton's method.

    Label smoothing keeps the coefficients finite even if the classes are separable.
    """
    num_positive = counts[labels].sum()
    num_negative = counts[~labels].sum()
    targets = np.where(
        labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    design = np.column_stack([logits, np.ones(len(logits))])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = sigmoid(design @ coefs)
        hessian = design.T * (counts * probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefs -= np.linalg.solve(hessian, design.T @ (counts * (probs - targets)))
    return float(coefs[0]), float(coefs[1])


def threshold_for_recall(probs: np.ndarray, counts: np.ndarray, recall: float) -> float:
    """Return the highest threshold that meets ``recall`` on these positives, with a margin."""
    order, total = np.argsort(probs), counts.sum()
    max_misses = total * (1 - recall) - _SAFETY_MARGIN * math.sqrt(
        total * recall * (1 - recall)
    )
    threshold_index = np.searchsorted(
        np.cumsum(counts[order])[:-1], max(max_misses, 0), "right"
    )
    return float(probs[order[threshold_index]])
