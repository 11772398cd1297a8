"""Tests for secret scanning. All credentials here are fake and grant no access."""

import random
import string

import numpy as np
import pytest

from cartpath.llm.queries import secret_report
from cartpath.llm.secrets.candidates import HIGH_CONFIDENCE_RULES, find_candidates
from cartpath.llm.secrets.network import CharCnn, sigmoid
from cartpath.llm.secrets.scan import (
    extract_review_candidates,
    platt_scaling,
    scan_secrets,
    threshold_for_recall,
    train_secret_detector,
)
from tests.llm.prose import generate_prose, sha256

FINDINGS_SCHEMA = (
    "kind string, before string, candidate string, after string, is_secret boolean"
)


def random_key(seed):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=28)
    )


def findings(seeds):
    """Generate labelled findings: secret keys, harmless checksums in the same format, and long words."""
    factories = [
        lambda seed: (f"{generate_prose(3, seed)} bearer ", random_key(seed), True),
        lambda seed: (f"{generate_prose(3, seed)} checksum ", random_key(seed), False),
        lambda seed: (
            f"{generate_prose(3, seed)} bearer ",
            generate_prose(5, -seed).replace(" ", ""),
            False,
        ),
    ]
    samples = [factories[seed % 3](seed) for seed in seeds]
    return [
        ("opaque", prefix, candidate, " and so on", label)
        for prefix, candidate, label in samples
    ]


@pytest.fixture(scope="module")
def detector(spark):
    edge_case_rows = [(None, None, None, None, False), ("opaque", "a", "b", "c", None)]
    return train_secret_detector(
        spark.createDataFrame(findings(range(3000)) + edge_case_rows, FINDINGS_SCHEMA),
        steps=300,
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("é API_key' : 'abc.12'", [("assign", 2, 20)]),
        ("token=short ſecret=abcdefg", []),
        ("token=token = abcdefg", []),
        ("AKIA" + "A" * 15 + " AKIA" + "7" * 16, [("access", 20, 40)]),
        ("a" * 23 + " passwd:" + "0f" * 12, [("assign", 24, 55), ("hex", 31, 55)]),
    ],
)
def test_high_confidence_rules_match_expected_spans(text, expected):
    assert [
        candidate[:3]
        for candidate in find_candidates(text)
        if candidate.kind in HIGH_CONFIDENCE_RULES
    ] == expected


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    network = CharCnn(*(layer.astype(float) for layer in CharCnn.untrained(rng)))
    samples = [row[1:4] for row in findings(range(6))]
    labels = np.array([1.0, 0, 0] * 2)

    def compute_loss(weights):
        logits = CharCnn(*weights).logits(samples)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for layer_index, gradient in enumerate(network.gradients(samples, labels)):
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        weights_plus, weights_minus = (
            [w + sign * step if n == layer_index else w for n, w in enumerate(network)]
            for sign in (1, -1)
        )
        assert (
            compute_loss(weights_plus) - compute_loss(weights_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=0.05)


def test_classifies_held_out_findings_by_content_and_context(detector):
    held_out = findings(range(10_000, 11_500))
    labels = np.array([row[-1] for row in held_out])
    predictions = (
        detector.probabilities([row[1:4] for row in held_out])
        >= detector.thresholds["opaque"]
    )
    assert predictions[labels].mean() >= 0.98 and predictions[~labels].mean() <= 0.02


def test_calibration_recovers_true_probabilities_and_threshold_meets_target_recall():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 40_000)
    sample_weights = np.ones(40_000)
    probabilities = sigmoid(0.4 * logits - 1)
    labels = rng.random(40_000) < probabilities
    assert platt_scaling(logits, labels, sample_weights) == pytest.approx(
        (0.4, -1), abs=0.05
    )
    threshold = threshold_for_recall(
        probabilities[labels], sample_weights[labels], 0.95
    )
    assert 0.95 <= (probabilities[labels] >= threshold).mean() < 0.96


def test_handles_edge_case_rows_long_texts_and_column_collisions(documents, detector):
    trailing_secret_text = (
        f"{generate_prose(100_000, 0)} bearer {random_key(-1)} and so on"
    )
    long_hex_text = "0f" * 300_000
    texts = [
        None,
        "",
        generate_prose(50, 1),
        trailing_secret_text,
        trailing_secret_text,
        long_hex_text,
    ]
    docs_df = documents(texts, [1, None, 2, 3, 3, 4], findings="old")
    actual = [
        [finding[:3] for finding in row.findings]
        for row in scan_secrets(docs_df, detector).collect()
    ]
    secret_spans = [
        ("opaque", len(trailing_secret_text) - 38, len(trailing_secret_text) - 10)
    ]
    assert actual == [[], [], [], secret_spans, secret_spans, [("hex", 0, 600_000)]]
    review_candidates = [
        row[:2] for row in extract_review_candidates(docs_df).collect()
    ]
    assert review_candidates == [
        (3, "opaque"),
        (3, "opaque"),
        (4, "hex"),
        (4, "opaque"),
    ]
    assert scan_secrets(documents([]), detector).collect() == []


def test_report_without_labels_contains_only_high_confidence_findings(spark, documents):
    docs_df = documents([f"{random_key(1)} secret={'0f' * 12}", None])
    spans = "assign:29:60,hex:36:60"
    rows = secret_report(docs_df, spark.createDataFrame([], FINDINGS_SCHEMA)).collect()
    assert list(map(tuple, rows)) == [
        (0, 1, 0, 1, sha256(spans), spans),
        (1, 0, 0, 0, sha256(""), ""),
    ]
