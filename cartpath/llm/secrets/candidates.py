"""Regex-based extraction of candidate credentials from text."""

import re
from collections.abc import Iterator
from typing import NamedTuple

CONTEXT_CHARS = 24


class Candidate(NamedTuple):
    """A matched span and its context. Offsets are in code points; ``stop`` is exclusive."""

    kind: str
    start: int
    stop: int
    before: str
    candidate: str
    after: str


class _Rule(NamedTuple):
    pattern: re.Pattern
    least_chars: int
    measured_group: int = 0
    reported_group: int = 0


_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# Always reported: assignments to credential-like names, access key IDs and long hex strings.
HIGH_CONFIDENCE_RULES = {
    "assign": _Rule(
        re.compile(_ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 6, measured_group=2
    ),
    "access": _Rule(re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": _Rule(re.compile(r"[0-9a-f]{24,}"), 24),
}

# Reported only if the network classifies the match as a secret: any long run of token characters,
# and any value after a colon or an equals sign, such as the password in a URL.
LOW_CONFIDENCE_RULES = {
    "opaque": _Rule(
        re.compile(r"[A-Za-z0-9+_][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_]=*"), 16
    ),
    "value": _Rule(
        re.compile(r"""[:=] *["']?([^\s"':=@/,;][^\s"':=@,;]{7,})"""), 8, 1, 1
    ),
}


def find_candidates(text: str) -> list[Candidate]:
    """Return each rule's leftmost non-overlapping matches, sorted by start, then rule order."""
    return sorted(_iter_rule_matches(text), key=lambda candidate: candidate.start)


def _iter_rule_matches(text: str) -> Iterator[Candidate]:
    for kind, rule in (HIGH_CONFIDENCE_RULES | LOW_CONFIDENCE_RULES).items():
        for match in rule.pattern.finditer(text):
            if len(match[rule.measured_group]) >= rule.least_chars:
                start, stop = match.span(rule.reported_group)
                before = text[max(start - CONTEXT_CHARS, 0) : start]
                after = text[stop : stop + CONTEXT_CHARS]
                yield Candidate(kind, start, stop, before, text[start:stop], after)
