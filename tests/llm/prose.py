"""Synthetic text generators for tests."""

import hashlib
import random
import string


def words(
    count: int, seed: object, alphabet: str = string.ascii_lowercase
) -> list[str]:
    """Generate random words; different seeds are very unlikely to share a bigram."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def generate_prose(
    count: int, seed: object, alphabet: str = string.ascii_lowercase
) -> str:
    """Generate one line of random words."""
    return " ".join(words(count, seed, alphabet))


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
