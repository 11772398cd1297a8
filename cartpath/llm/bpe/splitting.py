"""Split texts into pre-tokens. BPE merges never cross pre-token boundaries."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from cartpath.llm.support.arrays import lengths_to_offsets, run_start_mask
from cartpath.llm.support.texts import Texts, as_strings, code_points

# Default pattern: splits text into contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _WHITE, _OTHER = range(4)

# Only the first four Unicode planes contain letters, numbers or whitespace.
_SCRIPT_PLANES = 4

# The two high bits of a UTF-8 continuation byte.
_CONTINUATION_BITS = 0b10

# Letters and numbers added after Unicode 16. tiktoken treats them as unassigned, so they must be
# excluded from words here too, or our token IDs would differ from tiktoken's.
_POST_UNICODE_16_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Placeholder character that is not a letter, number or whitespace.
_PRIVATE_USE = "\ue000"


def _character_class(hex_ranges: str) -> str:
    ranges = (
        [chr(int(bound, 16)) for bound in hex_range.split("-")]
        for hex_range in hex_ranges.split()
    )
    return "[" + "".join("-".join(bounds) for bounds in ranges) + "]"


_POST_UNICODE_16_PATTERN = regex.compile(_character_class(_POST_UNICODE_16_CODE_POINTS))


def pre_tokenize(
    texts: pa.Array, pattern: regex.Pattern
) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of pattern matches and the offsets that group them by text.

    Character classes follow Unicode 16. The default pattern depends on only a few neighbouring
    characters, so it uses a vectorized implementation; other patterns fall back to ``regex``.
    """
    strings = as_strings(texts)
    if pattern.pattern == SPLIT_PATTERN:
        return _match_default_pattern(strings)
    matches = [
        pa.array(_find_matches(text, pattern), pa.large_binary()) for text in strings
    ]
    offsets = lengths_to_offsets([len(text_matches) for text_matches in matches])
    return pa.chunked_array(matches, pa.large_binary()).combine_chunks(), offsets


def _find_matches(text: str, pattern: regex.Pattern) -> list[str]:
    masked = _POST_UNICODE_16_PATTERN.sub(_PRIVATE_USE, text)
    return [text[match.start() : match.end()] for match in pattern.finditer(masked)]


def _match_default_pattern(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    is_start = _match_start_mask(code_points(joined), text_offsets)
    data = np.frombuffer(joined.encode(), np.uint8)
    is_start_byte = np.zeros(len(data), bool)
    is_start_byte[data >> 6 != _CONTINUATION_BITS] = is_start
    matches = Texts(data, np.append(np.flatnonzero(is_start_byte), len(data)))
    return matches.to_arrow(), np.searchsorted(np.flatnonzero(is_start), text_offsets)


def _match_start_mask(codes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the characters that start a match of the default pattern."""
    categories = _character_kinds()[codes]
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary | np.append(run_start_mask(categories), True)

    # A whitespace run's last character is its own match, but a plain space prefixes the next one.
    last_whitespace = np.flatnonzero(
        (categories == _WHITE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_whitespace], is_start[last_whitespace + 1] = True, codes[
        last_whitespace
    ] != ord(" ")

    apostrophes = np.flatnonzero((codes == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        candidates = apostrophes
        for offset, letter in enumerate(suffix, 1):
            candidates = candidates[~is_boundary[candidates + offset]]
            candidates = candidates[codes[candidates + offset] == ord(letter)]
        is_start[candidates + 1], is_start[candidates + 1 + len(suffix)] = False, True
    return is_start[:-1]


@cache
def _character_kinds() -> np.ndarray:
    """Build a lookup table classifying each code point as letter, number, whitespace or other."""
    characters = _POST_UNICODE_16_PATTERN.sub(
        _PRIVATE_USE, "".join(map(chr, range(_SCRIPT_PLANES << 16)))
    )
    categories = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for category, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_WHITE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            categories[match.start() : match.end()] = category
    return categories
