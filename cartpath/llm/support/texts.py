"""Contiguous byte buffers and word tokenization for batches of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cartpath.llm.support.arrays import lengths_to_offsets

_SPACE = ord(" ")


def as_bytes(column: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


def as_strings(column: pa.Array) -> list[str]:
    """Decode each text, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode("utf-8", "replace") for text in as_bytes(column)]


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of a string."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@dataclass(frozen=True)
class Texts:
    """Texts packed into one byte buffer; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data_buffer = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def to_arrow(self) -> pa.Array:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def cut(
        self, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> "Texts":
        """Copy substrings, each specified by a row index and byte offsets within that row."""
        base = self.offsets[row_indices]
        data = memoryview(self.data)
        bounds = zip((base + starts).tolist(), (base + stops).tolist())
        joined = b"".join(data[start:stop] for start, stop in bounds)
        return Texts(
            np.frombuffer(joined, np.uint8), lengths_to_offsets(stops - starts)
        )


class WordSplitter:
    """Tokenizer that lowercases A-Z and splits on ASCII separators, always including space."""

    def __init__(self, separators: bytes):
        separator_table = bytes.maketrans(separators, b" " * len(separators))
        self._table = bytes(range(256)).lower().translate(separator_table)

    def split(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of words and the offsets that group them by text."""
        texts = Texts.of(column)
        data = np.frombuffer(texts.data.tobytes().translate(self._table), np.uint8)
        in_word = data != _SPACE
        after_boundary = np.concatenate([[True], ~in_word])
        after_boundary[texts.offsets] = True
        is_start = in_word & after_boundary[:-1]
        word_bytes = data[in_word]
        words = Texts(
            word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
        )
        return words.to_arrow(), np.searchsorted(
            np.flatnonzero(is_start), texts.offsets
        )
