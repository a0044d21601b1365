"""Words of a whole Arrow text column at once, as codes into a dictionary of distinct words.

Splitting works on UTF-8 bytes: every byte of a non-ASCII character is 0x80 or above, so a class
of word characters that treats all non-ASCII characters alike is a table of 256 flags.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BYTES = np.arange(256)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_LETTER = (_BYTES >= 97) & (_BYTES <= 122)
# ASCII digits, lower-case ASCII letters and all non-ASCII characters.
WORD_BYTES = _DIGIT | _LETTER | (_BYTES >= 128)
# Everything but ASCII white space.
SOLID_BYTES = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])

# Text handled at once: the arrays made from it are a few tens of times as large.
SLICE_BYTES = 1 << 20


class Words(NamedTuple):
    """Words of a column: ``codes`` into ``distinct``; row i holds codes[first[i]:first[i + 1]]."""

    codes: np.ndarray
    distinct: pa.Array
    first: np.ndarray


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each row's offset in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        start = 0
        while start < len(batch):
            stop = int(np.searchsorted(ends, ends[start] + size, side="right")) - 1
            stop = min(max(stop, start + 1), len(batch))
            yield batch.slice(start, stop - start)
            start = stop
            pa.default_memory_pool().release_unused()


def split_words(column: pa.Array, word_bytes: np.ndarray = WORD_BYTES, lower: bool = True,
                cut: tuple[np.ndarray, np.ndarray] | None = None) -> Words:
    """Cut every row into maximal runs of ``word_bytes``, with A-Z lower-cased if ``lower``.

    ``cut`` names two byte classes; a run is also cut between a byte of the first and one of the
    second.
    """
    data, rows = utf8_bytes(column)
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    if cut:
        begins[1:] |= cut[0][data[:-1]] & cut[1][data[1:]]
    edges = rows[:-1][rows[:-1] < len(data)]
    begins[edges] = inside[edges]  # a word never runs on into the next row
    # Keep only the words' bytes; then each word ends where the next begins.
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, rows)
    packed = data[inside]
    offsets = np.append(np.flatnonzero(begins[inside]), len(packed)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
    coded = words.dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), coded.dictionary, first)
