"""Words of many texts as flat numpy arrays, for use inside Arrow tasks.

Splitting and numbering words in Arrow's C++ kernels and working on the distinct words only
keeps Python out of the per-word path.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 16 << 20


@dataclass
class Words:
    """Word ``codes`` of all texts in a row; text i holds ``codes[starts[i]:starts[i + 1]]``
    and code c stands for ``vocabulary[c]``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def slices(batches: Iterable[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``max_bytes`` of ``column`` (or one
    row, however long), which bounds a task's memory whatever the text lengths."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)
                pa.default_memory_pool().release_unused()


def text_column(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """A batch's text column with null as the empty text, copied out of the batch: string
    kernels misread arrays that start inside a longer one."""
    data, starts = utf8(pc.fill_null(batch.column(column).cast(pa.large_string()), ""))
    return from_utf8(data, starts, pa.large_string())


def split_words(texts: pa.Array) -> Words:
    """Words are the longest runs without ASCII white space (blank, tab to carriage return)."""
    parts = pc.ascii_split_whitespace(texts)
    offsets = parts.offsets.to_numpy().astype(np.int64)
    flat = parts.values.slice(offsets[0], offsets[-1] - offsets[0]) if len(parts) else parts.values
    encoded = pc.dictionary_encode(flat)
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = offsets - offsets[0]
    # White space at a text's ends leaves empty strings, which are no words.
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:
        keep = codes != empty
        offsets = np.concatenate(([0], np.cumsum(keep, dtype=np.int64)))[offsets]
        codes = codes[keep]
    return Words(offsets, codes, encoded.dictionary)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` per text."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[starts[1:]] - total[starts[:-1]]


def gather(starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """Positions of the runs ``picks`` laid end to end, run r being ``lengths[r]`` positions
    from ``starts[r]``."""
    n = lengths[picks].astype(np.int64)
    ends = np.cumsum(n)
    shift = starts[picks] - (ends - n)
    return np.arange(ends[-1] if len(ends) else 0, dtype=np.int64) + np.repeat(shift, n)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts laid end to end (a copy), and where each text starts."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[starts[0]:starts[-1]].copy()
    return data, starts - starts[0]


def from_utf8(data: np.ndarray, starts: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.Array.from_buffers(kind, len(starts) - 1,
                                 [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)])


#: Lower-cases A-Z and turns every ASCII character but letters and digits into a blank.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32
                     for b in range(256)], np.uint8)


def letter_words(texts: pa.Array) -> Words:
    """Words of letters and digits, A-Z in lower case; all other ASCII characters separate."""
    data, starts = utf8(texts)
    return split_words(from_utf8(_LETTERS[data], starts, pa.large_string()))
