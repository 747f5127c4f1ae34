"""Token ids of a byte-level BPE tokenizer file (the ``tokenizers`` library's JSON).

Such a tokenizer first splits a text by a pattern in which white space only ever opens a token or
stands alone, so a text can be cut before any white space that follows another character and the
parts encoded apart. Natural text repeats few such parts, and tasks encode each distinct one once.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .text_arrays import from_utf8, gather, sums, utf8

LINE_PARTS = 2000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Printable ASCII, and the first bytes of two-byte letters: none of these is white space.
_PRINTED = (np.arange(256) > 32) & (np.arange(256) < 127)
_LETTER_LEAD = (np.arange(256) >= 0xC3) & (np.arange(256) < 0xE0)


def _closed(data: np.ndarray) -> np.ndarray:
    """Bytes that end a character which is surely no white space."""
    out = _PRINTED[data]
    out[1:] |= _LETTER_LEAD[data[:-1]]
    return out


def cut_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The parts of all texts in a row, and where each text's parts start. White space after
    some rarer characters is left uncut: such parts are longer, not wrong."""
    data, starts = utf8(texts)
    first = np.zeros(len(data) + 1, bool)
    first[1:-1] = _SPACE[data[1:]] & _closed(data)[:-1]
    first[starts] = True
    first[-1] = False
    cuts = np.append(np.flatnonzero(first), len(data))
    return from_utf8(data, cuts, pa.large_string()), np.searchsorted(cuts[:-1], starts)


class ByteBpe:
    """A tokenizer file without prefix blank, normalizer or post-processing."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        added = self.library.get_added_tokens_decoder()
        if self.library.normalizer or len(added) != 1:
            raise ValueError(f"{path} is no plain byte-level tokenizer with one special string")
        self.special = next(iter(added.values())).content
        # Byte-level vocabularies write each byte as one character.
        vocabulary = self.library.get_vocab()
        self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and each one's number of ids."""
        found = [np.array(e.ids, np.uint32)
                 for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([*map(len, found)], np.int64)

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct parts, where each one's ids start and how many there are.

        Parts that start with white space and end without it are encoded in long lines, where the
        tokens' bytes tell which part they belong to; the others one by one.
        """
        data, at = utf8(parts)
        joined = (_SPACE[data[at[:-1]]] & _closed(data)[at[1:] - 1]
                  & ~pc.match_substring(parts, self.special).to_numpy(zero_copy_only=False))
        data, at = utf8(parts.filter(pa.array(joined)))
        cuts = [*at[:-1:LINE_PARTS].tolist(), len(data)]
        ids, _ = self._encode([data[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])])
        ends = np.searchsorted(np.cumsum(self.n_bytes[ids]), at[1:]) + 1
        alone, n_alone = self._encode(parts.filter(pa.array(~joined)).to_pylist())
        lengths, starts = np.zeros((2, len(parts)), np.int64)
        lengths[joined], lengths[~joined] = np.diff(ends, prepend=0), n_alone
        starts[joined] = ends - lengths[joined]
        starts[~joined] = len(ids) + np.cumsum(n_alone) - n_alone
        return np.concatenate((ids, alone)), starts, lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and where each text's ids start."""
        parts, firsts = cut_parts(texts)
        parts = pc.dictionary_encode(parts)
        codes = parts.indices.to_numpy(zero_copy_only=False)
        ids, starts, lengths = self._encode_parts(parts.dictionary)
        tokens = sums(lengths[codes], firsts)
        return ids[gather(starts, lengths, codes)], np.concatenate(([0], np.cumsum(tokens)))


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """The tokenizer at ``path``, loaded once per Python process."""
    return ByteBpe(path)
