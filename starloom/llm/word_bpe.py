"""Token ids and counts of a word-level BPE tokenizer file (the ``tokenizers`` library's JSON).

The tokenizer never merges across white space, so a text's ids are those of its
white-space-separated words laid end to end. Tasks therefore encode distinct words only. A word
of plain letters is cut further into the tokenizer's own pre-tokens, whose ids are kept for the
life of the Python worker; any other word goes to the library as it stands, which also handles
special strings, normalization and rare scripts.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import regex

#: The pre-tokenizer's split pattern, which :class:`WordBpe` checks against the file.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Characters that normalization leaves alone but for lower-casing: printable ASCII without
#: ``<`` (which opens special strings) and the Latin-1 letters.
PLAIN = regex.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
KEPT_WORDS = 400_000


class WordBpe:
    """A tokenizer file with its whole-token table."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        split = json.loads(self.library.to_str())["pre_tokenizer"]["pretokenizers"][0]
        if split["pattern"] != {"Regex": PATTERN}:
            raise ValueError(f"{path} splits words by another pattern")
        self.pre_tokens = regex.compile(PATTERN)
        self._ids: dict[str, np.ndarray] = {}

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    @functools.cached_property
    def whole(self) -> frozenset[str]:
        """Every vocabulary string that the tokenizer encodes, alone, as that one token."""
        strings = {_as_text(piece.removesuffix("</w>")): i
                   for piece, i in self.library.get_vocab().items() if piece.endswith("</w>")}
        texts = [s for s in strings if PLAIN.fullmatch(s)]
        return frozenset(s for s, ids in zip(texts, self.encode(texts)) if ids == [strings[s]])

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pre-tokens laid end to end, and each one's number of ids.

        Many pre-tokens share one call, separated by blanks: each ends with the only one of its
        ids that marks a word's end."""
        lines = [" ".join(parts[i:i + 500]) for i in range(0, len(parts), 500)]
        ids = np.array([i for line in self.encode(lines) for i in line], np.uint32)
        lengths = np.diff(np.flatnonzero(self.ends[ids]), prepend=-1)
        if len(lengths) != len(parts):
            raise ValueError("the tokenizer does not close each pre-token with one word end")
        return ids, lengths

    @functools.cached_property
    def ends(self) -> np.ndarray:
        """Which ids close a word."""
        out = np.zeros(self.library.get_vocab_size(), bool)
        out[[i for piece, i in self.library.get_vocab().items() if piece.endswith("</w>")]] = True
        return out

    def counts(self, words: pa.Array) -> np.ndarray:
        """Number of tokens of each word: whole-token pre-tokens count one each, the others
        are merged by the library, each distinct one once."""
        whole, find = self.whole, self.pre_tokens.findall
        out = np.zeros(len(words), np.int64)
        number: dict[str, int] = {}
        where: list[int] = []
        which: list[int] = []
        for i, word in enumerate(words.to_pylist()):
            if not PLAIN.fullmatch(word):
                out[i] = len(self.library.encode(word, add_special_tokens=False))
                continue
            for part in find(word.lower()):
                if part in whole:
                    out[i] += 1
                else:
                    where.append(i)
                    which.append(number.setdefault(part, len(number)))
        lengths = self.encode_parts(list(number))[1]
        np.add.at(out, where, lengths[which])
        return out

    def ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words laid end to end, and each word's number of ids."""
        if len(self._ids) > KEPT_WORDS:
            self._ids.clear()
        known, find = self._ids, self.pre_tokens.findall
        parts = []
        for word in words.to_pylist():
            if PLAIN.fullmatch(word):
                parts.append(find(word.lower()))
            else:
                parts.append((word,))
                if word not in known:
                    ids = self.library.encode(word, add_special_tokens=False).ids
                    known[word] = np.array(ids, np.uint32).tobytes()
        new = list({p for word in parts for p in word if p not in known})
        ids, lengths = self.encode_parts(new)
        data, ends = ids.tobytes(), (4 * np.cumsum(lengths)).tolist()
        known.update(zip(new, (data[a:b] for a, b in zip([0, *ends], ends))))
        coded = [b"".join([known[p] for p in word]) for word in parts]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        return np.frombuffer(b"".join(coded), np.uint32), lengths


def _as_text(piece: str) -> str:
    """The text behind a byte-level vocabulary string; empty if it is no whole text."""
    try:
        return bytes(_BYTE_OF[c] for c in piece).decode()
    except (KeyError, UnicodeDecodeError):
        return ""


def _byte_alphabet() -> dict[str, int]:
    """Byte-level vocabularies write visible Latin-1 characters as themselves and the other
    bytes, in order, as the characters from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


_BYTE_OF = _byte_alphabet()


@functools.lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The tokenizer at ``path``, loaded once per Python process."""
    return WordBpe(path)
