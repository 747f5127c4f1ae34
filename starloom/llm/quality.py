"""Document quality rules: word counts, repetition and compression bands."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
CHUNK_BYTES = 4096
#: Share of chunks that may lie outside their band.
ODD_CHUNKS = 0.25


@dataclass(frozen=True)
class Band:
    """Accepted compressed-to-plain size ratios for texts below ``below`` bytes."""

    below: float
    least: float
    most: float


#: Short texts leave the compressor little to find, so their ratios start and end higher.
BANDS = (Band(256, 0.0, 1.2), Band(1024, 0.30, 0.90), Band(8192, 0.25, 0.75),
         Band(float("inf"), 0.20, 0.70))
CHUNK_BAND = Band(CHUNK_BYTES + 1, 0.12, 0.75)
#: Least ratio of prose in Latin script by its bytes, between them a line over the logarithm of
#: the length. Fitted on English, German, French and Spanish texts of 291 to 32,054 bytes;
#: shorter ones have no such limit, longer ones a line that sinks on cautiously.
PROSE = {256: 0.582, 512: 0.563, 1024: 0.498, 2048: 0.475, 4096: 0.445, 8192: 0.419,
         16384: 0.400, 32768: 0.385, 1048576: 0.285}
#: Chunks of good prose spread less than their texts, so few lie below this.
PROSE_CHUNK = 0.44
#: Scripts of more bytes a character compress further, so the limits of prose don't fit them.
LATIN_BYTES = 1.4

RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
          "n_repeat_words long, ratio double, base_failed boolean, kept boolean")


def least_of_prose(n_bytes: int) -> float:
    if n_bytes < min(PROSE):
        return 0.0
    return float(np.interp(np.log2(n_bytes), np.log2(list(PROSE)), list(PROSE.values())))


def in_band(text: str, compressor: zstandard.ZstdCompressor) -> tuple[float, bool]:
    """The whole text's ratio, and whether it and enough of its fixed chunks lie in band."""
    data = text.encode("utf-8", "replace")
    if not data:
        return 1.0, True
    latin = len(data) <= LATIN_BYTES * len(text)
    ratio = len(compressor.compress(data)) / len(data)
    band = next(b for b in BANDS if len(data) < b.below)
    least = max(band.least, least_of_prose(len(data)) if latin else 0.0)
    if not least <= ratio <= band.most:
        return ratio, False
    # The last chunk ends with the text; a text below one chunk is judged as a whole above.
    last = len(data) - CHUNK_BYTES
    chunks = [data[i:i + CHUNK_BYTES]
              for i in sorted({*range(0, last + 1, CHUNK_BYTES), last}) if last >= 0]
    least = PROSE_CHUNK if latin else CHUNK_BAND.least
    odd = sum(not least <= len(compressor.compress(c)) / len(c) <= CHUNK_BAND.most
              for c in chunks)
    return ratio, odd <= ODD_CHUNKS * len(chunks)


def repeated_words(words: list[str]) -> int:
    """Words inside three-word windows that occur at least twice, first occurrences included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def profile(text: str, compressor: zstandard.ZstdCompressor, min_words: int,
            max_repeated: int) -> tuple:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = repeated_words(words)
    failed = len(words) < min_words or 100 * repeated > max_repeated * len(words)
    ratio, good = in_band(text, compressor)
    return (len(words), sum(map(len, words)), len(SYMBOL.findall(text)),
            len(lines) - len(set(lines)), repeated, ratio, failed, good and not failed)


def quality(text: str | Column, min_words: int = 50, max_repeated: int = 50) -> Column:
    """A struct of counts and verdicts for each whole text.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeated`` percent of
    them in repeated three-word windows. ``kept``: not failed, and the zstandard ratios of the
    whole text and of its 4 KB chunks lie inside the bands for that length: lower means
    repetitive, such as menus or words strewn with the same signs, higher means noise. Null counts as the empty text, which fails. Each row is
    judged by itself, so equal texts get equal verdicts.
    """
    @F.pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [part.split()[0] for part in RESULT.split(", ")]
        return pd.DataFrame([profile(t or "", compressor, min_words, max_repeated)
                             for t in texts], columns=names)

    return judge(F.col(text) if isinstance(text, str) else text)
