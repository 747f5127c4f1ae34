"""SentencePiece encoding and decoding of whole texts, word by shared word beginning.

A text is cut into marked words (``▁`` for the blank before each). The distinct words of a slice
are sorted, which lays them out as the depth-first walk of their trie, and one forward pass runs
along each: the state at a character is the last piece of the best segmentation up to there.
It depends on the characters so far only, so a word keeps the states of the beginning that it
shares with the word before it.

The models served are byte-pair ones, whose best segmentation is what merging by rank gives,
not the highest sum of scores. Its beginnings have a property that the pass rests on: a piece
may follow the segmentation before it exactly if merging those two pieces' characters gives the
same two pieces again, and one piece only passes at each character.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from .text_arrays import from_utf8, gather, slices, sums, text_column, utf8

MARK = "▁"
UNKNOWN = -1
RESULT = "ids array<int>, restored boolean"
KEPT_PAIRS = 500_000


class PieceModel:
    """A byte-pair SentencePiece model with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        self.library = model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.pieces, self.scores, self.bytes = {}, {}, {}
        plain = []
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:-1], 16)] = i
                plain.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                plain.append(b"")
            else:
                self.pieces[piece], self.scores[piece] = i, model.get_score(i)
                plain.append(piece.replace(MARK, " ").encode())
        if len(self.bytes) < 256:
            raise ValueError(f"{path} has no pieces for single bytes")
        self.longest = max(map(len, self.pieces))
        self.lengths = np.fromiter(map(len, plain), np.int64, size)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(plain), np.uint8)
        self.names = {i: piece for piece, i in self.pieces.items()}
        self._fits: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best-scored result first and leftmost on ties."""
        parts, scores = list(text), self.scores
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, before: int, piece: int) -> bool:
        """Whether ``piece`` may follow ``before``; characters without a piece merge with none."""
        if before < 0 or piece < 0:
            return True
        pair = before << 32 | piece
        known = self._fits.get(pair)
        if known is None:
            if len(self._fits) > KEPT_PAIRS:
                self._fits.clear()
            both = [self.names[before], self.names[piece]]
            known = self._fits[pair] = self.merged("".join(both)) == both
        return known

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word; every word starts with one mark."""
        out: list[list[int]] = [[]] * len(words)
        pieces, fits, longest = self.pieces, self.fits, self.longest
        # Per character: the last piece up to there, and the chain of all pieces.
        last: list[int] = []
        path: list[tuple] = [()]
        shared = ""
        for number in sorted(range(len(words)), key=words.__getitem__):
            word = words[number]
            if word[1:2] == MARK:
                # A run of blanks merges among itself; the library adds the first mark.
                out[number] = self.library.encode(word[1:].replace(MARK, " "))
                continue
            same = 0
            for a, b in zip(word, shared):
                if a != b:
                    break
                same += 1
            del last[same:], path[same + 1:]
            for end in range(same + 1, len(word) + 1):
                for start in range(max(0, end - longest), end):
                    piece = pieces.get(word[start:end], UNKNOWN)
                    if (piece >= 0 or start == end - 1) and (
                            start == 0 or fits(last[start - 1], piece)):
                        break
                last.append(piece)
                path.append((path[start], piece if piece >= 0 else word[start]))
            shared, ids, node = word, [], path[-1]
            while node:
                node, piece = node
                if isinstance(piece, str):
                    ids.extend(self.bytes[b] for b in reversed(piece.encode()))
                else:
                    ids.append(piece)
            ids.reverse()
            out[number] = ids
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts laid end to end, and where each text's start."""
        data, starts = utf8(pc.replace_substring(texts, MARK, " "))
        # A blank after a blank, or at a text's start, belongs to the next word; the byte 255,
        # which no text holds, keeps it from splitting.
        blank = data == 32
        after = np.concatenate(([True], blank[:-1])) if len(blank) else blank
        after[starts[:-1][starts[:-1] < len(data)]] = True
        data[blank & after] = 255
        words = pc.split_pattern(from_utf8(data, starts, pa.large_binary()), b" ")
        encoded = pc.dictionary_encode(words.values)
        codes = encoded.indices.to_numpy(zero_copy_only=False)
        distinct = [MARK + w.replace(b"\xff", MARK.encode()).decode()
                    for w in encoded.dictionary.to_pylist()]
        ids = self.encode_words(distinct)
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for word in ids for i in word), np.int32, int(lengths.sum()))
        firsts = np.cumsum(lengths) - lengths
        tokens = sums(lengths[codes], words.offsets.to_numpy().astype(np.int64))
        tokens_all = flat[gather(firsts, lengths, codes)]
        # An empty text has no word, not even a marked one.
        filled = np.diff(starts) > 0
        keep = np.repeat(filled, tokens)
        return tokens_all[keep], np.concatenate(([0], np.cumsum(np.where(filled, tokens, 0))))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts laid end to end, and where each starts. The first mark of
        a text stands for no blank."""
        data = self.data[gather(self.starts, self.lengths, ids)]
        ends = np.concatenate(([0], np.cumsum(self.lengths[ids])))[starts]
        drop = np.zeros(len(data), bool)
        drop[ends[:-1][np.diff(ends) > 0]] = True
        return data[~drop], ends - np.concatenate(([0], np.cumsum(np.diff(ends) > 0)))


@functools.lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model at ``path``, loaded once per Python process."""
    return PieceModel(path)


def encode_pieces(text: str | Column, model: str) -> Column:
    """A struct for each whole text: its SentencePiece ``ids``, equal to the library's, and
    whether decoding them ``restored`` the text. Null and empty texts have no ids. A text that
    holds the mark character itself comes back with a blank in its place."""
    @F.arrow_udf(RESULT)
    def encode(texts: pa.Array) -> pa.Array:
        pieces, out = piece_model(model), []
        for piece in slices([pa.RecordBatch.from_arrays([texts], names=["text"])],
                            max_bytes=4 << 20):
            whole = text_column(piece)
            tokens, starts = pieces.encode(whole)
            back = from_utf8(*pieces.decode(tokens, starts), pa.large_string())
            out.append(pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(tokens)),
                 pc.equal(back, whole)], names=["ids", "restored"]))
        return pa.concat_arrays(out)

    return encode(F.col(text) if isinstance(text, str) else text)
