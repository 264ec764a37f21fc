"""Encode texts as subword pieces of a SentencePiece model, and decode them again.

The best segmentation of a word is found by the Viterbi algorithm. Each distinct word of
a stretch of text is segmented once, and words of one length advance together: every
substring is hashed, looked up among the sorted hashes of the pieces, and the best
way to reach each position is kept as a backpointer.

A character that no piece covers is written as its bytes, so decoding gives back every
text exactly. NULL stays NULL and an empty text has no pieces. Each row is encoded by
itself.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import text_arrays as A
from zonekit.llm.tables import documents

SPACE_MARK = "▁"
# What a character without a piece costs beyond the worst piece.
UNKNOWN_COST = 10.0
FILTER_BITS = 20
# Words of more bytes are segmented by themselves, so many of their bytes at a time.
LONG_WORD, STRETCH = 256, 1 << 14


class Pieces(NamedTuple):
    """A vocabulary: the sorted hashes of the pieces with their numbers and scores, the
    longest piece, the number of each single byte, each number's text, and which two
    bytes stand side by side in some piece."""

    keys: np.ndarray
    numbers: np.ndarray
    scores: np.ndarray
    longest: int
    byte_numbers: np.ndarray
    text: np.ndarray
    text_start: np.ndarray
    held: np.ndarray
    joined: np.ndarray


def make_pieces(texts: list[bytes], scores: list[float], byte_numbers: list[int], ordinary: list[int]) -> Pieces:
    """``texts`` has the bytes of every number; the ``ordinary`` ones can be looked up."""
    size = max((len(texts[i]) for i in ordinary), default=1)
    keys = A.mix(np.array([_hash(texts[i]) for i in ordinary], np.uint64))
    order = np.argsort(keys)
    held = np.zeros(1 << FILTER_BITS, bool)
    held[keys >> np.uint64(64 - FILTER_BITS)] = True
    starts = np.cumsum([0, *map(len, texts)])
    joined = np.zeros((256, 256), bool)
    joined[:, 0x80:0xC0] = True  # a character is never cut
    for i in ordinary:
        bytes_of = np.frombuffer(texts[i], np.uint8)
        joined[bytes_of[:-1], bytes_of[1:]] = True
    return Pieces(
        keys[order], np.array(ordinary)[order], np.array(scores, float)[ordinary][order], size, np.array(byte_numbers),
        np.frombuffer(b"".join(texts), np.uint8), starts, held, joined,
    )


_CODES = A.mix(np.arange(1000, 1256, dtype=np.uint64))


def _hash(text: bytes) -> np.uint64:
    return (_CODES[np.frombuffer(text, np.uint8)] * A.powers(len(text) + 1)[:-1]).sum(dtype=np.uint64)


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model with byte pieces.

    A model of merges scores its pieces by rank, 0, -1, -2 and so on. Those are no
    probabilities, and adding them up would favour few early merges, so a rank r counts
    as the logarithm of 1 / (r + 2), the share that the r-th most frequent of many
    pieces has by Zipf's law."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    texts, byte_numbers, ordinary = [b""] * n, [-1] * 256, []
    for i in range(n):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            texts[i] = bytes([int(piece[1:-1], 16)])
            byte_numbers[texts[i][0]] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = piece.replace(SPACE_MARK, " ").encode()
            ordinary.append(i)
    if -1 in byte_numbers:
        raise ValueError("the model has no piece for some bytes, so texts could not be decoded exactly")
    scores = np.array([model.get_score(i) for i in range(n)])
    if ordinary and (scores[ordinary] == np.round(scores[ordinary])).all():
        scores = -np.log(2 - np.minimum(scores, 0))
    return make_pieces(texts, list(scores), byte_numbers, ordinary)


def _segment(pieces: Pieces, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words' pieces in order, and how many each word has. ``words`` has
    the bytes of one word of the same length in each row."""
    n, size = words.shape
    powers = A.powers(size + 1)
    total = np.zeros((n, size + 1), np.uint64)
    np.cumsum(_CODES[words] * powers[:size], axis=1, out=total[:, 1:])
    inverse = np.array([pow(int(p), -1, 1 << 64) for p in powers], np.uint64)
    lead = (words & 0xC0) != 0x80
    width = np.where(words < 0xC0, 1, np.where(words < 0xE0, 2, np.where(words < 0xF0, 3, 4)))
    unknown = (pieces.scores.min() if len(pieces.scores) else 0.0) - UNKNOWN_COST
    best, came, number = np.full((size + 1, n), -np.inf), np.zeros((size + 1, n), np.int32), np.full((size + 1, n), -1, np.int32)
    best[0] = 0
    for start in range(size):
        whole = np.zeros(n, bool)  # has a piece for the character at ``start``
        live = np.flatnonzero(lead[:, start] & (best[start] > -np.inf))
        for end in range(start + 1, min(size, start + pieces.longest) + 1):
            keys = A.mix((total[live, end] - total[live, start]) * inverse[start])
            some = np.flatnonzero(pieces.held[keys >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(pieces.keys, keys[some]), len(pieces.keys) - 1)
            hit = pieces.keys[at] == keys[some]
            row, at = live[some[hit]], at[hit]
            whole[row[width[row, start] == end - start]] = True
            score = best[start, row] + pieces.scores[at]
            better = score > best[end, row]
            row, at = row[better], at[better]
            best[end, row], came[end, row], number[end, row] = score[better], start, pieces.numbers[at]
        row = live[~whole[live]]
        end = np.minimum(start + width[row, start], size)
        better = best[start, row] + unknown > best[end, row]
        row, end = row[better], end[better]
        best[end, row], came[end, row], number[end, row] = best[start, row] + unknown, start, -1
    # Walk back from the end; a character without a piece gives one number per byte.
    out = np.full((n, size), -1, np.int32)
    place, row = np.full(n, size), np.arange(n)
    while len(row):
        before, found = came[place[row], row], number[place[row], row]
        out[row[found >= 0], before[found >= 0]] = found[found >= 0]
        for r, i, j in zip(row[found < 0], before[found < 0], place[row[found < 0]]):
            out[r, i:j] = pieces.byte_numbers[words[r, i:j]]
        place[row] = before
        row = row[before > 0]
    used = out >= 0
    return out[used], used.sum(1)


def _segment_long(pieces: Pieces, word: np.ndarray) -> np.ndarray:
    """As :func:`_segment`, for one long word. All substrings that end in a stretch are looked
    up together, which leaves one maximum over the possible starts for each end."""
    size, most = len(word), max(pieces.longest, 4)
    lead = (word & 0xC0) != 0x80
    width = np.where(word < 0xC0, 1, np.where(word < 0xE0, 2, np.where(word < 0xF0, 3, 4)))
    last = np.minimum(np.arange(size) + width, size)
    unknown = (pieces.scores.min() if len(pieces.scores) else 0.0) - UNKNOWN_COST
    powers = A.powers(STRETCH + most + 1)
    inverse = np.full(len(powers), pow(int(powers[1]), -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.multiply.accumulate(inverse)
    best = np.full(most + size + 1, -np.inf)  # place i is at most + i, so that every end has as many starts
    best[most] = 0
    came, number = np.zeros(size + 1, np.int32), np.full(size + 1, -1, np.int32)
    for begin in range(0, size, STRETCH):
        stop, low = min(size, begin + STRETCH), max(0, begin + 1 - most)
        total = np.append(np.uint64(0), np.cumsum(_CODES[word[low:stop]] * powers[: stop - low], dtype=np.uint64))
        gain, piece = np.full((stop - begin, most), -np.inf), np.full((stop - begin, most), -1, np.int32)
        for length in range(1, most + 1):
            ends = np.arange(max(begin + 1, length), stop + 1)
            ends = ends[lead[ends - length]]
            keys = A.mix((total[ends - low] - total[ends - length - low]) * inverse[ends - length - low])
            some = np.flatnonzero(pieces.held[keys >> np.uint64(64 - FILTER_BITS)])
            at = np.minimum(np.searchsorted(pieces.keys, keys[some]), len(pieces.keys) - 1)
            hit = pieces.keys[at] == keys[some]
            row, at = ends[some[hit]] - begin - 1, at[hit]
            gain[row, most - length], piece[row, most - length] = pieces.scores[at], pieces.numbers[at]
            if length <= 4:
                row = ends[last[ends - length] == ends] - begin - 1
                gain[row[gain[row, most - length] == -np.inf], most - length] = unknown
        for end in range(begin + 1, stop + 1):
            score = best[end : end + most] + gain[end - begin - 1]
            k = score.argmax()
            best[end + most], came[end], number[end] = score[k], end - most + k, piece[end - begin - 1, k]
    out, end = [], size
    while end:
        start = int(came[end])
        out.append(number[end : end + 1] if number[end] >= 0 else pieces.byte_numbers[word[start:end]])
        end = start
    return np.concatenate(out[::-1]).astype(np.int32)


class Segmented:
    """Words segmented so far, by the sorted hashes of their bytes. It starts anew when
    it holds ``most`` words, so its memory is bounded whatever the text."""

    def __init__(self, pieces: Pieces, most: int = 1 << 20) -> None:
        self.pieces, self.most = pieces, most
        self._clear()

    def _clear(self) -> None:
        self.keys, self.begin, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.numbers, self.size = [], 0

    def find(self, keys: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where the pieces of each word begin, how many it has, and the numbers of all
        pieces. ``keys`` are distinct and sorted."""
        if len(self.keys) > self.most:
            self._clear()
        at = np.searchsorted(self.keys, keys)
        new = np.ones(len(keys), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != keys[inside]
        order = np.flatnonzero(new)
        order = order[np.argsort(length[order], kind="stable")]
        counts = np.zeros(len(keys), np.int64)
        sizes, cuts = np.unique(length[order], return_index=True)
        for size, i, j in zip(sizes, cuts, np.append(cuts[1:], len(order))):
            if size > LONG_WORD:
                for k in order[i:j]:
                    self.numbers.append(_segment_long(self.pieces, data[start[k] : start[k] + size]))
                    counts[k] = len(self.numbers[-1])
                continue
            step = max(1, (1 << 20) // int(size))
            for k in range(i, j, step):
                some = order[k : min(j, k + step)]
                found, counts[some] = _segment(self.pieces, data[start[some][:, None] + np.arange(size)])
                self.numbers.append(found)
        begins = np.zeros(len(keys), np.int64)
        begins[order] = self.size + np.cumsum(counts[order]) - counts[order]
        self.size += int(counts.sum())
        self.numbers = [np.concatenate(self.numbers)] if self.numbers else []
        self.keys = np.insert(self.keys, at[new], keys[new])
        self.begin, self.count = np.insert(self.begin, at[new], begins[new]), np.insert(self.count, at[new], counts[new])
        at = np.searchsorted(self.keys, keys)
        return self.begin[at], self.count[at], self.numbers[0] if self.numbers else np.zeros(0, np.int32)


def encode(pieces: Pieces, texts: pa.Array, known: Segmented | None = None) -> pa.ListArray:
    """The piece numbers of each text. As SentencePiece does, a space is put before a
    text. Text is cut wherever no piece could span the cut, which is before most spaces
    and punctuation, and each word between cuts is segmented by itself. ``known`` keeps
    words for the next call."""
    known = known or Segmented(pieces)
    parts = []
    for chunk in A.chunks(texts):
        filled = np.flatnonzero(np.diff(chunk.offsets))
        data = np.insert(chunk.data, chunk.offsets[filled], 32)
        offsets = chunk.offsets + np.append(0, np.cumsum(np.diff(chunk.offsets) > 0))
        new = np.append(True, ~pieces.joined[data[:-1], data[1:]])[: len(data)]
        new[offsets[:-1][filled]] = True
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(data)))
        place = np.arange(len(data)) - np.repeat(start, length)
        codes = _CODES[data] * A.powers(int(length.max(initial=0)) + 1)[place]
        keys = A.mix(np.add.reduceat(codes, start)) if len(start) else np.zeros(0, np.uint64)
        keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        begin, count, numbers = known.find(keys, data, start[first], length[first])
        n = count[which]
        ends = np.cumsum(n)
        out = numbers[np.arange(n.sum()) + np.repeat(begin[which] - ends + n, n)]
        bounds = np.append(0, ends)[np.searchsorted(start, offsets)]
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(out, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def decode(pieces: Pieces, encoded: pa.ListArray) -> list[bytes]:
    """The UTF-8 bytes of each text."""
    numbers, offsets = encoded.flatten().to_numpy(), np.append(0, np.cumsum(encoded.value_lengths().fill_null(0).to_numpy()))
    length = np.diff(pieces.text_start)[numbers]
    ends = np.append(0, np.cumsum(length))
    data = pieces.text[np.arange(ends[-1]) + np.repeat(pieces.text_start[numbers] - ends[:-1], length)].tobytes()
    at = ends[offsets]
    return [data[i + 1 : j] for i, j in zip(at, at[1:])]


def encode_documents(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, pieces, exact): the piece numbers of every row's text, and whether
    decoding them gave the text back."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Segmented(shared.value)
        for b in batches:
            i = 0
            while i < b.num_rows:  # a few megabytes at a time, since numbers need more room than text
                part = b.slice(i, 500)
                found = encode(shared.value, part["text"], known)
                exact = [x == (t.as_buffer().to_pybytes() if t.is_valid else b"") for x, t in zip(decode(shared.value, found), part["text"])]
                found = pa.ListArray.from_arrays(found.offsets, found.values, mask=part["text"].is_null()) if part["text"].null_count else found
                yield pa.RecordBatch.from_arrays([part["doc_id"], found, pa.array(exact)], ["doc_id", "pieces", "exact"])
                i += 500

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, pieces array<int>, exact boolean")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document as subword pieces, and whether they decode to its text."""
    encoded = encode_documents(documents(spark, tables_dir), load_pieces(default_model()))
    return encoded.select("doc_id", F.coalesce(F.size("pieces"), F.lit(0)).cast("bigint").alias("n_pieces"), "pieces", "exact")
