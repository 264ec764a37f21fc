"""Pack documents into training sequences of a fixed number of tokens, with few gaps.

What fits together depends on lengths alone, and there are at most CAPACITY of them. So the
plan is made on the histogram of lengths, whatever the number of documents:

1. Patterns of up to three lengths that fill a sequence exactly are fitted to the histogram
   by non-negative least squares. Rounded down, the result says how often each is used.
2. The rest is packed longest first, each into the sequence that it fills best.

Where documents have most lengths, as in a corpus, hardly a sequence is wasted. Where few
lengths occur, best fit alone may need some per cent fewer sequences.

Each document then takes the place that the plan has for its number among those of its length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonekit.llm.positions import numbered
from zonekit.llm.tables import documents, stored

CAPACITY = 1024
TRIPLES = 24  # patterns of three documents that share their longest one
STEPS = 600
ROUNDS = 4

Pattern = tuple[int, list[tuple[int, int]]]  # how often; (length, documents of it)

# How the vocabulary's texts are split before bytes are merged, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
END = 2


def patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Sets of up to three of the ``lengths`` that add up to ``capacity``, longest first, 0 for none.

    All pairs are among them, and for each longest length up to TRIPLES threes, whose
    second lengths are spread evenly."""
    known = np.zeros(capacity + 1, bool)
    known[lengths] = True
    found = [(capacity, 0, 0)] if known[capacity] else []
    for a in np.flatnonzero(known[:capacity]).tolist():
        rest = capacity - a
        if rest <= a and known[rest]:
            found.append((a, rest, 0))
        b = np.arange(-(-rest // 2), min(a, rest - 1) + 1)
        b = b[known[b] & known[rest - b]]
        b = b[np.unique(np.linspace(0, len(b) - 1, min(TRIPLES, len(b))).astype(int))]
        found += [(a, int(x), rest - int(x)) for x in b]
    return np.array(found, np.int64).reshape(-1, 3)


def fit(chosen: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """How often to use each pattern so that the lengths used come closest to the
    histogram: non-negative least squares by accelerated projected gradient steps."""
    flat, size = chosen.ravel(), len(histogram)

    def used(times: np.ndarray) -> np.ndarray:
        total = np.bincount(flat, np.repeat(times, 3), size)
        total[0] = 0
        return total

    # The greatest row sum of A^T A bounds its greatest eigenvalue.
    rate = 1 / max(1.0, used(np.ones(len(chosen)))[chosen].sum(1).max())
    times = ahead = np.zeros(len(chosen))
    pace = 1.0
    for _ in range(STEPS):
        slope = used(ahead) - histogram
        slope[0] = 0
        new = np.maximum(0, ahead - rate * slope[chosen].sum(1))
        following = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = new + (pace - 1) / following * (new - times)
        times, pace = new, following
    return times


def best_fit(histogram: np.ndarray) -> list[Pattern]:
    """Pack lengths from the longest down, each where it leaves the least room. Sequences
    filled alike are packed together, so the work doesn't depend on their number."""
    capacity = len(histogram) - 1
    room: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        left = int(histogram[length])
        for space in range(length, capacity + 1):
            if space == capacity:
                room[space].append((left, []))  # new sequences, as many as may be needed
            kept = []
            while room[space]:
                n, inside = room[space].pop()
                each = space // length
                full = min(n, left // each)
                parts = [(full, each)] + ([(1, left % each)] if full < n and left < n * each and left % each else [])
                for count, copies in parts:
                    if count:
                        room[space - copies * length].append((count, [*inside, (length, copies)]))
                        left -= count * copies
                        n -= count
                if n and inside:
                    kept.append((n, inside))
            room[space] += kept
            if not left:
                break
    return [p for same in room for p in same]


def plan(histogram: np.ndarray) -> list[Pattern]:
    """Which lengths share a sequence; ``histogram[n]`` pieces have length n."""
    capacity, left, made = len(histogram) - 1, histogram.astype(np.int64).copy(), []
    for _ in range(ROUNDS):
        chosen = patterns(np.flatnonzero(left), capacity)
        if not len(chosen):
            break
        times = np.floor(fit(chosen, left) + 1e-6).astype(np.int64)
        before = len(made)
        for i in np.argsort(-times, kind="stable")[: np.count_nonzero(times)]:
            lengths, copies = np.unique(chosen[i][chosen[i] > 0], return_counts=True)
            n = int(min(times[i], (left[lengths] // copies).min()))
            if n:
                left[lengths] -= n * copies
                made.append((n, list(zip(lengths.tolist(), copies.tolist()))))
        if len(made) == before:
            break
    return made + best_fit(left)


def _places(made: list[Pattern], capacity: int) -> dict[str, np.ndarray]:
    """For each part of a pattern, which documents of its length it takes and where they go.
    Sorted by length and first document."""
    taken, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for times, inside in made:
        offset = 0
        for length, copies in inside:
            rows.append((length, taken[length], copies, sequence, offset))
            taken[length] += times * copies
            offset += length * copies
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return dict(zip(("length", "first", "copies", "sequence", "offset"), table.T))


def packed(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in it.

    ``length`` must be from 1 to ``capacity``. ``order`` tells pieces apart; pieces that are
    equal in it are packed one by one like all others. No pieces give no sequences."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[length] = n
    places = _places(plan(histogram), capacity)
    starts = np.searchsorted(places["length"], np.arange(capacity + 2))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            length, position = b["length"].to_numpy(), b["position"].to_numpy()
            at = np.zeros(len(length), np.int64)
            for n in np.unique(length):
                same = length == n
                at[same] = starts[n] + np.searchsorted(places["first"][starts[n] : starts[n + 1]], position[same], "right") - 1
            turn, copy = np.divmod(position - places["first"][at], places["copies"][at])
            columns = [c for name, c in zip(b.schema.names, b.columns) if name not in ("position", "size")]
            found = [pa.array(places["sequence"][at] + turn), pa.array(places["offset"][at] + copy * length)]
            yield pa.RecordBatch.from_arrays(columns + found, [f.name for f in out.fields])

    out = T.StructType([*pieces.schema, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    placed = numbered(pieces, "length", order)
    return placed.select(*pieces.columns, "position").mapInArrow(assign, out)


def encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary ``byte_bpe_50k`` in ``folder``."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """The documents as pieces of at most ``capacity`` tokens: doc_id, piece, start, length and
    ids_crc32, a checksum of the ids. A document ends with the id END, so an empty one or
    NULL has one token. Only the first piece of a long document may be shorter than
    ``capacity``. ``vocabulary`` is a folder that executors can read, by default TOKENIZER_DIR."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary or os.environ["TOKENIZER_DIR"])
        for b in batches:
            rows = []
            for row, text in enumerate(b["text"]):
                ids = np.append(tokens.encode_to_numpy(text.as_py() or "", allowed_special="all"), END).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
                rows += [(row, k, i, j - i, zlib.crc32(ids[i:j])) for k, (i, j) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"].take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pieces, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored document, cut and packed into sequences of CAPACITY tokens."""
    return packed(stored(token_pieces(documents(spark, tables_dir)), "token-pieces"), ["doc_id", "piece"])
