"""A hidden Markov language model: how likely is each text?

Words are numbered by a vocabulary of frequent words. The model's hidden states emit
the most frequent of them one by one and all other words as one class, within which a
word has its smoothed share of the training corpus. Baum-Welch counts expected
transitions and emissions in every partition; Spark adds them up. A text's likelihood
is computed exactly: the forward recursion runs over all pieces of all texts at once and
multiplies the pieces of each text.

Counts of words cover all training documents, also those that decide which words are
numbered. Words are compared without regard to the case of
A-Z. NULL and empty texts hold one token, their end. Each row is scored by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import text_arrays as A
from zonekit.llm.tables import documents, fold, stored

RARE, END = 0, 1
NUMBERED = (1 << 16) - 2
CLASSES = 4096
STATES = 4
ROUNDS = 4
PIECE = 64
BATCH_PIECES = 8192


class Model(NamedTuple):
    """Start, transition and emission probabilities; emission[state, class]."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for chunk in A.chunks(b["text"]):
            word, n = np.unique(A.word_hashes(chunk, A.words(chunk), fold_case=True), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


def frequent_words(docs: DataFrame, n: int = NUMBERED) -> np.ndarray:
    """Hashes of the ``n`` most frequent words of all texts, most frequent first."""
    counts = docs.select("text").mapInArrow(_counted_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.orderBy(F.desc("n"), "word").limit(n).toArrow()["word"].to_numpy().view(np.uint64)


def encode(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(row, doc_id, train, numbers, words, counts): each text as 16-bit word numbers,
    the end included, and how often it has each word without a number."""
    order = np.argsort(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary[order], (order + END + 1).astype(np.uint16)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers = shared.value
        for b in batches:
            for chunk in A.chunks(b["text"]):
                rows = chunk.end - chunk.first
                found = A.words(chunk)
                words = A.word_hashes(chunk, found, fold_case=True)
                at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                number = np.where(known[at] == words, numbers[at], RARE).astype(np.uint16) if len(known) else np.zeros(len(words), np.uint16)
                ends = A.row_starts(found.row, rows)
                texts = np.insert(number, ends[1:], END).tobytes()
                at = 2 * (ends + np.arange(rows + 1))
                rare = number == RARE
                pairs = np.stack([found.row[rare].astype(np.uint64), words[rare]], 1)
                pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
                new = np.flatnonzero(np.append(True, (pairs[1:] != pairs[:-1]).any(1))[: len(pairs)])
                offsets = pa.array(A.row_starts(pairs[new, 0].astype(np.int64), rows), pa.int32())
                part = b.slice(chunk.first, rows)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["doc_id"], part["train"], pa.array([texts[i:j] for i, j in zip(at, at[1:])], pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs[new, 1].view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(np.diff(np.append(new, len(pairs))), pa.int32()))],
                    ["row", "doc_id", "train", "numbers", "words", "counts"],
                )

    kind = dict(docs.dtypes)["doc_id"]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "train", "text")
    return rows.mapInArrow(encoded, f"row long, doc_id {kind}, train boolean, numbers binary, words array<long>, counts array<int>")


def _pieces(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers cut into pieces: a row of PIECE numbers per piece, the length of
    each piece, and the text it belongs to."""
    texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    lengths = np.array([len(x) for x in texts])
    n = -(-lengths // PIECE)
    text = np.repeat(np.arange(len(texts)), n)
    place = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
    length = np.minimum(PIECE, lengths[text] - PIECE * place)
    out = np.zeros((len(text), PIECE), np.uint16)
    out[np.arange(PIECE) < length[:, None]] = np.concatenate(texts)
    return out, length, text


def _products(model: Model, numbers: np.ndarray, length: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A matrix for each piece that takes the states before it to those at its end, and the
    logarithm of its scale. The ``first`` piece of a text takes the start states."""
    states = len(model.start)
    product, scale = np.empty((len(numbers), states, states)), np.zeros(len(numbers))
    for i in range(0, len(numbers), BATCH_PIECES):
        part = slice(i, i + BATCH_PIECES)
        # The first word of a text is emitted in its start state, all others after a step.
        now = np.where(first[part, None, None], np.eye(states), model.step)
        classes = np.where(numbers[part] < model.emit.shape[1], numbers[part], RARE)
        for t in range(PIECE):
            inside = np.flatnonzero(length[part] > t)
            seen = model.emit.T[classes[inside, t]]
            after = now[inside] if t == 0 else (now[inside].reshape(-1, states) @ model.step).reshape(-1, states, states)
            after = after * seen[:, None, :]
            size = after.max((1, 2))
            now[inside] = after / size[:, None, None]
            scale[i + inside] += np.log10(size)
        product[part] = now
    return product, scale


def _around(model: Model, numbers: np.ndarray, length: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, how likely the states before it are given the text so far, and how
    likely each state at its end makes the rest of the text, both up to a factor."""
    before, after = np.tile(model.start, (len(place), 1)), np.ones((len(place), len(model.start)))
    product = np.empty((len(place), len(model.start), len(model.start)))
    several = np.flatnonzero((place > 0) | (np.append(place[1:], 0) > 0))
    product[several] = _products(model, numbers[several], length[several], place[several] == 0)[0]
    turns = np.split(np.argsort(place, kind="stable"), np.cumsum(np.bincount(place))[:-1])[1:]
    for at in turns:
        state = np.einsum("ni,nij->nj", before[at - 1], product[at - 1])
        before[at] = state / state.sum(1, keepdims=True)
    for at in reversed(turns):
        state = np.einsum("nij,nj->ni", product[at], after[at])
        after[at - 1] = state / state.sum(1, keepdims=True)
    return before, after


def _expected(
    model: Model, numbers: np.ndarray, length: np.ndarray, first: np.ndarray, before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, transitions and emissions of pieces, by forward and backward recursion
    between the states ``before`` and ``after`` them."""
    classes = np.where(numbers < model.emit.shape[1], numbers, RARE)
    inside = np.arange(PIECE) < length[:, None]
    seen = np.where(inside.T[:, :, None], model.emit.T[classes.T], 1.0)
    ahead = np.empty_like(seen)
    now = np.where(first[:, None], model.start, before @ model.step) * seen[0]
    for t in range(PIECE):
        now = now if t == 0 else (now @ model.step) * seen[t]
        now = now / now.sum(1, keepdims=True)
        ahead[t] = now
    back, steps = after, np.zeros_like(model.step)
    emissions = np.zeros_like(model.emit)
    for t in range(PIECE - 1, -1, -1):
        share = ahead[t] * back
        share = share / share.sum(1, keepdims=True) * inside[:, t, None]
        for s in range(len(emissions)):
            emissions[s] += np.bincount(classes[:, t], share[:, s], emissions.shape[1])
        left, stepped = (ahead[t - 1], inside[:, t]) if t else (before, ~first)
        right = seen[t] * back
        scale = np.einsum("ni,ij,nj->n", left, model.step, right)
        steps += model.step * ((left * (stepped / scale)[:, None]).T @ right)
        back = np.where(inside[:, t, None], right @ model.step.T, 1.0)
        back /= back.sum(1, keepdims=True)
    return share[first].sum(0), steps, emissions


def expected_counts(model: Model, column: pa.Array) -> np.ndarray:
    """Expected starts, transitions and emissions of whole texts, in one array."""
    numbers, length, text = _pieces(column)
    place = np.arange(len(text)) - np.searchsorted(text, text)
    before, after = _around(model, numbers, length, place)
    total = np.zeros(model.start.size + model.step.size + model.emit.size)
    for i in range(0, len(numbers), BATCH_PIECES):
        part = slice(i, i + BATCH_PIECES)
        counts = _expected(model, numbers[part], length[part], place[part] == 0, before[part], after[part])
        total += np.concatenate([x.ravel() for x in counts])
    return total


def train(encoded: DataFrame, class_counts: np.ndarray, states: int = STATES, rounds: int = ROUNDS) -> Model:
    """Baum-Welch from a fixed random start over all training texts."""
    random = np.random.default_rng(7)
    emit = (class_counts + 0.5) * random.uniform(0.1, 1.9, (states, len(class_counts)))
    # States that last find what sets whole passages apart, such as their language.
    step = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    model = Model(np.full(states, 1 / states), step, emit / emit.sum(1, keepdims=True))
    sizes = [states, states * states, states * len(class_counts)]
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(sum(sizes))
            for b in batches:
                total += expected_counts(shared.value, b["numbers"])
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

        parts = encoded.where("train").select("numbers").mapInArrow(expected, "at long, n double")
        added = parts.groupBy("at").agg(F.sum("n").alias("n")).toArrow()  # one row per parameter of the model
        total = np.full(sum(sizes), 1e-3)
        total[added["at"].to_numpy()] += added["n"].to_numpy()
        start, step, emit = np.split(total, np.cumsum(sizes)[:2])
        step, emit = step.reshape(states, states), emit.reshape(states, -1)
        model = Model(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))
    return model


def log10_likelihoods(model: Model, column: pa.Array) -> np.ndarray:
    """The exact probability of each text's classes, as a logarithm to base 10."""
    numbers, length, text = _pieces(column)
    states = len(model.start)
    place = np.arange(len(text)) - np.searchsorted(text, text)
    product, scale = _products(model, numbers, length, place == 0)
    state = np.broadcast_to(model.start, (len(column), states)).copy()
    total = np.bincount(text, scale, len(column))
    for k in range(int(place.max(initial=-1)) + 1):
        at = np.flatnonzero(place == k)
        after = np.einsum("ni,nij->nj", state[text[at]], product[at])
        size = after.sum(1)
        state[text[at]] = after / size[:, None]
        total[text[at]] += np.log10(size)
    return total


def _number_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for b in batches:
        for x in b["numbers"]:
            total += np.bincount(np.frombuffer(x.as_buffer(), np.uint16), minlength=1 << 16)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["number", "n"])


def unnumbered_words(encoded: DataFrame) -> DataFrame:
    """(row, rare_log, rare_known, new_words): over a text's words without a number, the
    sum of log10(c + 0.5) for the training count c and how many have c > 0; and how many
    training words are counted at this row, so that each is counted once."""
    each = encoded.select("row", "train", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    each = each.select("row", "train", F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    # A join and no window, as the rows of one word can then be split over tasks.
    trained = each.where("train").groupBy("word").agg(F.sum("n").alias("c"), F.min("row").alias("first"))
    counted = each.join(trained, "word", "left")
    return counted.groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("rare_log"),
        F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"),
        F.count_if(F.col("first") == F.col("row")).alias("new_words"),
    )


def score_texts(docs: DataFrame, numbered: int = NUMBERED) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, train), learning from rows with ``train``.
    The ``numbered`` most frequent words have numbers.

    Returns doc_id, train, n_tokens, n_known, train_tokens, base_score (independent
    words) and score (the hidden Markov model), both as log10 of the text's probability."""
    encoded = stored(encode(docs, frequent_words(docs.where("train"), numbered)), "numbered-texts")
    rare = stored(unnumbered_words(encoded), "unnumbered-words")
    added = encoded.where("train").select("numbers").mapInArrow(_number_counts, "number long, n long")
    added = added.groupBy("number").agg(F.sum("n").alias("n")).toArrow()  # at most 65536 rows
    counts = np.zeros(1 << 16, np.int64)
    counts[added["number"].to_numpy()] = added["n"].to_numpy()
    n_rare_words = rare.agg(F.sum("new_words")).first()[0] or 0
    tokens, distinct = int(counts.sum()), int(np.count_nonzero(counts[END:])) + n_rare_words
    class_counts = counts[:CLASSES].copy()
    class_counts[RARE] += counts[CLASSES:].sum()
    class_words = distinct - int(np.count_nonzero(class_counts[END:]))
    model = train(encoded, class_counts)
    base_size = float(np.log10(tokens + 0.5 * (distinct + 1)))
    class_size = float(np.log10(class_counts[RARE] + 0.5 * (class_words + 1)))
    logs = np.log10(counts + 0.5)
    logs[RARE] = 0
    shared = docs.sparkSession.sparkContext.broadcast((model, logs, counts > 0))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, logs, known = shared.value
        for b in batches:
            texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in b["numbers"]]
            if not texts:
                continue
            n = np.array([len(x) for x in texts])
            every, first = np.concatenate(texts), np.cumsum(n) - n
            in_class = (every >= CLASSES) | (every == RARE)
            sums = [np.add.reduceat(x, first) for x in (
                logs[every], np.where(in_class, logs[every], 0), in_class.astype(np.int64), (known[every] & (every != RARE)).astype(np.int64)
            )]
            yield pa.RecordBatch.from_arrays(
                [b["row"], b["doc_id"], b["train"], pa.array(n), *map(pa.array, sums), pa.array(log10_likelihoods(model, b["numbers"]))],
                ["row", "doc_id", "train", "n_tokens", "logs", "class_logs", "n_class", "n_known", "chain"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    each = encoded.select("row", "doc_id", "train", "numbers").mapInArrow(
        scored,
        f"row long, doc_id {kind}, train boolean, n_tokens long, logs double, class_logs double, n_class long, n_known long, chain double",
    )
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return each.join(rare.drop("new_words"), "row", "left").select(
        "doc_id", "train", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + rare_log - F.col("n_tokens") * base_size).alias("base_score"),
        (F.col("chain") + F.col("class_logs") + rare_log - F.col("n_class") * class_size).alias("score"),
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every stored text is, learned from the documents outside fold 1."""
    docs = documents(spark, tables_dir).select("doc_id", "text", F.coalesce(fold() != 1, F.lit(True)).alias("train"))
    return score_texts(docs).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
