"""Tell a text's language by looking its character n-grams up in one Bloom filter.

Each slot of the filter holds a bit per language. The slots of an n-gram, combined by
AND, give all languages that use it. A text's language is the one that most of its
n-grams belong to, once the hits that the filter makes up by chance are taken off.

The filter has a fixed size and is learned from a bounded sample of each language. A
text without letters, NULL among them, is ``und`` with score 0. Ties go to the first
language by name. Each row is judged by its text alone.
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

NGRAM = 4
SLOT_BITS = 20
PROBES = 3
LANGUAGES_PER_PLANE = 60
SAMPLE_PER_LANGUAGE = 3000
UNKNOWN = "und"
_SPACE = 32


def ngrams(chunk: A.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash per n-gram of lower-case letters, where other characters count as spaces;
    which of them count; and where each row starts. Rows are set apart by spaces, so an
    n-gram has letters of one row only."""
    points, offsets = A.code_points(chunk)
    points = np.where(A.letters(points), A.lower(points), _SPACE)
    rows = len(offsets) - 1
    wide = np.full(len(points) + (NGRAM - 1) * (rows + 1), _SPACE, np.uint64)
    wide[np.arange(len(points)) + (NGRAM - 1) * np.repeat(np.arange(1, rows + 1), np.diff(offsets))] = points
    n = len(wide) - NGRAM + 1
    hashes = np.zeros(n, np.uint64)
    for k in range(NGRAM):
        hashes = (hashes << np.uint64(16)) ^ wide[k : k + n]
    space = wide == _SPACE
    counts = ~(space[:n] & space[1 : n + 1]) & ~np.logical_and.reduce([space[k : k + n] for k in range(NGRAM)])
    return A.mix(hashes), counts, offsets[:-1] + (NGRAM - 1) * np.arange(rows)


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    mask = np.uint64((1 << SLOT_BITS) - 1)
    return [((hashes >> np.uint64(SLOT_BITS * k)) & mask).astype(np.int64) for k in range(PROBES)]


class LanguageModel(NamedTuple):
    """Language names in order, and the filter: a row of slots per plane of languages."""

    languages: list[str]
    planes: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if not self.languages:
            return names, scores
        chance = np.array([np.mean(self._has(self.planes, i)) ** PROBES for i in range(len(self.languages))])
        for chunk in A.chunks(texts):
            hashes, counts, starts = ngrams(chunk)
            masks = np.where(counts, np.bitwise_and.reduce([self.planes[:, s] for s in slots(hashes)]), 0)
            total = np.add.reduceat(counts, starts, dtype=np.int64)
            hits = np.stack([np.add.reduceat(self._has(masks, i), starts, dtype=np.int64) for i in range(len(self.languages))], 1)
            share = np.clip((hits / np.maximum(total, 1)[:, None] - chance) / (1 - np.minimum(chance, 0.99)), 0, 1)
            best = share.argmax(1)
            scores[chunk.first : chunk.end] = share.max(1) / np.maximum(share.sum(1), 1e-9)
            for i in np.flatnonzero(total):
                names[chunk.first + i] = self.languages[best[i]]
        return names, scores

    def _has(self, masks: np.ndarray, language: int) -> np.ndarray:
        plane, bit = divmod(language, LANGUAGES_PER_PLANE)
        return (masks[plane] >> bit) & 1


def _counted_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for chunk in A.chunks(b["text"]):
            hashes, counts, starts = ngrams(chunk)
            row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(hashes))))[counts]
            names = b["lang"].slice(chunk.first, chunk.end - chunk.first).dictionary_encode()
            codes, hashes = names.indices.to_numpy(zero_copy_only=False)[row], hashes[counts]
            for i, name in enumerate(names.dictionary.to_pylist()):
                found, n = np.unique(hashes[codes == i], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n)], ["lang", "ngram", "n"])


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, min_count: int = 3, min_ratio: float = 0.3) -> LanguageModel:
    """Learn from about ``per_language`` texts of each language, picked by a hash of their
    id; from all of them where a language has no more.

    An n-gram belongs to a language that holds it at least ``min_count`` times, and at
    least ``min_ratio`` times as often per n-gram as the language that uses it most."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    shares = [(r.lang, per_language / r.n) for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()]
    shares = docs.sparkSession.createDataFrame(shares, "lang string, share double")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang").where(place < F.col("share"))
    counts = stored(
        sample.select("lang", "text").mapInArrow(_counted_ngrams, "lang string, ngram long, n long")
        .groupBy("lang", "ngram").agg(F.sum("n").alias("n")),
        "language-ngrams",
    )
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals)
    if not languages:
        return LanguageModel([], np.zeros((1, 1 << SLOT_BITS), np.int64))
    numbers = docs.sparkSession.createDataFrame([(x, i, float(totals[x])) for i, x in enumerate(languages)], "lang string, number int, total double")
    rated = counts.join(numbers, "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = rated.groupBy("ngram").agg(F.max("rate").alias("most"))
    bits = rated.join(most, "ngram").where((F.col("n") >= min_count) & (F.col("rate") >= min_ratio * F.col("most"))).select(
        F.explode(F.array(*(F.shiftrightunsigned("ngram", SLOT_BITS * k).bitwiseAND((1 << SLOT_BITS) - 1) for k in range(PROBES)))).alias("slot"),
        F.floor(F.col("number") / LANGUAGES_PER_PLANE).alias("plane"),
        F.expr(f"shiftleft(1L, number % {LANGUAGES_PER_PLANE})").alias("bit"),
    )
    filled = bits.groupBy("plane", "slot").agg(F.bit_or("bit").alias("bits")).toArrow()  # at most one row per slot
    planes = np.zeros((-(-len(languages) // LANGUAGES_PER_PLANE), 1 << SLOT_BITS), np.int64)
    planes[filled["plane"].to_numpy(), filled["slot"].to_numpy()] = filled["bits"].to_numpy()
    return LanguageModel(languages, planes)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            names, scores = shared.value.predict(b["text"])
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored document, learned from the documents outside fold 0."""
    docs = documents(spark, tables_dir)
    found = predict_languages(docs, fit(docs.where(fold() != 0)))
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score")
