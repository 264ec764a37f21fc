"""Score documents for toxicity by the insults they hold, also misspelled ones.

The insults are learned: words that labelled toxic texts use far more often than
clean ones. Each occurrence is then looked at in its context. Inside quotation
marks, or near a word of reporting, it counts as quoted, otherwise as abuse. A
logistic regression on the counts gives the score.

Nulls and empty texts hold no insult and get the score of such a text. Every row
is scored by itself, so repeated rows get equal scores. Other columns are not
looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import text_arrays as A
from zonekit.llm.fuzzy_lexicon import Automaton, compile_lexicon, final_states
from zonekit.llm.tables import documents, fold, stored
from zonekit.sources.tables import read_table

# Words that report what someone said, in the languages of the corpus.
REPORTING = (
    "said says wrote writes called calls quoted quote sagte sagt schrieb nannte dit disait écrit appelé "
    "dijo dice escribió llamó"
).split()
FEATURES = ("insults", "misspelled_insults", "quoted_insults", "quoted_misspelled_insults")
CONTEXT_WORDS = 4
SAMPLE_PER_LABEL = 6000
QUOTED_WORDS = 40

_IN_WORD = np.array([chr(i).isalnum() for i in range(1 << 16)])


class ToxicityModel(NamedTuple):
    """A compiled lexicon (the first ``insults`` terms; the rest report speech), a
    weight for each of FEATURES and an intercept."""

    automaton: Automaton
    insults: int
    weights: np.ndarray
    intercept: float

    def features(self, texts: pa.Array) -> np.ndarray:
        """One row per text: the logarithm of 1 plus each count in FEATURES."""
        out = np.zeros((len(texts), len(FEATURES)))
        for chunk in A.chunks(texts):
            out[chunk.first : chunk.end] = self._counts(chunk)
        return np.log1p(out)

    def scores(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.features(texts) @ self.weights + self.intercept)))

    def _counts(self, chunk: A.Chunk) -> np.ndarray:
        rows = len(chunk.offsets) - 1
        points, offsets = A.code_points(chunk)
        inside = _IN_WORD[points & 0xFFFF] | (points >= 1 << 16)
        found = A.runs(inside, offsets)
        state = final_states(self.automaton, A.lower(points), found.start, found.end)
        # A sign between two letters may belong to the word, as in "id!ot". Such a joined word
        # counts where none of its parts is a term.
        linked = inside.copy()
        linked[1:-1] |= inside[:-2] & inside[2:] & (points[1:-1] > 32)
        joined = A.runs(linked, offsets)
        whole = np.searchsorted(joined.start, found.start, "right") - 1
        is_term = self.automaton.term[state] >= 0
        held = np.bincount(whole, is_term, len(joined.start)) > 0
        several = np.flatnonzero((np.bincount(whole, minlength=len(joined.start)) > 1) & ~held)
        first = np.searchsorted(found.start, joined.start[several])
        state[first] = final_states(self.automaton, A.lower(points), joined.start[several], joined.end[several])
        term, edits = self.automaton.term[state], self.automaton.edits[state]
        hit = np.flatnonzero((term >= 0) & (term < self.insults))
        quoted = self._in_quotes(points, offsets, found)[hit]
        reports = np.flatnonzero(term >= self.insults)
        if len(reports) and len(hit):
            for near in (np.searchsorted(reports, hit), np.searchsorted(reports, hit) - 1):
                word = reports[np.clip(near, 0, len(reports) - 1)]
                quoted |= (abs(word - hit) <= CONTEXT_WORDS) & (found.row[word] == found.row[hit])
        kind = 2 * quoted + (edits[hit] > 0)
        counts = np.bincount(found.row[hit] * len(FEATURES) + kind, minlength=rows * len(FEATURES)).reshape(rows, -1)
        # Misspelled ones count as insults too, so without examples they weigh the same.
        counts[:, [0, 2]] += counts[:, [1, 3]]
        return counts


    @staticmethod
    def _in_quotes(points: np.ndarray, offsets: np.ndarray, found: A.Words) -> np.ndarray:
        """Which words stand between a mark that opens a quotation and the next one that ends
        it, on the same line and at most QUOTED_WORDS later. Straight marks open after a space
        or sign and end after a letter or sign, so the one in 5" pipe does neither for others."""
        mark = np.flatnonzero((points == ord('"')) | (points == ord("“")) | (points == ord("”")))
        quoted = np.zeros(len(found.start), bool)
        if not len(mark):
            return quoted
        padded = np.concatenate([[32], points, [32]])
        before, after = padded[mark] <= 32, padded[mark + 2] <= 32
        row = np.searchsorted(offsets, mark, "right") - 1
        line = np.append(0, np.cumsum(points == 10))[mark]
        word = np.searchsorted(found.start, mark)
        opens = ((points[mark] == ord('"')) & ~after) | (points[mark] == ord("“"))
        ends = ((points[mark] == ord('"')) & ~before) | (points[mark] == ord("”"))
        pair = opens[:-1] & ends[1:] & (row[:-1] == row[1:]) & (line[:-1] == line[1:]) & (word[1:] - word[:-1] <= QUOTED_WORDS)
        change = np.zeros(len(found.start) + 1, np.int64)
        np.add.at(change, word[:-1][pair], 1)
        np.add.at(change, word[1:][pair], -1)
        return np.cumsum(change)[:-1] > 0


def _least_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        least = np.zeros(len(b["text"]), np.int64)
        for chunk in A.chunks(b["text"]):
            found = A.words(chunk)
            hashes, row = A.shingles(A.word_hashes(chunk, found), found.row, 5)
            if len(row):
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                least[chunk.first + row[first]] = np.minimum.reduceat(hashes, first).view(np.int64)
        yield pa.RecordBatch.from_arrays([b["text"], b["toxic"].cast(pa.int32()), pa.array(least)], ["text", "toxic", "least"])


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """Texts of up to ``per_label`` toxic and as many clean documents (text, toxic).

    The rows are picked by a hash of their id, so a corpus always gives the same. Of
    texts with the same label that share their least five-word shingle, as copies and most near
    copies do, one stays: else each rare word of a text with many copies looks like an insult."""
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    by_hash = (F.xxhash64("doc_id"), F.col("doc_id"))
    picked = known.where("toxic = 1").orderBy(*by_hash).limit(per_label).union(
        known.where("toxic = 0").orderBy(*by_hash).limit(per_label)
    )
    texts = (
        docs.where(F.col("text").isNotNull()).select("doc_id", "text")
        .join(F.broadcast(picked), "doc_id")  # at most 2 * per_label pairs of numbers
        .select("text", "toxic")
    )
    sketched = texts.mapInArrow(_least_shingle, "text string, toxic int, least long")
    return sketched.groupBy("least", "toxic").agg(F.min("text").alias("text")).select("text", "toxic")


def learn_insults(sample: DataFrame, min_texts: int = 5, min_ratio: float = 20.0) -> list[str]:
    """Words in at least ``min_texts`` toxic texts whose share among toxic texts is at
    least ``min_ratio`` times that among clean ones (one clean text is added, so that
    a word needs evidence), the most frequent first. The sample bounds their number."""
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")).first()
    if not totals.toxic:
        return []
    words = sample.select(
        "toxic", F.explode(F.array_distinct(F.expr(r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"))).alias("word")
    )
    toxic, clean = F.col("toxic_texts") / totals.toxic, (F.col("texts") - F.col("toxic_texts") + 1) / (totals.n - totals.toxic + 1)
    rows = (
        words.groupBy("word").agg(F.sum("toxic").alias("toxic_texts"), F.count("*").alias("texts"))
        .where((F.col("toxic_texts") >= min_texts) & (toxic >= min_ratio * clean))
        .orderBy(F.desc("toxic_texts"), "word").collect()
    )
    return [r.word for r in rows]


def fit(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn insults and weights from a bounded sample of the labelled documents.

    Without both toxic and clean labelled texts, every score is 0."""
    sample = stored(labelled_sample(docs, labels, per_label), "toxicity-sample")
    terms = learn_insults(sample)
    model = ToxicityModel(compile_lexicon([*terms, *REPORTING]), len(terms), np.zeros(len(FEATURES)), -1e3)
    if not terms or not sample.where("toxic = 0").head(1):
        return model

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            features = pa.array(list(model.features(b["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([b["toxic"].cast(pa.int32()), features], ["label", "counts"])

    # A bounded number of short rows: one partition spares each iteration a round of tasks.
    points = sample.select("text", "toxic").mapInArrow(measured, "label int, counts array<double>").coalesce(1)
    points = points.select("label", array_to_vector("counts").alias("features")).cache()
    fitted = LogisticRegression(regParam=1e-3, maxIter=30).fit(points)
    points.unpersist()
    return model._replace(weights=fitted.coefficients.toArray(), intercept=float(fitted.intercept))


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.array(shared.value.scores(b["text"]))], ["doc_id", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = docs.columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(shared.value.scores(b.column(text)) < threshold))

    return docs.mapInArrow(clean, docs.schema)


def fit_on_stored_labels(spark: SparkSession, docs: DataFrame, tables_dir: str) -> ToxicityModel:
    """A model fitted on the labels of four fifths of the documents; the fifth with
    fold 0 is left for measuring it."""
    return fit(docs, read_table(spark, tables_dir, "labels").where(fold() != 0))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score of every stored document, and whether its label was held out."""
    docs = documents(spark, tables_dir)
    scores = score_documents(docs, fit_on_stored_labels(spark, docs, tables_dir))
    return scores.select(
        "doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
