"""Hard negatives for training an embedding model: for an anchor and a positive, rows of
another label that score nearly as high as the positive does.

Rows are searched in blocks by Fagin's threshold algorithm. A block lists its rows once per
dimension, sorted by that component. An anchor reads a list from the top where its own
component is positive and from the bottom where it is negative. Rows that come up are scored
in full. No row that hasn't come up can score above the threshold, the score of a row made of
the last components read. The search of a block ends when the threshold falls below the last
score in each of the anchor's windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonekit.llm.tables import stored

N_POSITIVES = 5
N_NEGATIVES = 5
LEAST_PERCENT = 80  # of the positive's score
MOST_PERCENT = 100
SCALE = 256
LARGEST = 1 << 26  # components beyond are cut, so that scores fit 64 bits
BLOCK_ROWS = 8192
BLOCK_ANCHORS = 8192
SCORED_AT_ONCE = 1 << 22

_NONE = np.iinfo(np.int64).min


def quantised(rows: DataFrame, key: str, vector: str, label: str) -> DataFrame:
    """(id, label, vector) with each component x as floor(SCALE * x).

    Rows with a NULL key, label or vector, or a component that is NULL or not finite, are
    left out. Of rows that share a key the one with the least label and vector stays."""
    x = F.col(vector).cast("array<double>")
    whole = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v * SCALE))).cast("int"))
    unfit = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    fit = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()).where(~unfit)
    one = F.min(F.struct(F.col(label).cast("long").alias("label"), whole.alias("vector"))).alias("row")
    return fit.groupBy(F.col(key).cast("long").alias("id")).agg(one).select("id", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components of short ones are 0."""
    column = column.combine_chunks()
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < size[:, None]] = column.flatten().to_numpy()
    return out


def _in_window(owner: np.ndarray, score: np.ndarray, most: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` hits of each window, -1 for none, and the last one's score. Hits are
    sorted by owner and falling score; row i of ``most`` and ``least`` has owner i's windows."""
    starts = np.searchsorted(owner, np.arange(len(most) + 1))
    above = [np.bincount(owner[score > most[owner, w]], minlength=len(most)) for w in range(most.shape[1])]
    begin = starts[:-1, None] + np.stack(above, 1)
    at = begin[:, :, None] + np.arange(k)
    held = at < starts[1:, None, None]
    at[~held] = 0
    held &= (score[at] >= least[:, :, None]) if len(score) else False
    at[~held] = -1
    return at, np.where(held[:, :, -1], score[at[:, :, -1]] if len(score) else _NONE, _NONE)


def search_block(
    rows: tuple[np.ndarray, np.ndarray, np.ndarray], anchors: tuple[np.ndarray, np.ndarray, np.ndarray],
    most: np.ndarray, least: np.ndarray, k: int, same_label: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(anchor's place, window, row id, score) of the first ``k`` rows in each window.

    ``rows`` and ``anchors`` are ids, labels and vectors. A window takes scores from ``least``
    to ``most``; higher ones come first, then smaller ids. ``same_label`` takes other rows of
    the anchor's label, else those of all other labels."""
    ids, labels, vectors = rows
    a_ids, a_labels, a_vectors = anchors
    # Products are exact in floating point as long as no sum can exceed its whole numbers.
    bound = float(np.abs(vectors).max(initial=0)) * float(np.abs(a_vectors).sum(1).max(initial=0))
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    matrix, weights = vectors.astype(kind), a_vectors.astype(kind)
    lists = np.argsort(vectors, axis=0, kind="stable")
    n, width = vectors.shape
    fresh, active = np.ones(n, bool), np.arange(len(a_ids))
    owner, row, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, floor, depth = [], least.min(1), 0
    while len(active):
        reach = min(n, max(1, 2 * depth))
        up, down = (a_vectors[active] > 0).any(0), (a_vectors[active] < 0).any(0)
        came_up = np.zeros(n, bool)
        came_up[lists[n - reach : n - depth, up]] = came_up[lists[depth:reach, down]] = True
        if reach == n:
            came_up[:] = True  # an anchor of zeros reads no list
        new = np.flatnonzero(came_up & fresh)
        fresh[new] = False
        depth = reach
        parts = [(owner, row, score)]
        step = max(1, SCORED_AT_ONCE // len(active))
        for i in range(0, len(new), step):
            some = new[i : i + step]
            scores = weights[active] @ matrix[some].T
            wanted = scores >= np.maximum(floor[active], -(1 << 62))[:, None]
            wanted &= (a_labels[active][:, None] == labels[some]) == same_label
            if same_label:
                wanted &= a_ids[active][:, None] != ids[some]
            who, what = np.nonzero(wanted)
            parts.append((active[who], some[what], scores[who, what].astype(np.int64)))
        owner, row, score = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((ids[row], -score, owner))
        owner, row, score = owner[order], row[order], score[order]
        at, last = _in_window(np.searchsorted(active, owner), score, most[active], least[active], k)
        # A window with k rows takes no more below the last; others take all down to least.
        needed = np.maximum(last, least[active])
        floor[active] = needed.min(1)
        ends = np.where(a_vectors[active] > 0, vectors[lists[n - depth], range(width)], vectors[lists[depth - 1], range(width)])
        threshold = (ends * a_vectors[active]).sum(1)
        done = (threshold[:, None] < needed).all(1) | (depth == n)
        which, window, _ = np.nonzero((at >= 0) & done[:, None, None])
        hits = at[(at >= 0) & done[:, None, None]]
        found.append((active[which], window, ids[row[hits]], score[hits]))
        kept = np.unique(at[~done][at[~done] >= 0])
        owner, row, score = owner[kept], row[kept], score[kept]
        active = active[~done]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def _found(rows: DataFrame, anchors: DataFrame, n_blocks: int, n_anchor_blocks: int, width: int, k: int, same_label: bool) -> DataFrame:
    """(anchor, window, id, score): the first ``k`` rows of each block in each window."""
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).alias("block")
    anchor_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(n_anchor_blocks)).alias("anchor_block")
    spread = rows.select("*", block, F.expr(f"explode(sequence(0L, {n_anchor_blocks - 1}L)) AS anchor_block"))
    renewed = [F.col(c).alias(c) for c in anchors.columns]  # both sides of the search may come from one table
    asked = anchors.select(*renewed, anchor_block, F.expr(f"explode(sequence(0L, {n_blocks - 1}L)) AS block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = not len(left) or not len(right)
        parts = [[t["id"].to_numpy(), t["label"].to_numpy(), _matrix(t["vector"], width)] for t in (left, right)] if not empty else []
        if empty:
            anchor = window = found = score = np.zeros(0, np.int64)
        else:
            most, least = (np.array(right[c].to_pylist(), np.int64) for c in ("most", "least"))
            place, window, found, score = search_block(*map(tuple, parts), most, least, k, same_label)
            anchor = parts[1][0][place]
        return pa.table({"anchor": anchor, "window": window, "id": found, "score": score})

    return spread.groupBy("block", "anchor_block").cogroup(asked.groupBy("block", "anchor_block")).applyInArrow(
        search, "anchor long, window long, id long, score long"
    )


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The first ``k`` by falling score, then id, with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, key: str, vector: str, label: str, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, the hard negatives: anchor_id, positive_id,
    rank, negative_id, positive_score and negative_score.

    A score is the inner product with the anchor, in whole numbers (see :func:`quantised`).
    Positives are the first N_POSITIVES other rows of the anchor's label, negatives the first
    N_NEGATIVES of other labels with LEAST_PERCENT to MOST_PERCENT of the positive's score;
    a positive with a score under 0 has none. Ties go to the smaller id. ``is_anchor`` is a
    condition on ``id``. No rows or no anchors give an empty result.
    """
    made = stored(quantised(rows, key, vector, label), "vectors")
    n, width = made.agg(F.count("*"), F.max(F.size("vector"))).first()
    anchors = made.where(is_anchor)
    blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS)), width or 0
    every = anchors.select("*", F.array(F.lit((1 << 63) - 1)).alias("most"), F.array(F.lit(_NONE + 1)).alias("least"))
    positives = stored(_first(_found(made, every, *blocks, N_POSITIVES, True), ["anchor"], N_POSITIVES), "positives")
    # Each positive opens the window 'its rank' of its anchor; one without a positive takes nothing.
    share = "CAST({0}(CAST(score AS DECIMAL(20, 0)) * {1} / 100) AS BIGINT)".format
    windows = positives.selectExpr("anchor AS id", "rank", share("floor", MOST_PERCENT) + " AS most", share("ceil", LEAST_PERCENT) + " AS least")
    ranks = range(1, N_POSITIVES + 1)

    def by_rank(limit: str, otherwise: int) -> Column:
        return F.array(*[F.coalesce(F.max(F.when(F.col("rank") == r, F.col(limit))), F.lit(otherwise)) for r in ranks]).alias(limit)

    limited = anchors.join(windows.groupBy("id").agg(by_rank("most", _NONE + 1), by_rank("least", (1 << 63) - 1)), "id")
    negatives = _first(_found(made, limited, *blocks, N_NEGATIVES, False), ["anchor", "window"], N_NEGATIVES)
    chosen = positives.select("anchor", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(chosen, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
