"""Find documents that hold passages of a benchmark, also with some words replaced.

A seed hashes six words out of a longer run and ignores those between: three, then a
gap of 0, 3 or 6 words, then three more. Any twelve aligned words of which two were
replaced still agree in one of these seeds. Documents are filtered by a bitmap of the
benchmark's seeds, the rest is joined on seeds, and every candidate alignment is
checked word by word around the hit.

Items of fewer words have seeds of their own. Under six words the whole item is one. Longer
ones may have one word replaced, which leaves one of their halves whole, so each half is a seed.

Words are compared without regard to the case of A-Z. NULL and texts without a word have no
seed: such documents are clean, such items can't be found. Rows that
agree in doc_id and text are treated alike. All columns are kept, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import text_arrays as A
from zonekit.llm.tables import documents, stored
from zonekit.sources.tables import read_table

PART = 3
GAPS = (0, 3, 6)
RUN = 12
MAX_REPLACED = 2
MASKS = {gap: [*range(PART), *range(PART + gap, 2 * PART + gap)] for gap in GAPS}
BITMAP_BITS = 24
_SEGMENT = "start int, words array<long>, seeds array<long>, places array<int>"


def _runs(sizes: list[int]) -> dict[int, list[int]]:
    """Masks of so many words without a gap, numbered apart from MASKS."""
    return {RUN + n: list(range(n)) for n in sizes}


def _seeds(words: np.ndarray, row: np.ndarray, masks: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """(seed, place of its first word) for each mask wherever it fits into a row."""
    scale, found, places = A.powers(RUN + 1), [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for number, at in masks.items():
        n = len(words) - at[-1]
        if n <= 0:
            continue
        total = np.full(n, number, np.uint64)
        for k, i in enumerate(at):
            total += words[i : i + n] * scale[k + 1]
        fits = np.flatnonzero(row[:n] == row[at[-1] : at[-1] + n])
        found.append(A.mix(total[fits]))
        places.append(fits)
    return np.concatenate(found), np.concatenate(places)


def _parts(n: int) -> list[tuple[int, int]]:
    """Where the seeds of an item of ``n`` words, fewer than RUN, start and how long they are."""
    half = n // 2
    return [(0, n)] if n * MAX_REPLACED < RUN else [(0, half), (half, n - half)]


def _item_seeds(words: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The seeds of items: all masks for long ones, their parts for short ones."""
    sizes = np.bincount(row)
    first = np.append(0, np.cumsum(sizes))
    seeds, places = _seeds(words, row, MASKS)
    long = sizes[row[places]] >= RUN
    found = [(seeds[long], places[long])]
    for n in np.unique(sizes[(sizes > 0) & (sizes < RUN)]).tolist():
        for start, size in _parts(n):
            seeds, places = _seeds(words, row, _runs([size]))
            wanted = (sizes[row[places]] == n) & (places - first[row[places]] == start)
            found.append((seeds[wanted], places[wanted]))
    seeds, places = zip(*found)
    return np.concatenate(seeds), np.concatenate(places)


def _segments(texts: pa.Array, bitmap: np.ndarray | None, runs: list[int]) -> Iterator[tuple]:
    """(row, start, words, seeds, places): the stretches of text around seeds that the
    bitmap holds, as word hashes; without a bitmap, whole texts."""
    for chunk in A.chunks(texts):
        found = A.words(chunk)
        words, row = A.word_hashes(chunk, found, fold_case=True), found.row
        seeds, places = _item_seeds(words, row) if bitmap is None else _seeds(words, row, MASKS | _runs(runs))
        if bitmap is not None:
            slot = seeds >> np.uint64(64 - BITMAP_BITS)
            held = (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            seeds, places = seeds[held], places[held]
        if not len(seeds):
            continue
        order = np.argsort(places, kind="stable")
        seeds, places = seeds[order], places[order]
        far = (np.diff(places) > 2 * RUN) if bitmap is not None else np.zeros(len(places) - 1, bool)
        cuts = np.flatnonzero(np.append(True, far | (np.diff(row[places]) > 0)))
        starts = A.row_starts(row, chunk.end - chunk.first)
        for i, j in zip(cuts, np.append(cuts[1:], len(places))):
            r = row[places[i]]
            first, end = max(starts[r], places[i] - RUN), min(starts[r + 1], places[j - 1] + 2 * RUN)
            if bitmap is None:
                first, end = starts[r], starts[r + 1]
            yield chunk.first + r, first - starts[r], words[first:end].view(np.int64), seeds[i:j].view(np.int64), places[i:j] - first


def _with_segments(df: DataFrame, key: str, bitmap: np.ndarray | None = None, runs: list[int] | None = None) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast(bitmap)

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = list(_segments(b["text"], shared.value, runs))
            if rows:
                row, start, words, seeds, places = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [b["key"].take(pa.array(row)), pa.array(start, pa.int32()), pa.array(words, pa.list_(pa.int64())),
                     pa.array(seeds, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32()))],
                    ["key", "start", "words", "seeds", "places"],
                )

    plain = df.select(F.col(key).alias("key"), "text")
    return plain.mapInArrow(seeded, f"key {dict(plain.dtypes)['key']}, {_SEGMENT}")


def _seed_bitmap(items: DataFrame) -> np.ndarray:
    """A bit for each seed's leading bits; its size does not depend on the benchmark's."""
    slots = items.select(F.explode("seeds").alias("seed")).select(F.shiftrightunsigned("seed", 64 - BITMAP_BITS).alias("slot"))
    rows = slots.groupBy(F.shiftright("slot", 3).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, int(slot & 7))")).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        best = []
        columns = (b[c].to_numpy(zero_copy_only=False) for c in ("words", "item_words", "shift"))
        for words, item, shift in zip(*columns):
            first, end = max(0, shift), min(len(words), shift + len(item))
            same = np.append(0, np.cumsum(words[first:end] == item[first - shift : end - shift]))
            run = min(RUN, len(item))
            best.append(int((same[run:] - same[:-run]).max()) - run + MAX_REPLACED * run // RUN if end - first >= run else -1)
        yield pa.RecordBatch.from_arrays([b["key"], b["item_id"], pa.array(best, pa.int32())], ["key", "item_id", "spare"])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, document, item_id): documents that share twelve aligned words with an
    item, or all words of a shorter item, of which at most a sixth was replaced.
    ``document`` is the hash of doc_id and text."""
    items = stored(_with_segments(benchmark, "item_id"), "benchmark-seeds")
    short = items.select(F.size("words").alias("n")).where(F.col("n") < RUN).distinct().collect()  # fewer than RUN rows
    runs = sorted({size for r in short for _, size in _parts(r.n)})
    named = docs.select(F.struct("doc_id", F.xxhash64("doc_id", "text").alias("document")).alias("name"), "text")
    found = stored(_with_segments(named, "name", _seed_bitmap(items), runs), "benchmark-hits")

    def exploded(df: DataFrame, *names: str) -> DataFrame:
        return df.select(*names, F.explode(F.arrays_zip("seeds", "places")).alias("at"))

    hits = exploded(found, "key", "start").select("key", "start", F.col("at.seeds").alias("seed"), F.col("at.places").alias("place"))
    known = exploded(items.withColumnRenamed("key", "item_id"), "item_id").select("item_id", F.col("at.seeds").alias("seed"), F.col("at.places").alias("item_place"))
    aligned = hits.join(known, "seed").select("key", "start", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    checked = (
        aligned.join(found.select("key", "start", "words"), ["key", "start"])
        .join(items.select(F.col("key").alias("item_id"), F.col("words").alias("item_words")), "item_id")
        .select("key", "item_id", "words", "item_words", "shift")
    )
    kinds = dict(checked.dtypes)
    spare = checked.mapInArrow(_matched, f"key {kinds['key']}, item_id {kinds['item_id']}, spare int").where("spare >= 0")
    return spare.select("key.doc_id", "key.document", "item_id").distinct()


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows without a passage of the benchmark, with all their columns."""
    leaked = stored(leaks(docs, benchmark).select("document").distinct(), "leaked-documents")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("document"))
    return rows.join(leaked, "document", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored documents hold passages of which benchmark items."""
    found = leaks(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id").distinct()
