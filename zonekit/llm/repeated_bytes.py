"""Remove every stretch of text that stands somewhere else in the corpus too.

A byte goes if it lies in a string of ``LENGTH`` bytes that starts at another place as
well, in the same text or in another one. Strings are judged on the texts as given.

The work is narrowed down in steps that lose nothing:

1. Each string has an anchor, the part of ANCHOR bytes with the least hash. Equal
   strings have equal anchors, so strings whose anchor is unique are not repeated.
   Strings in a row with the same anchor make a run; runs with equal bytes are repeated.
2. What is left are runs at the edge of a repeated passage. They are cut into cells of
   CELL strings that have all but CELL - 1 bytes in common. That common core counts as
   one symbol, and a suffix array of the cells of each core finds the equal strings:
   they are neighbours in it.

NULL is an empty text, and a text under LENGTH bytes has no such string. Repeated rows
are repeated texts, so they lose their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import text_arrays as A
from zonekit.llm.suffix_order import suffix_order
from zonekit.llm.tables import discard, documents, stored

LENGTH = 200
ANCHOR = 64  # a power of two
CELL = 8
BITMAP_BITS = 24
BUCKET_CELLS = 20_000

_CODES = A.mix(np.arange(5000, 5256, dtype=np.uint64))
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each place on, by doubling."""
    hashes, size, scale = _CODES[data], 1, A.powers(ANCHOR)
    while size < ANCHOR and len(hashes):
        hashes = hashes[:-size] + hashes[size:] * scale[size]
        size *= 2
    return A.mix(hashes)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    size = 1
    while 2 * size <= width and len(values):
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range."""
    total = np.append(np.uint64(0), np.cumsum(_CODES[data] * A.powers(len(data))))
    unit = np.full(len(data) + 1, pow(int(A.powers(2)[1]), -1, 1 << 64), np.uint64)
    unit[0] = 1
    return A.mix((total[end] - total[start]) * np.multiply.accumulate(unit)[start])


def _found_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for chunk in A.chunks(b["text"]):
            data, ends = chunk.data, chunk.offsets[1:]
            if len(data) < LENGTH:
                continue
            hashes = _anchor_hashes(data)
            least = _least((hashes & _HIGH) | np.arange(len(hashes), dtype=np.uint64), LENGTH - ANCHOR + 1)
            row = np.repeat(np.arange(len(ends)), np.diff(chunk.offsets))[: len(least)]
            inside = ends[row] - np.arange(len(least)) >= LENGTH
            change = np.append(True, (least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1]))
            first = np.flatnonzero(change)
            last = np.append(first[1:], len(least)) - 1
            first, last = first[inside[first]], last[inside[first]]
            at = (least[first] & ~_HIGH).astype(np.int64)
            run = _range_hashes(data, first, last + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [b["document"].take(pa.array(chunk.first + row[first])), pa.array((first - chunk.offsets[row[first]]).astype(np.int32)),
                 pa.array((last - first + 1).astype(np.int32)), pa.array((at - first).astype(np.int32)),
                 pa.array(hashes[at].view(np.int64)), pa.array(run.view(np.int64))],
                ["document", "start", "n", "anchor_at", "anchor", "run"],
            )


def _only_with(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``texts`` that have a ``document`` in ``keys``, and some others: a bitmap of
    fixed size spares most of the rest the way through a join."""
    bit = F.shiftrightunsigned("document", 64 - BITMAP_BITS)
    rows = keys.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.bit_or(F.pow(F.lit(2), bit % 8).cast("int")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    bitmap[rows["byte"].to_numpy()] = rows["bits"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def filtered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            slot = b["document"].to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
            yield b.filter(pa.array((shared.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1))

    return texts.mapInArrow(filtered, texts.schema)


def _cut_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of the wanted runs of each text: the run, how far the core starts before
    the anchor, a hash of the core, and the bytes at its left and right."""
    for b in batches:
        out: list[tuple] = []
        for text, runs in zip(b["text"], b["runs"]):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            raw = data.tobytes()
            cells = []
            for r in runs.as_py():
                anchor = r["start"] + r["anchor_at"]
                for j in range((r["anchor_at"] - r["n"] + 1) // CELL, r["anchor_at"] // CELL + 1):
                    core = anchor - j * CELL
                    # Only strings of this run: its neighbour has the others.
                    least, most = max(0, core - (r["start"] + r["n"] - 1)), min(CELL - 1, core - r["start"])
                    cells.append((r["run"], j * CELL, core, core - CELL + 1 + LENGTH, most, CELL - 1 - least))
            if cells:
                run, before, core, end, left, right = zip(*cells)
                hashes = _range_hashes(data, np.array(core), np.array(end)).view(np.int64)
                out += [
                    (r, j, int(h), raw[c - m : c], raw[e : e + n])
                    for r, j, h, c, e, m, n in zip(run, before, hashes, core, end, left, right)
                ]
        if out:
            names, kinds = ["run", "before", "core", "left", "right"], [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)


def _equal_strings(table: pa.Table) -> pa.Table:
    """The cells with a string that is equal to one of another cell of their core, and the
    least and the most bytes left of the core at which such a string starts."""
    table = table.combine_chunks()
    core = np.unique(table["core"].to_numpy(), return_inverse=True)[1]
    n = len(core)
    parts, place = [], np.zeros(n, np.int64)
    size = 0
    for i, (left, right) in enumerate(zip(table["left"].to_pylist(), table["right"].to_pylist())):
        # Bytes, then one symbol per core, then one per cell that ends it.
        parts.append(np.concatenate([np.frombuffer(left, np.uint8), [256 + core[i]], np.frombuffer(right, np.uint8), [256 + n + i]]))
        place[i] = size + len(left)
        size += len(parts[-1])
    symbols = np.concatenate(parts)
    order = suffix_order(symbols)
    padded = np.append(symbols, np.full(CELL, -1))
    same = np.ones(len(order) - 1, bool)
    for k in range(CELL):
        same &= padded[order[1:] + k] == padded[order[:-1] + k]
    equal = np.zeros(size, bool)
    equal[order[1:][same]] = equal[order[:-1][same]] = True
    least, most = np.full(n, CELL), np.full(n, -1)
    left = np.array([len(x) for x in table["left"].to_pylist()])
    for k in range(CELL):
        has = np.flatnonzero(left >= k)
        has = has[equal[place[has] - k]]
        least[has], most[has] = np.minimum(least[has], k), k
    found = table.select(["core", "left", "right"]).append_column("least", pa.array(least)).append_column("most", pa.array(most))
    return found.filter(pa.array(most >= 0))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """(document, start, end): byte ranges of repeated strings, which may overlap. ``texts``
    has ``document``, a hash of the row, and ``text``."""
    runs = stored(
        texts.mapInArrow(_found_runs, "document long, start int, n int, anchor_at int, anchor long, run long"), "anchored-runs"
    )
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("places"), F.min("run").alias("least"), F.max("run").alias("greatest"))
    anchors = stored(anchors.where("places > 1").select("anchor", (F.col("least") == F.col("greatest")).alias("alike")), "shared-anchors")
    shared = stored(runs.join(anchors, "anchor").drop("anchor"), "shared-runs")
    discard(runs, anchors)
    of_run = F.struct("document", "start", "n", "anchor_at")
    kinds = stored(
        shared.where("NOT alike").groupBy("run").agg(F.count("*").alias("places"), F.min(of_run).alias("one")), "run-kinds"
    )
    wanted = kinds.select("one.*", "run").groupBy("document").agg(F.collect_list(F.struct("run", "start", "n", "anchor_at")).alias("runs"))
    holders = _only_with(texts, wanted.select("document")).dropDuplicates(["document"]).join(wanted, "document")
    cells = stored(
        holders.select("text", "runs").mapInArrow(_cut_cells, "run long, before int, core long, left binary, right binary"), "run-cells"
    )
    # Cells of one core meet in one task; those with equal bytes around it are one.
    alike = cells.join(kinds.select("run", "places"), "run").groupBy("core", "left", "right").agg(F.sum("places").alias("places"))
    alike = stored(alike, "cell-kinds")
    cell = ["core", "left", "right"]
    # A common core may have very many cells. They are dealt by the byte that follows it too:
    # equal strings that reach it have it in common. Those that end with the core are equal
    # if the bytes before it are.
    following = F.substring("right", 1, 1)
    several = alike.groupBy("core", following.alias("next")).agg(F.count("*").alias("n")).where("n > 1")
    n_buckets = max(1, -(-(several.agg(F.sum("n")).first()[0] or 0) // BUCKET_CELLS))
    bucket = F.pmod(F.xxhash64("core", following), F.lit(n_buckets)).alias("bucket")

    def equal_strings(table: pa.Table) -> pa.Table:
        return _equal_strings(table)

    compared = alike.withColumn("next", following).join(several, ["core", "next"]).select(*cell, bucket)
    # A task for each bucket: they hold few bytes but much work.
    compared = compared.repartition(n_buckets, "bucket").groupBy("bucket").applyInArrow(
        equal_strings, "core long, left binary, right binary, least long, most long"
    )
    last = F.lit(CELL - 1).cast("long")
    ending = alike.where(F.length("left") == CELL - 1)
    ending = ending.join(ending.groupBy("core", "left").agg(F.count("*").alias("n")).where("n > 1"), ["core", "left"])
    every = alike.where("places > 1").select(*cell, F.lit(0).cast("long").alias("least"), last.alias("most"))
    equal = compared.union(ending.select(*cell, last.alias("least"), last.alias("most"))).union(every)
    equal = equal.groupBy(*cell).agg(F.min("least").alias("least"), F.max("most").alias("most"))
    # A string that starts k bytes left of the core starts before + k bytes before the anchor.
    # All strings of a run overlap, so the first and the last repeated one say which bytes go.
    parts = cells.join(equal, cell).groupBy("run").agg(
        F.min(F.col("before") + F.col("least")).alias("least"), F.max(F.col("before") + F.col("most")).alias("most")
    )
    parts = stored(parts, "run-parts")
    discard(cells, alike)
    last_start = F.col("start") + F.col("n") - 1
    whole = shared.where("alike").select("document", "start", last_start.alias("last"))
    anchor = F.col("start") + F.col("anchor_at")
    some = shared.where("NOT alike").join(parts, "run").select(
        "document", F.greatest("start", anchor - F.col("most")).alias("start"), F.least(last_start, anchor - F.col("least")).alias("last")
    )
    return whole.union(some).select("document", "start", (F.col("last") + LENGTH).alias("end"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        rows = []
        for text, spans in zip(b["text"], b["spans"]):
            raw, kept, end, n_spans, removed = text.as_buffer().to_pybytes(), [], 0, 0, 0
            starts, ends = spans.values.field(0).to_numpy(), spans.values.field(1).to_numpy()
            order = np.argsort(starts)
            reach = np.maximum.accumulate(ends[order])
            new = np.append(True, starts[order][1:] > reach[:-1])
            for i, j in zip(starts[order][new], np.append(reach[:-1][new[1:]], reach[-1])):
                kept.append(raw[end:i])
                end, n_spans, removed = int(j), n_spans + 1, removed + int(j - i)
            kept.append(raw[end:])
            rows.append((removed, n_spans, b"".join(kept)))
        removed, n_spans, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [b["document"], pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
            ["document", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(document, n_removed, n_spans, kept) of the documents that lose bytes; ``kept`` has
    the bytes that are left, ``document`` is the hash of doc_id and text."""
    texts = docs.select(F.xxhash64("doc_id", "text").alias("document"), "text").where(F.octet_length("text") >= LENGTH)
    found = repeated_spans(texts).groupBy("document").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    found = stored(found, "repeated-spans")
    held = _only_with(texts, found.select("document")).dropDuplicates(["document"]).join(found, "document")
    return held.select("document", "text", "spans").mapInArrow(_cut, "document long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every stored document is repeated elsewhere, and a hash of the rest."""
    docs = documents(spark, tables_dir)
    changed = remove_repeated_bytes(docs).select("document", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    text = F.coalesce("text", F.lit(""))
    every = docs.select(
        "doc_id", F.xxhash64("doc_id", "text").alias("document"),
        F.octet_length(text).cast("bigint").alias("n_bytes"), F.sha2(text, 256).alias("text_sha256"),
    )
    return every.join(changed, "document", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), F.coalesce("n_spans", F.lit(0)).alias("n_spans"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"),
    )
