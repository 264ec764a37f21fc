"""Find near-duplicate documents: texts whose sets of five-word runs are alike.

Each text gets a MinHash signature, cut into bands. Texts that agree in a band are
candidates, and a pair is a link if the Jaccard similarity of its full n-gram sets
reaches the threshold. Rows and bands are chosen so that a pair at the threshold
becomes a candidate with the wanted recall.

Equal texts are copies and are compared once. NULL counts as an empty text; a text
without words is like its copies only. Shorter texts than n words are one n-gram.
Rows that share a doc_id are compared by their texts, each on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm import text_arrays as A
from zonekit.llm.components import components
from zonekit.llm.tables import documents, stored

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.999
MAX_HASHES = 100
BLOCK_GRAMS = 200_000
BLOCK_TEXTS = 2_000


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows per band, so the fewest false candidates, with
    which ``max_hashes`` hashes still reach the recall for pairs at the threshold."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))) if similarity < 1 else 1
        if bands * rows <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall} at similarity {similarity}")
    return best


def _ngrams(chunk: A.Chunk, n: int) -> tuple[np.ndarray, np.ndarray]:
    found = A.words(chunk)
    return A.shingles(A.word_hashes(chunk, found), found.row, n)


def signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, copy, bands): what equal texts share, and a hash for each band."""
    factors = A.mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out: list[np.ndarray | None] = [None] * b.num_rows
            for chunk in A.chunks(b["text"]):
                grams, row = _ngrams(chunk, n)
                if not len(row):
                    continue
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                least = np.stack([np.minimum.reduceat(grams * f, first) for f in factors], 1).reshape(len(first), bands, rows)
                keys = A.mix((least * A.powers(rows)).sum(2, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))
                for r, key in zip(row[first], keys.view(np.int64)):
                    out[chunk.first + r] = key
            yield pa.RecordBatch.from_arrays([b["doc_id"], b["copy"], pa.array(out, pa.list_(pa.int64()))], ["doc_id", "copy", "bands"])

    kind = dict(docs.dtypes)["doc_id"]
    texts = docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("copy"), "text")
    return texts.mapInArrow(signed, f"doc_id {kind}, copy string, bands array<long>")


def ngram_sets(texts: DataFrame, n: int) -> DataFrame:
    """(copy, grams): the distinct n-grams of each text as sorted 64-bit hashes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for chunk in A.chunks(b["text"]):
                grams, row = _ngrams(chunk, n)
                at = A.row_starts(row, chunk.end - chunk.first)
                found = [np.unique(grams[i:j]).view(np.int64) for i, j in zip(at, at[1:])]
                names = b["copy"].slice(chunk.first, chunk.end - chunk.first)
                yield pa.RecordBatch.from_arrays([names, pa.array(found, pa.list_(pa.int64()))], ["copy", "grams"])

    return texts.select("copy", "text").mapInArrow(sets, "copy string, grams array<long>")


def _overlaps(grams: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """How many n-grams each two texts share, from one (gram, text) entry per n-gram."""
    order = np.argsort(grams, kind="stable")
    grams, text = grams[order], text[order]
    new = np.append(True, grams[1:] != grams[:-1])
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    text, number = text[shared], np.cumsum(new[shared]) - 1
    common = np.zeros((n_texts, n_texts), np.float32)
    width = max(1, (1 << 22) // max(1, n_texts))
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        i, j = np.searchsorted(number, [start, start + width])
        holds = np.zeros((n_texts, width), np.float32)
        holds[text[i:j], number[i:j] - start] = 1
        common += holds @ holds.T
    return common


def _links_of_block(similarity: float, two_parts: bool, table: pa.Table) -> pa.Table:
    """Of two parts of a group, or of one with itself: how many links between them each text
    has, and the least text that it is joined to by such links."""
    table = table.sort_by([("text_id", "ascending"), ("copy", "ascending")]).combine_chunks()
    ids = pa.StructArray.from_arrays([table[c].combine_chunks() for c in ("text_id", "copy")], ["text_id", "copy"])
    part = table["part"].to_numpy()
    column = table["grams"].combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    common = _overlaps(column.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes), len(ids))
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6 * common
    np.fill_diagonal(linked, False)
    if two_parts:  # links within a part are counted where it meets itself
        linked &= part[:, None] != part[None, :]
    least = np.arange(len(ids))
    while True:
        lower = np.minimum(least, np.where(linked, least, len(ids)).min(1, initial=len(ids)))
        if (lower == least).all():
            break
        least = lower
    some = linked.any(1)
    return pa.table({"node": ids.filter(pa.array(some)), "n_links": linked.sum(1)[some], "least": ids.take(pa.array(least[some]))})


def meetings(sets: DataFrame, block_grams: int = BLOCK_GRAMS, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """Each text of ``sets`` once for every part of its group that its own part meets; the
    parts ``i`` and ``j`` that meet are compared in one task.

    Parts have about ``block_grams`` n-grams and ``block_texts`` texts at most, as a task
    holds a matrix of its texts."""
    n_parts = F.greatest(F.ceil(F.sum(F.size("grams")) / block_grams), F.ceil(F.count("*") / block_texts))
    parts = sets.groupBy("group").agg(n_parts.cast("int").alias("n_parts"))
    part = F.pmod(F.xxhash64("copy"), F.col("n_parts")).cast("int").alias("part")
    placed = sets.join(parts, "group").select("group", "text_id", "copy", "grams", part, "n_parts")
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))).select(
        "group", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "text_id", "copy", "part", "grams"
    )


def near_duplicates(
    docs: DataFrame, n: int = NGRAM, similarity: float = SIMILARITY, recall: float = RECALL, block_grams: int = BLOCK_GRAMS
) -> tuple[DataFrame, DataFrame]:
    """Membership (doc_id, copy, text_id) of every row, and (node, n_links, least)
    for texts with links: their number, and per block of comparisons the least text joined to it.

    ``text_id`` is the least doc_id of the rows with that text. Unlike texts can share it, so
    a node is both text_id and copy. Texts that are joined
    by candidates form a group. Every two texts of a group are compared, but a group is
    cut into parts of bounded size, two parts meet in one task, and only counts and a
    spanning set of links leave it."""
    bands, rows = choose_bands(similarity, recall)
    signed = stored(signatures(docs, n, bands, rows), "minhash-signatures")
    texts = stored(
        signed.where("doc_id IS NOT NULL").groupBy("copy").agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands")),
        "minhash-texts",
    )
    keyed = texts.select(F.explode("bands").alias("band"), "copy")
    shared = keyed.groupBy("band").agg(F.min("copy").alias("least"), F.max("copy").alias("greatest")).where("least < greatest")
    groups = components(keyed.join(shared, "band").select(F.col("copy").alias("a"), F.col("least").alias("b")))
    groups = groups.withColumnsRenamed({"node": "copy", "component": "group"})
    wanted = texts.join(groups, "copy").select("copy", F.col("text_id").alias("doc_id"), "text_id", "group")
    texts_of = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(wanted, "doc_id")
    texts_of = texts_of.where(F.md5("text") == F.col("copy")).dropDuplicates(["copy"])
    sets = stored(ngram_sets(texts_of, n), "ngram-sets").join(wanted, "copy")
    kind = dict(docs.dtypes)["doc_id"]

    def linked(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        return _links_of_block(similarity, key[1] != key[2], block)  # one part may have no texts

    node = f"struct<text_id: {kind}, copy: string>"
    links = meetings(sets, block_grams).groupBy("group", "i", "j").applyInArrow(linked, f"node {node}, n_links long, least {node}")
    members = signed.select("doc_id", "copy").join(texts.select("copy", "text_id"), "copy", "left")
    return members, stored(links, "near-duplicate-links")


def _classed(docs: DataFrame) -> DataFrame:
    """(doc_id, copy, text_id, n_links, class_id, class) of every row; ``class`` tells classes
    apart that have the same least doc_id."""
    members, links = near_duplicates(docs)
    ends = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    classes = components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    linked = ends.join(classes, "node").select(
        "node.copy", "n_links", F.col("component.text_id").alias("class_id"), F.col("component.copy").alias("class")
    )
    return members.join(linked, "copy", "left").select(
        "doc_id", "copy", "text_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "text_id").alias("class_id"), F.coalesce("class", "copy").alias("class"),
    )


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, text_id, n_links) of every row: documents joined by links or
    equal texts share a class, named by its least doc_id; n_links counts the other
    texts that this one is linked to. A row without a doc_id has no class."""
    return _classed(docs).select("doc_id", "class_id", "text_id", "n_links")


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The row with the least doc_id of each near-duplicate class, with all its columns.

    Rows without a doc_id stay. Of rows of a class that share the doc_id to keep, one stays."""
    classes = stored(_classed(docs).select(F.col("doc_id").alias("id"), "copy", "class_id", "class"), "near-duplicate-classes")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit(""))).alias("copy"))
    dropped = classes.where("id <> class_id").select("id", "copy")
    several = classes.where("id IS NOT NULL").groupBy("id").agg(F.count("*").alias("n")).where("n > 1").select("id")
    repeated = stored(classes.join(several, "id").select("id", "copy", "class").distinct(), "repeated-ids")
    kept = rows.join(dropped, ["id", "copy"], "left_anti")
    single = kept.join(repeated, "id", "left_anti").select("row.*")
    return single.union(kept.join(repeated, ["id", "copy"]).dropDuplicates(["id", "class"]).select("row.*"))


def stored_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every stored document and its number of links."""
    return near_duplicate_classes(documents(spark, tables_dir))
