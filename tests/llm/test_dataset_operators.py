"""The Merkle manifest, hard negatives and sequence packing against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import ODD, frame, prose
from zonekit.llm import hard_negatives as H
from zonekit.llm import sequence_packing as P
from zonekit.llm.merkle_manifest import folded, leaf_digest, manifest, proof_digest
from zonekit.llm.positions import numbered


def sha(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def climb(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_positions_count_from_zero_in_each_group(spark):
    r = random.Random(1)
    rows = [(r.choice("aaaab"), i) for i in range(500)]
    r.shuffle(rows)
    got = numbered(spark.createDataFrame(rows, "part string, i int").repartition(7), "part", ["i"]).collect()
    for part in "ab":
        mine = sorted(i for p, i in rows if p == part)
        assert {(x.i, x.position, x["size"]) for x in got if x.part == part} == {(i, k, len(mine)) for k, i in enumerate(mine)}


@pytest.mark.parametrize("sizes", [[1], [2, 1], [9, 8, 7, 1], [70, 3]])
def test_manifest_equals_a_tree_built_in_memory(spark, sizes):
    parts = [None, "", "z", "é"][: len(sizes)]  # as bytes
    rows = [(n * 1000 + i, part, None if i % 5 == 0 else f"t{i}") for n, (part, size) in enumerate(zip(parts, sizes)) for i in range(size)]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    made = manifest(df.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text"))), "lang", "doc_id", "leaf", keep=["text"])
    got = {x.doc_id: x for x in made.withColumns({"proof": proof_digest(F.col("path")), "back": folded(F.col("leaf"), F.col("path"))}).collect()}

    def leaf(i, text):
        return sha(f"{len(str(i))}:{i}", "-" if text is None else f"{len(text)}:{text}")

    subroots = {p: climb([leaf(i, t) for i, q, t in rows if q == p]) for p in parts}
    root = climb([subroots[p] for p in parts])
    assert len(got) == len(rows)
    for i, part, text in rows:
        x = got[i]
        assert (x.leaf, x.subroot, x.root, x.back, x.text) == (leaf(i, text), subroots[part], root, root, text)
        assert x.proof == sha(*[s.before + s.after for s in x.path])


def test_a_changed_row_does_not_lead_to_the_root(spark):
    df = frame(spark, [(i, f"text {i}") for i in range(20)] + ODD).withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("text")))
    made = manifest(df, "lang", "doc_id", "leaf")
    back = made.select("doc_id", "root", folded(F.col("leaf"), F.col("path")).alias("back"), folded(F.sha2(F.lit("other"), 256), F.col("path")).alias("other"))
    rows = back.collect()
    assert len(rows) == 20 + len(ODD) and all(r.back == r.root != r.other for r in rows)


def test_manifest_of_no_rows_is_empty(spark):
    assert manifest(frame(spark, []).withColumn("leaf", F.lit("x")), "lang", "doc_id", "leaf").isEmpty()


def negatives_by_hand(rows):
    best: dict = {}
    for key, vector, label in rows:
        if key is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        new = (label, tuple(math.floor(256 * x) for x in vector))
        best[key] = min(best.get(key, new), new)
    out = []
    for a, (label, v) in best.items():
        if a % 10:
            continue
        score = {k: sum(x * y for x, y in zip(v, w)) for k, (_, w) in best.items()}
        order = sorted(best, key=lambda k: (-score[k], k))
        for p in [k for k in order if best[k][0] == label and k != a][:5]:
            near = [k for k in order if best[k][0] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
            out += [(a, p, r, k, score[p], score[k]) for r, k in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.3, 300.0, 1e4])
def test_hard_negatives_equal_a_full_search(spark, monkeypatch, scale):
    monkeypatch.setattr(H, "BLOCK_ROWS", 60)
    monkeypatch.setattr(H, "BLOCK_ANCHORS", 8)
    r = random.Random(3)
    # Coarse components give many ties.
    rows = [(i, [round(r.gauss(0, 1), 1) * scale for _ in range(4)], r.randrange(3)) for i in range(200)]
    rows += [(10, [0.0] * 4, 0), (300, [0.0] * 4, 1), (301, None, 1), (302, [1.0, None, 0.0, 0.0], 1), (303, [float("nan")] * 4, 1)]
    rows += [(None, [1.0] * 4, 1), (304, [1.0] * 4, None), (305, [float("inf"), 0.0, 0.0, 0.0], 2), rows[7], rows[20]]
    df = spark.createDataFrame([(*x, "extra") for x in rows], "key long, v array<double>, label int, id string")
    got = H.hard_negatives(df, "key", "v", "label", F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == negatives_by_hand(rows)


def test_hard_negatives_without_rows_or_anchors(spark):
    df = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], "key long, v array<double>, label int")
    assert H.hard_negatives(df.where("key > 5"), "key", "v", "label", F.lit(True)).isEmpty()
    assert H.hard_negatives(df, "key", "v", "label", F.col("id") == 9).isEmpty()


def test_packed_documents_keep_every_token(spark):
    texts = [(i, prose(i, random.Random(i).randint(1, 900))) for i in range(60)] + ODD + [(906, "a <|endoftext|> b"), (907, prose(9, 6000))]
    got = P.packed(P.token_pieces(frame(spark, texts)), ["doc_id", "piece"]).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        first = len(ids) % 1024 or 1024
        cuts = [0, *range(first, len(ids) + 1, 1024)]
        expected.update((doc_id, k, i, j - i, zlib.crc32(ids[i:j].tobytes())) for k, (i, j) in enumerate(zip(cuts, cuts[1:])))
    assert Counter(tuple(r)[:5] for r in got) == expected
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in map(sorted, sequences.values()):
        ends = [0, *np.cumsum([n for _, n in places]).tolist()]
        assert [o for o, _ in places] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= math.ceil(sum(r.length for r in got) / 1024) + 3


def test_no_documents_need_no_sequence(spark):
    assert P.packed(P.token_pieces(frame(spark, [])), ["doc_id", "piece"]).isEmpty()


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_each_length_as_often_as_it_occurs(seed):
    r = np.random.default_rng(seed)
    histogram = np.bincount(np.minimum(r.lognormal(4, 1, 20_000).astype(int) + 1, 256), minlength=257)
    used = np.zeros_like(histogram)
    n_sequences = 0
    for times, inside in P.plan(histogram):
        assert times > 0 and sum(n * copies for n, copies in inside) <= 256
        n_sequences += times
        for n, copies in inside:
            used[n] += times * copies
    assert (used == histogram).all()
    assert n_sequences <= 1.002 * (histogram * np.arange(257)).sum() / 256 + 1


def test_fitted_patterns_fill_sequences():
    # Thirds and quarters of a sequence only come out even when alike lengths meet.
    histogram = np.zeros(1025, np.int64)
    histogram[[700, 324, 500, 262]] = 1000, 1000, 500, 1000
    assert sum(t for t, _ in P.plan(histogram)) == 1500
