"""A Merkle tree over the rows of a dataset, to prove that a row belongs to it unchanged.

Each row is a leaf: the SHA-256 of its columns. The rows of a part (a language, say) form
a tree in the order of their key, and the roots of the parts form the tree on top. A node
is the hash of its children's digests, so one root vouches for every row, and a row can be
checked with the digests beside its way up alone.

The tree grows by a pivot: conditional aggregates spread the nodes below a common ancestor
over one column per slot. Joined, the columns of a node's children give its digest; without
a child's own column they are that child's siblings. One shuffle climbs LEVELS levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonekit.llm.positions import numbered
from zonekit.llm.tables import stored

FANOUT = 2
LEVELS = 3

_STEP = "array<struct<before: string, after: string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in bytes, ``:`` and the value, NULL as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """One hash of all siblings along a path."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along its path."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["before"], digest, s["after"]), 256))


def _joined(columns: Sequence[str]) -> str:
    return f"concat_ws('', {', '.join(columns)})" if columns else "''"


def _climb(nodes: DataFrame, done: int) -> DataFrame:
    """One row per ancestor LEVELS levels up, with the digests below it: ``d0_3`` is the
    fourth node of the lowest level. A level of a single node is the root and stays."""
    width = FANOUT**LEVELS
    kinds = {"digest": "d0"} | ({"row": "row"} if "row" in nodes.columns else {})
    spread = [F.expr(f"max(CASE WHEN position % {width} = {k} THEN {c} END) AS {to}_{k}") for c, to in kinds.items() for k in range(width)]
    up = nodes.groupBy("tree", "size", F.expr(f"position div {width} AS position")).agg(*spread)
    for level in range(LEVELS):
        parents = []
        for k in range(width // FANOUT ** (level + 1)):
            children = [f"d{level}_{i}" for i in range(k * FANOUT, (k + 1) * FANOUT)]
            digest = f"IF(size > {FANOUT ** (done + level)}, sha2({_joined(children)}, 256), {children[0]})"
            parents.append(f"IF({children[0]} IS NULL, NULL, {digest}) AS d{level + 1}_{k}")
        up = up.selectExpr("*", *parents)
    return up


def _descend(up: DataFrame, done: int) -> DataFrame:
    """The nodes below each ancestor, with the siblings on their way up before its own."""
    width = FANOUT**LEVELS

    def node(k: int) -> str:
        steps = []
        for level in range(LEVELS):
            own = k // FANOUT**level
            first = own - own % FANOUT
            run = [f"d{level}_{i}" for i in range(first, first + FANOUT)]
            before, after = _joined(run[: own - first]), _joined(run[own - first + 1 :])
            steps.append(f"IF(size > {FANOUT ** (done + level)}, named_struct('before', {before}, 'after', {after}), NULL)")
        path = f"concat(array_compact(array({', '.join(steps)})), path)"
        row = f", 'row', row_{k}" if f"row_{k}" in up.columns else ""
        made = f"named_struct('position', position * {width} + {k}, 'digest', d0_{k}, 'path', {path}{row})"
        return f"IF(d0_{k} IS NULL, NULL, {made})"

    return up.selectExpr("tree", "root", f"inline(array_compact(array({', '.join(map(node, range(width)))})))")


def grown(nodes: DataFrame) -> DataFrame:
    """The trees over ``nodes`` (tree, size, position, digest and, if wanted, row): each node
    with the ``root`` of its tree and its ``path``, the siblings before and after it level by level."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    climbs, done = [stored(_climb(nodes, 0), "tree-level")], 0
    while FANOUT ** (done + LEVELS) < most:
        done += LEVELS
        below = climbs[-1].select("tree", "size", "position", F.col(f"d{LEVELS}_0").alias("digest"))
        climbs.append(stored(_climb(below, done), "tree-level"))
    top = climbs.pop().withColumns({"root": F.col(f"d{LEVELS}_0"), "path": F.array().cast(_STEP)})
    placed = _descend(top, done)
    while climbs:
        done -= LEVELS
        placed = _descend(climbs.pop().join(placed.drop("digest"), ["tree", "position"]), done)
    return placed


def manifest(rows: DataFrame, part: str, key: str, leaf: str, keep: Sequence[str] = ()) -> DataFrame:
    """Each row's ``key``, ``keep`` columns and ``leaf``, with the ``subroot`` of its part, the
    ``root`` of all and its ``path`` of siblings.

    Parts are ordered by their text, NULL first, and rows by key, NULL first. Rows with an
    equal key are ordered by digest, so repeated rows are leaves of their own. No rows give
    an empty manifest. Any number of rows may be in one part.
    """
    # A sign in front keeps the order of texts and puts NULL before the empty one.
    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = stored(
        rows.select(name.alias("tree"), F.col(key).alias("_key"), F.col(leaf).alias("digest"), F.struct(key, *keep).alias("row")), "leaves"
    )
    placed = stored(grown(numbered(leaves, "tree", ["_key", "digest"])), "placed-leaves")
    parts = placed.groupBy("tree").agg(F.min("root").alias("digest")).withColumn("all", F.lit(0))
    tops = grown(numbered(parts, "all", ["tree"]).select(F.lit("").alias("tree"), "size", "position", "digest", F.struct("tree").alias("row")))
    tops = tops.select(F.col("row.tree").alias("tree"), F.col("root").alias("top"), F.col("path").alias("upper"))
    return placed.join(tops, "tree").select(
        "row.*", F.col("digest").alias(leaf), F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("path", "upper").alias("path")
    )
