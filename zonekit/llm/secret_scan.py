"""Find credentials in text, and tell copied examples from ones that look live.

Patterns find candidates. Their values are then counted over the whole corpus: one that
many owners or many repositories hold is an example that gets copied, one that stays in
a few places of an owner looks live. Candidates that match a plain pattern are always reported; a token that
only looks random is reported if it is not a copied example.

NULL and empty texts have no candidates. A document without an owner or a repository
counts as one of its own. Each row is reported by itself, repeated rows too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonekit.llm.tables import documents, stored

# Kind of secret, pattern, group with the value, least length of the value. Every
# match is taken from left to right; those that are too short are dropped afterwards.
PATTERNS = [
    ("assign", re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
]
# Tokens that mix cases and digits as random ones do, without a name before them.
RANDOM_TOKEN = ("random", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}"), 0, 24)
KINDS = [name for name, *_ in [*PATTERNS, RANDOM_TOKEN]]
MAX_OWNERS = 2
MAX_REPOSITORIES = 10


def _looks_random(token: str) -> bool:
    return all(re.search(kind, token) for kind in ("[0-9].*[0-9].*[0-9]", "[a-z]", "[A-Z]"))


def candidates(text: str) -> list[tuple[int, int, int, bytes]]:
    """(start, number of the kind, end, digest of the value) in text order."""
    found = []
    for number, (name, pattern, group, least) in enumerate([*PATTERNS, RANDOM_TOKEN]):
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) >= least and (name != RANDOM_TOKEN[0] or _looks_random(value)):
                found.append((m.start(), number, m.end(), hashlib.blake2b(value.encode("utf-8", "surrogatepass"), digest_size=16).digest()))
    return sorted(found)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])
    for b in batches:
        rows = [[dict(zip(("start", "kind", "end", "value"), x)) for x in candidates(t.as_py() or "")] for t in b["text"]]
        yield pa.RecordBatch.from_arrays([b["row"], b["doc_id"], b["owner"], pa.array(rows, pa.list_(span))], ["row", "doc_id", "owner", "found"])


def scan(
    docs: DataFrame, owner: str, repository: str | None = None, max_owners: int = MAX_OWNERS, max_repositories: int = MAX_REPOSITORIES
) -> DataFrame:
    """(doc_id, spans) of every row; a span has start, kind, end and whether it looks live, that
    is, whether at most ``max_owners`` owners and ``max_repositories`` repositories hold its
    value. Without a column for the ``repository``, each document is one."""
    kind = dict(docs.dtypes)
    place = F.col(repository) if repository else F.lit(None)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.struct(F.col(owner).cast("string").alias("name"), place.cast("string").alias("repository")).alias("owner"), "text"
    )
    schema = (
        f"row long, doc_id {kind['doc_id']}, owner struct<name: string, repository: string>, "
        "found array<struct<start: long, kind: int, end: long, value: binary>>"
    )
    found = stored(rows.mapInArrow(_scanned, schema), "secret-candidates")
    spans = found.select("row", "owner", F.explode("found").alias("span"))
    of_row = F.concat(F.lit("row "), F.col("row").cast("string"))
    held = [F.coalesce(F.col(f"owner.{c}"), of_row).alias(c) for c in ("name", "repository")]
    # Places are made distinct first, so a value that one of them repeats is no large group.
    owners = spans.select(F.col("span.value").alias("value"), *held).distinct().groupBy("value", "name").agg(F.count("*").alias("n"))
    owners = owners.groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("n").alias("n_repositories"))
    judged = (
        spans.withColumn("value", F.col("span.value")).join(owners, "value")
        .withColumn("live", (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories))
        .where((F.col("span.kind") < len(PATTERNS)) | F.col("live"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("span.start", "span.kind", "span.end", "live"))).alias("spans"))
    )
    none = F.array().cast("array<struct<start: long, kind: int, end: long, live: boolean>>")
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every stored document; the document's source is their owner."""
    names = F.array(*map(F.lit, KINDS))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(test):
        return F.size(F.filter("spans", test)).cast("bigint")

    def of_kind(number: int):
        return lambda s: s["kind"] == number  # a second parameter would receive the span's place

    return scan(documents(spark, tables_dir), "source").select(
        "doc_id",
        *(count(of_kind(i)).alias(f"n_{name}") for i, (name, *_) in enumerate(PATTERNS)),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
    )
