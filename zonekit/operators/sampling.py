"""Uniform random samples of a fixed size per group.

Every row draws a uniform random key and a group keeps the m rows with the
smallest keys, which is a uniform sample without replacement. A group may hold
a large share of all rows, so the selection runs in two stages: the m smallest
keys within (group, salt) buckets, then the m smallest of those candidates per
group. The overall m smallest keys of a group are always among the candidates
of their own buckets, so the two stages select the same rows as one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame, group: Sequence[str], m: int, seed: int = 17, salt_buckets: int = 64
) -> DataFrame:
    """min(m, group size) rows of each group, chosen uniformly at random."""
    keyed = df.withColumn("_key", F.rand(seed)).withColumn(
        "_salt", F.floor(F.rand(seed + 1) * F.lit(salt_buckets)).cast("int")
    )
    local = Window.partitionBy(*group, "_salt").orderBy("_key")
    candidates = keyed.withColumn("_n", F.row_number().over(local)).where(F.col("_n") <= F.lit(m))
    final = Window.partitionBy(*group).orderBy("_key")
    chosen = candidates.withColumn("_n", F.row_number().over(final)).where(F.col("_n") <= F.lit(m))
    return chosen.drop("_key", "_salt", "_n")
