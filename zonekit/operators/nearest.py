"""Find the valid values that a mistyped one is nearest to, by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _shortened(text: str, edits: int) -> str:
    """SQL for ``text`` and all that is left of it without up to ``edits`` characters."""
    found = f"array({text})"
    for _ in range(edits):
        without_one = "transform(sequence(1, char_length(s)), i -> concat(left(s, i - 1), substr(s, i + 1)))"
        found = f"array_distinct(concat({found}, flatten(transform({found}, s -> IF(s = '', array(s), {without_one})))))"
    return found


def nearest_values(bad: DataFrame, valid: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """(kind, bad, value, distance): the valid values nearest to each bad one, if they are
    within ``most_edits`` insertions, deletions or replacements of a character.

    ``bad`` has distinct (kind, bad) and ``valid`` distinct (kind, value); values are compared
    within a kind and in lower case. Two texts within n edits have a text in common after up
    to n characters are taken out of each. So both sides are joined on their shortened forms,
    and only pairs that share one are compared. Values with a near match are settled first and
    need no wider search. Texts much longer than any valid one are never shortened.
    """
    longest = valid.groupBy("kind").agg(F.max(F.length(F.lower("value"))).alias("longest"))
    open_ = bad.select("kind", "bad", F.lower("bad").alias("text")).join(longest, "kind")
    open_ = open_.where(F.length("text") <= F.col("longest") + most_edits).drop("longest")
    known = valid.select("kind", "value", F.lower("value").alias("known"))
    found = None
    for edits in range(most_edits + 1):
        ours = open_.select("*", F.explode(F.expr(_shortened("text", edits))).alias("form"))
        theirs = known.select("*", F.explode(F.expr(_shortened("known", edits))).alias("form"))
        # A value has dozens of shortened forms, which estimates of sizes don't foresee.
        pairs = ours.join(theirs.hint("merge"), ["kind", "form"]).select("kind", "bad", "value", "text", "known").distinct()
        # Nearer ones were found before, so the distance is exactly this one.
        near = pairs.where(F.levenshtein("text", "known", edits) >= 0).select("kind", "bad", "value", F.lit(edits).alias("distance"))
        near = near.checkpoint()
        found = near if found is None else found.union(near)
        open_ = open_.join(near.select("kind", "bad").distinct(), ["kind", "bad"], "left_anti")
    return found.checkpoint()
