"""Resolving chains of value corrections.

A fix maps (column, bad value) to a good value, and a good value can itself be
the bad value of another fix. Following chains one hop per join would take as
many rounds as the longest chain; pointer doubling halves the remaining length
every round, so ``ceil(log2(n)) + 1`` joins resolve every chain of a table with
n fixes, and the rounds stop as soon as no chain is still open. A chain still
open after all rounds must loop back on itself (any chain that ends has at most
n hops), and its final value is NULL.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonekit.session import ensure_checkpoint_dir


def resolve_chains(fixes: DataFrame) -> DataFrame:
    """One row per distinct (column_name, bad_value): the final value the chain
    from its good value reaches and the number of fixes applied (at least 1);
    both NULL when the chain loops.

    ``fixes`` has column_name, bad_value, good_value; exact copies are allowed.
    Each round joins the previous round with itself, so the lineage is cut with a
    checkpoint (in the shared checkpoint folder) after every round; otherwise the
    plan would double in size per round. The result is checkpointed as well.
    """
    ensure_checkpoint_dir(fixes.sparkSession)
    edges = fixes.select("column_name", "bad_value", "good_value").dropDuplicates(["column_name", "bad_value"])
    n = edges.count()
    rounds = max(1, math.ceil(math.log2(max(n, 1))) + 1)
    # State per fix: where its chain has got to (target) and the hops taken.
    state = edges.select(
        "column_name",
        "bad_value",
        F.col("good_value").alias("target"),
        F.lit(1).alias("steps"),
    )
    keys = edges.select(F.col("column_name").alias("_col"), F.col("bad_value").alias("_open"))
    for _ in range(rounds):
        nxt = state.select(
            F.col("column_name").alias("_col"),
            F.col("bad_value").alias("_from"),
            F.col("target").alias("_to"),
            F.col("steps").alias("_hops"),
        )
        joined = state.join(
            nxt,
            (state["column_name"] == nxt["_col"]) & (state["target"] == nxt["_from"]),
            "left",
        )
        state = joined.select(
            state["column_name"],
            state["bad_value"],
            F.coalesce(nxt["_to"], state["target"]).alias("target"),
            (state["steps"] + F.coalesce(nxt["_hops"], F.lit(0))).alias("steps"),
        )
        state = state.checkpoint(eager=True)
        # Stop early once no chain has a fix left to apply.
        still_open = (state["column_name"] == keys["_col"]) & (state["target"] == keys["_open"])
        if state.join(keys, still_open, "left_semi").isEmpty():
            break
    # A target that still has a fix after all rounds is on a loop.
    final = state.join(keys, (state["column_name"] == keys["_col"]) & (state["target"] == keys["_open"]), "left")
    looped = keys["_open"].isNotNull()
    return final.select(
        state["column_name"],
        state["bad_value"],
        F.when(~looped, state["target"]).alias("final_value"),
        F.when(~looped, state["steps"]).cast("int").alias("steps"),
    ).checkpoint(eager=True)
