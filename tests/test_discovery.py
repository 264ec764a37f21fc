"""Incidence, quality shifts, suggested rules and typo corrections against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

from zonekit.operators.nearest import nearest_values
from zonekit.plans.adverse_events import FIELDS
from zonekit.plans.corrections import typo_corrections

AT = dt.datetime(2025, 5, 1)


def rules_by_hand(reports):
    found = {}
    for size in range(1, 6):
        for x in itertools.combinations(range(6), size):
            groups = defaultdict(list)
            for r in reports:
                groups[tuple(r[i] for i in x)].append(r)
            covered = sum(len(g) for g in groups.values() if len(g) > 1)
            for a in set(range(6)) - set(x):
                exceptions = sum(len(g) - max(Counter(r[a] for r in g).values()) for g in groups.values() if len(g) > 1)
                if covered and covered >= 0.01 * len(reports) and exceptions <= 0.1 * covered:
                    if not any(b == a and set(y) < set(x) for y, b in found):
                        found[x, a] = covered, exceptions
    return {(tuple(FIELDS[i] for i in x), FIELDS[a]): v for (x, a), v in found.items()}


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_values_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(4)
    valid = sorted({"".join(r.choices("abc", k=r.randrange(1, 7))) for _ in range(60)})
    bad = sorted({"".join(r.choices("abcD", k=r.randrange(0, 9))) for _ in range(80)} | {"", "z" * 500, "É", "🙂ab"})
    frames = [spark.createDataFrame([("k", x) for x in xs] + [("other", "abc")], f"kind string, {c} string") for xs, c in ((bad, "bad"), (valid, "value"))]
    got = {(x.bad, x.value, x.distance) for x in nearest_values(*frames).where("kind = 'k'").collect()}
    expected = set()
    for b in bad:
        least = min(edits(b.lower(), v) for v in valid)
        expected |= {(b, v, least) for v in valid if least <= 2 and edits(b.lower(), v) == least}
    assert got == expected
