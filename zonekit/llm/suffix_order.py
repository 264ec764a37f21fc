"""Sort all suffixes of a sequence in linear time, without recursion."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Where the suffixes of ``symbols`` start, in lexicographic order.

    A suffix belongs to the group of its longest Lyndon prefix. Groups start as equal
    first symbols and are refined from the greatest down: each member of a group extends
    the prefix of the nearest smaller suffix before it, and suffixes extended more often
    sort higher. Within a group, suffixes sort like what follows their prefix, which is
    a smaller suffix, so one ascending pass puts everything in its place."""
    _, ranks = np.unique(symbols, return_inverse=True)
    ranks = np.append(ranks + 1, 0)  # an end below all symbols
    n = len(ranks)
    first = np.argsort(ranks, kind="stable")
    starts = np.searchsorted(ranks[first], np.arange(ranks.max() + 2))
    order, group = first.tolist(), starts[ranks].tolist()
    place = np.empty(n, np.int64)
    place[first] = np.arange(n)
    place, end_of = place.tolist(), dict(zip(starts[:-1].tolist(), starts[1:].tolist()))
    smaller, follows = [-1] * n, list(range(1, n + 1))
    high = n
    while high:
        low = group[order[high - 1]]
        members = order[low:high]
        if len(members) > 1:
            members.sort()
        extended: dict[int, int] = {}
        for i in members:
            p = i - 1
            while p >= 0 and group[p] >= low:
                p = smaller[p]
            smaller[i] = p
            if p >= 0:
                extended[p] = extended.get(p, 0) + 1
                follows[p] = follows[i]
        by_times: dict[int, list[int]] = {}
        for p, times in extended.items():
            by_times.setdefault(times, []).append(p)
        for times in sorted(by_times, reverse=True):
            ends: dict[int, int] = {}
            for p in by_times[times]:
                g = group[p]
                if g not in ends:
                    ends[g] = end_of[g]
                end_of[g] = last = end_of[g] - 1
                other, at = order[last], place[p]
                order[last], order[at], place[p], place[other] = p, other, last, at
            for p in by_times[times]:
                g = group[p]
                group[p] = end_of[g]
            for g, end in ends.items():
                if end_of[g] != g:
                    end_of[end_of[g]] = end
                else:
                    end_of[g] = end
        high = low
    # Those that what follows them decides: a chain of suffixes per follower.
    chain, rest = [-1] * (n + 1), [-1] * n
    for i in range(n):
        rest[i] = chain[follows[i]]
        chain[follows[i]] = i
    out, slot = [n - 1] * n, list(range(n))
    for r in range(n):
        i = chain[out[r]]
        while i >= 0:
            g = group[i]
            out[slot[g]] = i
            slot[g] += 1
            i = rest[i]
    return np.array(out[1:], np.int64)
