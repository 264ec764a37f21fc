"""Find the words of a lexicon in text, spelled right or with a typing error.

The lexicon is a trie. Running a Levenshtein automaton against it gives one
finite automaton that accepts every term and every word within a number of
edits (a character added, left out or replaced). It is small, is compiled once
into a transition table, and steps all words of a chunk of text together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

OTHER = 0
DEAD = 0


class Automaton(NamedTuple):
    """``step[state, character class]`` is the next state; per state, the term it
    accepts (-1: none) and the edits that term needed."""

    character_class: np.ndarray
    step: np.ndarray
    term: np.ndarray
    edits: np.ndarray


def compile_lexicon(terms: list[str], max_edits: int = 1, exact_below: int = 5) -> Automaton:
    """Terms shorter than ``exact_below`` characters match only as they are written.

    Where a word is equally near to several terms, the first in the list counts."""
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    for i, term in enumerate(terms):
        node = 0
        for c in term:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        if term:
            ends.setdefault(node, i)
    alphabet = sorted({c for edges in children for c in edges})

    def closed(places: dict[int, int]) -> frozenset[tuple[int, int]]:
        # Leaving out a character of the term moves on in the trie without reading.
        todo = list(places.items())
        while todo:
            node, used = todo.pop()
            if used < max_edits:
                for child in children[node].values():
                    if places.get(child, max_edits + 1) > used + 1:
                        places[child] = used + 1
                        todo.append((child, used + 1))
        return frozenset(places.items())

    def after(places: frozenset[tuple[int, int]], c: str) -> frozenset[tuple[int, int]]:
        out: dict[int, int] = {}
        for node, used in places:
            moves = [(children[node][c], used)] if c in children[node] else []
            if used < max_edits:
                moves += [(node, used + 1), *((child, used + 1) for child in children[node].values())]
            for child, cost in moves:
                out[child] = min(cost, out.get(child, cost))
        return closed(out)

    numbers = {frozenset(): DEAD, closed({0: 0}): 1}
    order = list(numbers)
    step = [[DEAD] * (len(alphabet) + 1)]
    while len(step) < len(order):
        places, row = order[len(step)], []
        for c in ["", *alphabet]:
            target = after(places, c)
            if target not in numbers:
                numbers[target] = len(order)
                order.append(target)
            row.append(numbers[target])
        step.append(row)
    best = [
        min(((e, ends[n]) for n, e in places if n in ends and (not e or len(terms[ends[n]]) >= exact_below)), default=(0, -1))
        for places in order
    ]
    character_class = np.zeros(1 << 16, np.int32)
    for i, c in enumerate(alphabet):
        if ord(c) < len(character_class):
            character_class[ord(c)] = i + 1
    return Automaton(
        character_class,
        np.array(step, np.int32),
        np.array([t for _, t in best], np.int32),
        np.array([e for e, _ in best], np.int8),
    )


def final_states(automaton: Automaton, points: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The state in which each word ``points[start:end]`` leaves the automaton."""
    out = np.full(len(start), DEAD, np.int32)
    word = np.arange(len(start))
    state = np.ones(len(start), np.int32)
    read = 0
    while len(word):
        over = end[word] - start[word] == read
        out[word[over]] = state[over]
        word, state = word[~over], state[~over]
        c = points[start[word] + read]
        state = automaton.step[state, np.where(c < 1 << 16, automaton.character_class[c & 0xFFFF], OTHER)]
        word, state = word[state != DEAD], state[state != DEAD]
        read += 1
    return out
