"""Host rules and repeated lines against plain Python on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.rows import ODD, frame, prose
from zonekit.llm import host_rules, line_dedup

WORD = r"[^\x20\x09-\x0D]+"


def _measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD, text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    texts = [*ODD, (1, "a b c a b c a b c"), (2, "a a a a"), (3, "x # y\nx # y\n\n\nz | <"), (4, prose(1, 200) + "\n" + prose(1, 200))]
    rows = host_rules.judge(frame(spark, texts)).collect()
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert found == Counter((i, *_measures(t)) for i, t in texts)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in rows)


def test_host_verdict_follows_the_hosts_record(spark):
    good = [(i, prose(i, 60), "en", "good", 0.0, "", 0, 0) for i in range(40)]
    bad = [(100 + i, prose(i, 60) if i < 4 else "short", "en", "bad", 0.0, "", 0, 0) for i in range(40)]
    lone = [(200, prose(7, 60), "en", None, 0.0, "", 0, 0)]
    docs = spark.createDataFrame(good + bad + lone, frame(spark, []).schema)
    kept = {r.doc_id for r in host_rules.judge(docs).where("kept").collect()}
    assert kept == {*range(40), 200}


def test_repeated_passages_lose_later_lines(spark):
    shared = "first line\nsecond line\nthird line\nfourth line"
    texts = [(1, f"own\n{shared}\nend"), (2, f"{shared}\nmore"), (3, "first line\nsecond line\nother"), (4, shared), *ODD]
    out = line_dedup.remove_repeated_lines(frame(spark, texts)).select("row.*", "n_removed").collect()
    left = {r.doc_id: (r.text, r.n_removed) for r in out if r.doc_id and r.doc_id < 10}
    assert left == {1: (texts[0][1], 0), 2: ("more", 4), 3: (texts[2][1], 0), 4: ("", 4)}
    assert Counter((r.doc_id, r.text) for r in out if not r.doc_id or r.doc_id > 10) == Counter(ODD)
    assert out[0].row == "x" and out[0].document == 1


def left_by_hand(texts: list[tuple[int, str]]) -> dict[int, str]:
    """Each window's first place, then the lines that later ones cover; texts differ in doc_id."""
    split = {i: t.split("\n") for i, t in sorted(texts)}
    windows = [(tuple(x[p : p + 3]), i, p) for i, x in split.items() for p in range(len(x) - 2) if any(map(str.strip, x[p : p + 3]))]
    first: dict = {}
    for w, i, p in windows:
        first.setdefault(w, (i, p))
    out = {}
    for i, x in split.items():
        later = [(w, p) for w, j, p in windows if j == i and first[w] != (i, p)]
        gone = {p + k for _, p in later for k in range(3)} - {first[w][1] + k for w, _ in later if first[w][0] == i for k in range(3)}
        out[i] = "\n".join(line for p, line in enumerate(x) if p not in gone)
    return out


def test_lines_left_equal_plain_python(spark):
    r = random.Random(3)
    texts = [(i, "\n".join(r.choice(["p", "q", "r", "s", " "]) for _ in range(r.randrange(1, 12)))) for i in range(40)]
    texts += [(50, "\n".join("u" * 5)), (51, "v\nw\nv\nw\nv\nend")]
    left = left_by_hand(texts)
    assert left[50] == "u\nu\nu" and left[51] == "v\nw\nv\nend"
    out = line_dedup.remove_repeated_lines(frame(spark, texts)).select("row.doc_id", "row.text").collect()
    assert {x.doc_id: x.text for x in out} == left


def test_empty_tables(spark):
    assert host_rules.judge(frame(spark, [])).count() == 0
    assert line_dedup.remove_repeated_lines(frame(spark, [])).count() == 0
