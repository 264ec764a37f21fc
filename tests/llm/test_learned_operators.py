"""Toxicity, language and language-model scores. All texts and insults are made up."""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import ODD, frame, prose
from zonekit.llm import fuzzy_lexicon, hidden_markov, language_filters, toxicity
from zonekit.llm import text_arrays as A


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_accepts_just_the_words_within_one_edit():
    terms = ["blorp", "blarps", "zug"]
    automaton = fuzzy_lexicon.compile_lexicon(terms)
    words = ["blorp", "blorps", "blrp", "lorp", "blarp", "xblorp", "zug", "zu", "blo", "orpbl", "blorpss", "bl0rp", ""]
    points = np.array([ord(c) for c in "".join(words)], np.uint32)
    ends = np.cumsum([len(w) for w in words])
    state = fuzzy_lexicon.final_states(automaton, points, ends - [len(w) for w in words], ends)
    for word, s in zip(words, state):
        best = min((_distance(word, t), i) for i, t in enumerate(terms) if len(t) >= 5 or word == t)[0] if word else 9
        assert (automaton.term[s] >= 0) == (best <= 1), word
        assert best > 1 or automaton.edits[s] == best, word


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [(i, prose(i, 40) + (f" you blorpish {prose(i + 500, 9)} snarfing" if i % 3 == 0 else "")) for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(120)], "doc_id long, toxic int")
    return frame(spark, texts), labels


@pytest.fixture(scope="module")
def learned(labelled):
    return toxicity.fit(*labelled)


def test_toxic_documents_go_and_clean_ones_stay(spark, labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels)
    rows = toxicity.score_documents(docs, model).where("doc_id >= 120").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows)
    typo = frame(spark, [(1, "so blorpsh and snarfin it is"), (2, "so plain it is"), *ODD])
    kept = toxicity.drop_toxic(typo, model)
    assert kept.columns == typo.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(2, "so plain it is"), *ODD])


def test_quoted_insults_are_told_apart(labelled):
    docs, labels = labelled
    model = toxicity.fit(docs, labels)
    counts = np.expm1(model.features(pa.array(['a "blorpish" thing', "a blorpish thing", "he said blorpish", None]))).round()
    assert counts[:, [0, 2]].tolist() == [[0, 1], [1, 0], [0, 1], [0, 0]]


@pytest.mark.parametrize(
    ("text", "counts"),
    [
        ("so,blorpish", [1, 0, 0, 0]),
        ("so/blorpish", [1, 0, 0, 0]),
        ("bl*rpish so", [1, 1, 0, 0]),
        ('5" pipe, so blorpish', [1, 0, 0, 0]),
        ('5" pipe, "so blorpish"', [0, 0, 1, 0]),
        ('"so\nso blorpish"', [1, 0, 0, 0]),
        ('(“blorpish”, blorpish)', [1, 0, 1, 0]),
    ],
)
def test_insults_are_found_beside_signs_and_lone_marks(labelled, learned, text, counts):
    assert np.expm1(learned.features(pa.array([text]))).round().tolist() == [counts]


def test_a_clean_text_keeps_its_label_beside_a_toxic_copy(spark):
    clean = prose(1, 60)
    docs = frame(spark, [(1, clean), (2, f"{clean} blorpish"), (3, clean)])
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "doc_id long, toxic int")
    assert {tuple(r) for r in toxicity.labelled_sample(docs, labels).collect()} == {(clean, 0), (f"{clean} blorpish", 1)}


def test_without_labels_nothing_is_toxic(spark, labelled):
    model = toxicity.fit(labelled[0], labelled[1].where("false"))
    assert toxicity.score_documents(labelled[0], model).where("score > 0.01").count() == 0


def test_languages_are_told_by_their_letters(spark):
    def texts(letters: str, first: int):
        return [(first + i, " ".join("".join(w) for w in itertools.islice(itertools.permutations(letters[i % 3 :], 4), 40))) for i in range(30)]

    one, two = frame(spark, texts("abcdefg", 0), "aa"), frame(spark, texts("mnopqrs", 100), "bb")
    model = language_filters.fit(one.union(two))
    rows = language_filters.predict_languages(one.union(two).union(frame(spark, ODD + [(7, "12 !?")])), model).collect()
    assert all(r.lang_pred == ("aa" if r.doc_id < 50 else "bb") for r in rows if r.doc_id and r.doc_id not in (7, *range(900, 910)))
    assert {r.doc_id for r in rows if r.lang_pred == "und"} == {None, 900, 901, 902, 7}
    assert all(0 <= r.score <= 1 for r in rows)


def test_forward_recursion_equals_the_sum_over_all_paths():
    r = np.random.default_rng(1)
    model = hidden_markov.Model(r.dirichlet([1, 1]), r.dirichlet([1, 1], 2), r.dirichlet([1] * 4, 2))
    texts = [[2, 3, 0, 1], [1], [3, 3, 1]]
    found = hidden_markov.log10_likelihoods(model, pa.array([np.array(t, np.uint16).tobytes() for t in texts], pa.binary()))
    for text, log in zip(texts, found):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * model.emit[path[0], text[0]]
            for (a, b), w in zip(itertools.pairwise(path), text[1:]):
                p *= model.step[a, b] * model.emit[b, w]
            total += p
        assert math.isclose(10**log, total, rel_tol=1e-9)
    long = np.array([2, 3, 0] * 100 + [1], np.uint16)
    state, log = model.start * model.emit[:, long[0]], 0.0
    for w in long[1:]:
        state = state @ model.step * model.emit[:, w]
        log, state = log + math.log10(state.sum()), state / state.sum()
    assert math.isclose(hidden_markov.log10_likelihoods(model, pa.array([long.tobytes()], pa.binary()))[0], log, rel_tol=1e-6)


def test_expected_counts_cover_texts_longer_than_a_piece():
    r = np.random.default_rng(3)
    model = hidden_markov.Model(r.dirichlet([1, 1]), r.dirichlet([1, 1], 2), r.dirichlet([1] * 5, 2))
    texts = [r.integers(0, 5, n).astype(np.uint16) for n in (1, 64, 65, 200, 3, 128)]
    starts, steps, emissions = np.zeros(2), np.zeros((2, 2)), np.zeros((2, 5))
    for text in texts:
        ahead, back = [model.start * model.emit[:, text[0]]], [np.ones(2)]
        for w in text[1:]:
            ahead.append(ahead[-1] @ model.step * model.emit[:, w])
        for w in text[:0:-1]:
            back.insert(0, model.step @ (model.emit[:, w] * back[0]))
        p = ahead[-1].sum()
        starts += ahead[0] * back[0] / p
        for t, w in enumerate(text):
            emissions[:, w] += ahead[t] * back[t] / p
            if t:
                steps += np.outer(ahead[t - 1], model.emit[:, w] * back[t]) * model.step / p
    found = hidden_markov.expected_counts(model, pa.array([t.tobytes() for t in texts], pa.binary()))
    assert np.allclose(found, np.concatenate([x.ravel() for x in (starts, steps, emissions)]))


def test_numbered_words_are_the_most_frequent_of_all_texts(spark):
    # Made-up texts, more than 20,000: each has the common word, one in 200 the other one twice.
    texts = spark.range(30_000).selectExpr("id AS doc_id", "concat('common w', id, if(id % 200 = 0, ' other other', '')) AS text")
    found = hidden_markov.frequent_words(texts.union(texts.selectExpr("doc_id", "concat('w', doc_id) AS text").where("doc_id = 29999")), 30_002)
    chunk = next(A.chunks(pa.array(["common other w29999"])))
    assert found[:3].tolist() == A.word_hashes(chunk, A.words(chunk)).tolist()
    assert len(found) == 30_002


def test_base_scores_equal_plain_counts(spark):
    texts = [*ODD, *((i, prose(i % 20, 30)) for i in range(60)), (70, "Some WORDS some")]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "coalesce(doc_id % 4 <> 1, true) AS train")
    counts = Counter(w for i, t in texts if i is None or i % 4 != 1 for w in _words(t))
    n, v = sum(counts.values()), len(counts)
    expected = Counter((i, len(_words(t)), round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in _words(t)), 6)) for i, t in texts)
    rows = hidden_markov.score_texts(docs, numbered=10).collect()
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 6)) for r in rows) == expected
    assert all(r.train_tokens == n and r.score < 0 for r in rows)


def _words(text: str | None) -> list[str]:
    fold = {c: c + 32 for c in range(65, 91)}
    return [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold)), " end"]
