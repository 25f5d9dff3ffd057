"""Collocations and count automata against plain counters. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dwellgrid.llm import collocations as module
from dwellgrid.llm.automata import CountAutomaton, summed, union
from dwellgrid.llm.collocations import collocations


def matrix(phrases, width=5):
    rows = np.zeros((len(phrases), width), np.uint64)
    for row, phrase in zip(rows, phrases):
        row[: len(phrase)] = phrase
    return rows


def test_automata_count_like_counters():
    rng = np.random.default_rng(0)
    phrase = lambda: tuple(rng.integers(1, 5, rng.integers(1, 6)).tolist())
    for _ in range(100):
        counters = [Counter(phrase() for _ in range(rng.integers(0, 60))) for _ in range(3)]
        automata = []
        for counter in counters:
            built = CountAutomaton.build(*summed(matrix(list(counter)), np.array(list(counter.values()), np.uint64)))
            automata.append(CountAutomaton.from_bytes(built.to_bytes()))
            phrases, counts = automata[-1].phrases()
            assert dict(zip(map(tuple, phrases.tolist()), counts.tolist())) == {p + (0,) * (5 - len(p)): n for p, n in counter.items()}
        total = {p: n for p, n in sum(counters, Counter()).items() if n >= 2}
        asked = [phrase() for _ in range(200)]
        assert union(automata, 2).compose(matrix(asked)).tolist() == [total.get(p, 0) for p in asked]


def test_equal_states_are_shared():
    # Many first words, each followed by the same word as often.
    phrases = matrix([(n, 7) for n in range(1, 1000)])
    automaton = CountAutomaton.build(phrases, np.full(999, 3, np.uint64))
    assert len(automaton.arcs[0]) == 999 and len(automaton.arcs[1]) == 1


def brute(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, count in counts.items():
        often = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i : i + k] for p in often for k in range(2, len(p)) for i in range(len(p) - k + 1) if often[p] >= count[p[i : i + k]]}
        scored = []
        for phrase in often.keys() - inside:
            a = often[phrase]
            score, k = min((1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("shard, top", [(2_000_000, 2000), (50, 40)])
def test_collocations_equal_brute_force(spark, monkeypatch, shard, top):
    monkeypatch.setattr(module, "SHARD_PHRASES", shard)
    monkeypatch.setattr(module, "SLICE_BYTES", 2000)
    rng = np.random.default_rng(2)
    words = ["New", "york", "City", "ärger", "ÄRGER", "漢字", "x", "\x0bof", "the\t", "end.", "so,", "a;b", "\n"]
    share = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(0, 60), p=share / share.sum())) for _ in range(400)]
    # Null and empty texts, a null language, one word over and over, repeated rows, and a column named like a result.
    rows = [(["en", "de", None][n % 3], text, n) for n, text in enumerate([None, "", " ", "ha " * 5000, *texts, *texts[:20]])]
    docs = spark.createDataFrame(rows, "lang string, text string, rank int").repartition(3)
    got = sorted(tuple(r) for r in collocations(docs, least=10, top=top).collect())
    assert got == brute([r[:2] for r in rows], 10, top) and len(got) > 60
    assert collocations(docs.limit(0)).count() == 0


def test_words_are_handed_over_once_for_many_slices():
    counts = [module.pa.RecordBatch.from_pydict({"label": [1, 2], "lang": ["en", "en"], "word": ["a", "b"], "n": [n, 1]}) for n in range(5)]
    (batch,) = module._summed_words(counts)
    assert sorted(batch.to_pylist(), key=lambda r: r["label"]) == [{"label": 1, "lang": "en", "word": "a", "n": 10}, {"label": 2, "lang": "en", "word": "b", "n": 5}]


def test_only_asked_words_are_spelled(spark):
    # Made-up texts: 300 frequent words that stand alone, and one phrase.
    text = " ".join(f"w{n}." for n in range(300)) + " new york."
    docs = spark.createDataFrame([("en", text)] * 12, "lang string, text string")
    words, seed = module.count_words(docs, 10, 4)
    assert "word" not in words.columns
    assert sorted((r.whole, r.n) for r in words.collect()) == [(False, 12)] * 302 + [(True, 12 * 302)]
    labels = module._labels("en", ["new", "york"], seed).view(np.int64).tolist()
    asked = module._filter(spark.createDataFrame([(label,) for label in labels], "label long"))
    spelled = module.spell_words(docs, seed, asked).where(module.F.col("label").isin(labels))
    assert {r.word for r in spelled.collect()} == {"new", "york"}
    assert module.spell_words(docs, seed, asked).select("word").distinct().count() < 10


def test_words_that_share_a_label_are_told_apart():
    count = lambda second, lang, n: module._word_counts(np.array([[7, second, 0]], np.uint64), np.array([n]), [lang], 1)
    total = lambda *counts: module._total_counts(module.pa.Table.from_batches(counts), 10).to_pylist()
    row = {"label": 7, "lang": "en", "whole": False, "n": 12, "shared": False}
    assert total(count(3, "en", 5), count(3, "en", 7)) == [row]
    assert total(count(3, "en", 5), count(5, "en", 7)) == [row | {"shared": True}]
    assert total(count(3, "en", 5), count(3, "en", 4)) == []
