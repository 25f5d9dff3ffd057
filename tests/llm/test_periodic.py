"""Periodic runs against a brute-force search. All texts are made up for the tests."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from dwellgrid.llm.periodic import run_digests, search_texts


def brute_runs(words):
    """Start, length and period of every run, by trying each distance."""
    bounds = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            first = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > first and at + period - first >= max(12, 2 * period):
                bounds.setdefault((first, at + period), period)
            at += 1
    return sorted(((a, b - a, p) for (a, b), p in bounds.items()), key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    drop = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in drop)


def test_runs_equal_brute_force():
    rng = np.random.default_rng(0)
    texts = ["", " ", "one", "\tTo\x0b\x0cand fro\n\n"]
    for number in range(2000):
        words = rng.integers(0, rng.integers(2, 5), rng.integers(1, 90)).astype(str).tolist()
        if number % 2:  # a passage over and over, from some word on
            start = int(rng.integers(len(words)))
            period = 1 + int(rng.integers(len(words) - start))
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(len(words))]
        texts.append(" \n".join(words + words[: number % 3 * 20]))
    for text, found in zip(texts, search_texts(pa.array(texts)).to_pylist()):
        runs = brute_runs(text.split())
        assert [tuple(r.values()) for r in found["runs"]] == runs
        assert found["collapsed"] == collapsed(text.split(), runs)


@pytest.mark.parametrize("passage, times", [(["well"], 300_000), (list("abc"), 100_000), ([str(n) for n in range(90_000)], 3)])
def test_very_long_texts(passage, times):
    found = search_texts(pa.array([" ".join(passage * times)])).to_pylist()[0]
    assert found["runs"] == [{"start": 0, "length": len(passage) * times, "period": len(passage)}]
    assert found["collapsed"] == " ".join(passage)


def test_digests_of_odd_rows(spark):
    # Repeated and null ids, columns named like results, and two runs of equal length.
    text = " ".join(["a b"] * 6 + ["-"] + ["c d e"] * 4)
    rows = [(1, text, "x"), (1, text, "y"), (None, None, "z"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    full = (1, 2, 0, 12, 2, 6000, digest("0,12,2\n13,12,3\n"), digest("a b - c d e"))
    none = lambda key: (key, 0, None, None, None, None, digest(""), digest(""))
    got = [tuple(r) for r in run_digests(docs).collect()]
    assert sorted(got, key=str) == sorted([full, full, none(None), none(3)], key=str)
    assert run_digests(docs.limit(0)).count() == 0
