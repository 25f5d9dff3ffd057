"""Toxic spans by a linear-chain conditional random field, and document scores from its marginals.

Labels say which documents are toxic, not which words. Words that toxic
documents hold far more often than clean ones label the tokens; the field then
learns how much such a word, and its neighbours, say about toxicity.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on, and characters of the longest one; both bound what the driver reads.
SAMPLE_DOCS = 8_000
SAMPLE_CHARS = 40_000
#: Stretches of the sample's tokens that the field's few weights are fitted on.
FIELD_STRETCHES = 4_000
#: Log odds at which a word counts as a sign of toxicity, and the upper ends of the levels above it.
_SIGN = 1.2
_LEVELS = np.array([2.0, 3.0, 4.0])
_PREFIX = range(4, 10)
_TRIM = ".,;:!?*%&$#|\"'()[]<>-"
_TOKEN = re.compile(r"\S+")


@dataclass(frozen=True)
class ToxicityModel:
    """``levels`` of whole words ("word$") and word beginnings; weights of the field; weights of the document score."""

    levels: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray
    document: np.ndarray


def _units(word: str) -> list[str]:
    return [word[:n] for n in _PREFIX if n <= len(word)] + [word + "$"]


def _learn_levels(texts: list[str], toxic: np.ndarray) -> dict[str, int]:
    """Signs of toxicity among words and word beginnings, by the log odds of the documents that hold them."""
    counts = (Counter(), Counter())
    for text, label in zip(texts, toxic):
        words = {w.strip(_TRIM) for w in text.lower().split()}
        counts[int(label)].update({u for w in words if w for u in _units(w)})
    n, m = int(toxic.sum()), int((~toxic).sum())
    least = max(3, n // 100)
    levels = {}
    for unit, seen in counts[1].items():
        if seen >= least:
            odds = math.log((seen + 0.5) / (n + 1)) - math.log((counts[0][unit] + 0.5) / (m + 1))
            if odds >= _SIGN:
                levels[unit] = 1 + int(np.searchsorted(_LEVELS, odds))
    return levels


class _Reader(dict):
    """Level of each word as written, remembered from its first sight on."""

    def __init__(self, levels: dict[str, int]):
        super().__init__()
        self.levels = levels

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        bare = word.strip(_TRIM)
        level = self[word] = max((self.levels.get(u, 0) for u in _units(bare)), default=0) if bare else 0
        return level

    def read(self, text: str | None) -> np.ndarray:
        words = text.lower().split() if text else []
        return np.fromiter(map(self.__getitem__, words), np.int8, len(words))


def _steps(emission: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """For each level, potentials from the last token's tag to this token's (0 clean, 1 toxic)."""
    return np.exp(transition)[None] * np.stack([np.ones_like(emission), np.exp(emission)], axis=1)[:, None, :]


def _fit_field(rows: list[np.ndarray], toxic: np.ndarray, rounds: int = 80) -> tuple[np.ndarray, np.ndarray]:
    """Maximum likelihood weights of the field, by gradient ascent over stretches of up to 64 tokens.

    A token is toxic if it is a sign in a toxic document.
    """
    size = 64
    pieces = [(r[k : k + size], t) for r, t in zip(rows, toxic) for k in range(0, len(r), size) if r[k : k + size].any()]
    plain = [(r[:size], t) for r, t in zip(rows, toxic) if len(r) and not r[:size].any()]
    pieces = pieces[:FIELD_STRETCHES] + plain[: FIELD_STRETCHES // 4]
    levels = np.zeros((size, len(pieces)), np.int64)
    real = np.zeros((size, len(pieces)), bool)
    for k, (row, _) in enumerate(pieces):
        levels[: len(row), k], real[: len(row), k] = row, True
    tags = (levels > 0) & np.array([t for _, t in pieces], bool)[None]
    n_levels = len(_LEVELS) + 2
    emission, transition = np.r_[-4.0, np.zeros(n_levels - 1)], np.zeros((2, 2))
    before = np.vstack([np.zeros((1, len(pieces)), bool), tags[:-1]])
    want_e = np.bincount(levels[tags & real], minlength=n_levels).astype(float)
    want_t = np.array([[((before == a) & (tags == b) & real).sum() for b in (0, 1)] for a in (0, 1)], float)
    speed = [np.zeros_like(emission), np.zeros_like(transition)]
    for step in range(rounds):
        moves = _steps(emission, transition)
        forward = np.zeros((size + 1, len(pieces), 2))
        forward[0, :, 0] = 1
        scale = np.ones((size, len(pieces)))
        for t in range(size):
            ahead = np.einsum("na,nab->nb", forward[t], moves[levels[t]])
            ahead = np.where(real[t][:, None], ahead, forward[t])
            scale[t] = ahead.sum(axis=1)
            forward[t + 1] = ahead / scale[t][:, None]
        back = np.ones((len(pieces), 2))
        got_e, got_t = np.zeros(n_levels), np.zeros((2, 2))
        for t in reversed(range(size)):
            both = forward[t][:, :, None] * moves[levels[t]] * back[:, None, :]
            both /= both.sum(axis=(1, 2), keepdims=True)
            both *= real[t][:, None, None]
            got_t += both.sum(axis=0)
            got_e += np.bincount(levels[t], both[:, :, 1].sum(axis=1), n_levels)
            back = np.where(real[t][:, None], np.einsum("nab,nb->na", moves[levels[t]], back), back)
            back /= back.sum(axis=1, keepdims=True)
        grad = [(want_e - got_e - 0.5 * emission), (want_t - got_t - 0.5 * transition)]
        for k, g in enumerate(grad):
            speed[k] = 0.8 * speed[k] + 0.2 * g / (np.abs(g).max() + 1e-9)
        emission = np.clip(emission + 0.3 * speed[0] * 0.98**step, -12, 12)
        transition = np.clip(transition + 0.3 * speed[1] * 0.98**step, -6, 6)
        transition[0, 0] = 0.0
    return emission, transition


def marginals(levels: np.ndarray, emission: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the signs in a text, and the probability of each to be toxic, from a forward and a backward pass.

    All tokens between two signs have the same potentials, so the passes cross
    them by a power of one matrix.
    """
    places = np.flatnonzero(levels)
    if not len(places):
        return places, np.zeros(0)
    moves = _steps(emission, transition)
    values, vectors = np.linalg.eig(moves[0])
    values = values / np.abs(values).max()
    inverse = np.linalg.inv(vectors)
    gaps = np.diff(np.r_[-1, places, len(levels)]) - 1
    cross = np.einsum("ab,nb,bc->nac", vectors, values[None] ** gaps[:, None], inverse)
    forward, ahead = np.array([1.0, 0.0]), np.zeros((len(places), 2))
    for k, place in enumerate(places):
        forward = forward @ cross[k] @ moves[levels[place]]
        forward = ahead[k] = forward / forward.sum()
    behind, toxic = cross[-1] @ np.ones(2), np.zeros(len(places))
    for k in reversed(range(len(places))):
        both = ahead[k] * behind
        toxic[k] = both[1] / both.sum()
        behind = cross[k] @ moves[levels[places[k]]] @ behind
        behind = behind / behind.sum()
    return places, toxic


def _features(levels: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """What a document's marginals come to: their sum, largest, and sum against the text's length."""
    total = toxic.sum()
    return np.array([1.0, np.log1p(total * 4), toxic.max(initial=0.0), np.log1p(100 * total / max(len(levels), 20)), math.log1p(len(levels)) / 10])


def _fit_document(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly drawn to zero."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * weights)
    return weights


def fit(texts: Iterable[str | None], toxic: Iterable[int]) -> ToxicityModel:
    """A model from texts and their labels (0 or 1). Without labels of both kinds, all its scores are close to 0."""
    texts, toxic = [t or "" for t in texts], np.array(list(toxic), bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel({}, np.zeros(len(_LEVELS) + 2), np.zeros((2, 2)), np.array([-30.0, 0, 0, 0, 0]))
    # Levels are learned from one half of the texts and used on the other, so that the weights see honest signs.
    half = np.arange(len(texts)) % 2 == 0
    rows: list[np.ndarray] = [np.zeros(0, np.int8)] * len(texts)
    for part in (half, ~half):
        reader = _Reader(_learn_levels([t for t, p in zip(texts, part) if p], toxic[part]))
        for k in np.flatnonzero(~part):
            rows[k] = reader.read(texts[k])
    emission, transition = _fit_field(rows, toxic)
    x = np.array([_features(r, marginals(r, emission, transition)[1]) for r in rows]).reshape(-1, 5)
    return ToxicityModel(_learn_levels(texts, toxic), emission, transition, _fit_document(x, toxic))


def fit_on(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """A model from ``SAMPLE_DOCS`` labelled documents, chosen by a hash of their ids.

    Documents without a label, or longer than ``SAMPLE_CHARS``, are not learned
    from. An empty table, or labels of one kind only, give a model without signs.
    """
    chosen = labels.where(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("labelled"))
    chosen = chosen.agg(F.max(toxic).alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE_DOCS)
    read = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("body")).where(F.length("body") <= SAMPLE_CHARS)
    sample = read.join(F.broadcast(chosen), F.col("id") == F.col("labelled")).select("id", "body", "label")
    rows = sample.limit(2 * SAMPLE_DOCS).toPandas().sort_values(["id", "body"])
    return fit(rows["body"], rows["label"])


def _spans(words: Iterable[tuple[int, int, int, float]]) -> list[tuple[int, int, float]]:
    """Start, end and probability of toxic stretches, from the number, start, end and probability of toxic words."""
    spans: list[tuple[int, int, float]] = []
    last = -2
    for number, start, end, probability in words:
        if number == last + 1:
            start, probability = spans[-1][0], max(spans.pop()[2], probability)
        spans.append((start, end, probability))
        last = number
    return spans


def score(text: str | Column, model: ToxicityModel) -> Column:
    """``score`` (0 to 1) and toxic ``spans`` of a text column, as a struct.

    A span of neighbouring toxic words has ``start`` and ``end`` in characters and
    the highest ``probability`` of its words, half or more. Null and empty texts get the score of a text without any sign.
    """

    @F.pandas_udf("score double, spans array<struct<start:int,end:int,probability:double>>")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = _Reader(model.levels)
        for texts in batches:
            scores, spans = [], []
            for body in texts:
                levels = reader.read(body)
                places, toxic = marginals(levels, model.emission, model.transition)
                scores.append(float(1 / (1 + np.exp(-np.clip(_features(levels, toxic) @ model.document, -30, 30)))))
                likely = {int(p): float(q) for p, q in zip(places, toxic) if q >= 0.5}
                found = enumerate(_TOKEN.finditer(body)) if likely else ()
                spans.append(_spans((k, m.start(), m.end(), likely[k]) for k, m in found if k in likely))
            yield pd.DataFrame({"score": scores, "spans": spans})

    return scored(text)
