"""Toxicity: severity grades by cumulative-link ordinal regression.

The chance that a text's grade is at most k is ``sigmoid(threshold[k] - w . x)``:
one set of weights for all grades, and ordered thresholds between them. Features
are the words of a text and the beginnings of its words, so that inflected and
joined forms count too; only those that go with a grade in the labelled rows are
kept. The model is fitted on a bounded sample and applied to every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from silvertide.llm.text import spaced_words, utf8

_STEMS = (4, 5, 6)  # bytes of a word's beginning that count as a feature


def features(text: bytes | None) -> set[bytes]:
    """Words, and beginnings of words marked by a star."""
    words = set(spaced_words(text).split())
    return words.union(*({w[:n] + b"*" for w in words if len(w) > n} for n in _STEMS))


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[bytes, float]
    thresholds: tuple[float, ...]

    def expected(self, texts: list[bytes | None]) -> np.ndarray:
        """Expected grade, from 0 to the number of thresholds."""
        known = self.weights.keys()
        score = np.array([sum(map(self.weights.__getitem__, known & features(t))) for t in texts])
        return _sigmoid(score[:, None] - np.array(self.thresholds)).sum(axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def select_features(found: list[set[bytes]], marked: np.ndarray, at_most: int = 5000, least_z: float = 4.0) -> dict[bytes, int]:
    """Features that stand in marked texts more often than chance explains (by the z
    score of the difference), the strongest first, with their numbers."""
    inside, everywhere = Counter(), Counter()
    for own, is_marked in zip(found, marked):
        everywhere.update(own)
        if is_marked:
            inside.update(own)
    share = marked.mean() if len(marked) else 0
    z = {f: (n - everywhere[f] * share) / (everywhere[f] * share * (1 - share)) ** 0.5 for f, n in inside.items()} if 0 < share < 1 else {}
    strong = sorted((f for f, value in z.items() if value >= least_z), key=lambda f: (-z[f], f))[:at_most]
    return {f: i for i, f in enumerate(strong)}


def severity_from_marks(found: list[set[bytes]], marked: np.ndarray, chosen: dict[bytes, int], grades: int = 3) -> np.ndarray:
    """Grades for texts that are only marked as toxic or not: 0 if not marked, else 1
    to ``grades`` by how many of the chosen features stand in the text, in equal shares."""
    strength = np.array([len(own & chosen.keys()) for own in found])
    cuts = np.quantile(strength[marked], np.arange(1, grades) / grades) if marked.any() else np.zeros(grades - 1)
    return np.where(marked, 1 + (strength[:, None] > cuts).sum(axis=1), 0)


def fit(found: list[set[bytes]], grade: np.ndarray, chosen: dict[bytes, int], steps: int = 300, rate: float = 0.1,
        ridge: float = 1e-3) -> SeverityModel:
    """Maximum likelihood by Adam over whole passes; thresholds are the first plus
    positive gaps, which keeps them in order. Without features or with one grade
    alone, every text gets the same expected grade."""
    rows, columns = (np.array(x, np.int64) for x in zip(*((i, chosen[f]) for i, own in enumerate(found) for f in own & chosen.keys()))
                     ) if chosen else (np.empty(0, np.int64),) * 2
    levels = int(grade.max(initial=0)) or 1
    n, size = max(1, len(found)), len(chosen)
    state = np.concatenate((np.zeros(size + 1), np.zeros(levels - 1)))  # weights, first threshold, log gaps
    mean, square = np.zeros_like(state), np.zeros_like(state)
    bounds = np.arange(levels + 1)
    for step in range(1, steps + 1):
        weights, first, gaps = state[:size], state[size], np.exp(state[size + 1:])
        thresholds = first + np.concatenate(([0.0], np.cumsum(gaps)))
        score = np.bincount(rows, weights[columns], len(found))
        upper = _sigmoid(np.column_stack((thresholds - score[:, None], np.full(len(found), 30.0))))
        lower = np.column_stack((np.zeros(len(found)), upper[:, :-1]))
        own = bounds == grade[:, None]
        chance = np.maximum((own * (upper - lower)).sum(axis=1), 1e-9)
        slope = upper * (1 - upper)
        slope[:, -1] = 0
        by_threshold = (own[:, :-1] * slope[:, :-1] - own[:, 1:] * slope[:, :-1]) / chance[:, None]
        gradient = np.empty_like(state)
        total = -by_threshold.sum(axis=1)
        gradient[:size] = -np.bincount(columns, total[rows], size)[:size] / n + ridge * weights
        each = -by_threshold.sum(axis=0) / n
        gradient[size] = each.sum()
        gradient[size + 1:] = np.cumsum(each[::-1])[::-1][1:] * gaps
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        state = state - rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    thresholds = state[size] + np.concatenate(([0.0], np.cumsum(np.exp(state[size + 1:]))))
    return SeverityModel({f: float(state[i]) for f, i in chosen.items()}, tuple(thresholds.tolist()))


def train(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> SeverityModel:
    """Fits a model on up to ``sample`` labelled documents, half of them toxic where
    there are enough. ``labels`` has doc_id and toxic (0 or 1); null labels, ids and
    texts are left out. The sample depends on the ids alone."""
    known = labels.select("doc_id", F.col("toxic").cast("boolean").alias("toxic")).dropna().distinct()
    half = [known.filter(F.col("toxic") == mark).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for mark in (True, False)]
    texts = documents.select("doc_id", utf8("text").alias("text")).join(
        F.broadcast(half[0].union(half[1])), "doc_id").dropna()
    found, marks = [], []
    for row in texts.toLocalIterator():
        found.append(features(bytes(row["text"])))
        marks.append(row["toxic"])
    marked = np.array(marks, bool)
    chosen = select_features(found, marked)
    return fit(found, severity_from_marks(found, marked, chosen), chosen)


def expected_severity(text: Column, model: SeverityModel) -> Column:
    """Expected grade of every text; null and empty texts get that of a text without
    any feature."""
    @F.arrow_udf("double")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(np.concatenate([model.expected([t.as_py()]) for t in batch]) if len(batch) else np.empty(0))

    return apply(utf8(text))
