"""Text quality as a ranking learned from preference pairs.

Every labelled good text is preferred to every labelled poor one. The
Bradley-Terry model gives each text a worth, linear in a few measures of the
whole text, such that the chance of winning a pair depends on the difference of
the two worths. Texts below a quantile of the labelled worths are poor: the
share of poor texts among the labels.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chairtime.llm import logistic
from chairtime.llm.batches import parts

#: Labelled texts that are learned from, chosen by a hash of their id.
LABELLED = 20_000
PAIRS = 100_000
#: The score at the border between poor and good texts.
BORDER = 0.3

_KINDS = np.full(256, 5)
for _kind, _signs in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n", b".,;:'\"?()-")
):
    _KINDS[list(_signs)] = _kind
_KINDS[128:] = 0


def measures(text: str | None) -> list[float]:
    """Shares of letters, capitals, digits, spaces, punctuation and other signs; length; variety and repetition of words and lines."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    words, lines = (text or "").split(), (text or "").split("\n")
    shares = np.bincount(_KINDS, np.bincount(data, minlength=256), 6) / max(1, len(data))
    ends = Counter(w[-1] for w in words)
    n = max(1, len(words))
    distinct = len(set(words))
    return [
        *shares.tolist(),
        np.log1p(len(data)),
        np.log1p(len(data) / n),
        np.log1p(distinct) / np.log1p(n),
        sum(a == b for a, b in zip(words, words[1:])) / n,
        sum(c for sign, c in ends.items() if not sign.isalnum() and sign not in ".,") / n,
        1 - len(set(lines)) / len(lines),
    ]


def measured(text: Column | str) -> Column:
    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in parts(batches):
            yield pa.array([measures(t.as_py()) for t in batch], pa.list_(pa.float64()))

    return measure(text)


@dataclass(frozen=True)
class Ranking:
    """``worth = (measures - middle) / spread @ weights``; ``border`` is the worth that scores ``BORDER``."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    border: float

    def worth(self, values: np.ndarray) -> np.ndarray:
        return np.clip((values - self.middle) / self.spread, -8, 8) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        above = np.clip(self.worth(values) - self.border, -30, 30)
        return 1 / (1 + (1 - BORDER) / BORDER * np.exp(-above))


def fit_pairs(values: np.ndarray, good: np.ndarray, pairs: int = PAIRS) -> Ranking:
    """Fit on random pairs; the border is still open. Without both kinds of labels every text scores above it."""
    middle, spread = np.zeros(values.shape[1]), np.ones(values.shape[1])
    if good.all() or not good.any():
        return Ranking(middle, spread, middle, -1.0)
    middle, spread = values.mean(0), values.std(0) + 1e-6
    x = np.clip((values - middle) / spread, -8, 8)
    rng = np.random.default_rng(0)
    won, lost = (rng.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    difference, none = x[won] - x[lost], np.zeros(x.shape[1])
    return Ranking(middle, spread, logistic.fit(difference, np.ones(pairs), none + 1e-3 * pairs, none), 0.0)


def border(worths: DataFrame) -> float:
    """The quantile of all ``worths`` (``worth``, ``label``) that leaves as many texts below as are labelled poor."""
    worths = worths.persist()
    try:
        poor = worths.agg(F.avg((F.col("label") != 1).cast("int"))).first()[0]
        below = worths.agg(F.percentile_approx("worth", F.lit(poor), 100_000)).first()[0]
        above = worths.where(F.col("worth") > below).agg(F.min("worth")).first()[0]
        return below if above is None else (below + above) / 2
    finally:
        worths.unpersist()


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, most: int) -> DataFrame:
    """``docs`` that have one of ``most`` labels, taken in order of a hash of their id."""
    chosen = labels.orderBy(F.xxhash64(id_col), id_col).limit(most)
    return docs.join(F.broadcast(chosen), id_col)


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str) -> Ranking:
    """Learn from ``labels`` (id, ``label`` 1 or 0).

    The weights come from at most ``LABELLED`` texts, the border from all that
    have a label. NULL labels and ids are passed over, and a repeated document or
    label counts as often as it comes. Without documents or without both labels
    every text is good.
    """
    sample = labelled_sample(docs.select(id_col, text_col), labels.where("label is not null"), id_col, LABELLED)
    rows = sample.select(id_col, measured(text_col).alias("values"), "label").collect()
    rows.sort(key=lambda r: (r[0], r["values"]))
    values = np.array([r["values"] for r in rows]).reshape(len(rows), len(measures("")))
    ranking = fit_pairs(values, np.array([r["label"] == 1 for r in rows], bool))
    if not ranking.weights.any():
        return ranking
    # Worths are shuffled to their labels, not texts.
    worths = docs.select(id_col, _of_texts(text_col, ranking.worth).alias("worth"))
    return replace(ranking, border=border(worths.join(labels.where("label is not null"), id_col).select("worth", "label")))


def _of_texts(text: Column | str, value: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in parts(batches):
            values = np.array([measures(t.as_py()) for t in batch]).reshape(len(batch), -1)
            yield pa.array(value(values) if len(batch) else [], pa.float64())

    return of(text)


def score(text: Column | str, ranking: Ranking) -> Column:
    """Quality from 0 to 1 of whole texts; good ones score ``BORDER`` or more. NULL counts as empty."""
    return _of_texts(text, ranking.score)
