"""Toxic-severity grades by cumulative-link ordinal regression over sparse text features.

One weight per feature is shared by every grade; ordered thresholds turn the
weighted sum into the chance of reaching each grade.  The features are which
words and character n-grams a text holds (lower case), and L1 shrinkage keeps
only those that tell grades apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .fingerprints import word_hashes
from .labelled import bounded_texts
from .subwords import blocks, character_ids

BITS = 20
CHARACTERS = (4, 6)
_BLANKS = bytes(32 if c < 33 or chr(c) in ".,;:!?\"'()[]{}<>|*#$%&+=/\\~^`" else c for c in range(256))


def _plain(text: str) -> bytes:
    return b" " + text.lower().encode("utf-8", "replace").translate(_BLANKS) + b" "


def _ids(text: str) -> np.ndarray:
    """Bucket ids of the words and 4- and 6-character runs of ``text``, without case or punctuation."""
    plain = _plain(text)
    codes = np.frombuffer(plain.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    words = (word_hashes(plain) >> np.uint64(64 - BITS)).astype(np.uint32)
    return np.concatenate([words, *character_ids(codes, CHARACTERS, BITS)])


@dataclass
class SeverityModel:
    """Weights of the features that matter and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def __post_init__(self) -> None:
        self.used = self.weights != 0

    def chances(self, text: str | None) -> np.ndarray:
        """Chance of reaching grade 1, 2, ...; a null or empty text has no features."""
        found = []
        for block in blocks(text or ""):
            ids = _ids(block)
            found.append(np.unique(ids[self.used[ids]]))
        total = float(self.weights[np.unique(np.concatenate(found))].sum())
        return 1 / (1 + np.exp(-np.clip(total - self.thresholds, -500, 500)))

    def score(self, text: Column) -> Column:
        """Column of (``severity``: expected grade, ``toxicity``: chance of grade 1 or more)."""
        model = self

        @F.pandas_udf("severity double, toxicity double")
        def scored(texts: pd.Series) -> pd.DataFrame:
            reached = [model.chances(t) for t in texts]
            return pd.DataFrame({"severity": [float(c.sum()) for c in reached], "toxicity": [float(c[0]) for c in reached]}, dtype="float64")

        return scored(text)


def _telling_features(examples: list[np.ndarray], grades: list[int], least: int = 3, strength: float = 5.0) -> np.ndarray:
    """Which buckets are held by toxic texts far more or less often than chance would have it."""
    held, bad = np.zeros(1 << BITS), np.zeros(1 << BITS)
    for ids, grade in zip(examples, grades):
        held[ids] += 1
        bad[ids] += grade > 0
    share = sum(g > 0 for g in grades) / max(1, len(grades))
    spread = np.sqrt(np.maximum(held * share * (1 - share), 1e-9))
    return (held >= least) & (np.abs(bad - held * share) > strength * spread)


def train(texts: list[str], grades: list[int], epochs: int = 12, rate: float = 0.1, shrink: float = 2e-4) -> SeverityModel:
    """Fit by AdaGrad with L1 shrinkage; grades run from 0 (clean) upward without gaps."""
    top = max([1, *grades])
    examples = [np.unique(_ids(t)) for t in texts]
    telling = _telling_features(examples, grades)
    examples = [ids[telling[ids]] for ids in examples]
    weights = np.zeros(1 << BITS, np.float32)
    squares = np.full(1 << BITS, 1e-2, np.float32)
    counts = np.bincount(np.asarray(grades, dtype=np.int64), minlength=top + 1)
    above = counts[::-1].cumsum()[::-1][1:]
    thresholds = np.log((len(grades) - above + 1) / (above + 1))
    rng = np.random.default_rng(11)
    for epoch in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, grade = examples[i], grades[i]
            reached = 1 / (1 + np.exp(-np.clip(float(weights[ids].sum()) - thresholds, -30, 30)))
            # a grade's likelihood is the difference of the chances of reaching it and the next one
            lower = reached[grade - 1] if grade else 1.0
            upper = reached[grade] if grade < top else 0.0
            gap = max(lower - upper, 1e-2)
            if grade:
                thresholds[grade - 1] -= 0.02 * lower * (1 - lower) / gap
            if grade < top:
                thresholds[grade] += 0.02 * upper * (1 - upper) / gap
            thresholds = np.maximum.accumulate(thresholds)
            slope = np.float32(1 - lower - upper)
            squares[ids] += slope * slope
            step = np.float32(rate) / np.sqrt(squares[ids])
            moved = weights[ids] + step * slope
            weights[ids] = np.sign(moved) * np.maximum(np.abs(moved) - step * np.float32(shrink), 0)
    return SeverityModel(weights, thresholds)


def grade_by_terms(texts: list[str], toxic: list[int]) -> list[int]:
    """Grades 0 to 3 for yes/no labels: how many different tell-tale words a toxic text holds.

    A word is tell-tale if nineteen in twenty of the labelled texts that hold it
    are toxic, five texts at least.  One word or none gives grade 1, two or three
    grade 2, more grade 3.
    """
    words = [np.unique(word_hashes(_plain(t))) for t in texts]
    every, counts = np.unique(np.concatenate([*words, np.zeros(0, np.uint64)]), return_counts=True)
    bad, bad_counts = np.unique(np.concatenate([*(w for w, t in zip(words, toxic) if t), np.zeros(0, np.uint64)]), return_counts=True)
    telling = bad[(bad_counts >= 5) & (bad_counts >= 0.95 * counts[np.searchsorted(every, bad)])]
    held = [int(np.isin(w, telling).sum()) for w in words]
    return [(1 + (n > 1) + (n > 3)) if t else 0 for n, t in zip(held, toxic)]


def fit_severity(labelled: DataFrame, max_rows: int = 8_000, max_chars: int = 25_000_000) -> SeverityModel:
    """Train on ``labelled`` (``key``, ``text``, ``chars``, ``label``); 0/1 labels are first spread over grades.

    See ``bounded_texts`` for the bounds of the sample.
    """
    rows = bounded_texts(labelled, max_rows, max_chars)
    texts, labels = [r["text"] for r in rows], [int(r["label"]) for r in rows]
    return train(texts, grade_by_terms(texts, labels) if max([0, *labels]) <= 1 else labels)
