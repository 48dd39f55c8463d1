"""Document quality from learned subword vectors.

Every word, word pair and character n-gram of a text hashes to a learned
vector; a document is the average of its vectors, and a softmax layer turns it
into a score.  Training is stochastic gradient descent in NumPy over a bounded
sample of labelled documents; scoring runs in Spark tasks over whole texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import bounded_texts
from .subwords import blocks, feature_ids

BITS = 18
CHARACTERS = (2, 4)


@dataclass
class QualityModel:
    """A trained classifier: ``gains`` is each bucket's vector times the output layer.

    The average of vectors and the output layer are both linear, so their
    product per bucket gives the same score with one number to look up.
    """

    gains: np.ndarray
    bias: float

    def score_text(self, text: str | None) -> float:
        """Probability of the good class; a null, empty or blank text scores by the bias alone."""
        total, count = 0.0, 0
        for block in blocks(text or ""):
            ids = feature_ids(block, BITS, CHARACTERS)
            total += float(self.gains[ids].sum(dtype=np.float64))
            count += len(ids)
        margin = self.bias + total / max(count, 1)
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))

    def score(self, text: Column) -> Column:
        """Column form of ``score_text``."""
        model = self

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([model.score_text(t) for t in texts], dtype="float64")

        return scored(text)


def train(texts: list[str], labels: list[int], dimensions: int = 12, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Fit vectors and a two-class softmax; without examples of both classes the score is their share."""
    good = sum(labels)
    if not 0 < good < len(labels):
        share = (good + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << BITS, np.float32), float(np.log(share / (1 - share))))
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (1 << BITS, dimensions)).astype(np.float32)
    output = np.zeros((dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    examples = []
    for text in texts:
        ids, counts = np.unique(feature_ids(text, BITS, CHARACTERS), return_counts=True)
        examples.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    output += rng.normal(0, 0.3, output.shape).astype(np.float32)
    steps, done = epochs * len(examples), 0
    for _ in range(epochs):
        for i in rng.permutation(len(examples)):
            ids, weights = examples[i]
            hidden = weights @ vectors[ids]
            logits = hidden @ output + bias
            chances = np.exp(logits - logits.max())
            error = chances / chances.sum()
            error[labels[i]] -= 1
            step = np.float32(rate * (1 - done / steps))
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= step * np.float32(0.1) * error
            vectors[ids] -= (step * 20) * np.outer(weights, back)
            done += 1
    difference = output[:, 1] - output[:, 0]
    return QualityModel((vectors @ difference).astype(np.float32), float(bias[1] - bias[0]))


def fit_quality(labelled: DataFrame, max_rows: int = 6_000, max_chars: int = 20_000_000) -> QualityModel:
    """Train on ``labelled`` (``key``, ``text``, ``chars``, ``label`` 0 or 1); see ``bounded_texts`` for the bounds."""
    rows = bounded_texts(labelled, max_rows, max_chars)
    return train([r["text"] for r in rows], [int(r["label"]) for r in rows])
