"""Language identification: known words first, then ever shorter character n-grams.

Each word of a text votes with its log frequency in every language.  A word no
language has seen falls back to its 5-character runs, then to 4, 3, 2 and
single characters, until some language knows one of them.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .labelled import bounded_texts
from .subwords import blocks

UNDETERMINED = "und"
LONGEST = 5
# combining marks belong to the letters of many scripts; number signs are no letters
_WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*+")


def _pieces(word: str, length: int) -> list[str]:
    """The runs of ``length`` characters of a word with its edges marked, or its single characters."""
    if length == 1:
        return list(word)
    marked = f"<{word}>"
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language: one row of ``scores`` per known word or run of characters.

    ``words`` and ``grams[n]`` (runs of n characters) give the row of an entry.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[int, dict[str, int]]
    scores: np.ndarray

    def _fallback(self, word: str) -> list[int]:
        """Rows of the longest known runs of an unknown word."""
        for length in range(LONGEST, 0, -1):
            table = self.grams[length]
            hits = [table[p] for p in _pieces(word, length) if p in table]
            if hits:
                return hits
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the evidence, 0 to 1.

        ``und`` with score 0 if the text is null or has no letter, or nothing was
        learned.  Equal evidence goes to the first language by name.
        """
        counts: Counter[str] = Counter()
        for block in blocks(text or ""):
            counts.update(_WORD.findall(block.lower()))
        if not counts or not self.languages:
            return UNDETERMINED, 0.0
        known, rows, weights = self.words, [], []
        for word, n in counts.items():
            row = known.get(word)
            if row is not None:
                rows.append(row)
                weights.append(n)
            else:
                hits = self._fallback(word)
                rows += hits
                weights += [n / len(hits)] * len(hits) if hits else []
        total = np.array(weights, dtype=np.float32) @ self.scores[np.array(rows, dtype=np.int64)]
        evidence = np.exp((total - total.max()) / math.sqrt(counts.total()))
        best = int(total.argmax())
        return self.languages[best], float(evidence[best] / evidence.sum())

    def identify(self, text: Column) -> Column:
        """Column of (``lang_pred``, ``score``) for each text.

        Spark may repeat a deterministic function for every filter and output that uses it,
        each time in Python processes of their own.  This one is marked as not
        deterministic, so that each text is read once and each task holds the model once.
        """
        model = self

        @F.pandas_udf("lang_pred string, score double")
        def identified(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

        return identified.asNondeterministic()(text)


def _log_frequencies(counts: dict[str, Counter], languages: list[str], most: int, scores: list[np.ndarray]) -> dict[str, int]:
    """Append smoothed log frequencies to ``scores``, centred so that an entry as common everywhere adds nothing."""
    totals = np.array([counts[lang].total() + 1.0 for lang in languages])
    kept = sorted({entry for lang in languages for entry, n in counts[lang].most_common(most) if n > 1})
    table = {}
    for entry in kept:
        logs = np.log((np.array([counts[lang][entry] for lang in languages]) + 0.5) / totals)
        table[entry] = len(scores)
        scores.append((logs - logs.mean()).astype(np.float32))
    return table


def train(texts: list[str], labels: list[str], max_entries: int = 15_000) -> LanguageModel:
    """Count words and n-grams per language; each table keeps the ``max_entries`` most frequent of a language."""
    words: dict[str, Counter] = defaultdict(Counter)
    for text, label in zip(texts, labels):
        words[label].update(_WORD.findall(text.lower()))
    languages, grams, scores = sorted(words), {}, []
    for length in range(1, LONGEST + 1):
        pieces: dict[str, Counter] = defaultdict(Counter)
        for lang in languages:
            for word, n in words[lang].items():
                for piece in _pieces(word, length):
                    pieces[lang][piece] += min(n, 5)
        grams[length] = _log_frequencies(pieces, languages, max_entries, scores)
    known = _log_frequencies(words, languages, max_entries, scores)
    return LanguageModel(languages, known, grams, np.array(scores, dtype=np.float32).reshape(len(scores), len(languages)))


def fit_languages(labelled: DataFrame, max_rows: int = 6_000, max_chars: int = 16_000_000) -> LanguageModel:
    """Train on ``labelled`` (``key``, ``text``, ``chars``, ``label``: a language code); see ``bounded_texts`` for the bounds."""
    rows = bounded_texts(labelled, max_rows, max_chars)
    return train([r["text"] for r in rows], [r["label"] for r in rows])
