"""Runs of words that repeat with a fixed period, found by seeds on diagonals.

A run of ``length`` words with period ``q`` equals itself ``q`` words further on.
That overlap of ``length - q`` words is a stretch on the diagonal of lag ``q``.
The index of all five-word grams, the shortest overlap that any run has, leaves
only words that recur in their document.  Runs of longer periods overlap in more
words, so for each doubling of the period an index of longer grams proposes pairs of
consecutive occurrences.  Grams longer than their lag make such a lag the smallest
period.  A pair is extended both ways, word by word, unless an earlier extension on
its lag already covered it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .fingerprints import mix

LEAST_WORDS, LEAST_TIMES = 6, 4
SEED = LEAST_WORDS - 1
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


class _Grams:
    """Fingerprints of word sequences of any length from one array of prefix sums."""

    def __init__(self, words: np.ndarray):
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(words))[:-1], out=self.sums[1:])
        self.inverses = _powers(pow(_BASE, -1, 2**64), len(words))

    def repeats(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts whose gram of ``size`` words occurs again, and the distance to its next start."""
        found = (self.sums[starts + size] - self.sums[starts]) * self.inverses[starts]
        order = np.argsort(found, kind="stable")
        same = found[order[1:]] == found[order[:-1]]
        first, second = starts[order[:-1][same]], starts[order[1:][same]]
        return first, second - first


def _matching(words: np.ndarray, at: int, lag: int) -> int:
    """How many words from ``at`` on equal the word ``lag`` further on, without a gap."""
    done, width = 0, 64
    while True:
        ahead = words[at + lag + done : at + lag + done + width]
        differ = np.flatnonzero(words[at + done : at + done + len(ahead)] != ahead)
        if len(differ):
            return done + int(differ[0])
        done += len(ahead)
        if len(ahead) < width:
            return done
        width *= 4


def find_runs(words: np.ndarray, documents: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (``start``, ``length``, ``period``) in an array of word numbers.

    ``documents`` numbers the document of each word.  Documents must be apart by a
    word that occurs nowhere else, so that no run crosses from one to the next.
    """
    if len(words) < LEAST_WORDS:
        return []
    grams = _Grams(words)
    starts, lags = grams.repeats(np.arange(len(words) - SEED + 1), SEED)
    inside = documents[starts] == documents[starts + lags]
    starts, lags = starts[inside], lags[inside]
    recurring = np.sort(starts)
    # how many grams from here on recur without a gap
    breaks = np.flatnonzero(np.diff(recurring, append=-1) != 1)
    lasting = recurring[breaks[np.searchsorted(breaks, np.arange(len(recurring)))]] - recurring + 1

    backwards, runs, period = words[::-1], [], 1
    while len(starts):
        covered: dict[int, int] = {}
        fit = (lags >= period) & (lags < 2 * period)
        starts, lags = starts[fit], lags[fit]
        order = np.lexsort((starts, lags))
        starts, lags = starts[order], lags[order]
        # neighbours on a diagonal belong to one stretch
        heads = (np.diff(starts, prepend=-2) != 1) | (np.diff(lags, prepend=0) != 0)
        for start, lag in zip(starts[heads].tolist(), lags[heads].tolist()):
            if start < covered.get(lag, 0):
                continue
            before = _matching(backwards, len(words) - start - lag, lag)
            after = _matching(words, start, lag)
            covered[lag] = start + after
            if before + after + lag >= max(LEAST_WORDS, LEAST_TIMES * lag):
                runs.append((start - before, before + after + lag, lag))
        period *= 2
        size = (LEAST_TIMES - 1) * period
        enough = lasting > size - SEED
        recurring, lasting = recurring[enough], lasting[enough]
        starts, lags = grams.repeats(_with_followers(recurring, 2 * period, len(words) - size), size) if len(recurring) else (recurring, recurring)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _with_followers(starts: np.ndarray, reach: int, last: int) -> np.ndarray:
    """``starts`` and all positions less than ``reach`` behind one of them, up to ``last``."""
    ends = np.append(np.flatnonzero(np.diff(starts) > 1), len(starts) - 1)
    tails = (starts[ends][:, None] + np.arange(1, reach)).ravel()
    return np.union1d(starts, tails[tails <= last])


def _numbered(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of several documents, a word of its own after each, and the document of each word."""
    numbers: dict[bytes, int] = defaultdict(count(len(texts)).__next__)
    parts = []
    for i, words in enumerate(texts):
        parts += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.array([i])]
    return np.concatenate(parts), np.repeat(np.arange(len(texts)), [len(words) + 1 for words in texts])


def _collapse(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    split = [text.split() for text in texts]
    words, documents = _numbered(split)
    begins = np.searchsorted(documents, np.arange(len(texts)))
    held: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for start, length, period in find_runs(words, documents):
        held[int(documents[start])].append((start - int(begins[documents[start]]), length, period))
    kept = list(split)
    for i, runs in held.items():
        stays = np.ones(len(split[i]), bool)
        for start, length, period in runs:
            stays[start + period : start + length] = False
        kept[i] = list(compress(split[i], stays))
    sizes = [len(held.get(i, ())) for i in range(len(texts))]
    flat = np.array([run for i in sorted(held) for run in held[i]], np.int64).reshape(-1, 3)
    runs = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], names=["start", "length", "period"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    joined = pa.array([b" ".join(words) for words in kept], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([ids, pa.array([len(words) for words in split], pa.int64()), pa.ListArray.from_arrays(offsets, runs), joined], names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the runs of every text and keep the first period of each.

    Words are separated by ASCII white space.  A run is a stretch of at least six
    words, and at least four times its smallest period, in which words one period
    apart are equal and which no neighbouring word extends.  ``docs`` needs ``doc_id``
    and ``text``; other columns are ignored.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``runs`` (``start`` from 0, ``length`` and ``period``, in
    this order) and ``text``, the words that no run repeats, joined by one blank.
    Null texts count as empty and have no runs.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]
            at = size = 0
            for i, text in enumerate(texts, 1):
                size += len(text)
                if size >= BLOCK_BYTES or i == len(texts):
                    yield _collapse(batch.column("doc_id").slice(at, i - at), texts[at:i])
                    at, size = i, 0

    schema = f"doc_id {id_type}, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
