"""Removal of word passages that occur more than once, by prefix-partitioned suffixes.

Two suffixes of the corpus meet in a node at least ``window`` words deep exactly
when a passage of ``window`` words repeats.  The tree is never built whole.
Suffixes are grouped by a short prefix of a few words; a prefix that occurs once
cannot lead to a deep node and drops out at once.  Groups that are left get a
longer prefix, the whole stretch of text that hangs on one short prefix, and
only where those still differ do single suffixes go down to full depth.  So the
rows shuffled are a small part of all words, and a passage that fills a third of
the corpus is counted in every task before it is shuffled.

Prefixes stand for their 64-bit fingerprints.  They are taken at the smallest
fingerprint within each window, so that equal passages pick equal places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.session import stage_table

from .fingerprints import mix, run_hashes, word_hashes

SHORT_PREFIX = 12
_PLACES = np.random.default_rng(3).integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def stretches(text: str | None, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Split a text's windows into stretches that share one short prefix.

    Returns, per stretch, the prefix fingerprint, the fingerprint of all its
    windows, its first window and its number of windows.
    """
    words = word_hashes(_utf8(text))
    short = min(SHORT_PREFIX, window)
    prefixes, windows = run_hashes(words, short), run_hashes(words, window)
    if not len(windows):
        return prefixes[:0], prefixes[:0], np.zeros(0, np.int64), np.zeros(0, np.int64)
    spans = np.lib.stride_tricks.sliding_window_view(prefixes, window - short + 1)
    places = np.concatenate([spans[i : i + 65536].argmin(axis=1) + np.arange(i, min(i + 65536, len(spans))) for i in range(0, len(spans), 65536)])
    first = np.flatnonzero(np.diff(places, prepend=-1))
    counts = np.diff(first, append=len(windows))
    steps = np.arange(len(windows)) - np.repeat(first, counts)
    whole = np.add.reduceat(windows * _PLACES[steps % len(_PLACES)], first)
    return prefixes[places[first]], mix(whole ^ counts.astype(np.uint64)), first, counts


def _stretches(docs: DataFrame, window: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = [stretches(t.as_py(), window) for t in part.column("text")]
                keys = np.repeat(part.column("row_key").to_numpy(), [len(f[0]) for f in found])
                prefix, whole, first, counts = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, prefix.view(np.int64), whole.view(np.int64), first.astype(np.int32), counts.astype(np.int32))], names=["row_key", "prefix", "stretch", "first", "n"])

    return docs.select("row_key", "text").mapInArrow(run, "row_key long, prefix long, stretch long, first int, n int")


def _suffixes(docs: DataFrame, window: int) -> DataFrame:
    """Full-depth fingerprints of the single suffixes named in ``spans``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                keys, hashes, places = [], [], []
                for key, text, spans in zip(part.column("row_key").to_pylist(), part.column("text"), part.column("spans").to_pylist()):
                    at_words = np.unique(np.concatenate([np.arange(s["first"], s["first"] + s["n"]) for s in spans]))
                    hashes.append(run_hashes(word_hashes(_utf8(text.as_py())), window)[at_words])
                    places.append(at_words)
                    keys.append(np.full(len(at_words), key))
                if keys:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32))], names=["row_key", "suffix", "first"])

    return docs.select("row_key", "text", "spans").mapInArrow(run, "row_key long, suffix long, first int")


def _spans(rows: DataFrame) -> DataFrame:
    return rows.groupBy("row_key").agg(F.collect_list(F.struct("first", "n")).alias("spans"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """The windows of each text that start anywhere else too: ``row_key``, ``spans`` of (``first``, ``n``)."""
    rows = stage_table(_stretches(docs, window), "stretches")
    shared = rows.groupBy("prefix").agg(F.count("*").alias("times")).where("times > 1")
    rows = stage_table(rows.join(shared.select("prefix"), "prefix"), "stretches")
    place = F.struct("row_key", "first", "n")
    alike = rows.groupBy("prefix", "stretch").agg(F.count("*").alias("times"), F.min(place).alias("place"))
    whole = rows.join(alike.where("times > 1").select("prefix", "stretch"), ["prefix", "stretch"])
    # a stretch that occurs once may share windows with any other of its prefix, of which one copy each is enough
    differing = alike.groupBy("prefix").agg(F.min("times").alias("least")).where("least = 1")
    single = docs.join(_spans(alike.join(differing.select("prefix"), "prefix").select("place.*")), "row_key")
    suffixes = _suffixes(single, window)
    deep = suffixes.groupBy("suffix").agg(F.count("*").alias("times")).where("times > 1")
    repeated = suffixes.join(deep.select("suffix"), "suffix").select("row_key", "first", F.lit(1).alias("n"))
    return _spans(whole.select("row_key", "first", "n").union(repeated))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that occurs more than once.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words are
    split at ASCII white space and compared as they are.  All occurrences go, the
    first one too, and what is left is not searched again.  Returns one row per
    input row: ``doc_id``, ``text`` (the words left, joined by a blank), ``n_words``
    and ``n_removed``.  A null or empty text has no words.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    found = docs.join(repeated_windows(docs, window), "row_key", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, removed = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = _utf8(text.as_py()).split()
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                for span in spans.as_py() or []:
                    edges[span["first"]] += 1
                    edges[span["first"] + span["n"] + window - 1] -= 1
                keep = np.cumsum(edges)[:-1] == 0
                counts.append(len(words))
                removed.append(len(words) - int(keep.sum()))
                texts.append(b" ".join([words[i] for i in np.flatnonzero(keep)] if removed[-1] else words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return found.select("doc_id", "text", "spans").mapInArrow(run, f"doc_id {id_type}, text string, n_words long, n_removed long")
