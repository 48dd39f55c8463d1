"""Secrets in text: known patterns, and values that look like passwords where a credential is expected.

A pattern alone misses chosen passwords, and context alone flags harmless
words.  So each value that follows a credential name is priced: the least number
of guesses that would find it, taken over all ways to cut it into known words,
dates, repeats, runs along the keyboard and stretches to try by brute force.
Known words are those that open most guessing lists and those that many of the
documents use, so that prose after a credential name is not taken for a password.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "password")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# a run that is long enough holds exactly one match, so short runs need not be matched at all
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")
_CONTEXT = re.compile(r"""(?<![a-z])(?:password|passwd|passphrase|passcode|pwd|secret|token|api[_-]?key|credential)s?["']?[ \t]*(?::=|=>|[:=]|[ \t]is[ \t])[ \t]*(?:"([^"\n]{6,})"|'([^'\n]{6,})'|([^\s"'<>]{6,}))""", re.I | re.A)
#: Longer values are priced in pieces of so many characters.
PIECE = 128
_NAMES = ("passw", "passp", "passc", "pwd", "secret", "token", "api", "credential")

# words that open most guessing lists, most frequent first
COMMON_WORDS = (
    "password qwerty dragon baseball football letmein monkey master shadow superman michael jennifer hunter jordan "
    "harley ranger buster soccer hockey killer george andrew charlie thomas robert daniel access love summer "
    "winter spring autumn welcome admin login hello secret freedom whatever trustno ninja mustang sunshine princess "
    "flower cookie ginger pepper cheese computer internet batman starwars pokemon matrix phoenix silver golden orange "
    "purple yellow green blue red black white happy lucky angel tiger eagle falcon wolf bear lion test user root guest "
    "default changeme example sample token pass key temp demo hidden value none null true false string required "
    "your here insert enter the and for with this that from have not you are"
).split()
LONGEST_WORD = 24
_WORD = re.compile(r"[^\W\d_]{3,}")


#: Values whose cost is remembered with a list of words.
REMEMBERED = 10_000


class Ranks(dict):
    """Words in lower case with their places in a guessing list, from 1, and the costs found with them."""

    def __init__(self, *words):
        super().__init__(*words)
        self.costs: dict[str, float] = {}


_RANKS = Ranks({word: i + 1 for i, word in enumerate(COMMON_WORDS)})
_PLAIN = str.maketrans("@430157$!", "aaeoistsi")
_KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv5tgb6yhn7ujm8ik")
_DATE = re.compile(r"(?:(?:19|20)\d\d([-/._]?)(?:0?[1-9]|1[0-2])\1(?:[12]\d|3[01]|0?[1-9])|(?:[12]\d|3[01]|0?[1-9])([-/._]?)(?:0?[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d)")


def _segments(value: str, ranks: Ranks):
    """All cheap ways to guess a piece of ``value``: (start, end, log10 of its guesses)."""
    low, n = value.lower(), len(value)
    plain = low.translate(_PLAIN)
    if len(low) != n:  # a few capitals have a longer small form
        low = plain = value
    for i in range(n):
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            rank = ranks.get(low[i:j]) or 2 * ranks.get(plain[i:j], 0)
            if rank:
                piece = value[i:j]
                cases = 1 if piece == low[i:j] else 2 if piece in (piece.capitalize(), piece.upper()) else 2 ** (j - i)
                yield i, j, math.log10(rank * cases + 1)
        date = _DATE.match(value, i)
        if date:
            yield i, date.end(), math.log10(365 * 120 if date.end() - i > 4 else 120)
        for size in range(1, (n - i) // 2 + 1):
            times = 1
            while low.startswith(low[i : i + size], i + times * size):
                times += 1
            if times > 1 and times * size > 2:
                yield i, i + times * size, size * math.log10(30) + math.log10(times)
        for row in _KEYBOARD:
            for keys in (row, row[::-1]):
                at, j = keys.find(low[i]), i
                while at >= 0 and j < n and at + j - i < len(keys) and keys[at + j - i] == low[j]:
                    j += 1
                if j - i >= 3:
                    yield i, j, math.log10(len(_KEYBOARD) * 40 * (j - i))


def guess_cost(value: str, ranks: Ranks = _RANKS) -> float:
    """Log10 of the fewest guesses that find ``value``, by dynamic programming over its segmentations.

    Each further piece costs a factor for its place among the others, so that many
    small pieces are not cheaper than one long search.
    """
    kinds = ((str.isdigit, 10), (str.islower, 26), (str.isupper, 26))
    alphabet = sum(size for test, size in kinds if any(map(test, value))) + 33 * any(not c.isalnum() for c in value)
    per_character = math.log10(max(10, alphabet))
    ends: list[list[tuple[int, float]]] = [[] for _ in range(len(value) + 1)]
    for start, end, cost in _segments(value, ranks):
        ends[end].append((start, cost))
    best = [0.0] + [math.inf] * len(value)
    for end in range(1, len(value) + 1):
        best[end] = best[end - 1] + per_character
        for start, cost in ends[end]:
            best[end] = min(best[end], best[start] + cost + (math.log10(2) if start else 0))
    return best[-1]


def _known_cost(value: str, ranks: Ranks) -> float:
    """``guess_cost``, worked out once for values that occur again; forgotten with the list of words."""
    cost = ranks.costs.get(value)
    if cost is None:
        if len(ranks.costs) >= REMEMBERED:
            ranks.costs.clear()
        cost = ranks.costs[value] = guess_cost(value, ranks)
    return cost


def value_cost(value: str, ranks: Ranks = _RANKS) -> float:
    """``guess_cost`` of a value of any length: that of its costliest piece, as the whole takes no fewer guesses."""
    return max(_known_cost(value[at : at + PIECE], ranks) for at in range(0, len(value), PIECE))


def find_secrets(text: str | None, least_cost: float = 10.0, ranks: Ranks = _RANKS) -> list[tuple[str, int, int]]:
    """All secrets of a text as (kind, start, end) in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` are pattern matches: an assigned value of 12
    characters or more, an access key id, a long hexadecimal run.  ``password`` is a
    value after a credential name that takes ``10 ** least_cost`` guesses or more.
    Spans of different kinds may overlap.
    """
    if not text:
        return []
    found = [("access", *m.span()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    low = text.lower()
    if any(name in low for name in _NAMES):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
        for match in _CONTEXT.finditer(text):
            if value_cost(match[match.lastindex], ranks) >= least_cost:
                found.append(("password", *match.span(match.lastindex)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _words_outside_values(text: str) -> set[str]:
    """Words of a text in lower case, without what follows credential names: a leaked password is no common word."""
    low = text.lower()
    if any(name in low for name in _NAMES):
        low = _CONTEXT.sub(" ", low)
    return set(_WORD.findall(low))


def word_ranks(texts: DataFrame, least_texts: int = 5, max_words: int = 100_000) -> Ranks:
    """Words that at least ``least_texts`` of the texts (column ``text``) use, ranked by their number, after the usual guesses.

    The list goes to every task, so it holds ``max_words`` words at most: if more
    qualify, those in twice as many texts are asked for, and so on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(_words_outside_values(text.as_py() or ""))
                if len(counts) > 500_000:
                    yield counted()
                    counts.clear()
        yield counted()

    found = texts.select("text").mapInArrow(count, "word string, n long").where(F.length("word") <= LONGEST_WORD)
    common = found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_texts).persist()
    try:
        doublings = F.floor(F.log2(F.col("n") / least_texts))
        sizes = {r["doublings"]: r["count"] for r in common.groupBy(doublings.alias("doublings")).count().collect()}
        least = next(d for d in range(max(sizes, default=0) + 2) if sum(size for at, size in sizes.items() if at >= d) <= max_words)
        rows = common.where(doublings >= least).collect()
    finally:
        common.unpersist()
    ranked = [r["word"] for r in sorted(rows, key=lambda r: (-r["n"], r["word"]))]
    return Ranks({word: i + 1 for i, word in enumerate(ranked)} | _RANKS)


def secret_spans(text: Column, least_cost: float = 10.0, ranks: Ranks = _RANKS) -> Column:
    """Column form of ``find_secrets``: an array of (``kind``, ``start``, ``end``), empty for null texts."""

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, least_cost, ranks)] for t in texts], dtype=object)

    return found(text)


def _masked(text: str | None, mark: str, least_cost: float, ranks: Ranks) -> str | None:
    spans, parts, at = find_secrets(text, least_cost, ranks), [], 0
    if not spans:
        return text
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(text: Column, mark: str = "[secret]", least_cost: float = 10.0, ranks: Ranks = _RANKS) -> Column:
    """The text with every secret replaced by ``mark``; overlapping spans become one mark, null stays null."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return pd.Series([_masked(t, mark, least_cost, ranks) for t in texts], dtype=object)

    return masked(text)
