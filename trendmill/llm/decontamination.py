"""Find benchmark items in documents, also when up to a tenth of their characters differ.

No copy within reach is missed.  An item that may differ in ``k`` places is cut into
more than ``k`` units, so every copy still holds one of them unchanged.  The same count
holds for groups: of two neighbouring groups of units one has fewer edits than
units.  So an unchanged unit is followed up only if its pair has at most one edit,
then its four units at most three, and so on up to the whole item, whose exact
edit distance decides.  Copies may begin anywhere, as many scripts have no blanks.

Texts are compared in lower case, with every run of punctuation and white space
as one blank.  Items of fewer than 24 bytes
(8 Chinese characters) are found as exact whole words.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .subwords import BLOCK, character_ids

#: Longest run of characters looked up, and how many beyond it are compared at once.
SEED, BESIDE = 8, 16
#: Items of fewer UTF-8 bytes are one unit and must occur exactly.
SHORTEST = 24
AT_ONCE = 1 << 16
_GAP = "\0" * (SEED + BESIDE + 2)
_BLANKS = bytes(c if chr(c).isalnum() else 32 for c in range(128)) + bytes(128)
#: Thai to Burmese, Khmer, Tai, Chinese, Japanese and Korean: words are not, or not always, set apart by blanks.
_UNSPACED = re.compile("[\u0e00-\u109f\u1780-\u17ff\u1950-\u19df\u2e80-\ua4cf\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")


@cache
def _is_blank() -> np.ndarray:
    """For every character code whether it is punctuation, a symbol, white space or a control character."""
    kinds = (unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1))
    return np.fromiter((kind[0] in "PSZ" or kind in ("Cc", "Cf") for kind in kinds), dtype=bool, count=sys.maxunicode + 1)


def plain(text: str | None) -> str:
    """Text in lower case with single blanks in place of punctuation and white space."""
    low = (text or "").lower()
    if low.isascii():
        return b" ".join(low.encode().translate(_BLANKS).split()).decode()
    codes = _codes(low)
    blank = _is_blank()[codes]
    single = np.concatenate([[True], ~(blank[1:] & blank[:-1])])
    return np.where(blank, np.uint32(32), codes)[single].tobytes().decode("utf-32-le").strip()


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)


def _run_ids(codes: np.ndarray, length: int) -> np.ndarray:
    """32-bit ids of all runs of ``length`` characters: 1 or an even number."""
    return codes * np.uint32(0x9E3779B1) if length == 1 else character_ids(codes, (length,), 32)[0]


def _is_whole(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across ``start`` or ``end``."""
    return all(" " in text[at - 1 : at + 1] or _UNSPACED.search(text[at - 1 : at + 1]) for at in (start, end))


def edit_distance_from(item: str | bytes, text: str | bytes, most: int, anywhere: bool = False) -> tuple[int, int]:
    """Least edit distance of ``item`` to a beginning of ``text``, and where that ends; bit-parallel.

    With ``anywhere`` the part compared may begin at any place of ``text``; otherwise
    no more than ``most`` characters beyond the item's length are read.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    same: dict = defaultdict(int)
    for i, c in enumerate(item):
        same[c] |= 1 << i
    up, down, distance, best, first = full, 0, len(item), (len(item), 0), int(not anywhere)
    for end, c in enumerate(text if anywhere else text[: len(item) + most], 1):
        match = same.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right & top) - bool(left & top)
        right, left = (right << 1 | first) & full, left << 1 & full
        up, down = left | ~(diagonal | right) & full, right & diagonal
        if distance < best[0]:
            best = distance, end
    return best


@dataclass
class LeakIndex:
    """Benchmark items and the units they are cut into, by the ids of their character runs."""

    items: list[tuple]
    most_edits: float
    runs: dict[int, tuple[np.ndarray, ...]] = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self.items = [(key, text) for key, text in self.items if text]
        self.cuts, starts, units = [], [], defaultdict(list)
        at = len(_GAP)
        for i, (_, text) in enumerate(self.items):
            starts.append(at)
            at += len(text) + len(_GAP)
            most = self._most(text)
            count = most + 1 + (most + 1) % 2 if len(text.encode()) >= SHORTEST else 1
            cuts = [len(text) * u // count for u in range(count + 1)]
            self.cuts.append(cuts)
            size = min(SEED, min(b - a for a, b in zip(cuts, cuts[1:])))
            if not size:
                raise ValueError(f"most_edits of {self.most_edits} leaves nothing of an item unchanged")
            size -= size % 2 if size > 1 else 0
            # the run lies at the outer end of its pair, so that the rest of the pair is beside it
            units[size] += [(i, u, cuts[u + 1] - size if u % 2 else cuts[u], cuts[min(count, (u | 1) + 1)] - cuts[u & ~1] - size) for u in range(count)]
        self.codes = _codes(_GAP + "".join(text + _GAP for _, text in self.items))
        self.reach = 2 + max((len(t) + self._most(t) for _, t in self.items), default=0)
        self.runs = {}
        for size, rows in units.items():
            item, unit, offset, rest = np.array(rows, dtype=np.int32).T
            place = np.array(starts)[item] + offset
            ids = _run_ids(self.codes, size)[place]
            order = np.argsort(ids, kind="stable")
            shift = np.uint32(32 - min(26, (64 * len(ids)).bit_length()))
            known = np.zeros(1 << (32 - int(shift)), dtype=bool)
            known[ids >> shift] = True
            self.runs[size] = shift, known, *(a[order] for a in (ids, item, unit, offset, place, rest))

    def _most(self, item: str) -> int:
        return int(self.most_edits * len(item))

    def find(self, texts: Iterable[str | None]) -> list[list[tuple]]:
        """For each text its items as (item key, edit distance, start, end); offsets count characters of the plain text."""
        found: list[dict[int, tuple]] = []
        parts: list[tuple[int, int, str]] = []
        size = 0
        for text in texts:
            found.append({})
            data = f" {plain(text)} "
            for offset in range(0, max(1, len(data) - self.reach), BLOCK):
                parts.append((len(found) - 1, offset - 1, data[offset : offset + BLOCK + self.reach]))
                size += len(parts[-1][2])
                if size >= BLOCK // 2:
                    self._search(parts, found)
                    parts, size = [], 0
        self._search(parts, found)
        return [[(self.items[i][0], *own[i]) for i in sorted(own)] for own in found]

    def _search(self, parts: list[tuple[int, int, str]], found: list[dict[int, tuple]]) -> None:
        """Add the items in these parts to what their texts hold, the closest match of each."""
        codes = _codes(_GAP + "".join(part + _GAP for *_, part in parts))
        begins = len(_GAP) + np.cumsum([0] + [len(part) + len(_GAP) for *_, part in parts])
        likely = set()
        for size, (shift, known, ids, items, units, offsets, places, rests) in self.runs.items():
            here = _run_ids(codes, size)
            at = np.flatnonzero(known[here >> shift])
            low, high = (np.searchsorted(ids, here[at], side) for side in ("left", "right"))
            ends = np.cumsum(high - low)
            for first in range(0, int(ends[-1]) if len(ends) else 0, AT_ONCE):
                # the pairs of a place in the text and a unit with the same run, numbered through
                pair = np.arange(first, min(first + AT_ONCE, int(ends[-1])))
                hit = np.searchsorted(ends, pair, "right")
                row = high[hit] - (ends[hit] - pair)
                near = self._agrees_beside(codes, at[hit], places[row], np.where(units[row] % 2, -1, size), rests[row])
                spot, row = at[hit][near], row[near]
                part = np.searchsorted(begins, spot, "right") - 1
                likely.update(zip(part.tolist(), items[row].tolist(), (spot - begins[part] - offsets[row]).tolist(), units[row].tolist()))
        done = (-1, -1, 0)
        for part, i, start, unit in sorted(likely):
            text, offset, data = parts[part]
            own, item = found[text], self.items[i][1]
            if i in own and own[i][0] == 0 or done[:2] == (part, i) and start <= done[2]:
                continue
            if len(self.cuts[i]) == 2:
                if data.startswith(item, start) and _is_whole(data, start, start + len(item)):
                    own[i] = 0, offset + start, offset + start + len(item)
                continue
            if not self._groups_agree(i, unit, start, data):
                continue
            # wide enough for all copies that begin up to ``spare`` characters later
            spare, most = len(self.cuts[i]), self._most(item)
            done = part, i, start + spare
            left = max(0, start - spare)
            window = data[left : start + len(item) + 2 * spare]
            same = window.find(item)
            distance, end = (0, same + len(item)) if same >= 0 else edit_distance_from(item, window, most, anywhere=True)
            if distance <= most:
                length = len(item) if same >= 0 else edit_distance_from(item[::-1], window[:end][::-1], most)[1]
                own[i] = min(own.get(i, (most + 1,)), (distance, offset + left + end - length, offset + left + end))

    def _groups_agree(self, i: int, unit: int, start: int, text: str) -> bool:
        """Whether ever larger groups around a unit have fewer edits than units, if the item began at ``start``."""
        item, cuts = self.items[i][1], self.cuts[i]
        size, count = 4, len(cuts) - 1
        while size < count:
            first = unit - unit % size
            last = min(count, first + size)
            most = last - first - 1
            window = text[max(0, start + cuts[first] - most) : start + cuts[last] + most]
            if edit_distance_from(item[cuts[first] : cuts[last]], window, most, anywhere=True)[0] > most:
                return False
            size *= 2
        return True

    def _agrees_beside(self, codes: np.ndarray, at: np.ndarray, place: np.ndarray, first: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Whether the ``rest`` characters beside shared runs, from ``first`` on and away from the run, have one edit at most."""
        step = np.sign(first)[:, None]
        wanted = self.codes.take((place + first)[:, None] + step * np.arange(BESIDE), mode="clip")
        text = codes.take((at + first)[:, None] + step * np.arange(-1, BESIDE + 1), mode="clip")
        beyond = np.arange(BESIDE) >= rest[:, None]

        def agreed(shift: int) -> np.ndarray:
            same = (wanted == text[:, 1 + shift : 1 + shift + BESIDE]) | beyond
            return np.packbits(same, axis=1, bitorder="little").view(np.uint16)[:, 0].astype(np.int64)

        level = agreed(0)
        differs = ~level & (level + 1)
        since = ~(differs - 1) & 0xFFFF
        after = since & ~differs
        return (level & after == after) | (agreed(-1) & after == after) | (agreed(1) & since == since)


def leak_indexes(benchmark: DataFrame, most_edits: float = 0.1, max_chars: int = 20_000_000) -> list[LeakIndex]:
    """Index the items of ``benchmark`` (``item_id``, ``text``), at most about ``max_chars`` characters in one index.

    Null items and those without any letter or digit are left out.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = int(size // max_chars) + 1
    share = [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == i).collect() for i in range(parts)]
    return [LeakIndex([(r["item_id"], plain(r["text"])) for r in sorted(rows, key=str)], most_edits) for rows in share]


def find_leaks(text: Column, indexes: list[LeakIndex], item_type: str = "long") -> Column:
    """Benchmark items in each text: an array of (``item_id``, ``distance``, ``start``, ``end``), empty for null texts."""

    def column(index: LeakIndex) -> Column:
        @F.pandas_udf(f"array<struct<item_id {item_type}, distance int, start int, end int>>")
        def found(texts: pd.Series) -> pd.Series:
            return pd.Series([[dict(zip(("item_id", "distance", "start", "end"), leak)) for leak in leaks] for leaks in index.find(texts)], dtype=object)

        return found(text)

    columns = [column(index) for index in indexes]
    return F.concat(*columns) if len(columns) > 1 else columns[0]
