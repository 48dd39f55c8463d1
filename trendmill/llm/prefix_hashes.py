"""Document fingerprints from prefix polynomial hashes.

An array of modular hashes of all prefixes of a text gives the hash of any span
in constant time.  That answers whether two spans are equal, finds the longest
common extension of two places by binary search, and yields the hashes of all
short spans, of which a document's fingerprint keeps the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MODULI = (2147483647, 2147483629)
BASES = (911382323, 972663749)
SPAN = 12
KEPT = 48
_BLOCK = 1 << 18


def _power_table(base: int, modulus: int, n: int) -> np.ndarray:
    table = np.ones(1, dtype=np.uint64)
    while len(table) < n:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), modulus)) % np.uint64(modulus)])
    return table[:n]


class PrefixHashes:
    """Hashes of all prefixes of ``text`` under two moduli; spans are counted in code points."""

    def __init__(self, text: str):
        self.codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.powers = [_power_table(b, m, len(self.codes) + 1) for b, m in zip(BASES, MODULI)]
        self.sums = []
        for powers, modulus in zip(self.powers, MODULI):
            sums = np.zeros(len(self.codes) + 1, dtype=np.uint64)
            terms = self.codes * powers[:-1] % np.uint64(modulus)
            # sums of less than 2**31 each stay below 2**64 for any text Spark can hold
            np.cumsum(terms, out=sums[1:])
            self.sums.append(sums % np.uint64(modulus))

    def __len__(self) -> int:
        return len(self.codes)

    def span(self, start: int, length: int, scale: int = 0) -> tuple[int, ...]:
        """Hash of a span, multiplied by the base to the power ``scale``."""
        return tuple((int(s[start + length]) - int(s[start])) * pow(b, scale, m) % m for s, b, m in zip(self.sums, BASES, MODULI))

    def same(self, start: int, other: PrefixHashes, other_start: int, length: int) -> bool:
        """Whether ``length`` characters from ``start`` equal those of ``other`` from ``other_start``."""
        if start + length > len(self) or other_start + length > len(other):
            return False
        low = min(start, other_start)
        return self.span(start, length, other_start - low) == other.span(other_start, length, start - low)

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """Length of the longest run that starts at both places, by binary search."""
        low, high = 0, min(len(self) - start, len(other) - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.same(start, other, other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


def _span_tables() -> tuple[np.ndarray, np.ndarray]:
    modulus = MODULI[0]
    powers = _power_table(BASES[0], modulus, _BLOCK + 1)
    return powers, _power_table(pow(BASES[0], -1, modulus), modulus, _BLOCK + 1)


_POWERS, _INVERSES = _span_tables()


def _span_hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all spans of ``SPAN`` characters of a block, from its prefix array."""
    modulus = np.uint64(MODULI[0])
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * _POWERS[: len(codes)] % modulus, out=sums[1:])
    spans = (sums[SPAN:] - sums[:-SPAN]) % modulus * _INVERSES[: len(codes) - SPAN + 1] % modulus
    return (spans * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)


def fingerprint(text: str) -> str:
    """The smallest ``KEPT`` distinct span hashes of a text, in hexadecimal, in order.

    A text shorter than a span counts as one span; the empty text has the empty fingerprint.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    if not len(codes):
        return ""
    if len(codes) < SPAN:
        codes = np.concatenate([codes, np.zeros(SPAN - len(codes), np.uint64)])
    smallest = np.zeros(0, dtype=np.uint64)
    for at in range(0, len(codes) - SPAN + 1, _BLOCK - SPAN):
        hashes = _span_hashes(codes[at : at + _BLOCK - 1])
        taken = KEPT
        while True:
            lowest = hashes if taken >= len(hashes) else np.partition(hashes, taken)[:taken]
            distinct = np.unique(lowest)
            if len(distinct) >= KEPT or taken >= len(hashes):
                break
            taken *= 4
        smallest = np.unique(np.concatenate([smallest, distinct]))[:KEPT]
    return smallest.astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share of common spans, 0 to 1; 1 for equal fingerprints."""
    if one == other:
        return 1.0
    a, b = ({text[i : i + 8] for i in range(0, len(text), 8)} for text in (one, other))
    lowest = sorted(a | b)[:KEPT]
    return sum(x in a and x in b for x in lowest) / len(lowest)


def compare_texts(docs: DataFrame, others: list[str]) -> DataFrame:
    """Fingerprint every text and compare it with other texts of its row.

    ``docs`` needs ``doc_id``, ``text`` and the text columns named in ``others``; further
    columns are ignored, and null texts count as empty.  Returns one row per input row:
    ``doc_id``, ``n_chars`` and ``fingerprint``, and for each column ``x`` of ``others``
    its ``x_fingerprint``, the likeness of both fingerprints ``near_x``, and ``start_x``,
    how many characters both texts share from the start on.
    """
    columns = {"n_chars": pa.int64(), "fingerprint": pa.string()}
    for name in others:
        columns |= {f"{name}_fingerprint": pa.string(), f"near_{name}": pa.float64(), f"start_{name}": pa.int64()}

    def compared(texts: tuple[str | None, ...]) -> tuple:
        text, *rest = (t or "" for t in texts)
        own, hashes = fingerprint(text), PrefixHashes(text)
        row = [len(text), own]
        for other in rest:
            found = fingerprint(other)
            row += [found, likeness(own, found), hashes.common_extension(0, PrefixHashes(other), 0)]
        return tuple(row)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = map(compared, zip(*(part.column(name).to_pylist() for name in ("text", *others))))
                found = [pa.array(values, kind) for values, kind in zip(zip(*rows), columns.values())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *found], names=["doc_id", *columns])

    kinds = {pa.int64(): "long", pa.string(): "string", pa.float64(): "double"}
    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *(f"{name} {kinds[kind]}" for name, kind in columns.items())])
    return docs.select("doc_id", "text", *others).mapInArrow(run, schema)
