"""Labelled rows for training: the hold-out rule and bounded samples of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: Column) -> Column:
    """True for the quarter of keys kept out of training: CRC-32 of the key as text, modulo 4, is 2."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def draw(rows: DataFrame, key: str, share: float) -> DataFrame:
    """The rows whose 64-bit hash of ``key`` falls into ``share`` of all hashes, however small that is."""
    return rows if share >= 1 else rows.where(F.xxhash64(key) < F.lit(int(share * 2**64) - 2**63))


def bounded_texts(rows: DataFrame, max_rows: int, max_chars: int, max_text_chars: int = 200_000) -> list:
    """Collect a repeatable sample of ``rows`` (``key``, ``text``, ``chars``, ``label``) for training on the driver.

    ``chars`` is the length of the text.  As a column of its own it lets Spark size
    the sample without moving any text, even if labels are joined to texts.

    The sample holds about ``max_rows`` rows and ``max_chars`` characters at
    most, drawn by a hash of the key; texts over ``max_text_chars`` are left
    out of training.  Rows come back sorted by key, so reruns train alike.
    An empty sample of a table that has usable rows is an error.
    """
    usable = rows.where(F.col("label").isNotNull() & (F.col("chars") <= max_text_chars))
    size = usable.agg(F.count("*").alias("n"), F.coalesce(F.sum("chars"), F.lit(0)).alias("chars")).first()
    share = min(1.0, max_rows / max(1, size["n"]), max_chars / max(1, size["chars"]))
    drawn = draw(usable, "key", share).select("key", "text", "label").collect()
    if size["n"] and not drawn:
        raise ValueError(f"none of {size['n']} usable rows was drawn for training")
    return sorted(drawn, key=lambda r: (str(r["key"]), r["text"]))
