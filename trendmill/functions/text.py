"""Text column expressions: missing-value tokens and Unicode-aware token splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-field texts that a catalog export uses for "no value" (the default
# missing-value markers of common CSV readers).  Matching is exact: case and
# surrounding spaces count.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Leading or trailing white space in the Unicode sense (tab, no-break space, ...).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def null_if_na(col: Column | str, tokens: tuple[str, ...] = NA_TOKENS) -> Column:
    """The text, or NULL when the whole field is one of the missing-value tokens."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip_unicode(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``F.trim`` only removes spaces)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def split_tokens(col: Column | str, sep: str = ",") -> Column:
    """Split a delimited text into stripped, non-empty tokens, in text order.

    NULL text gives an empty array.  Case and inner spaces are kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    pieces = F.split(F.coalesce(c, F.lit("")), sep, -1)
    stripped = F.transform(pieces, lambda p: F.regexp_replace(p, _EDGE_SPACE, ""))
    return F.filter(stripped, lambda p: F.length(p) > 0)
