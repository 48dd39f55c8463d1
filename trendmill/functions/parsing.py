"""Lenient parsing of text into numbers and dates: bad text becomes NULL, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with optional point and fraction (or a
# point and fraction), optional exponent.  Surrounding ASCII white space is allowed.
_PLAIN_DECIMAL = r"^[ \t\n\x0B\f\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t\n\x0B\f\r]*$"

# A whole-text calendar date: 4-digit year, 2-digit month and day.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def lenient_double(col: Column | str) -> Column:
    """Parse text as a double when it is a plain decimal, else NULL.

    ``1000``, ``1000.0`` and ``1e3`` are equal; ``NaN``, ``inf``, ``1,000``,
    ``1d``, ``2f`` and words are NULL.  Zero is a value, not a gap.
    """
    c = F.col(col) if isinstance(col, str) else col
    core = F.regexp_extract(c, _PLAIN_DECIMAL, 1)
    return F.when(c.rlike(_PLAIN_DECIMAL), core.try_cast("double"))


def lenient_date(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a date when its whole text is ``yyyy-MM-dd`` naming a real day, else NULL.

    ``2019-02-30``, ``2019``, ``2019-3-7``, ``07/03/2019`` and padded text are NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(_ISO_DAY), F.try_to_date(c, fmt))
