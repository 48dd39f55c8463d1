"""Keyed pseudo-random numbers: repeatable sampling that ignores partitioning and row order.

Spark's own samplers draw per partition, so the same seed gives different rows
when the layout changes.  A number derived from a hash of the row key gives the
same answer on any layout, on any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def keyed_uniform(key: Column | str, seed: int = 42, salt: str | None = None) -> Column:
    """A number in [0, 1) from the key: the first 8 hex digits of MD5('<seed>:[<salt>:]<key>') / 2^32.

    Use a different ``salt`` for each independent draw over the same keys.
    """
    k = F.col(key) if isinstance(key, str) else key
    prefix = f"{seed}:" if salt is None else f"{seed}:{salt}:"
    digest = F.md5(F.concat(F.lit(prefix), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(_TWO_32)
