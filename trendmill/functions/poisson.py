"""Poisson inverse CDF as a column expression, for repeatable sampling with replacement."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def poisson_cdf_table(lam: float, tail: float = 1e-17) -> list[float]:
    """Cumulative probabilities P(X <= k), k = 0, 1, ..., for X ~ Poisson(lam).

    The table ends at the first k where the remaining tail is below ``tail``;
    beyond it every uniform number in [0, 1) is already covered.  Its length
    grows like ``lam + 10 * sqrt(lam)``, so it stays small for any class ratio
    a training set can have.
    """
    if lam < 0 or math.isnan(lam):
        raise ValueError(f"Poisson mean must be >= 0, got {lam}")
    if lam == 0:
        return [1.0]
    cdf: list[float] = []
    total = 0.0
    log_lam = math.log(lam)
    k = 0
    while True:
        total += math.exp(k * log_lam - lam - math.lgamma(k + 1))
        cdf.append(total)
        if k > lam and (1.0 - total) < tail:
            break
        if k > lam + 50 * math.sqrt(lam) + 100:
            break
        k += 1
    return cdf


def poisson_quantile(u: Column, lam: float) -> Column:
    """The smallest k >= 0 with P(X <= k) >= u, for X ~ Poisson(lam) and u in [0, 1).

    The CDF table is a literal array, so the expression stays inside the JVM:
    k is the number of table entries below u.
    """
    table = F.array(*[F.lit(float(p)) for p in poisson_cdf_table(lam)])
    return F.size(F.filter(table, lambda p: p < u)).cast("int")
