"""Exploration: the data behind the charts, computed on Spark and returned as tables.

* ``histogram``      -- equal-width bins over the observed range.
* ``kernel_density`` -- Gaussian kernel density on a grid, scaled to overlay a histogram.
* ``category_totals``-- sums of indicator columns.
* ``group_summary``  -- size and means per label group.

Range statistics (minimum, maximum, count, spread) are one small aggregate
brought to the driver and inlined as literals; the counting itself is a
distributed aggregate with partial aggregation.
"""

from __future__ import annotations

import math

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendmill.operators.features import quoted

def bin_edges(lo: float, hi: float) -> tuple[float, float]:
    """Histogram range: the observed one, widened by 0.5 each way when it is a single value."""
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return lo, hi


def bin_index(value: Column, low: float, width: float, bins: int) -> Column:
    """Bin of a value: bin i holds ``low + i*w <= v < low + (i+1)*w``; the last bin also holds the maximum.

    The division's estimate is corrected by one bin where it disagrees with the
    edges as computed in double.
    """
    i = F.least(F.greatest(F.floor((value - F.lit(low)) / F.lit(width)), F.lit(0)), F.lit(bins - 1)).cast("int")
    lower = F.lit(low) + i.cast("double") * F.lit(width)
    upper = F.lit(low) + (i + 1).cast("double") * F.lit(width)
    return (
        F.when((i > 0) & (value < lower), i - 1)
        .when((i < bins - 1) & (value >= upper), i + 1)
        .otherwise(i)
    )


def range_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Minimum and maximum of each column, all in one pass."""
    row = df.agg(*[x for i, c in enumerate(columns) for x in (F.min(F.col(c).cast("double")).alias(f"lo{i}"), F.max(F.col(c).cast("double")).alias(f"hi{i}"))]).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(columns)}


def multi_histogram(df: DataFrame, columns: list[str], bins: int = 30, stats: dict | None = None) -> DataFrame:
    """Rows ``(measure, bin, lo, hi, n)`` for every column at once, empty bins included.

    Columns without values give no rows.
    """
    spark = df.sparkSession
    stats = stats if stats is not None else range_stats(df, columns)
    layouts = {}
    for c in columns:
        lo, hi = stats[c]
        if lo is None:
            continue
        low, high = bin_edges(lo, hi)
        layouts[c] = (low, (high - low) / bins)
    schema = T.StructType(
        [
            T.StructField("measure", T.StringType(), False),
            T.StructField("bin", T.IntegerType(), False),
            T.StructField("lo", T.DoubleType(), False),
            T.StructField("hi", T.DoubleType(), False),
        ]
    )
    grid = spark.createDataFrame(
        [(c, i, low + i * w, low + (i + 1) * w) for c, (low, w) in layouts.items() for i in range(bins)], schema
    )
    if not layouts:
        return grid.withColumn("n", F.lit(0).cast("long"))
    pairs = []
    for c, (low, w) in layouts.items():
        v = F.col(c).cast("double")
        pairs.append(F.struct(F.lit(c).alias("measure"), F.when(v.isNotNull(), bin_index(v, low, w, bins)).alias("bin")))
    counts = (
        df.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.measure", "p.bin")
        .where(F.col("bin").isNotNull())
        .groupBy("measure", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return grid.join(counts, ["measure", "bin"], "left").select("measure", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def histogram(df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Rows ``(bin, lo, hi, n)``: equal-width bins spanning the observed range; no rows without values."""
    return multi_histogram(df, [column], bins).select("bin", "lo", "hi", "n")


def kernel_density(df: DataFrame, column: str, points: int = 200, bins: int = 30, resolution: float | None = None) -> DataFrame:
    """Rows ``(idx, x, density, scaled)``: Gaussian kernel density on ``points`` grid points.

    Bandwidth is Scott's rule, ``s * n^(-1/5)`` with the sample standard
    deviation ``s``.  ``scaled`` multiplies by ``n * (max - min) / bins`` to
    overlay a histogram of counts.  No rows with fewer than two values or zero
    spread.  Values are first counted per distinct value; no row is multiplied
    by the number of points.  For a continuous column with very many distinct
    values, ``resolution`` (a fraction of the range, e.g. 1e-4) first rounds
    values to that grid; the default keeps every value exact.
    """
    spark = df.sparkSession
    v = F.col(column).cast("double")
    row = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    schema = "idx int, x double, density double, scaled double"
    n, s = row["n"], row["s"]
    if n is None or n < 2 or s is None or s == 0 or math.isnan(s):
        return spark.createDataFrame([], schema)
    lo, hi = row["lo"], row["hi"]
    h = s * n ** (-0.2)
    step = (hi - lo) / (points - 1)
    norm = n * h * math.sqrt(2 * math.pi)
    if resolution:
        cell = (hi - lo) * resolution
        v = F.lit(lo) + F.round((v - F.lit(lo)) / F.lit(cell)) * F.lit(cell)
    counts = df.where(F.col(column).isNotNull()).groupBy(v.alias("v")).agg(F.count(F.lit(1)).alias("c"))
    # each task adds the values' curves up in one vector, so no row is multiplied by the number of points
    x = F.lit(lo) + F.col("i").cast("double") * F.lit(step)
    curve = F.transform(F.sequence(F.lit(0), F.lit(points - 1)), lambda i: F.col("c") * F.exp(-F.pow(F.lit(lo) + i * F.lit(step) - F.col("v"), 2) / F.lit(2 * h * h)))
    sums = counts.select(Summarizer.metrics("sum").summary(array_to_vector(curve)).alias("s")).select(vector_to_array("s.sum").alias("sums"))
    dens = sums.select(F.posexplode("sums").alias("i", "k")).select(F.col("i").cast("int").alias("idx"), x.alias("x"), (F.col("k") / F.lit(norm)).alias("density"))
    return dens.withColumn("scaled", F.col("density") * F.lit(n * (hi - lo) / bins))


def category_totals(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ``(genre, n)``: the sum of each indicator column, in one pass (0 for an empty table)."""
    if not columns:
        return df.sparkSession.createDataFrame([], "genre string, n bigint")
    row = df.agg(*[F.coalesce(F.sum(F.col(quoted(c))), F.lit(0)).cast("long").alias(f"s{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("genre"), F.col(f"s{i}").alias("n")) for i, c in enumerate(columns)]))
    return row.select(stacked.alias("g")).select("g.genre", "g.n")


def group_summary(df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    """Rows ``(label, n, mean_<c>...)``: size and means of ``columns`` per label value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"mean_{c}") for c in columns])
