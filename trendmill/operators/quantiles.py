"""Medians over large tables: exact (interpolated or lower) and approximate.

``F.median`` and ``F.percentile`` are exact but keep every distinct value of a
column in one aggregation buffer, and a global aggregate merges those buffers in
a single task; over billions of distinct values that task runs out of memory.
The exact medians here narrow a bracket around the middle ranks instead:

1. A coarse quantile sketch (``percentile_approx``, a few kilobytes per task)
   proposes a bracket, and a count of the values below and inside it proves
   that it holds the middle ranks.  Every round keeps about a hundredth of the
   values, until few are left.  A bracket that misses is widened tenfold.
2. Values below the bracket collapse to ``-inf`` and values above it to
   ``+inf``; the remaining values are counted per distinct value and a running
   count over the (few) distinct values per column finds the exact middle ranks.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sketch accuracy for a bracket: rank error 1e-3 of the values inside the last one.
BRACKET_ACCURACY = 1000
# Size of a stored quantile sketch: rank error well below 1% for any number of values.
SUMMARY_SIZE = 1000
# So many values of a column are few enough for one task to sort.
FEW_VALUES = 1_000_000


def _middle_ranks(n: int, kind: str) -> tuple[int, int]:
    """0-based ranks whose values define the median of ``n`` sorted values."""
    if kind == "lower":
        k = (n - 1) // 2
        return k, k
    return (n - 1) // 2, n // 2


def _ranked_values(
    df: DataFrame, columns: list[str], targets: dict[str, tuple[int, int]], brackets: dict[str, tuple[float, float]] | None
) -> dict[str, tuple[float | None, float | None]]:
    """Values at the two target ranks of each column, found by a running count over distinct values."""
    cols = [c for c in columns if c in targets]
    if not cols:
        return {}
    pairs = []
    for c in cols:
        v = F.col(c).cast("double")
        if brackets and c in brackets:
            lo, hi = brackets[c]
            v = F.when(v < F.lit(lo), F.lit(-math.inf)).when(v > F.lit(hi), F.lit(math.inf)).otherwise(v)
        pairs.append(F.struct(F.lit(c).alias("column_name"), v.alias("value")))
    long = df.select(F.explode(F.array(*pairs)).alias("p")).select("p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("column_name").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    k_lo = F.lit(None).cast("long")
    k_hi = F.lit(None).cast("long")
    for c in cols:
        k_lo = F.when(F.col("column_name") == c, F.lit(targets[c][0])).otherwise(k_lo)
        k_hi = F.when(F.col("column_name") == c, F.lit(targets[c][1])).otherwise(k_hi)
    ranked = (
        counts.withColumn("cum", F.sum("c").over(w))
        .withColumn("before", F.col("cum") - F.col("c"))
        .withColumn("k_lo", k_lo)
        .withColumn("k_hi", k_hi)
    )
    hits = ranked.where(
        ((F.col("before") <= F.col("k_lo")) & (F.col("k_lo") < F.col("cum")))
        | ((F.col("before") <= F.col("k_hi")) & (F.col("k_hi") < F.col("cum")))
    )
    out: dict[str, list[float | None]] = {c: [None, None] for c in cols}
    for r in hits.select("column_name", "value", "before", "cum", "k_lo", "k_hi").collect():
        if r["before"] <= r["k_lo"] < r["cum"]:
            out[r["column_name"]][0] = r["value"]
        if r["before"] <= r["k_hi"] < r["cum"]:
            out[r["column_name"]][1] = r["value"]
    return {c: (v[0], v[1]) for c, v in out.items()}


def exact_medians(df: DataFrame, columns: list[str], kind: str = "interpolated", accuracy: int = BRACKET_ACCURACY, few: int = FEW_VALUES) -> dict[str, float | None]:
    """Exact median of each column over its non-null values.

    ``kind="interpolated"`` averages the two middle values when the count is
    even (80, 91, 100, 120 give 95.5); ``kind="lower"`` takes the lower middle
    value, which is always an actual value (1, 2, 3, 4 give 2).  A column with
    no values has median ``None``.
    """
    if kind not in ("interpolated", "lower"):
        raise ValueError(f"unknown median kind: {kind}")
    if not columns:
        return {}
    # All passes read only these columns; keep them (and not the upstream
    # shuffle) for the later passes.  Cached blocks lost with an executor are
    # recomputed from lineage.
    df = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _exact_medians(df, columns, kind, accuracy, few)
    finally:
        df.unpersist()


def _narrow_brackets(df: DataFrame, targets: dict[str, tuple[int, int]], counts: dict[str, int], accuracy: int, few: int) -> dict[str, tuple[float, float]]:
    """A bracket per column that holds both target ranks and, ties aside, at most ``few`` values."""
    # NaN sorts above every other value, so this bracket holds them all
    brackets = {c: (-math.inf, math.nan) for c in targets}
    below, inside = dict.fromkeys(targets, 0), dict(counts)
    margin = dict.fromkeys(targets, 4 / accuracy)
    wide = [c for c in targets if inside[c] > few]
    while wide:
        sketches = []
        for c in wide:
            low, high = ((k - below[c]) / inside[c] for k in targets[c])
            value = F.when(F.col(c).between(*map(F.lit, brackets[c])), F.col(c))
            sketches.append(F.percentile_approx(value, [max(0.0, low - margin[c]), min(1.0, high + margin[c])], accuracy))
        proposed = dict(zip(wide, df.agg(*[s.alias(f"b{i}") for i, s in enumerate(sketches)]).first()))
        checks = []
        for i, c in enumerate(wide):
            lo, hi = map(F.lit, proposed[c])
            checks += [F.count_if(F.col(c) < lo).alias(f"below{i}"), F.count_if(F.col(c).between(lo, hi)).alias(f"inside{i}")]
        row, still = df.agg(*checks).first(), []
        for i, c in enumerate(wide):
            first, held = row[f"below{i}"], row[f"inside{i}"]
            if not (first <= targets[c][0] and targets[c][1] < first + held):
                margin[c] *= 10
                # beyond this margin the next bracket could not be narrower
                if margin[c] < 10:
                    still.append(c)
                continue
            # a bracket that stays as full holds repeats of few values
            if few < held < inside[c]:
                still.append(c)
            brackets[c], below[c], inside[c] = tuple(proposed[c]), first, held
        wide = still
    return brackets


def _exact_medians(df: DataFrame, columns: list[str], kind: str, accuracy: int, few: int) -> dict[str, float | None]:
    row = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(columns)]).first()
    counts = {c: row[f"n{i}"] for i, c in enumerate(columns) if row[f"n{i}"]}
    targets = {c: _middle_ranks(n, kind) for c, n in counts.items()}
    found = _ranked_values(df, columns, targets, _narrow_brackets(df, targets, counts, accuracy, few))
    result: dict[str, float | None] = {}
    for c in columns:
        if c not in found:
            result[c] = None
            continue
        a, b = found[c]
        result[c] = a if kind == "lower" else (a + b) / 2.0
    return result


def approx_medians(df: DataFrame, columns: list[str], relative_error: float = 0.01) -> dict[str, float | None]:
    """Approximate median of each column, an actual value within ``relative_error * n`` ranks.

    One pass with a bounded-memory sketch per column, for every column at once.
    """
    if not columns:
        return {}
    accuracy = max(1, int(round(1.0 / relative_error)))
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def medians_frame(spark, medians: dict[str, float | None]) -> DataFrame:
    """The medians as rows ``(column_name, median_value)`` in the given column order."""
    schema = T.StructType([T.StructField("column_name", T.StringType(), False), T.StructField("median_value", T.DoubleType(), True)])
    return spark.createDataFrame([(c, None if v is None else float(v)) for c, v in medians.items()], schema)


def summarize_parts(df: DataFrame, part: str, columns: list[str], k: int = SUMMARY_SIZE) -> DataFrame:
    """Rows ``(part, column_name, n, summary)``: a mergeable quantile sketch of each column in each part of a table.

    Store them, and add those of new parts as data arrives; earlier rows are not read
    again.  The rank error of merged summaries does not grow with their number.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    long = df.select(part, F.inline(values)).where("value is not null")
    return long.groupBy(part, "column_name").agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("value", k).alias("summary"))


def medians_from_summaries(summaries: DataFrame) -> dict[str, float | None]:
    """Approximate median of each column over all summarized parts: an actual value, within 1% rank error."""
    merged = summaries.groupBy("column_name").agg(F.kll_merge_agg_double("summary").alias("summary"))
    return {r["column_name"]: r["m"] for r in merged.select("column_name", F.kll_sketch_get_quantile_double("summary", F.lit(0.5)).alias("m")).collect()}


def running_medians(summaries: DataFrame, part: str) -> DataFrame:
    """Rows ``(part, column_name, n, median_value)`` as things stood once each part was added, in ascending order."""
    so_far = Window.partitionBy("column_name").orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.select(part, "column_name", F.sum("n").over(so_far).alias("n"), F.kll_merge_agg_double("summary").over(so_far).alias("summary"))
    return merged.select(part, "column_name", "n", F.kll_sketch_get_quantile_double("summary", F.lit(0.5)).alias("median_value"))
