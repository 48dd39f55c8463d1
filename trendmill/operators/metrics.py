"""Evaluation of scored rows: accuracy, confusion matrix, per-class report, ROC and AUC.

All metrics are computed per group (e.g. per scoring run) over any table with
a label, a predicted class and a class-1 score, without collecting rows.

Cumulative counts by descending score need an ordering over all distinct
scores of a group.  A window over a whole group puts the group in one task,
and one run may hold most of the rows, so scores are cut into ranges:
range totals (a table of at most ``groups * MOST_RANGES`` rows) give each
range its offset, and the running count only runs within a range.  Borders come
from approximate quantiles, so crowded scores are spread over many ranges.

Several metrics of the same rows need only one pass over them: ``outcome_counts``
counts equal outcomes once, and the metrics take that table with ``weight="n"``.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.operators.features import vector_as_array
from trendmill.session import stage_table

# A range holds about this many distinct scores, or more where that would take over MOST_RANGES ranges.
RANGE_ROWS = 100_000
MOST_RANGES = 2000


def positive_score(probability: str, is_vector: bool = False) -> Column:
    """Class-1 probability: the second element, or 0.0 when the list has one element."""
    p = vector_as_array(probability) if is_vector else F.col(probability)
    return F.when(F.size(p) >= 2, F.element_at(p, 2)).otherwise(F.lit(0.0)).cast("double")


def outcome_counts(df: DataFrame, group: list[str], label: str = "trend", prediction: str = "prediction", score: str = "score") -> DataFrame:
    """Rows ``(*group, label, prediction, score, n)``: how often each outcome occurs, written to the work folder.

    Scored rows are read once for this table, which all metrics can start from.
    """
    return stage_table(df.groupBy(*group, label, prediction, score).agg(F.count(F.lit(1)).alias("n")), "outcome_counts")


def _rows_where(condition: Column, weight: str | None) -> Column:
    """Number of rows that meet ``condition``; a row stands for ``weight`` rows when given."""
    return F.coalesce(F.sum(F.when(condition, F.lit(1) if weight is None else F.col(weight))), F.lit(0)).cast("long")


def accuracy(df: DataFrame, group: list[str], label: str = "trend", prediction: str = "prediction") -> DataFrame:
    """Rows ``(*group, n, accuracy)``: share of rows whose prediction equals the label."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("double")
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))


def cell_lists(df: DataFrame, group: list[str], label: str = "trend", prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Rows ``(*group, cells)``: each group's list of ``(actual, predicted, n)`` counts.

    Counting is a partial aggregate over the rows; the list per group holds one
    entry per (actual, predicted) pair present, so its size is bounded by the
    number of classes squared, whatever the group's row count.
    """
    counts = df.groupBy(*group, F.col(label).cast("int").alias("actual"), F.col(prediction).cast("int").alias("predicted")).agg(
        _rows_where(F.lit(True), weight).alias("n")
    )
    return counts.groupBy(*group).agg(F.collect_list(F.struct("actual", "predicted", "n")).alias("cells"))


# The per-group work below runs on a group's cell list (one entry per
# (actual, predicted) pair, at most classes squared), written as SQL
# higher-order functions.

# Sum of n over the cells matching a condition on cell ``c``.
_CELL_SUM = "aggregate(filter(cells, c -> {cond}), 0L, (acc, c) -> acc + c.n)"

# The group's classes: sorted union of actual and predicted values.
_CLASSES = "array_sort(array_distinct(flatten(transform(cells, c -> array(c.actual, c.predicted)))))"

# Every (actual, predicted) pair of the classes with its count, 0 when absent.
_GRID = (
    "flatten(transform(classes, a -> transform(classes, p -> named_struct("
    "'actual', a, 'predicted', p, 'n', " + _CELL_SUM.format(cond="c.actual = a AND c.predicted = p") + "))))"
)

# Per class: true positives, support (actual) and predicted counts.
_CLASS_COUNTS = (
    "transform(classes, k -> named_struct('k', k, "
    "'tp', " + _CELL_SUM.format(cond="c.actual = k AND c.predicted = k") + ", "
    "'support', " + _CELL_SUM.format(cond="c.actual = k") + ", "
    "'pred', " + _CELL_SUM.format(cond="c.predicted = k") + "))"
)


def _safe_div(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN 0.0D ELSE CAST({num} AS DOUBLE) / {den} END"


# Per class: precision, recall and F1 (0 when a denominator is 0).
_PER_CLASS = (
    "transform(counts, x -> named_struct('class_name', CAST(x.k AS STRING), "
    "'precision', " + _safe_div("x.tp", "x.pred") + ", "
    "'recall', " + _safe_div("x.tp", "x.support") + ", "
    "'f1', " + _safe_div("2 * x.tp", "(x.pred + x.support)") + ", "
    "'support', x.support))"
)

_TOTAL = "aggregate(per, 0L, (acc, x) -> acc + x.support)"


def _mean(field: str) -> str:
    return f"aggregate(per, 0.0D, (acc, x) -> acc + x.{field}) / size(per)"


def _weighted(field: str) -> str:
    return _safe_div(f"aggregate(per, 0.0D, (acc, x) -> acc + x.{field} * x.support)", "total")


# Macro (plain mean over classes) and weighted (by support) averages.
_AVERAGES = (
    "array("
    "named_struct('class_name', 'macro avg', "
    + ", ".join(f"'{f}', {_mean(f)}" for f in ("precision", "recall", "f1"))
    + ", 'support', total), "
    "named_struct('class_name', 'weighted avg', "
    + ", ".join(f"'{f}', {_weighted(f)}" for f in ("precision", "recall", "f1"))
    + ", 'support', total))"
)


def confusion_cells(df: DataFrame, group: list[str], label: str = "trend", prediction: str = "prediction") -> DataFrame:
    """Rows ``(*group, actual, predicted, n)`` over the group's classes, empty cells included.

    A group's classes are the sorted union of its labels and predictions.
    """
    return cells_from_lists(cell_lists(df, group, label, prediction), group)


def cells_from_lists(lists: DataFrame, group: list[str]) -> DataFrame:
    """Confusion cells from per-group cell lists."""
    cells = lists.withColumn("classes", F.expr(_CLASSES)).select(*group, F.explode(F.expr(_GRID)).alias("c"))
    return cells.select(*group, "c.actual", "c.predicted", F.col("c.n").cast("long").alias("n"))


def class_report(cells: DataFrame, group: list[str]) -> DataFrame:
    """Rows ``(*group, class_name, precision, recall, f1, support)`` from confusion cells.

    One row per class, then ``macro avg`` (plain mean) and ``weighted avg``
    (weighted by support), both with the group's row count as support.  A zero
    denominator gives 0.
    """
    lists = cells.groupBy(*group).agg(F.collect_list(F.struct("actual", "predicted", "n")).alias("cells"))
    return report_from_lists(lists, group)


def report_from_lists(lists: DataFrame, group: list[str]) -> DataFrame:
    """Report rows from per-group cell lists, one small array step per column."""
    steps = (
        lists.withColumn("classes", F.expr(_CLASSES))
        .withColumn("counts", F.expr(_CLASS_COUNTS))
        .withColumn("per", F.expr(_PER_CLASS))
        .withColumn("total", F.expr(_TOTAL))
    )
    rows = steps.select(*group, F.explode(F.concat(F.col("per"), F.expr(_AVERAGES))).alias("r"))
    return rows.select(*group, "r.class_name", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("long").alias("support"))


def classification_report(df: DataFrame, group: list[str], label: str = "trend", prediction: str = "prediction") -> DataFrame:
    """The class report straight from scored rows: one partial count, one small list per group."""
    return report_from_lists(cell_lists(df, group, label, prediction), group)


def range_borders(df: DataFrame, order: str, range_rows: int = RANGE_ROWS) -> list[float]:
    """Ascending values that cut ``order`` into ranges of about ``range_rows`` rows each; none for a small table."""
    ranges = min(df.count() // range_rows + 1, MOST_RANGES)
    if ranges == 1:
        return []
    return sorted(set(df.approxQuantile(order, [i / ranges for i in range(1, ranges)], 0.25 / ranges)))


def _with_range(df: DataFrame, order: str, borders: list[float]) -> DataFrame:
    """Add ``__b``, the number of the range that the value of ``order`` lies in; NULL goes with the lowest."""
    known = df.withColumn("__order", F.coalesce(F.col(order).cast("double"), F.lit(-math.inf)))
    splits = [-math.inf, *(borders or [0.0]), math.inf]
    return Bucketizer(splits=splits, inputCol="__order", outputCol="__b", handleInvalid="keep").transform(known).drop("__order")


def descending_running_sums(
    df: DataFrame,
    group: list[str],
    order: str,
    sums: list[str],
    index: str | None = None,
    lead: tuple[str, ...] = (),
    totals: bool = False,
    borders: list[float] | None = None,
) -> DataFrame:
    """Add ``cum_<c>`` = sum of ``c`` over rows of the group with ``order`` at or above this row's.

    ``df`` must hold one row per distinct ``order`` value within a group.
    Options:

    * ``index``  -- also add the 1-based position of the row in descending order;
    * ``lead``   -- also add ``next_<c>``, the value of ``c`` on the next row in
      descending order (NULL on the last row of the group);
    * ``totals`` -- also add ``total_<c>`` and ``total_rows`` of the whole group.

    * ``borders`` -- where ranges end, if known from ``range_borders``.

    Windows over rows run per (group, score range), never over a whole group.
    Everything that crosses a border (offsets, the next range's first row, group
    totals) comes from the table of range totals, which has at most
    ``MOST_RANGES`` rows per group.
    """
    b = _with_range(df, order, range_borders(df, order) if borders is None else borders)
    first = [F.max_by(F.struct(*lead), F.col(order)).alias("__first")] if lead else []
    per_bucket = b.groupBy(*group, "__b").agg(*[F.sum(c).alias(f"__t_{c}") for c in sums], F.count(F.lit(1)).alias("__t_rows"), *first)
    above = Window.partitionBy(*group).orderBy(F.desc("__b")).rowsBetween(Window.unboundedPreceding, -1)
    extra = []
    if lead:
        extra.append(F.lead("__first").over(Window.partitionBy(*group).orderBy(F.desc("__b"))).alias("__next_first"))
    if totals:
        whole = Window.partitionBy(*group)
        extra += [F.sum(f"__t_{c}").over(whole).alias(f"total_{c}") for c in sums]
        extra.append(F.sum("__t_rows").over(whole).alias("total_rows"))
    offsets = per_bucket.select(
        *group,
        "__b",
        *[F.coalesce(F.sum(f"__t_{c}").over(above), F.lit(0)).alias(f"__o_{c}") for c in sums],
        F.coalesce(F.sum("__t_rows").over(above), F.lit(0)).alias("__o_rows"),
        *extra,
    )
    # groups may be NULL, which a plain equality would drop
    offsets = offsets.withColumnsRenamed({c: f"__g_{i}" for i, c in enumerate([*group, "__b"])})
    same = [F.col(c).eqNullSafe(F.col(f"__g_{i}")) for i, c in enumerate([*group, "__b"])]
    joined = b.join(offsets, same).drop(*[f"__g_{i}" for i in range(len(group) + 1)])
    ordered = Window.partitionBy(*group, "__b").orderBy(F.desc(order))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hidden = {"__b", "__o_rows", "__next_first", *[f"__o_{c}" for c in sums]}
    cols = [F.col(f"`{c}`") for c in joined.columns if c not in hidden]
    cols += [(F.col(f"__o_{c}") + F.sum(c).over(running)).alias(f"cum_{c}") for c in sums]
    if index:
        cols.append((F.col("__o_rows") + F.row_number().over(ordered)).cast("int").alias(index))
    cols += [F.coalesce(F.lead(c).over(ordered), F.col("__next_first")[c]).alias(f"next_{c}") for c in lead]
    return joined.select(*cols)


def score_counts(df: DataFrame, group: list[str], label: str = "trend", score: str = "score", weight: str | None = None) -> DataFrame:
    """Rows ``(*group, score, pos, neg)``: rows with label 1 and 0 at each distinct score."""
    return df.groupBy(*group, score).agg(_rows_where(F.col(label) == 1, weight).alias("pos"), _rows_where(F.col(label) == 0, weight).alias("neg"))


def _staged_counts(df: DataFrame, group: list[str], label: str, score: str) -> DataFrame:
    """Score counts in the work folder: they are read for the borders, the range totals and the running sums."""
    return stage_table(score_counts(df, group, label, score), "score_counts")


def cumulative_counts(df: DataFrame, group: list[str], label: str = "trend", score: str = "score", index: str | None = None) -> DataFrame:
    """Rows ``(*group, score, pos, neg, tp, fp)``: ``tp``/``fp`` count rows scoring at least ``score``."""
    return accumulate(_staged_counts(df, group, label, score), group, score, index)


def accumulate(counts: DataFrame, group: list[str], score: str = "score", index: str | None = None) -> DataFrame:
    """Cumulative counts from score counts."""
    cum = descending_running_sums(counts, group, score, ["pos", "neg"], index=index)
    cols = [*group, score, "pos", "neg", F.col("cum_pos").cast("long").alias("tp"), F.col("cum_neg").cast("long").alias("fp")]
    if index:
        cols.append(index)
    return cum.select(*cols)


def roc_auc(df: DataFrame, group: list[str], label: str = "trend", score: str = "score") -> DataFrame:
    """Rows ``(*group, auc)``: chance a class-1 row outscores a class-0 row, ties counting one half.

    Equal to the trapezoid area under the unthinned ROC curve; NULL when a
    group has only one class.
    """
    return auc_from_counts(_staged_counts(df, group, label, score), group, score)


def auc_from_counts(counts: DataFrame, group: list[str], score: str = "score") -> DataFrame:
    """The area under each group's ROC curve from score counts."""
    agg = accumulate(counts, group, score).groupBy(*group).agg(
        F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")).cast("double")).alias("__num"),
        F.sum("pos").alias("__p"),
        F.sum("neg").alias("__n"),
    )
    auc = F.when((F.col("__p") == 0) | (F.col("__n") == 0), F.lit(None).cast("double")).otherwise(
        F.col("__num") / (F.lit(2.0) * F.col("__p").cast("double") * F.col("__n").cast("double"))
    )
    return agg.select(*group, auc.alias("auc"))


def roc_curve(df: DataFrame, group: list[str], label: str = "trend", score: str = "score") -> DataFrame:
    """Rows ``(*group, point, threshold, fpr, tpr)``: the ROC curve with collinear interior points thinned.

    One candidate point per distinct score, in descending order.  An interior
    point is dropped when its rise over the previous point equals the next
    point's rise over it.  The origin (point 0, NULL threshold) goes first.
    Rates are NULL when their class is empty.
    """
    return curve_from_counts(_staged_counts(df, group, label, score), group, score)


def curve_from_counts(counts: DataFrame, group: list[str], score: str = "score") -> DataFrame:
    """The ROC curve of each group from score counts."""
    borders = range_borders(counts, score)
    cum = descending_running_sums(counts, group, score, ["pos", "neg"], index="__i", lead=("pos", "neg"), totals=True, borders=borders)
    interior = (F.col("__i") > 1) & (F.col("__i") < F.col("total_rows"))
    same_rise = (F.col("pos") == F.col("next_pos")) & (F.col("neg") == F.col("next_neg"))
    kept = cum.where(~(interior & same_rise)).withColumn("__one", F.lit(1))
    numbered = descending_running_sums(kept, group, score, ["__one"], borders=borders)

    def rate(num: Column, den: str) -> Column:
        return F.when(F.col(den) == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / F.col(den).cast("double"))

    point = F.struct(
        F.col("cum___one").cast("int").alias("point"),
        F.col(score).cast("double").alias("threshold"),
        rate(F.col("cum_neg"), "total_neg").alias("fpr"),
        rate(F.col("cum_pos"), "total_pos").alias("tpr"),
    )
    origin = F.struct(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        rate(F.lit(0), "total_neg").alias("fpr"),
        rate(F.lit(0), "total_pos").alias("tpr"),
    )
    # The first point of each group also emits the origin, so no extra pass is needed for it.
    points = F.when(F.col("__i") == 1, F.array(origin, point)).otherwise(F.array(point))
    return numbered.select(*group, F.explode(points).alias("p")).select(*group, "p.point", "p.threshold", "p.fpr", "p.tpr")


def paired_outcomes(df: DataFrame, run: str = "run_id", key: str = "id", label: str = "trend", prediction: str = "prediction") -> DataFrame:
    """Compare every two runs on the rows both scored.

    Rows are ``(run_a, run_b, n_common, both_right, only_a_right, only_b_right,
    both_wrong)`` for each pair of runs, ``run_a`` first by code point; pairs without a
    common key have zeros.  Repeated rows of a run and key count once; a run is right
    on a key if any of them is.  Rows without a run or key are left out.

    Each key gives one short list of its runs.  Equal lists are counted together, and
    only different lists are spread into pairs, so scored rows are never joined.
    """
    right = F.coalesce(F.col(prediction).cast("double") == F.col(label).cast("double"), F.lit(False))
    once = df.where(F.col(run).isNotNull() & F.col(key).isNotNull()).groupBy(key, F.col(run).alias("run")).agg(F.max(right).alias("right"))
    lists = once.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("run", "right"))).alias("runs"))
    lists = stage_table(lists.groupBy("runs").agg(F.count(F.lit(1)).alias("n")), "run_lists")

    every_two = "flatten(transform(runs, (x, i) -> transform(slice(runs, i + 2, size(runs)), y -> struct(x AS a, y AS b))))"
    pairs = lists.select("n", F.explode(F.expr(every_two)).alias("pair")).select(F.col("pair.a.run").alias("run_a"), F.col("pair.b.run").alias("run_b"), F.col("pair.a.right").alias("a"), F.col("pair.b.right").alias("b"), "n")
    cases = {"n_common": F.lit(True), "both_right": F.expr("a AND b"), "only_a_right": F.expr("a AND NOT b"), "only_b_right": F.expr("b AND NOT a"), "both_wrong": F.expr("NOT a AND NOT b")}
    counts = pairs.groupBy("run_a", "run_b").agg(*[_rows_where(case, "n").alias(name) for name, case in cases.items()])

    all_runs = lists.select(F.explode("runs.run").alias("run")).agg(F.array_sort(F.collect_set("run")).alias("runs"))
    all_pairs = all_runs.select(F.explode(F.expr(every_two)).alias("pair")).select(F.col("pair.a").alias("run_a"), F.col("pair.b").alias("run_b"))
    return all_pairs.join(counts, ["run_a", "run_b"], "left").fillna(0, list(cases))
