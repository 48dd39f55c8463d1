"""Mix sources to target weights by entropy balancing.

Each document gets a rate: how often it should appear in the mix.  Of all rates
that meet the word targets, entropy balancing takes those closest to one copy
each: exponentials of a multiplier per target.  The multipliers solve a convex
problem by Newton steps.  As a document has one source, the problem falls apart
into one equation per source, and Spark takes the steps of all sources at once.
Rates are then rounded to whole copies so that the words taken stay close to
their target all along each source.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.session import stage_table

MOST_COPIES = 3


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""

    @F.pandas_udf("long")
    def counted(texts):
        return texts.map(lambda t: len(t.encode("utf-8", "replace").split()) if t else 0).astype("int64")

    return counted(text)


def source_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = MOST_COPIES) -> DataFrame:
    """Share all words among sources by weight, no source getting more than ``most`` times its own.

    ``sources`` has one row per ``source`` with its ``source_size``.  Weights repeat
    over the sources in code-point order, null last.  What a full source cannot
    take is shared among the others by weight again, until none is above its limit.
    Returns the rows with ``target``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.col("source"))) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    room = F.col("source_size") * float(most)
    ranked = sources.withColumn("weight", weight).withColumn("room", room).withColumn("fills_at", F.col("room") / F.col("weight"))
    # sources fill up in the order of room per weight: those before a row are full when its level is tried
    order = Window.orderBy("fills_at", F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    level = (total - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    ranked = ranked.withColumn("level", level)
    # the first source in that order whose level it can hold sets the level for all that are not full
    holds = F.when(F.col("level") <= F.col("fills_at"), F.struct(F.row_number().over(order), "level"))
    final = F.min("holds").over(everything)["level"]
    ranked = ranked.withColumn("holds", holds)
    target = F.least("room", F.col("weight") * F.coalesce(final, F.lit(float("inf"))))
    return ranked.select("source", "source_size", target.alias("target"))


def balancing_multipliers(sources: DataFrame, steps: int = 40) -> DataFrame:
    """Add ``rate``, the exponential of the multiplier at which a source's words meet its target.

    Newton's method on the dual: the gradient is the words at the current rate
    less the target, the curvature the words at the current rate.  Steps are held
    to 1 so that no start diverges.
    """
    step = "greatest(-1D, least(1D, 1 - target / (source_size * exp(m))))"
    multiplier = F.expr(f"aggregate(sequence(1, {steps}), 0D, (m, i) -> m - {step})")
    return sources.withColumn("rate", F.when((F.col("source_size") > 0) & (F.col("target") > 0), F.exp(multiplier)).otherwise(0.0))


def _rounded(rows: DataFrame, most: int) -> DataFrame:
    """Whole copies per document; what rounding owes or overdraws passes on to the next document of a block."""
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, owed = None, 0.0
        for batch in batches:
            copies = []
            for own, size, rate in zip(*(batch.column(c).to_pylist() for c in ("block", "size", "rate"))):
                if own != block:
                    block, owed = own, 0.0
                owed += rate * size
                copies.append(min(most, max(0, round(owed / size))) if size else 1)
                owed -= copies[-1] * size
            names = ["doc_id", "digest", "size", "source_size", "target"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(copies, pa.int32())], names=[*names, "copies"])

    return rows.mapInArrow(run, f"doc_id {id_type}, digest long, size long, source_size long, target double, copies int")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = MOST_COPIES, block_rows: int = 20_000) -> DataFrame:
    """How many copies of each document make up the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``digest`` (a hash of the text, which
    tells rows of one id apart), ``size`` in words, its source's ``source_size`` and
    ``target``, and ``copies`` (0 to ``most``).  Documents without words get one copy.
    A null source is a source of its own.  Reruns give the same copies.

    Large sources are rounded in blocks of about ``block_rows`` documents, longest
    document first, so that a block misses its target by less than its shortest
    documents.
    """
    sizes = docs.select("doc_id", "source", F.xxhash64("text").alias("digest"), word_count(F.col("text")).alias("size"))
    sizes = stage_table(sizes, "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    planned = balancing_multipliers(source_targets(sources.drop("n_docs"), weights, most))
    planned = planned.withColumnRenamed("source", "of").join(sources.select("source", "n_docs"), F.col("of").eqNullSafe(F.col("source"))).drop("source")
    part = F.pmod(F.xxhash64("doc_id", "digest"), F.ceil(F.col("n_docs") / block_rows))
    rows = sizes.join(F.broadcast(planned) if planned.count() <= 10_000 else planned, F.col("source").eqNullSafe(F.col("of")))
    rows = rows.withColumn("block", F.xxhash64("source", part))
    ordered = rows.repartition("block").sortWithinPartitions("block", F.desc("size"), "doc_id", "digest")
    return _rounded(ordered.select("doc_id", "digest", "size", "source_size", "target", "rate", "block"), most)
