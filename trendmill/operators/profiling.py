"""Profiling: schema and null reports, row counts per step, repeatable previews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def column_profile(df: DataFrame) -> DataFrame:
    """Rows ``(column_name, data_type, non_null, nulls)`` for every column, in one pass.

    ``data_type`` is the Spark SQL type name (``bigint``, ``string``, ``date`` ...).
    """
    fields = df.schema.fields
    row = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"))
                for i, f in enumerate(fields)
            ]
        )
    )
    return row.select("__n", stacked.alias("s")).select(
        "s.column_name", "s.data_type", F.col("s.non_null").cast("long").alias("non_null"), (F.col("__n") - F.col("s.non_null")).cast("long").alias("nulls")
    )


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows ``(column_name, missing)``: NULLs per column, all columns in one pass."""
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing")) for i, c in enumerate(columns)]))
    return row.select(stacked.alias("s")).select("s.column_name", "s.missing")


def preview(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """The ``n`` rows with the smallest ``key``, so the preview repeats run after run.

    Spark plans this as a top-k per partition merged on the driver, never a full sort.
    """
    return df.orderBy(key).limit(n)


def step_counts(steps: list[tuple[str, int, int]]) -> list[tuple[int, str, int, int, int]]:
    """``(step, stage, n_rows, n_columns, removed)`` from ``(stage, n_rows, n_columns)`` in order.

    ``removed`` is the previous step's rows minus this step's (0 for the first).
    """
    out = []
    previous = None
    for i, (stage, rows, cols) in enumerate(steps, start=1):
        out.append((i, stage, rows, cols, 0 if previous is None else previous - rows))
        previous = rows
    return out
