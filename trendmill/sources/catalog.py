"""Reading the catalog tables that a data folder holds, one Parquet dataset each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    Parquet keeps column pruning and filter pushdown available to every job
    built on top of the returned DataFrame.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
