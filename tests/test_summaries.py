"""Medians from stored quantile summaries that grow with the data."""

from pyspark.sql import functions as F

from trendmill.operators.quantiles import medians_from_summaries, summarize_parts
from trendmill.plans import training


def is_median(values, m):
    n = len(values)
    return m in values and sum(v < m for v in values) <= 0.51 * n and sum(v <= m for v in values) >= 0.49 * n


def test_running_medians_of_each_year(spark, sf001):
    films = training.features_table(spark, sf001).collect()
    rows = training.running_medians(spark, sf001).collect()
    assert len(rows) == 7 * len({f["year"] for f in films})
    for r in rows:
        values = [f[r["measure"]] for f in films if f["year"] <= r["year"]]
        assert r["n"] == len(values) and is_median(values, r["median_value"])


def test_an_append_reads_only_its_own_rows(spark, scratch):
    films = spark.range(60_000).select((F.col("id") % 40).alias("part"), ((F.col("id") * 7919) % 50_021).cast("double").alias("profit"))
    for old in (True, False):
        new = films.where((F.col("part") < 39) == old)
        summarize_parts(new, "part", ["profit"]).write.mode("append").parquet(f"{scratch}/summaries")
    stored = spark.read.parquet(f"{scratch}/summaries")
    assert stored.count() == 40
    assert is_median([r["profit"] for r in films.select("profit").collect()], medians_from_summaries(stored)["profit"])
