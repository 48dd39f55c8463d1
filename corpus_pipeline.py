"""From raw documents to a training mix: each stage reads what its predecessor wrote.

    from corpus_pipeline import run
    mix = run(spark, "/path/to/tables")

Stages take ``(spark, docs, data_dir)`` with the columns of ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``); all but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.llm.decontamination import find_leaks, leak_indexes
from trendmill.llm.language import UNDETERMINED, fit_languages
from trendmill.llm.mixing import mix_sources
from trendmill.llm.near_duplicates import near_duplicate_groups
from trendmill.llm.secret_scan import mask_secrets, word_ranks
from trendmill.session import stage_table
from trendmill.sources.catalog import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter and those in which no language has half of the evidence.

    The others get the language found as ``lang``.  Training uses the languages given.
    """
    model = fit_languages(docs.select(F.col("doc_id").alias("key"), "text", F.length("text").alias("chars"), F.col("lang").alias("label")))
    found = docs.select(*COLUMNS, model.identify(F.col("text")).alias("found"))
    sure = found.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= 0.5))
    return sure.withColumn("lang", F.col("found.lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four in five of its five-word shingles.

    Documents without an id cannot be told apart by the groups and stay.
    """
    docs = docs.select(COLUMNS)
    kept = near_duplicate_groups(docs.where("doc_id is not null"), shingle_size=5, percent=80).where("kept").select("doc_id").distinct()
    one_each = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return one_each.unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, give or take a tenth of its characters."""
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks = find_leaks(F.col("text"), leak_indexes(benchmark), benchmark.schema["item_id"].dataType.simpleString())
    return docs.select(COLUMNS).where(F.size(leaks) <= 0)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the text by a mark; every document stays."""
    masked = docs.select(COLUMNS).withColumn("text", mask_secrets(F.col("text"), ranks=word_ranks(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: one row per copy of a document, numbered by ``copy``."""
    copies = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("of"), "digest").agg(F.max("copies").alias("copies"))
    mixed = docs.select(*COLUMNS, F.xxhash64("text").alias("digest")).join(copies, "digest").where(F.col("doc_id").eqNullSafe(F.col("of")))
    return mixed.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is written to the shared work folder and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
