"""One function per corpus report: each reads its tables from a data folder and returns a DataFrame.

The folder holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``pages``
(``page_id``, ``url``, ``html``).  Every report covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmill.sources.catalog import read_table

from .decontamination import find_leaks, leak_indexes
from .exact_duplicates import exact_duplicate_groups
from .html_text import extract_text, fit_extractor
from .labelled import is_held_out
from .language import fit_languages
from .mixing import mix_sources
from .near_duplicates import near_duplicate_groups
from .quality import fit_quality
from .secret_scan import KINDS, secret_spans, word_ranks
from .substrings import remove_repeated_passages
from .token_alignment import align_tokens, weigh_links
from .toxicity import fit_severity


def _labelled(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Training rows of one label: texts of labelled documents outside the held-out quarter."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col(label).alias("label")).where(~is_held_out(F.col("doc_id")))
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text", F.length("text").alias("chars"))
    return texts.join(labels, "doc_id").select(F.col("doc_id").alias("key"), "text", "chars", "label")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, and 1 where it reaches 0.7."""
    model = fit_quality(_labelled(spark, data_dir, "quality"))
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document with its share of the evidence."""
    docs = read_table(spark, data_dir, "documents")
    known = docs.where(~is_held_out(F.col("doc_id"))).select(F.col("doc_id").alias("key"), "text", F.length("text").alias("chars"), F.col("lang").alias("label"))
    model = fit_languages(known)
    found = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.identify(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, edit distance and place in the plain text."""
    benchmark = read_table(spark, data_dir, "benchmark")
    leaks = find_leaks(F.col("text"), leak_indexes(benchmark), benchmark.schema["item_id"].dataType.simpleString())
    return read_table(spark, data_dir, "documents").select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing passages of 35 repeated words leaves of every document."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"), window=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, by word pairs."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_size=2, percent=80)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the pattern spans, and all spans."""
    texts = read_table(spark, data_dir, "documents")
    docs = texts.select("doc_id", secret_spans(F.col("text"), ranks=word_ranks(texts)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    patterns = F.filter("found", lambda s: s["kind"] != KINDS[-1])
    return docs.select("doc_id", *(count(k) for k in KINDS), F.sha2(listed(patterns), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources by weights 5, 2 and 1 takes from each document."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, fit_extractor(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity (0 to 3) of every document, its chance of being toxic, and 1 where that reaches 0.3."""
    model = fit_severity(_labelled(spark, data_dir, "toxic"))
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("found"))
    return scored.select("doc_id", "held_out", "found.*").withColumn("toxic", (F.col("toxicity") >= 0.3).cast("int"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, white space aside."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document, and how usual its links are."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    weighed = weigh_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return weighed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
