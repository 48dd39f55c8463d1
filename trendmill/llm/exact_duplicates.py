"""Exact duplicates by an extendible-hash index kept in shared files.

Every text, without its white space, becomes an index entry under a 64-bit hash.
A directory maps the leading bits of the hash to buckets and doubles while a
bucket is overfull.  Each owner task takes a range of the hash values, as many
buckets as fill its share.  Entries with the same hash form a chain, along which
the texts themselves are compared, so different texts with one hash stay apart.

Doubling cannot split many copies of one text.  A bucket that stays overfull is
dealt over several owners, whose first copies are compared once more.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendmill.session import stage_table

BLANKS = r"[\x20\x09-\x0D]+"
# An owner takes this much text, or more where that would take over MOST_OWNERS tasks.
OWNER_BYTES = 16 << 20
MOST_OWNERS = 50_000
# Doublings beyond the size at which average buckets fit.
MOST_DOUBLINGS = 3
ENTRY_BYTES = 64


def _entries(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    plain = docs.select("doc_id", F.length(text).alias("n_chars"), F.regexp_replace(text, BLANKS, "").alias("plain"))
    return plain.select("*", F.xxhash64("plain").alias("hash"), (F.octet_length("plain") + ENTRY_BYTES).alias("bytes"))


def _bucket(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth)


def split_buckets(entries: DataFrame, owner_bytes: int, total: int) -> tuple[DataFrame, int]:
    """The directory of an index and its depth in bits.

    Rows are ``bucket``, its first ``owner`` and the number of ``owners`` that share
    it, which is 1 unless the bucket holds more than ``owner_bytes``.  There are at
    most ``2 ** (MOST_DOUBLINGS + 1)`` buckets for each owner.
    """
    depth = max(1, ceil(log2(max(total / owner_bytes, 1))))
    for doublings in range(MOST_DOUBLINGS + 1):
        buckets = entries.groupBy(_bucket(depth + doublings).alias("bucket")).agg(F.sum("bytes").alias("bytes"))
        fullest = buckets.agg(F.max("bytes")).first()[0]
        if (fullest or 0) <= owner_bytes:
            break
    before = F.coalesce(F.sum("bytes").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    owners = F.when(F.col("bytes") > owner_bytes, F.ceil(F.col("bytes") / owner_bytes)).otherwise(1)
    directory = buckets.select("bucket", F.floor(before / owner_bytes).alias("owner"), owners.alias("owners"))
    return directory, depth + doublings


def exact_duplicate_groups(docs: DataFrame, owner_bytes: int = OWNER_BYTES) -> DataFrame:
    """Group texts that are equal but for ASCII white space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the text without white space.  The row with the longest original
    text stays, of these the one with the smallest id.  Null texts count as empty, and
    all empty texts are equal.  A null id comes after all others.  Of repeated rows
    with one id exactly one stays.
    """
    entries = stage_table(_entries(docs), "index-entries")
    total = entries.agg(F.sum("bytes")).first()[0] or 0
    owner_bytes = max(owner_bytes, total // MOST_OWNERS)
    directory, depth = split_buckets(entries, owner_bytes, total)

    # the directory's size is bounded by MOST_OWNERS, whatever the input
    placed = entries.withColumn("bucket", _bucket(depth)).join(F.broadcast(directory), "bucket")
    share = F.pmod(F.xxhash64("doc_id", "n_chars"), F.col("owners"))
    placed = placed.select("doc_id", "n_chars", "plain", "hash", "owners", (F.col("owner") + share).alias("owner"))
    owned = placed.repartition(total // owner_bytes + 1, "owner")

    chain = Window.partitionBy("owner", "hash").orderBy("plain")
    linked = owned.withColumn("link", F.dense_rank().over(chain))
    linked = linked.select("doc_id", "n_chars", "hash", "link", "owner", "owners", F.sha2("plain", 256).alias("text_sha256"), F.when(F.col("owners") > 1, F.col("plain")).alias("plain"))
    order = [F.desc("n_chars"), F.asc_nulls_last("doc_id")]
    copies = Window.partitionBy("owner", "hash", "link").orderBy(*order)
    whole = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    linked = linked.select(
        "*",
        (F.row_number().over(copies) == 1).alias("kept"),
        F.first("doc_id").over(whole).alias("keep_id"),
        F.count(F.lit(1)).over(whole).alias("group_size"),
    )
    # only the first copy of a shared bucket's text is compared again
    index = stage_table(linked.withColumn("plain", F.when(F.col("kept"), F.col("plain"))), "index")

    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    shared = index.where("owners > 1")
    everywhere = Window.partitionBy("hash", "plain").orderBy(*order, "owner").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = shared.where("kept").select(
        "owner",
        "hash",
        "link",
        F.first("doc_id").over(everywhere).alias("keep_id"),
        F.sum("group_size").over(everywhere).alias("group_size"),
        (F.first("owner").over(everywhere) == F.col("owner")).alias("leads"),
    )
    shared = shared.drop("keep_id", "group_size").join(merged, ["owner", "hash", "link"]).withColumn("kept", F.col("kept") & F.col("leads"))
    return index.where("owners = 1").select(columns).union(shared.select(columns))
