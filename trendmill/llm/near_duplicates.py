"""Near-duplicate texts by SetSketch registers, banding and exact verification.

Every text becomes its set of word shingles.  A sketch keeps, for each of many
hash functions, the smallest hash value on an exponential scale.  Sketches
merge by the larger register, and equal registers are the likelier the more two
sets share.  Texts that agree on all registers of a band are candidates; a
likelihood estimate over the whole sketch drops the hopeless ones, and the full
sets decide.

Equal sets are folded into one node first.  Within a band, all members are
compared with one pivot, which links most of a large group of copies at one
comparison per member.  Members that stay apart are compared further only where
their differences from the pivot leave room for enough similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendmill.session import stage_table

from .components import connected_components
from .fingerprints import mix, run_hashes, word_hashes

ROWS, BANDS = 7, 48
REGISTERS = ROWS * BANDS
BASE, RATE = 1.02, 20.0
_RANDOM = np.random.default_rng(77)
_FLIPS = _RANDOM.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)
_FACTORS = _RANDOM.integers(0, 2**31, (REGISTERS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = _RANDOM.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCHES = "doc_id {}, n_shingles long, node long, registers binary, bands array<long>"


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct fingerprints of all runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one shingle; without words the set is empty.
    """
    words = word_hashes((text or "").encode("utf-8", "replace").lower())
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(size, len(words))))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty set: the floor of a logarithm of the smallest exponential hash value."""
    lows = np.full(REGISTERS, 2**32 - 1, dtype=np.uint32)
    narrow = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(narrow), 2048):
        np.minimum(lows, ((narrow[at : at + 2048] ^ _FLIPS) * _FACTORS).min(axis=1), out=lows)
    smallest = -np.log1p(-(lows + 0.5) / 2**32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, 65535).astype(np.uint16)


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The sketch of the union of two sets."""
    return np.maximum(one, other)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One key per band; two sketches share it if all registers of the band agree."""
    rows = registers.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64)).view(np.int64)


def likely_similarity(one: np.ndarray, other: np.ndarray, n_one: int, n_other: int, grid: int = 201) -> float:
    """Maximum-likelihood Jaccard similarity from both sketches and the known set sizes."""
    share = n_one / (n_one + n_other)
    similarity = np.linspace(0, min(share / (1 - share), (1 - share) / share), grid)

    def ahead(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    above = np.maximum(ahead(share - (1 - share) * similarity), 1e-12)
    below = np.maximum(ahead(1 - share - share * similarity), 1e-12)
    equal = np.maximum(1 - above - below, 1e-12)
    more, less = int((one > other).sum()), int((one < other).sum())
    fit = more * np.log(above) + less * np.log(below) + (len(one) - more - less) * np.log(equal)
    return float(similarity[int(fit.argmax())])


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """Sketch every text; ``node`` is a fingerprint of its whole set, null without shingles."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, registers, bands = [], [], [], []
            for text in batch.column("text"):
                found = shingle_set(text.as_py(), size)
                counts.append(len(found))
                if len(found):
                    own = sketch(found)
                    nodes.append(int(mix(found.sum(dtype=np.uint64, keepdims=True) ^ np.uint64(len(found))).view(np.int64)[0]))
                    registers.append(own.tobytes())
                    bands.append(band_keys(own))
                else:
                    nodes.append(None)
                    registers.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "node", "registers", "bands"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, _SKETCHES.format(id_type))


def _plausible(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs whose set sizes and sketches allow a Jaccard similarity of ``least``."""
    sides = [nodes.select(F.col("node").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"r_{s}")) for s in "ab"]
    enough = least - 4 * float(np.sqrt(least * (1 - least) / REGISTERS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("r_a", "r_b", "n_a", "n_b")))
            likely = [likely_similarity(np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16), n, m) >= enough for x, y, n, m in rows]
            yield batch.select(["a", "b"]).filter(pa.array(likely, pa.bool_()))

    sized = pairs.join(sides[0].drop("r_a"), "a").join(sides[1].drop("r_b"), "b").where(F.least("n_a", "n_b") >= (least - 1e-9) * F.greatest("n_a", "n_b"))
    return sized.join(sides[0].drop("n_a"), "a").join(sides[1].drop("n_b"), "b").select("a", "b", "n_a", "n_b", "r_a", "r_b").mapInArrow(run, "a long, b long")


def _against(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Compare the full sets of each pair: both sizes, the ``shared`` size and the shingles only ``a`` has (``own``)."""
    one, other = (texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            sizes, others, shared, own = [], [], [], []
            for b, text_a, text_b in zip(batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b")):
                if b != last:
                    last, held = b, shingle_set(text_b.as_py(), size)
                found = shingle_set(text_a.as_py(), size)
                own.append(np.setdiff1d(found, held, assume_unique=True).view(np.int64))
                sizes.append(len(found))
                others.append(len(held))
                shared.append(len(found) - len(own[-1]))
            columns = [pa.array(c, pa.int64()) for c in (sizes, others, shared)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), *columns, pa.array(own, pa.list_(pa.int64()))], names=["a", "b", "n_a", "n_b", "shared", "own"])

    return pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long, n_a long, n_b long, shared long, own array<long>")


def _links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that reach the limit on their full sets."""
    measured = _against(_plausible(pairs, nodes, percent / 100), texts, size)
    return stage_table(measured.where(100 * F.col("shared") >= percent * (F.col("n_a") + F.col("n_b") - F.col("shared"))).select("a", "b"), "similar")


def _with_pivots(members: DataFrame) -> DataFrame:
    """Each member with the most central one of its band (``pivot``), by how many others it shares bands with."""
    pivots = members.groupBy("band").agg(F.max(F.struct("degree", "node")).alias("top")).select("band", F.col("top.node").alias("pivot"))
    return members.join(pivots, "band").where("node != pivot").select("band", "node", "pivot")


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members and pivots of the bands whose other members are still in several components."""
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    return placed.join(split.select("band"), "band", "left_semi").select("pivot", "node", "root").distinct()


def _remaining_pairs(apart: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of different components, met by the same pivot, that can reach the limit.

    Two sets share at most what the smaller overlap with the pivot allows, plus the
    shingles that both have and the pivot lacks.  So a pair either fits by these
    overlaps alone, or has such a shingle in common.  A set needs a known number of
    them to reach the limit, and may leave out as many (but one) of its most common
    ones when partners are looked up.

    A pair of different components has a member outside the largest one of its pivot,
    so partners are looked up from there only: the many copies that already hang
    together are never compared with each other.
    """
    largest = apart.groupBy("pivot", "root").agg(F.count("*").alias("n")).groupBy("pivot").agg(F.max(F.struct("n", "root")).alias("largest"))
    placed = apart.join(largest, "pivot").select("pivot", "node", "root", (F.col("root") != F.col("largest.root")).alias("outside"))
    found = _against(apart.select(F.col("node").alias("a"), F.col("pivot").alias("b")), texts, size)
    found = found.select(F.col("b").alias("pivot"), F.col("a").alias("node"), F.col("n_a").alias("n"), "shared", "own")
    found = stage_table(found.join(placed, ["pivot", "node"]), "differences")
    other = found.select("pivot", *[F.col(c).alias(f"{c}_b") for c in ("node", "root", "n", "shared", "own")])

    def fits(extra: str) -> str:
        return f"(least(shared, shared_b) + {extra}) * {100 + percent} >= {percent} * (n + n_b)"

    shapes = other.select("pivot", "n_b", "shared_b").distinct()
    outside = found.where("outside").select("pivot", "node", "root", "n", "shared")
    fitting = outside.select("pivot", "n", "shared").distinct().join(shapes, "pivot").where(fits("0"))
    alike = outside.join(fitting, ["pivot", "n", "shared"]).join(other.drop("own_b"), ["pivot", "n_b", "shared_b"])
    alike = alike.where("root != root_b").select("node", "node_b")

    own = found.select("pivot", "node", "root", "outside", F.explode("own").alias("shingle"), F.expr(f"size(own) - greatest(ceil({percent} * n / 100) - shared, 1) + 1").alias("looked_up"))
    common = own.groupBy("pivot", "shingle").agg(F.count("*").alias("times"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").drop("low", "high")
    # shingles of one component only come first in the order and need no look-up
    kept = own.join(common, ["pivot", "shingle"]).groupBy("pivot", "node", "root", "outside", "looked_up").agg(F.sort_array(F.collect_list(F.struct("times", "shingle"))).alias("order"))
    kept = kept.join(found.select("pivot", "node", F.size("own").alias("n_own")), ["pivot", "node"])
    keys = kept.select("pivot", "node", "root", "outside", F.explode(F.expr("slice(order, 1, cast(greatest(looked_up - (n_own - size(order)), 0) as int))")).alias("key"))
    keys = keys.select("pivot", "key.shingle", "node", "root", "outside")
    met = keys.where("outside").join(keys.select("pivot", "shingle", F.col("node").alias("node_b"), F.col("root").alias("root_b")), ["pivot", "shingle"])
    met = met.where("root != root_b").select("pivot", "node", "node_b").distinct()
    met = met.join(found.drop("root"), ["pivot", "node"]).join(other.drop("root_b"), ["pivot", "node_b"]).where(fits("size(array_intersect(own, own_b))"))
    return alike.union(met.select("node", "node_b")).select(F.greatest("node", "node_b").alias("a"), F.least("node", "node_b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by a Jaccard similarity of ``percent`` in a hundred or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one
    row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of the group) and ``kept`` (whether it is that one).  Texts without
    words are linked with nothing.  A row without an id gets a null
    ``component_id`` unless its group has one, and is kept only in the first case.

    A pair at exactly 80 in a hundred is found with probability 0.99999, more
    similar pairs more surely still; pairs below the limit are never linked.
    """
    rows = stage_table(_sketches(docs, shingle_size), "sketches")
    nodes = rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"), F.first("bands").alias("bands"))
    nodes = stage_table(nodes, "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stage_table(members.join(shared, "band"), "bands")
    degrees = members.groupBy("node").agg(F.sum("n").alias("degree"))
    members = members.select("band", "node").join(degrees, "node")
    wanted = members.select("node").distinct().join(nodes.select("node", "first_id"), "node")
    # the text of any one row will do, as equal nodes have equal sets
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("first_id")).groupBy("node").agg(F.first("text").alias("text"))
    texts = stage_table(texts, "texts")

    members = stage_table(_with_pivots(members), "bands")
    pairs = members.select(F.col("node").alias("a"), F.col("pivot").alias("b")).distinct()
    links = _links(pairs, nodes, texts, shingle_size, percent)
    roots = connected_components(links)
    apart = stage_table(_apart(members, roots), "apart")
    further = _links(_remaining_pairs(apart, texts, shingle_size, percent), nodes, texts, shingle_size, percent)
    if not further.isEmpty():
        # the components found so far stand for their links
        roots = connected_components(further.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    groups = nodes.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = groups.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = groups.join(firsts, "root").select("node", "group_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("group_id"))
    result = rows.select("doc_id", "n_shingles", "node").join(groups, "node", "left").withColumn("component_id", component)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return result.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))
