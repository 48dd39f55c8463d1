"""Exact duplicate groups against brute force over small made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from trendmill.llm.exact_duplicates import exact_duplicate_groups

SCHEMA = "doc_id long, text string, owner long, hash string, bytes int"


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    found = []
    for plain, members in groups.items():
        digest = hashlib.sha256(plain.encode()).hexdigest()
        members.sort(key=lambda m: (m[0], m[1], m[2] or 0))
        found += [(m[2], members[0][2], len(members), i == 0, digest) for i, m in enumerate(members)]
    return sorted(found, key=repr)


def odd_rows():
    rng = random.Random(8)
    bases = [" ".join(f"w{rng.randrange(60)}" for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    texts = [rng.choice(bases).replace(" ", rng.choice([" ", "  ", "\n", "\t\x0b", ""])) for _ in range(400)]
    texts += ["many copies of one text " + " " * (i % 5) for i in range(700)]
    texts += ["", None, " \n", " ", "é", "é", "Case", "case", "long " * 30_000]
    rows = [(i, t, 1, "x", 2) for i, t in enumerate(texts)]
    return rows + rows[:5] + [(None, "no id", 1, "x", 2), (None, None, 1, "x", 2), (5000, "no  id ", 1, "x", 2)]


@pytest.mark.parametrize("owner_bytes", [1 << 24, 2000])
def test_groups_equal_brute_force(spark, owner_bytes):
    rows = odd_rows()
    found = exact_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(7), owner_bytes)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_texts_with_one_hash_stay_apart(spark, monkeypatch):
    from pyspark.sql import functions as F

    from trendmill.llm import exact_duplicates

    entries = exact_duplicates._entries
    monkeypatch.setattr(exact_duplicates, "_entries", lambda docs: entries(docs).withColumn("hash", F.lit(7).cast("long")))
    rows = odd_rows()
    for owner_bytes in (1 << 24, 20_000):
        found = exact_duplicate_groups(spark.createDataFrame(rows, SCHEMA), owner_bytes)
        assert sorted(map(tuple, found.collect()), key=repr) == expected(rows)


def test_an_empty_table_has_no_groups(spark):
    assert exact_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0
