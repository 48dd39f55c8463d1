"""Periodic runs against brute force over small made-up texts."""

import random

from trendmill.llm.periodic_runs import collapse_runs

SCHEMA = "doc_id long, text string, runs string, n_words int"


def brute_runs(words):
    """Every maximal stretch with period q, less those with a smaller period."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end - i + q
            stretch = words[i : i + length]
            smaller = any(all(x == y for x, y in zip(stretch, stretch[d:])) for d in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((i, length, q))
            i = max(end, i) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts():
    rng = random.Random(3)
    texts = []
    for vocabulary in (1, 2, 3, 50):
        for _ in range(120):
            words = []
            while len(words) < rng.randrange(5, 90):
                unit = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.randrange(1, 14))]
                n = rng.choice([1, len(unit), 3 * len(unit), 4 * len(unit) - 1, 4 * len(unit), 5 * len(unit) + 2])
                words += (unit * 6)[:n]
            texts.append(words)
    return texts


def test_runs_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i, rng_join(words), "x", 1) for i, words in enumerate(texts)]
    found = {r["doc_id"]: r for r in collapse_runs(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, words in enumerate(texts):
        runs = brute_runs(words)
        assert [tuple(r) for r in found[i]["runs"]] == runs, words
        assert found[i]["text"] == collapsed(words, runs) and found[i]["n_words"] == len(words)
    assert sum(bool(r["runs"]) for r in found.values()) > 200


def rng_join(words):
    return "".join(w + sep for w, sep in zip(words, [" ", "\n", "  ", "\t"] * len(words)))


def test_long_runs_and_odd_rows(spark):
    unit = [f"u{i}" for i in range(5000)]
    rows = [
        (1, " ".join(["head"] + unit * 5 + ["tail"]), "x", 1),
        (2, "a " * 200_000, "x", 1),
        (3, None, "x", 1),
        (4, " \n", "x", 1),
        (None, "b b b b b b", "x", 1),
        (5, "b b b b b", "x", 1),
        (5, "b b b b b b b b b b b b", "x", 1),
    ]
    found = [(r["doc_id"], [tuple(x) for x in r["runs"]], len(r["text"])) for r in collapse_runs(spark.createDataFrame(rows, SCHEMA).coalesce(1)).collect()]
    assert found[0][:2] == (1, [(1, 25_000, 5000)])
    assert found[1:] == [(2, [(0, 200_000, 1)], 1), (3, [], 0), (4, [], 0), (None, [(0, 6, 1)], 1), (5, [], 9), (5, [(0, 6, 1)], 3)]
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
