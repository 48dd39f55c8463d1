"""Operators that compare texts, against brute force over small made-up texts."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from trendmill.llm import decontamination, near_duplicates, prefix_hashes
from trendmill.llm.components import connected_components
from trendmill.llm.fingerprints import run_hashes, word_hashes
from trendmill.llm.substrings import remove_repeated_passages

SCHEMA = "doc_id long, text string, node long, n_shingles string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_word_hashes_follow_words_not_positions():
    text = b"  one two\tone\n\x0btwo one "
    hashes = word_hashes(text)
    assert len(hashes) == 5 and hashes[0] == hashes[2] == hashes[4] != hashes[1] == hashes[3]
    long = b" ".join(b"word%d" % (i % 90_000) for i in range(180_000))
    assert np.array_equal(word_hashes(long)[:90_000], word_hashes(long)[90_000:])
    assert word_hashes(b"x" * 600_000)[0] == word_hashes(b" " + b"x" * 600_000)[0]
    runs = run_hashes(hashes, 2)
    assert runs[0] == runs[2] != runs[1] == runs[3]
    assert len(run_hashes(hashes, 6)) == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for i in range(25):
        base = words(rng, rng.choice([6, 30, 120, 400]))
        for _ in range(rng.randrange(1, 7)):
            copy = list(base)
            for _ in range(rng.randrange(0, max(1, len(base) // 12))):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy), i, "x"))
    # copies around the limit that share some of their edits: links that no single pivot sees
    base = words(rng, 60)
    for _ in range(120):
        copy = list(base)
        for at in rng.sample(range(0, 60, 5), rng.randrange(3, 8)):
            copy[at] = f"edit{at}"
        rows.append((len(rows), " ".join(copy[: rng.randrange(54, 61)]), 25, "x"))
    rows += [(900, None, 0, "x"), (901, "", 0, "x"), (902, "Lone", 0, "x"), (903, "lone ", 0, "x"), (904, " \n", 0, "x"), (None, "no id", 0, "x")]
    groups = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), shingle_size=2).collect()
    found = {r["doc_id"]: r["component_id"] for r in groups}
    sets = {r[0]: set(near_duplicates.shingle_set(r[1], 2).tolist()) for r in rows if r[0] is not None}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    assert {k: v for k, v in found.items() if k is not None} == root
    assert len(groups) == len(rows) and found[None] is None and found[903] == 902 and found[901] == 901


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_merge_and_estimate():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    a, b = pool[:2000], pool[1000:]
    one, other = near_duplicates.sketch(a), near_duplicates.sketch(b)
    assert np.array_equal(near_duplicates.merge(one, other), near_duplicates.sketch(pool))
    assert abs(near_duplicates.likely_similarity(one, other, 2000, 2000) - 1 / 3) < 0.1


def test_components_of_a_path_and_a_cycle(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100, 102: 100}


def test_repeated_passages_equal_brute_force(spark):
    rng, window = random.Random(5), 20
    passages = [words(rng, n) for n in (19, 20, 21, 45, 90)]
    texts = [[w for _ in range(3) for w in words(rng, rng.randrange(12)) + rng.choice(passages)] for _ in range(60)]
    texts += [["same"] * 50, words(rng, 5), passages[3] * 2]
    rows = [(i, "  ".join(t), 0, "x") for i, t in enumerate(texts)] + [(500, None, 0, "x"), (501, "", 0, "x"), (None, " ".join(texts[0]), 0, "x")]
    counts = Counter(tuple(t[i : i + window]) for t in [*texts, texts[0]] for i in range(len(t) - window + 1))
    found = {r["doc_id"]: r for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()}
    assert len(found) == len(rows)
    for i, t in enumerate(texts):
        gone = {i + k for i in range(len(t) - window + 1) if counts[tuple(t[i : i + window])] > 1 for k in range(window)}
        assert found[i]["text"] == " ".join(w for k, w in enumerate(t) if k not in gone)
        assert found[i]["n_words"] == len(t) and found[i]["n_removed"] == len(gone)
    assert found[500]["text"] == found[501]["text"] == ""


def test_leaks_survive_small_edits(spark):
    rng = random.Random(6)
    items = [" ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(rng.randrange(8, 60))) for _ in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (100, None), (101, ""), (102, "too short")], "item_id long, text string")
    rows = [(i, f"Something first. {t.upper().replace(' ', ', ', 2)} -- and more", 0, "x") for i, t in enumerate(items)]
    rows += [(1000 + i, "Before it " + t[: len(t) // 2] + "x" + t[len(t) // 2 + 1 :], 0, "x") for i, t in enumerate(items)]
    rows += [(2000 + i, " ".join(words(rng, 50)), 0, "x") for i in range(20)] + [(3000, None, 0, "x"), (3001, "", 0, "x")]
    indexes = decontamination.leak_indexes(benchmark, max_chars=4000)
    assert len(indexes) > 1
    docs = spark.createDataFrame(rows, SCHEMA)
    leaks = docs.select("doc_id", F.explode(decontamination.find_leaks(F.col("text"), indexes)).alias("leak")).select("doc_id", "leak.*").collect()
    found = {(r["doc_id"], r["item_id"]) for r in leaks}
    assert {(i, i) for i in range(40)} <= found <= {(d, d % 1000) for d in (*range(40), *range(1000, 1040))}
    assert len(found) >= 78


def test_no_copy_within_a_tenth_is_missed():
    rng = random.Random(12)
    items = ["".join(rng.choices("abcdefghij", k=n)) for n in (24, 30, 31, 40, 59, 81, 100, 233, 300, 3000)]
    index = decontamination.LeakIndex([*enumerate(items)], 0.1)
    for i, item in enumerate(items):
        most = len(item) // 10
        evenly = [len(item) * (2 * e + 1) // (2 * most) for e in range(most)]
        for places in (evenly, range(most), range(len(item) - most, len(item)), *(rng.sample(range(len(item)), most) for _ in range(5))):
            for edit in (lambda c: "x", lambda c: "", lambda c: c + "x"):
                copy = "".join(edit(c) if at in set(places) else c for at, c in enumerate(item))
                found = index.find([f"{'k' * 50}{copy}{'m' * 50}"])[0]
                assert [f[0] for f in found] == [i] and found[0][1] <= most


def test_a_long_item_with_a_new_opening_is_found():
    rng = random.Random(13)
    item, opening = ("".join(rng.choices("abcdefghij", k=n)) for n in (3000, 300))
    assert decontamination.LeakIndex([(1, item)], 0.1).find([f"before {opening}{item[300:]} after"])[0][0][0] == 1


def test_leaks_are_found_in_text_without_blanks():
    rng = random.Random(11)
    item = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(40)) + "。" + "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(40))
    around = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300)) for _ in range(2)]
    index = decontamination.LeakIndex([(1, decontamination.plain(item))], 0.1)
    assert index.find([item.join(around), "".join(around), item.replace("。", "、").join(around)]) == [[(1, 0, 300, 381)], [], [(1, 0, 300, 381)]]
    short = item[:20]
    assert decontamination.LeakIndex([(2, short)], 0.1).find([f"{around[0]}{short[:9]}x{short[10:]}{around[1]}"])[0][0][:2] == (2, 1)
    assert decontamination.plain("“Don’t”\u3000stop—now…") == decontamination.plain("'Don't' stop - now.") == "don t stop now"


def test_short_items_are_found_as_whole_words():
    items = ["What is 7 times 8?", "七乘八是多少", "ox", "e"]
    index = decontamination.LeakIndex([(i, decontamination.plain(t)) for i, t in enumerate(items)], 0.1)
    texts = ["So: what is 7 times 8", "what is 7 times 80", "请问七乘八是多少呢", "the box, an ox.", "Boxes", "e"]
    assert [[f[0] for f in found] for found in index.find(texts)] == [[0], [], [1], [2], [], [3]]
    long = "box " * 200_000 + "ox"
    assert index.find([long]) == [[(2, 0, 800_000, 800_002)]]


def test_edit_distance_equals_the_textbook():
    rng = random.Random(7)
    for _ in range(100):
        a, b = (bytes(rng.choices(b"abc", k=n)) for n in (15, 19))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.edit_distance_from(a, b, 4) == min((d, j) for j, d in enumerate(row))


def test_prefix_hashes_answer_spans():
    rng = random.Random(8)
    a, b = ("".join(rng.choices("abé", k=300)) for _ in range(2))
    one, other = prefix_hashes.PrefixHashes(a), prefix_hashes.PrefixHashes(b + a[50:120])
    assert one.same(50, other, 300, 70) and not one.same(50, other, 299, 70) and not one.same(0, other, 369, 70)
    for i, j in [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]:
        expected = next((k for k in range(400) if a[i + k : i + k + 1] != (b + a[50:120])[j + k : j + k + 1] or i + k >= 300), 400)
        assert one.common_extension(i, other, j) == expected


def test_texts_compare_with_others_of_their_row(spark):
    rng = random.Random(9)
    rows = []
    for i in range(40):
        text = " ".join(words(rng, rng.randrange(1, 200)))
        half = rng.randrange(len(text))
        rows.append((i, text, text[:half] + "\u00e9" + text[half:], " ".join(words(rng, 50)), half))
    rows += [(90, None, "", None, 0), (91, rows[0][1], rows[0][1], rows[0][1], len(rows[0][1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, edited string, stranger string, n_chars int")
    found = {r["doc_id"]: r for r in prefix_hashes.compare_texts(docs, ["edited", "stranger"]).collect()}
    assert len(found) == len(rows)
    for doc_id, text, edited, _, half in rows:
        row = found[doc_id]
        assert row["start_edited"] == half and row["n_chars"] == len(text or "") and row["fingerprint"] == prefix_hashes.fingerprint(text or "")
        assert row["edited_fingerprint"] == prefix_hashes.fingerprint(edited)
    close, far = ([r[name] for r in found.values() if r["n_chars"] > 300] for name in ("near_edited", "near_stranger"))
    assert min(close) > 0.6 and sorted(far)[len(far) // 2] < 0.4
    assert found[90]["near_stranger"] == found[91]["near_edited"] == 1.0
    assert prefix_hashes.compare_texts(docs.limit(0), ["edited"]).count() == 0
