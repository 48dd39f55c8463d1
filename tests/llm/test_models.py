"""Trained operators: accuracy on texts kept out of training, and odd inputs.

All texts are made up for these tests, the insults and credentials included.
"""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendmill.llm import html_text, language, quality, toxicity
from trendmill.llm.boosting import boost
from trendmill.llm.labelled import bounded_texts, draw, is_held_out

WORDS = "river stone garden window letter morning silver market engine bridge winter planet".split()


def prose(rng, n=40):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def test_quality_tells_prose_from_noise():
    rng = random.Random(1)
    texts = [prose(rng) if i % 2 else " | ".join(rng.choice(WORDS).upper() + "!!" for _ in range(40)) for i in range(300)]
    labels = [i % 2 for i in range(300)]
    model = quality.train(texts[:200], labels[:200])
    scores = np.array([model.score_text(t) for t in texts[200:]])
    assert ((scores >= 0.7) == np.array(labels[200:])).mean() > 0.97
    for odd in (None, "", " \n\t", "é" * 10, "word " * 200_000):
        assert 0 <= model.score_text(odd) <= 1


def test_quality_without_both_classes_scores_by_share():
    assert quality.train([], []).score_text("any") == pytest.approx(0.5)
    assert quality.train(["a"] * 8, [1] * 8).score_text("any") == pytest.approx(0.9)


def test_severity_grows_with_insults():
    rng = random.Random(2)
    grades = [i % 4 for i in range(600)]
    texts = [prose(rng) + " " + " ".join(rng.sample(["nitwit", "dimwit", "halfwit", "clod"], g)) for g in grades]
    model = toxicity.train(texts[:400], grades[:400])
    severity = [float(model.chances(t).sum()) for t in texts[400:]]
    means = [np.mean([s for s, g in zip(severity, grades[400:]) if g == k]) for k in range(4)]
    assert means == sorted(means) and means[0] < 0.3 and means[3] > 2
    assert np.all(np.diff(model.thresholds) >= 0)
    assert model.chances(None).shape == model.chances("").shape == (3,)


def test_severity_grades_from_yes_no_labels():
    texts = ["calm day"] * 20 + ["nitwit"] * 6 + ["nitwit dimwit"] * 6
    grades = toxicity.grade_by_terms(texts, [0] * 20 + [1] * 12)
    assert grades == [0] * 20 + [1] * 6 + [2] * 6


def test_language_backs_off_to_pieces_of_unknown_words():
    english = ["the thing is with that other thing and then nothing"] * 5
    german = ["der schein ist nicht auch schon einfach und schnell"] * 5
    model = language.train(english + german, ["en"] * 5 + ["de"] * 5)
    assert model.predict("the other thing")[0] == "en"
    assert "schnellschein" not in model.words and model.predict("schnellschein")[0] == "de"
    for odd in (None, "", "123 456 !?"):
        assert model.predict(odd) == ("und", 0.0)
    assert language.train([], []).predict("word") == ("und", 0.0)


def test_language_is_found_once_for_filter_and_output(spark):
    model = language.train(["the other thing and then"] * 2 + ["der schein ist nicht"] * 2, ["en", "en", "de", "de"])
    texts = spark.createDataFrame([("the thing",), ("nicht der schein",), ("123",), (None,)], "text string")
    found = texts.select("text", model.identify(F.col("text")).alias("found")).where("found.score >= 0.5").select("text", "found.lang_pred")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert {tuple(r) for r in found.collect()} == {("the thing", "en"), ("nicht der schein", "de")}


def test_boosted_trees_learn_an_interaction():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 1] > 0.5)).astype(float)
    model = boost(rows[:3000], labels[:3000], trees=40)
    assert ((model.log_odds(rows[3000:]) > 0) == labels[3000:]).mean() > 0.95


def page(rng, i):
    body = "".join(f"<p>{prose(rng)} {prose(rng)}</p>" for _ in range(3))
    return f"<html><body><nav><ul><li><a href=/a>Home {i}</a></li></ul></nav><div class=ad>Buy now</div><article><h1>Title &amp; {i}</h1>{body}</article><footer>&copy; {i}</footer></body></html>"


def test_html_keeps_the_article_only(spark):
    rng = random.Random(3)
    pages = [page(rng, i) for i in range(90)]
    model = html_text.train(pages[:80])
    rows = [(i, "u", p, "x") for i, p in enumerate(pages[80:])] + [(None, None, None, "x"), (99, "u", "", "x"), (98, "u", "<script>if (a</b) {}", "x")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), model).collect()}
    assert found[0].startswith("Title & 80\n") and found[0].count("\n") == 3
    assert not any(word in found[0] for word in ("Home", "Buy", "©"))
    assert found[None] == found[99] == found[98] == ""


def test_decoding_drops_what_lies_below_a_dropped_element():
    elements = html_text.read_page("<div><p>one</p></div><div><p>two</p></div>")
    tags = [e.tag for e in elements]
    odds = np.array([1.0 if e.tag != "div" else -5.0 for e in elements])
    odds[tags.index("div")] = 1.0
    assert html_text.choose(elements, odds) == ["one"]


def test_training_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(2000).select(F.col("id").alias("key"), F.repeat(F.lit("ab "), 10).alias("text"), F.lit(30).alias("chars"), (F.col("id") % 2).alias("label"))
    first = bounded_texts(rows, max_rows=200, max_chars=10**9)
    assert 100 < len(first) < 320 and first == bounded_texts(rows.repartition(7), 200, 10**9)
    assert len(bounded_texts(rows, 10**9, max_chars=3000)) < 200
    assert bounded_texts(rows.limit(0), 10, 10) == []
    assert 400 < rows.where(is_held_out(F.col("key"))).count() < 600


def test_training_sample_of_a_huge_table_is_not_empty(spark):
    # a share of one in ten million, as a table of billions of rows has
    assert 0 < draw(spark.range(40_000_000), "id", 1e-7).count() < 20
    rows = spark.range(1000).select(F.col("id").alias("key"), F.lit("ab").alias("text"), F.lit(2).alias("chars"), F.lit(1).alias("label"))
    with pytest.raises(ValueError, match="none of 1000"):
        bounded_texts(rows, max_rows=10**-9, max_chars=10)
    pages = spark.range(1000).select(F.concat(F.lit("<p>"), "id").alias("html"))
    with pytest.raises(ValueError, match="none of 1000"):
        html_text.fit_extractor(pages, max_pages=10**-9)
