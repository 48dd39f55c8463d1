"""Texts that once were read wrongly: stray quotes in tags, number signs, scripts with combining marks."""

from trendmill.llm.html_text import read_page
from trendmill.llm.language import UNDETERMINED, _WORD, LanguageModel
from trendmill.llm.secret_scan import COMMON_WORDS, Ranks, value_cost


def texts_of(page):
    return [element.text for element in read_page(page) if not element.tag]


def test_a_quote_opens_a_value_only_after_an_equals_sign():
    assert texts_of('<p title="5" tall">Text</p><p>More</p>') == ["Text", "More"]
    assert texts_of("<p title='a > b' class = \"x>y\">Text</p>") == ["Text"]
    assert texts_of('<p title="never closed>Text</p>') == ["Text"]
    assert texts_of("<p it's>Text</p>" + "<p ='" * 2000) == ["Text"]


def test_only_letters_make_words():
    assert _WORD.findall("½ ² ① _ 12") == [] and _WORD.findall("नमस्ते दुनिया, naïve x2") == ["नमस्ते", "दुनिया", "naïve", "x"]
    model = LanguageModel(["en"], {"a": 0}, {n: {} for n in range(1, 6)}, None)
    assert model.predict("½ ² ①") == (UNDETERMINED, 0.0)


def test_costs_are_remembered_with_their_words():
    few, many = Ranks({"dragon": 1}), Ranks({word: i + 1 for i, word in enumerate(COMMON_WORDS)})
    assert value_cost("monkeymonkey1", many) < value_cost("monkeymonkey1", few)
    assert list(few.costs) == list(many.costs) == ["monkeymonkey1"]
