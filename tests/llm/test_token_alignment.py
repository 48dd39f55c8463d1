"""Token alignment against a plain walk along the bytes of small made-up texts."""

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from trendmill.llm.token_alignment import BYTE_TOKENIZER, PIECE_TOKENIZER, align_tokens, byte_alphabet, weigh_links

SCHEMA = "doc_id long, text string, groups string, row int"


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENIZER))
    first.encode_special_tokens = True
    return first, SentencePieceProcessor(model_file=os.path.join(folder, PIECE_TOKENIZER))


def walk(models, text):
    """Groups of token ids, found byte by byte."""
    first, second = models
    alphabet = byte_alphabet()
    own = [(n, bytes(alphabet[c] for c in first.id_to_token(n))) for n in first.encode(" " + text, add_special_tokens=False).ids]
    other = [(n, bytes([int(second.id_to_piece(n)[3:-1], 16)]) if second.is_byte(n) else second.id_to_piece(n).replace("▁", " ").encode()) for n in second.encode(text)]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (own, other)):
        return []
    ends = [[sum(len(t) for _, t in side[: i + 1]) for i in range(len(side))] for side in (own, other)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    return [tuple([n for (n, _), end in zip(side, own_ends) if low < end <= cut] for side, own_ends in zip((own, other), ends)) for low, cut in zip([0, *cuts], cuts)]


def made_up_texts():
    rng = random.Random(6)
    alphabet = "ab  \n\t'é日😀▁.1s\xa0"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    texts += ["<|endoftext|> x <s> </s>", " lead", "trail ", "a  b", "x ▁y z", "日本語のテキスト 漢字", "नमस्ते दुनिया", "\x00 a\x1f b", "it's 'll we", "a" * 700, " "]
    return texts + ["the same words twice, the same words"] * 3 + [None, ""]


def test_links_equal_a_walk_along_the_bytes(spark, models):
    texts = made_up_texts()
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(None, "no id", "x", 1), (3, "one id, two texts", "x", 1)]
    groups = [walk(models, row[1] or "") for row in rows]
    links = [Counter((a, b) for own, other in found for a in own for b in other) for found in groups]
    texts_with = Counter(pair for found in links for pair in found)
    highest = {}
    for (a, _), n in texts_with.items():
        highest[a] = max(n, highest.get(a, 0))
    expected = []
    for row, found, own in zip(rows, groups, links):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        best = sum(n for pair, n in own.items() if texts_with[pair] == highest[pair[0]])
        expected.append((row[0], sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), written, sum(own.values()), best, sum(n * texts_with[pair] for pair, n in own.items())))
    aligned = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(3))
    for common_pairs in (100_000, 20):
        assert sorted(map(tuple, weigh_links(aligned, common_pairs).collect()), key=repr) == sorted(expected, key=repr)


def test_an_empty_table_has_no_links(spark):
    assert weigh_links(align_tokens(spark.createDataFrame([], SCHEMA))).count() == 0
