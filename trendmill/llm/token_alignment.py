"""Alignment of two tokenizers' tokens over whole texts, with corpus-wide link counts.

Both tokenizers encode the same text.  The character offsets of the first and the
piece spans of the second give coarse cuts: places where tokens of both end.  Spans
cannot place tokens inside a character that is spread over several of them, so there
the decoded bytes give each token's end.  Tokens between two cuts form a group, and
every first token of a group is linked with every second one.

No token of either vocabulary goes on after a blank that follows another character.
A text can therefore be cut at such blanks, and each different piece is aligned once.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendmill.session import stage_table

BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
BLANK = "▁"
PIECE_BORDER = re.compile(r" (?<=\S )(?=\S)")
# Pieces of text whose alignment a process remembers, and bytes of text aligned at once.
REMEMBERED = 200_000
BLOCK_BYTES = 1 << 18
# At most this many id pairs are sent to every task; the others meet their counts in a join.
COMMON_PAIRS = 100_000


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the characters from 256 on for
    the other bytes in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _token_ends(starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Byte end of each token: its span's, or by the decoded lengths where tokens share a character."""
    overlaps = starts[1:] < ends[:-1]
    shared = np.append(overlaps, False) | np.append(False, overlaps) | (starts == ends)
    return np.where(shared, np.cumsum(lengths), ends)


def _counted(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ids of each group, with how often they occur in it."""
    found, times = np.unique(groups << 32 | ids, return_counts=True)
    return found >> 32, found & 0xFFFFFFFF, times


class Aligner:
    """Aligns the tokens of texts, and remembers their pieces up to a bound."""

    def __init__(self, byte_model: bytes, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_buffer(byte_model)
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_proto=piece_model)
        alphabet = byte_alphabet()
        special = self.first.get_added_tokens_decoder()
        vocabulary = sorted((number, token) for token, number in self.first.get_vocab().items())
        self.first_bytes = [token.encode() if n in special else bytes(alphabet[c] for c in token) for n, token in vocabulary]
        pieces = ((n, self.second.id_to_piece(n)) for n in range(self.second.vocab_size()))
        self.second_bytes = [bytes([int(p[3:-1], 16)]) if self.second.is_byte(n) else p.replace(BLANK, " ").encode() for n, p in pieces]
        self.lengths = [np.array(list(map(len, own))) for own in (self.first_bytes, self.second_bytes)]
        # every id as text, followed by each separator
        numbers = range(max(len(self.first_bytes), len(self.second_bytes)))
        self.written = [f"{n}{end}" for end in (",", "|", ";", "\n") for n in numbers]
        self.remembered: dict[str, tuple | None] = {}

    def learn(self, pieces: list[str]) -> None:
        """Align pieces of text, all in one go unless the tokens of some do not give the text back."""
        text = " " + " ".join(pieces)
        whole = text.encode()
        encoded = self.first.encode(text, add_special_tokens=False)
        first, offsets = np.array(encoded.ids), np.array(encoded.offsets)
        spans = np.array([(span.id, span.begin, span.end) for span in self.second.encode(text[1:], return_type="proto").pieces])
        second = spans[:, 0]
        decoded = (b"".join(map(table.__getitem__, ids.tolist())) for table, ids in ((self.first_bytes, first), (self.second_bytes, second)))
        if any(own != whole for own in decoded):
            if len(pieces) == 1:
                self.remembered[pieces[0]] = None
            else:
                self.learn(pieces[: len(pieces) // 2])
                self.learn(pieces[len(pieces) // 2 :])
            return
        borders = np.append(np.flatnonzero(np.frombuffer(whole, np.uint8) & 0xC0 != 0x80), len(whole))
        first_ends = _token_ends(borders[offsets[:, 0]], borders[offsets[:, 1]], self.lengths[0][first])
        # piece spans do not count the blank before the text
        second_ends = _token_ends(spans[:, 1] + 1, spans[:, 2] + 1, self.lengths[1][second])
        cuts = np.intersect1d(first_ends, second_ends, assume_unique=True)
        piece_ends = borders[np.cumsum([len(piece) + 1 for piece in pieces])]
        groups = np.searchsorted(cuts, first_ends), np.searchsorted(cuts, second_ends)
        sizes = [np.diff(np.searchsorted(ends, piece_ends, side="right"), prepend=0).tolist() for ends in (first_ends, second_ends, cuts)]
        written = self._write(groups, (first, second), np.searchsorted(cuts, piece_ends))

        own_groups, own, times = _counted(groups[0], first)
        other_groups, other, other_times = _counted(groups[1], second)
        begins, ends = np.searchsorted(other_groups, own_groups), np.searchsorted(other_groups, own_groups, side="right")
        partners = ends - begins
        left = np.repeat(np.arange(len(own)), partners)
        right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + begins[left]
        pairs, links = (own[left] << 32 | other[right]).tobytes(), (times[left] * other_times[right]).tobytes()
        stops = (8 * np.searchsorted(cuts[own_groups[left]], piece_ends, side="right")).tolist()
        for piece, *counts, groups_text, at, to in zip(pieces, *sizes, written, [0, *stops], stops):
            self.remembered[piece] = (*counts, groups_text, pairs[at:to], links[at:to])

    def _write(self, groups: tuple[np.ndarray, np.ndarray], ids: tuple[np.ndarray, np.ndarray], last_groups: np.ndarray) -> list[str]:
        """The groups of each piece as text."""
        group, number = np.concatenate(groups), np.concatenate(ids)
        side = np.repeat([0, 1], [len(ids[0]), len(ids[1])])
        order = np.argsort(2 * group + side, kind="stable")
        group, side = group[order], side[order]
        separator = np.where(np.diff(group, append=-1) != 0, 2, np.diff(side, append=0))
        lasts = np.searchsorted(group, last_groups, side="right") - 1
        separator[lasts] = 3
        codes = separator * (len(self.written) // 4) + number[order]
        return [text for text in "".join(map(self.written.__getitem__, codes.tolist())).split("\n")]

    def align(self, texts: list[str]) -> Iterator[tuple[tuple, str, np.ndarray, np.ndarray]]:
        """Per text: token and group counts, written groups, and its different id pairs with their number of links."""
        split = [PIECE_BORDER.split(text) if text else [] for text in texts]
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        new = [piece for piece in dict.fromkeys(piece for pieces in split for piece in pieces) if piece not in self.remembered]
        # white space at the edge of a text would run into the blank between pieces
        inner = [piece for piece in new if not piece[0].isspace() and not piece[-1].isspace()]
        for pieces in filter(None, [inner, *([piece] for piece in set(new).difference(inner))]):
            self.learn(pieces)
        for pieces in split:
            found = list(map(self.remembered.__getitem__, pieces))
            if not found or None in found:
                yield (0, 0, 0), "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            *sizes, written, pairs, links = zip(*found)
            pairs, place = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
            links = np.bincount(place, np.frombuffer(b"".join(links), np.int64))
            yield tuple(map(sum, sizes)), ";".join(written), pairs, links.astype(np.int64)


@lru_cache(maxsize=1)
def _aligner(byte_model: bytes, piece_model: bytes) -> Aligner:
    """The aligner of this Python process, so that the tasks it runs one after another share what it knows."""
    return Aligner(byte_model, piece_model)


def align_tokens(docs: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None) -> DataFrame:
    """Align the tokens of a byte-level and a piece tokenizer over every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  The tokenizer
    files are read once on the driver, by default from the folder ``TOKENIZER_DIR``.
    Both encode a blank and the text; strings of special tokens are plain text.  Returns
    one row per input row: ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``,
    ``groups`` (ids as ``a1,a2|b1;a3|b2``), and for each different pair of linked ids
    ``first``, ``second`` and ``links``, its number of token pairs.  Null and empty texts,
    and texts that the tokens of either do not give back, have no tokens.
    """
    files = [byte_tokenizer, piece_tokenizer]
    models = []
    for path, name in zip(files, (BYTE_TOKENIZER, PIECE_TOKENIZER)):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            models.append(file.read())

    def aligned(ids: pa.Array, results: list) -> pa.RecordBatch:
        sizes, written, pairs, links = zip(*results)
        offsets = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
        flat = np.concatenate(pairs)
        lists = [flat >> 32, flat & 0xFFFFFFFF, np.concatenate(links)]
        kinds = [pa.int32(), pa.int32(), pa.int64()]
        columns = [ids, *(pa.array(column, pa.int64()) for column in zip(*sizes)), pa.array(written, pa.string())]
        columns += [pa.ListArray.from_arrays(offsets, pa.array(values.astype(kind.to_pandas_dtype()), kind)) for values, kind in zip(lists, kinds)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_a", "n_b", "n_groups", "groups", "first", "second", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models)
        for batch in batches:
            at = size = 0
            for i, length in enumerate(pc.binary_length(batch.column("text")).to_pylist(), 1):
                size += length or 0
                if size >= BLOCK_BYTES or i == batch.num_rows:
                    block = batch.slice(at, i - at)
                    texts = [text or "" for text in block.column("text").to_pylist()]
                    yield aligned(block.column("doc_id"), list(aligner.align(texts)))
                    at, size = i, 0

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, first array<int>, second array<int>, links array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def weigh_links(aligned: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """Compare the links of each text with how many texts hold them.

    ``aligned`` has ``first``, ``second`` and ``links`` as ``align_tokens`` returns them;
    drop ``groups`` before if it is not needed, as the rows are written to the work
    folder.  The count of an id pair is the number of texts that link it.  Returns the
    rows without these three columns, and with ``n_links``, ``n_best`` (links whose
    count no other pair with the same first id exceeds) and ``count_sum``.
    """
    aligned = stage_table(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-tokens")
    pairs = aligned.select("row", F.inline(F.arrays_zip("first", "second", "links")))
    counts = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("texts"))
    highest = F.max("texts").over(Window.partitionBy("first"))
    counts = stage_table(counts.select("*", (F.col("texts") == highest).alias("best")), "link-counts")
    total = counts.agg(F.sum("texts")).first()[0] or 0
    # no more than common_pairs pairs can be above this share of the total
    common = F.col("texts") * common_pairs > total
    pair = ["first", "second"]
    often = F.broadcast(counts.where(common))
    weighed = pairs.join(often, pair).unionByName(pairs.join(often.select(pair), pair, "left_anti").join(counts.where(~common), pair))
    sums = weighed.groupBy("row").agg(
        F.sum("links").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("texts")).alias("count_sum"),
    )
    return aligned.drop("first", "second", "links").join(sums, "row", "left").drop("row").fillna(0, ["n_links", "n_best", "count_sum"])
