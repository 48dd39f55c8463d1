"""Hashed features of a text: its words, word pairs and character n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from .fingerprints import word_hashes

BLOCK = 1 << 19


def blocks(text: str) -> Iterator[str]:
    """Cut a very long text at white space into pieces of at most half a million characters."""
    at = 0
    while len(text) - at > BLOCK:
        end = text.rfind(" ", at, at + BLOCK) + 1 or at + BLOCK
        yield text[at:end]
        at = end
    yield text[at:]


def character_ids(codes: np.ndarray, lengths: tuple[int, ...], bits: int) -> list[np.ndarray]:
    """Bucket ids of all n-grams of the even ``lengths``, each built from the next shorter one and a pair."""
    shift = np.uint32(32 - bits)
    letters = codes * np.uint32(0x9E3779B1)
    letters ^= letters >> np.uint32(15)
    pairs = letters[:-1] * np.uint32(0x85EBCA6B) + letters[1:]
    grams, ids = pairs, []
    for length in range(2, max(lengths) + 1, 2):
        if length > 2:
            n = len(codes) - length + 1
            if n <= 0:
                break
            grams = grams[:n] * np.uint32(0xC2B2AE35) + pairs[length - 2 : length - 2 + n]
        if length in lengths:
            mixed = grams ^ (grams >> np.uint32(16))
            ids.append((mixed * np.uint32(0x27D4EB2F) + np.uint32(length)) >> shift)
    return ids


def feature_ids(text: str, bits: int, lengths: tuple[int, ...]) -> np.ndarray:
    """Bucket ids (below ``2**bits``) of every word, adjacent word pair and character n-gram of ``text``.

    White space counts as one blank on either side of a word.  A pair's id is
    the exclusive-or of its words, so that any word next to its own copy falls
    into one bucket: repetition is a feature of its own.
    """
    padded = f" {text} "
    codes = np.frombuffer(padded.encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(codes < 33, np.uint32(32), codes)
    words = word_hashes(text.encode("utf-8", "replace"))
    pairs = words[:-1] ^ words[1:]
    shift = np.uint64(64 - bits)
    found = [(words >> shift).astype(np.uint32), ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> shift).astype(np.uint32)]
    return np.concatenate([*found, *character_ids(codes, lengths, bits)])
