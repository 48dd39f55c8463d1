"""64-bit fingerprints of words and word runs, computed for a whole text at once."""

from __future__ import annotations

import numpy as np

_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xD6E8FEB86659FD93
_BLOCK = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, dtype=np.uint64))])


_POWERS = _powers(_BASE, _BLOCK)
_INVERSES = _powers(pow(_BASE, -1, 2**64), _BLOCK)


def _short_word_hashes(codes: np.ndarray, is_space: np.ndarray) -> np.ndarray:
    edges = np.flatnonzero(np.diff(is_space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[codes] * _POWERS[: len(codes)], out=sums[1:])
    return (sums[ends] - sums[starts]) * _INVERSES[starts]


def word_hashes(data: bytes) -> np.ndarray:
    """One fingerprint for each word of UTF-8 ``data``; words are split at ASCII white space.

    Texts are hashed in blocks cut at white space, so scratch memory does not
    grow with the text; a single word longer than a block is hashed in pieces.
    """
    codes = np.frombuffer(data, dtype=np.uint8)
    is_space = _SPACES[codes]
    parts, at = [], 0
    while len(codes) - at > _BLOCK:
        gaps = np.flatnonzero(is_space[at : at + _BLOCK])
        if len(gaps):
            end = at + int(gaps[-1]) + 1
            parts.append(_short_word_hashes(codes[at:end], is_space[at:end]))
        else:
            rest = np.flatnonzero(is_space[at:])
            end = at + int(rest[0]) if len(rest) else len(codes)
            pieces = [_short_word_hashes(codes[i : min(i + _BLOCK, end)], is_space[i : min(i + _BLOCK, end)]) for i in range(at, end, _BLOCK)]
            parts.append(run_hashes(np.concatenate(pieces), len(pieces)))
        at = end
    parts.append(_short_word_hashes(codes[at:], is_space[at:]))
    return mix(np.concatenate(parts))


def run_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` consecutive items, by doubling run lengths."""
    n = len(items) - length + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    done, covered, doubled, width = None, 0, items, 1
    while True:
        if length & width:
            if done is None:
                done = doubled[: len(items)]
            else:
                size = len(items) - covered - width + 1
                done = done[:size] * np.uint64(pow(_RUN_BASE, width, 2**64)) + doubled[covered : covered + size]
            covered += width
        if covered == length:
            return mix(done[:n])
        doubled = doubled[:-width] * np.uint64(pow(_RUN_BASE, width, 2**64)) + doubled[width:]
        width *= 2
