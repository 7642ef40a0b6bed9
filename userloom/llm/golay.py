"""Keys from the binary Golay code that near-equal 64-bit fingerprints share.

The perfect (23, 12) code puts every 23-bit word within three bits of exactly
one codeword. A word three bits away from it has five more codewords at four
bits. Two words that differ in at most two bits always share one of these
(one or six) codewords.

A fingerprint is cut into three segments. If at most four bits differ, then
either one segment is equal and another differs in at most two bits, or each
segment differs: two of them in one bit, so one half of each is equal, and the
third in at most two bits. Each case gives keys of equal parts and one codeword.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np

RADIUS = 4
_GENERATOR = 0xC75
_SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit, bits


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= _GENERATOR << (bit - 11)
    return word


@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper and lower bits; error patterns of each remainder
    (six columns, unused ones repeat the first)."""
    upper = np.array([_remainder(v << 11) for v in range(1 << 12)], "u8")
    patterns: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            patterns.setdefault(_remainder(error), []).append(error)
    rows = [(p + p[:1] * 6)[:6] for _, p in sorted(patterns.items())]
    return upper, np.array([len(patterns[r]) for r in range(1 << 11)]), np.array(rows, "u8")


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords near each 23-bit word (n x 6) and which columns count."""
    upper, counts, patterns = _tables()
    remainder = upper[words >> np.uint64(11)] ^ (words & np.uint64(0x7FF))
    near = (words[:, None] ^ patterns[remainder]) >> np.uint64(11)
    return near, np.arange(6) < counts[remainder][:, None]


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of uint64 fingerprints: the fingerprint's row, the key.

    Any two fingerprints that differ in at most ``RADIUS`` bits share a key.
    """
    parts = [(fingerprints >> np.uint64(s)) & np.uint64((1 << n) - 1) for s, n in _SEGMENTS]
    near = [codewords(p) for p in parts]
    halves = [(p & np.uint64(0x7FF), (p >> np.uint64(11)) | np.uint64(1 << 11)) for p in parts]
    row = np.broadcast_to(np.arange(len(fingerprints))[:, None], near[0][1].shape)
    rows, out, tag = [], [], 0
    for c in range(3):
        a, b = (i for i in range(3) if i != c)
        exact = [parts[a], parts[b]] + [x << np.uint64(12) | y for x in halves[a] for y in halves[b]]
        index, valid = near[c]
        for same in exact:
            key = np.uint64(tag << 40) | same[:, None] << np.uint64(12) | index
            rows.append(row[valid])
            out.append(key[valid])
            tag += 1
    return np.concatenate(rows), np.concatenate(out)
