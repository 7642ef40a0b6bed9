"""Places in byte strings that equal windows agree on (minimizers).

Every window of ``WINDOW`` bytes names the run of ``RUN`` bytes in it that has
the least hash. Equal windows name the same run at the same place in them,
wherever they stand, so windows need to be compared only under one such anchor.
"""

from __future__ import annotations

import numpy as np

WINDOW = 50
RUN = 16
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64((1 << 24) - 1)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _A
    values ^= values >> np.uint64(32)
    values *= _B
    values ^= values >> np.uint64(29)
    return values


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    padded = np.append(data, np.zeros(16, "u1"))
    out = np.empty(len(data) // 8 * 8 + 8, "u8")
    for shift in range(8):
        out[shift::8] = padded[shift:shift + len(out)].view("<u8")[:len(out) // 8]
    return out[:len(data)]


def anchored(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of texts that lie end to end in ``data`` (below 16 million bytes).

    ``ends`` has the end of each text. Returns, for each anchor, the text's
    row, the first window start that names it, the number of such starts (they
    follow each other), the hash of the anchor and the hash of all bytes that
    these windows cover.
    """
    starts = np.append(0, ends[:-1])
    none = np.zeros(0, "i8")
    if len(data) < WINDOW or not (ends - starts >= WINDOW).any():
        return none, none, none, none.astype("u8"), none.astype("u8")
    words = eight_bytes(data)
    runs = _mixed(words[:len(data) - RUN + 1] ^ _mixed(words[8:len(data) - RUN + 9]))
    least = (runs & ~_PLACE) | np.arange(len(runs), dtype="u8")
    span, width = WINDOW - RUN + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:width - span], least[span - width:])
    named = (least & _PLACE).astype("i8")
    inside = np.ones(len(named), bool)  # no window reaches over the end of a text
    for back in range(1, WINDOW):
        cut = ends[:-1] - back
        inside[cut[(cut >= 0) & (cut < len(named))]] = False
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (named[1:] != named[:-1])
    first = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= ~inside[1:] | (named[1:] != named[:-1])
    last = np.flatnonzero(last)
    count = last - first + 1
    covered = count.astype("u8")
    for at in (first, last):
        for step in (0, 8, 16, 24, 32, 40, WINDOW - 8):
            covered = _mixed(covered ^ words[at + step]) + _A
    return np.searchsorted(ends, first, "right"), first, count, runs[named[first]], covered
