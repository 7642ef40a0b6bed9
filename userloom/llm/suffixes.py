"""Suffix arrays of byte strings in numpy, sorted as deep as needed."""

from __future__ import annotations

import numpy as np

from userloom.llm.anchors import eight_bytes


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` ordered by at least their next ``depth`` bytes.

    Larsson and Sadakane's refinement: a place's number is that of the last
    place in its group of equal prefixes. Each round sorts only the groups
    that are still open, by the number of the place as far ahead as the known
    prefix is long, and so doubles that prefix.
    """
    size = len(data)
    if not size:
        return np.zeros(0, "i8")
    key = np.zeros(size, "u8")
    for ahead in range(min(7, size)):  # seven bytes at first; a missing byte comes before all others
        key[:size - ahead] |= (data[ahead:].astype("u8") + np.uint64(1)) << np.uint64(9 * (6 - ahead))
    order = np.argsort(key, kind="stable")
    number = np.empty(size, "i8")
    known, places = 7, np.arange(size)  # places in the order that belong to open groups
    sorted_key = key[order]
    while True:
        # Groups of the open places just sorted get the number of their last place.
        new = np.append(sorted_key[1:] != sorted_key[:-1], True)
        ends = np.flatnonzero(new)
        sizes = np.diff(np.append(-1, ends))
        number[order[places]] = np.repeat(places[ends], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        if known >= depth or not len(places):
            return order
        open_places = order[places]
        ahead = open_places + known
        after = np.where(ahead < size, number[np.minimum(ahead, size - 1)] + 1, 0)
        key = number[open_places].astype("u8") << np.uint64(32) | after.astype("u8")
        inner = np.argsort(key, kind="stable")
        order[places], sorted_key = open_places[inner], key[inner]
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """Common bytes, up to ``most``, of each place in ``order`` and the one before it.

    Neighbours are compared themselves, eight bytes at a time: to carry lengths
    over from one place of the text to the next takes suffixes sorted to their ends.
    """
    size = len(order)
    before = np.full(size, -1)
    before[order[1:]] = order[:-1]
    shared = np.zeros(size, "i8")
    words = np.append(eight_bytes(data), np.zeros(most, "u8"))
    at = np.flatnonzero(before >= 0)  # in the order of the text, whose neighbours often lie side by side
    other = before[at]
    for known in range(0, most, 8):
        differ = words[at + known] ^ words[other + known]
        equal = differ == 0
        # The first byte that differs holds the lowest bit set.
        last = differ[~equal]
        shared[at[~equal]] = known + np.bitwise_count(~last & (last - np.uint64(1))) // 8
        at, other = at[equal], other[equal]
    shared[at] = most
    # Nothing is shared beyond the end of the text.
    shared = np.minimum(shared, np.minimum(most, size - np.maximum(np.arange(size), before)))
    return shared[order]
