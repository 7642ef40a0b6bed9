"""Texts cut into words, each distinct word of a batch held once.

A word here is what lies between two cuts. A cut comes before each single space
that stands between visible characters. No token of the tokenizers in use reaches
across such a place, so words can be encoded alone and their ids joined.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
_PADDING = np.zeros(2, "u1")
# Tables for bytes.translate: 1 for the bytes meant, else 0. Indexing by bytes would widen each to 8.
_NARROW = bytes(b in {*range(9, 14), *range(28, 33)} for b in range(256))
_WIDE = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200b)))
_WIDE_CODES = [int.from_bytes(c.encode()) for c in _WIDE]
_WIDE_LEADS = bytes(b in {c.encode()[0] for c in _WIDE} for b in range(256))
# Letters A-Z and a-z; those from À to ÿ are this byte and another, which for × and ÷ is no letter's.
_LETTERS = bytes(chr(b).isalpha() and b < 128 for b in range(256))
_LATIN_LEAD = "À".encode()[0]
_LATIN_NEXT = bytes(128 <= b < 192 and b not in ("×".encode()[1], "÷".encode()[1]) for b in range(256))


class Words(NamedTuple):
    """``distinct[numbers[bounds[i]:bounds[i + 1]]]`` joined is text ``i``."""

    distinct: pa.StringArray
    numbers: np.ndarray
    bounds: np.ndarray


def _white(data: np.ndarray) -> np.ndarray:
    """Whether each UTF-8 byte belongs to a white-space character."""
    white = np.frombuffer(bytearray(data).translate(_NARROW), bool)
    at = np.flatnonzero(np.frombuffer(bytearray(data).translate(_WIDE_LEADS), bool))
    padded = np.append(data, _PADDING)
    one, two, three = (padded[at + step].astype("i4") for step in range(3))
    for codes, size in (((one << 8) | two, 2), ((one << 16) | (two << 8) | three, 3)):
        found = at[np.isin(codes, _WIDE_CODES)]
        for step in range(size):
            white[found + step] = True
    return white


def split_words(texts: pa.StringArray) -> Words:
    """Words of each text; ``texts`` holds no nulls."""
    texts = pa.concat_arrays([texts.cast(pa.string())])  # offsets from zero
    edges = np.frombuffer(texts.buffers()[1], "i4")[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or edges[0] == edges[-1]:
        return Words(pa.array([], pa.string()), np.zeros(0, "i4"), np.zeros(len(texts) + 1, "i8"))
    data = np.frombuffer(texts.buffers()[2], "u1")[:edges[-1]]
    white = np.append(_white(data), True)
    cut = np.zeros(len(white), bool)
    cut[1:-1] = (data[1:] == _SPACE) & ~white[:-2] & ~white[2:]
    cut[edges[1:] - 1] = False  # a space that ends a text stays with its word
    cut[edges[:-1]] = True
    cut[-1] = False
    starts = np.flatnonzero(cut[edges[0]:]) + edges[0]
    offsets = np.append(starts, edges[-1]).astype("i4")
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), texts.buffers()[2])
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, edges))


def cut_at_marks(words: pa.StringArray, longest: int) -> tuple[Words, np.ndarray]:
    """Cut each distinct word in two before the first ASCII mark or digit that follows plain letters.

    Letters from A to ÿ are plain, also after one space; tokens end between them
    and such a mark. The first part is empty where a word does not begin so, or
    has more than ``longest`` bytes of them. Also tells which parts are plain.
    """
    edges = np.frombuffer(words.buffers()[1] or bytes(4), "i4")[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", "u1")[:edges[-1]]
    letters = np.frombuffer(bytearray(data).translate(_LETTERS), bool)
    pairs = np.flatnonzero((data[:-1] == _LATIN_LEAD)
                           & np.frombuffer(bytearray(data[1:]).translate(_LATIN_NEXT), bool))
    letters[pairs] = letters[pairs + 1] = True
    begins, ends = edges[:-1], edges[1:]
    first = begins + (data[begins] == _SPACE)
    others = np.append(np.flatnonzero(~letters), len(data))
    cuts = np.minimum(others[np.searchsorted(others, first)], ends)
    plain = (cuts > first) & (cuts - begins <= longest) & ((cuts == ends) | (np.append(data, 0)[cuts] < 128))
    offsets = np.append(np.column_stack([begins, np.where(plain, cuts, begins)]).ravel(), edges[-1]).astype("i4")
    coded = pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(offsets), words.buffers()[2]).dictionary_encode()
    numbers = coded.indices.to_numpy()
    plain_parts = np.zeros(len(coded.dictionary), bool)
    plain_parts[numbers[::2][plain]] = True
    return Words(coded.dictionary, numbers, np.arange(0, len(numbers) + 1, 2)), plain_parts


def gather(values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values[bounds[r]:bounds[r + 1]]`` for each of ``rows``, joined, and the new bounds."""
    sizes = np.diff(bounds)[rows]
    ends = np.append(0, np.cumsum(sizes))
    places = np.repeat(bounds[:-1][rows] - ends[:-1], sizes)
    places += np.arange(ends[-1])
    return values[places], ends
