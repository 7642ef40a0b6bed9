"""Benchmark items found in documents, allowing for a few edits.

An item with an error budget of k edits is cut into k + 1 pieces. Wherever the
item occurs within the budget, at least one piece occurs unchanged, so an
automaton over all pieces finds every place to look at. Myers' bit-parallel
algorithm then measures the edit distance there. Short items have no budget and
count only as whole words, as they would turn up inside other text by chance.

Letters are compared without case and each run of white space as one space.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.llm.batches import documents_text, map_batches

EDIT_SHARE = 0.08
# Items of fewer characters have to occur without edits, as whole words.
EXACT_BELOW = 40
BLOCK_CHARS = 2_000_000


def normal(text: str) -> str:
    """Lower case (where the length stays) with single spaces."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    return " ".join(lower.split())


# Scripts that put no spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def _cuts_word(text: str, at: int) -> bool:
    """Whether a word goes on across place ``at``."""
    return 0 < at < len(text) and all(unicodedata.category(c)[0] in "LMN" and not _UNSPACED.match(c)
                                      for c in text[at - 1:at + 1])


def edit_distances(pattern: str, text: str) -> Iterator[int]:
    """For each end in ``text``, the least edits that turn ``pattern`` into a part ending there."""
    size = len(pattern)
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance = full, 0, size
    for c in text:
        same = masks.get(c, 0)
        across = (((same & plus) + plus) ^ plus) | same | minus
        up = minus | ~(across | plus) & full
        down = plus & across
        distance += bool(up & top) - bool(down & top)
        up <<= 1
        plus = (down << 1 | ~(same | minus | up)) & full
        minus = up & (same | minus) & full
        yield distance


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int, int] | None:
    """(edits, start, end) of the first best occurrence within ``budget``, or none."""
    edits, end = min(((d, i + 1) for i, d in enumerate(edit_distances(pattern, text))),
                     default=(budget + 1, 0))
    if edits > budget:
        return None
    back = text[max(0, end - len(pattern) - edits):end][::-1]
    length = min((d, i + 1) for i, d in enumerate(edit_distances(pattern[::-1], back)))[1]
    return edits, end - length, end


class ItemFinder:
    """All given items (id, text), ready to be looked for in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], share: float):
        self.items = [(i, t, int(len(t) * share) if len(t) >= EXACT_BELOW else 0) for i, t in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * j // (budget + 1) for j in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(text[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """(item id, edits, start, end) of the best occurrence of each item in a
        normalized text; all places that a piece points to are measured."""
        starts: dict[int, set[int]] = {}
        if self.items:
            for end, (length, places) in self.automaton.iter(text):
                for n, offset in places:
                    starts.setdefault(n, set()).add(end + 1 - length - offset)
        found = []
        for n, places in starts.items():
            item, pattern, budget = self.items[n]
            if len(pattern) < EXACT_BELOW:
                whole = (p for p in sorted(places)
                         if not _cuts_word(text, p) and not _cuts_word(text, p + len(pattern)))
                if (first := next(whole, None)) is not None:
                    found.append((item, 0, first, first + len(pattern)))
                continue
            order = np.sort(np.fromiter(places, "i8", len(places)))
            groups = np.split(order, np.flatnonzero(np.diff(order) > 2 * budget + 1) + 1)
            best = None
            for group in groups:
                low = max(0, int(group[0]) - budget)
                hit = best_match(pattern, text[low:int(group[-1]) + len(pattern) + budget], budget)
                if hit and (best is None or hit[0] < best[0]):
                    best = (hit[0], low + hit[1], low + hit[2])
            if best:
                found.append((item, *best))
        return found


@functools.lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...], share: float) -> ItemFinder:
    return ItemFinder(items, share)


def item_blocks(items: DataFrame, block_chars: int = BLOCK_CHARS) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items (``item_id``, ``text``), normalized, in blocks of bounded size.

    Null and empty items occur nowhere and are left out.
    """
    block, size = [], 0
    for item, text in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        text = normal(text or "")
        if text:
            block.append((item, text))
            size += len(text)
        if size >= block_chars:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


def _original_span(text: str, start: int, end: int) -> tuple[int, int]:
    """A span of the normalized text as code points of the text itself."""
    words = [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
    sizes = np.array([b - a + 1 for a, b in words])
    before = np.append(0, np.cumsum(sizes))
    first, last = (int(np.searchsorted(before, p, "right")) - 1 for p in (start, end - 1))
    return (min(words[first][0] + start - int(before[first]), words[first][1]),
            min(words[last][0] + end - int(before[last]), words[last][1]))


def benchmark_matches(docs: DataFrame, items: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits``, ``start``, ``end`` (code points of the text).

    One row for each row of ``docs`` and item found in its whole text with at
    most ``share`` of the item's length in edits: the occurrence with the
    fewest edits, the first of equals. Items of fewer than ``EXACT_BELOW``
    characters are found only unchanged and as whole words. Null and empty
    texts hold no item.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    item_type = items.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, item_id {item_type}, edits int, start bigint, end bigint"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in item_blocks(items):
        def run(batch: pa.RecordBatch, block=block) -> dict:
            rows = []
            for n, text in enumerate(batch.column("text").to_pylist()):
                for item, edits, start, end in _finder(block, share).find(normal(text)):
                    rows.append((n, item, edits, *_original_span(text, start, end)))
            row, item, edits, start, end = zip(*rows) if rows else ((),) * 5
            return {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())),
                    "item_id": pa.array(item, pa.from_numpy_dtype("i8")).cast(_ARROW.get(item_type, pa.int64())),
                    "edits": pa.array(edits, pa.int32()), "start": pa.array(start, pa.int64()),
                    "end": pa.array(end, pa.int64())}

        found = found.unionByName(map_batches(documents_text(docs), run, schema))
    return found


_ARROW = {"int": pa.int32(), "bigint": pa.int64()}


def without_benchmark(docs: DataFrame, items: DataFrame, share: float = EDIT_SHARE) -> DataFrame:
    """The documents, all columns unchanged, that hold no benchmark item."""
    for block in item_blocks(items):
        @F.pandas_udf("boolean")
        def clean(texts, block=block):
            return texts.map(lambda t: not _finder(block, share).find(normal(t)))

        docs = docs.where(clean(F.coalesce(docs["text"], F.lit(""))))
    return docs
