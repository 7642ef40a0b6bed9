"""Alignment of the tokens that two tokenizers make of the same text.

The byte offsets at which a token of both ends cut a text into groups; the last
tokens of a group end together and are linked. How often a pair of ids is linked in
the whole corpus tells how well the one stands for the other.

A token's end comes from the span that its tokenizer reports: characters for
``tokenizers``, bytes for ``sentencepiece``. Where several tokens share a character,
or a byte stands for itself, the decoded bytes refine it. Both tokenizers work word
by word (see ``words``), so the distinct words of some megabytes are aligned once.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.llm.batches import by_size, documents_text, written
from userloom.llm.tokens import BYTE_CHARS
from userloom.llm.words import gather, split_words

ALIGNED_BYTES = 4 << 20
# Distinct words that each tokenizer gets as one text.
JOINED_WORDS = 20_000
# Documents whose links are summed at once.
COUNTED_ROWS = 500
COUNTS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class AlignedWords(NamedTuple):
    """Words in the order of ``rank``, which gives the place of each word asked for.

    Word ``w`` has ``n_a[w]`` and ``n_b[w]`` tokens, ``links[link_bounds[w]:link_bounds[w + 1]]``
    (the first id in the upper 32 bits, the second in the lower) and its groups as text,
    each with a semicolon at the end. It has none of these unless ``kept[w]``: both
    tokenizers keep its bytes.
    """

    rank: np.ndarray
    kept: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    links: np.ndarray
    link_bounds: np.ndarray
    groups: pa.LargeStringArray


class Aligner:
    """Aligns words between a byte-level ``tokenizers`` file and a ``sentencepiece`` model."""

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_file(byte_level)
        self.a.encode_special_tokens = True  # their strings in a text are then ordinary text
        self.b = SentencePieceProcessor(model_file=pieces)
        size_a, size_b = self.a.get_vocab_size(), self.b.vocab_size()
        from_char = {chr(code): byte for byte, code in BYTE_CHARS.items()}
        self.a_bytes = pa.array([bytes(from_char.get(c, ord(c) & 255) for c in self.a.id_to_token(i))
                                 for i in range(size_a)], pa.large_binary())
        self.is_byte = np.array([self.b.is_byte(i) for i in range(size_b)])
        self.b_bytes = pa.array([bytes([int(p[3:-1], 16)]) if byte else p.replace("▁", " ").encode()
                                 for p, byte in zip(map(self.b.id_to_piece, range(size_b)), self.is_byte)],
                                pa.large_binary())
        # Each id as text within its group, and at the end of its part of the group.
        self.texts = pa.array([f"{i}{mark}" for size, last in ((size_a, "|"), (size_b, ";"))
                               for i in range(size) for mark in (",", last)], pa.large_string())

    def _ends_a(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """Ids of ``text``, the byte offset at which each ends, and their decoded bytes."""
        code = self.a.encode(text, add_special_tokens=False)
        ids, spans = np.array(code.ids, "i8"), np.array(code.offsets, "i8").reshape(-1, 2)
        decoded, refined = _decoded(self.a_bytes, ids)
        shared = np.append(spans[1:, 0] < spans[:-1, 1], False)[:len(ids)]
        return ids, np.where(shared, refined, _byte_offsets(text)[spans[:, 1]]), decoded

    def _ends_b(self, text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
        """As ``_ends_a``; the model adds the space before ``text``, which its spans leave out."""
        pieces = self.b.encode(text[1:], return_type="proto").pieces
        ids = np.array([p.id for p in pieces], "i8")
        decoded, refined = _decoded(self.b_bytes, ids)
        return ids, np.where(self.is_byte[ids], refined, np.array([p.end for p in pieces], "i8") + 1), decoded

    def _align(self, words: list[str]) -> list[tuple]:
        """The fields of ``AlignedWords`` from ``kept`` on, for words whose tokens stay apart when joined."""
        text = "".join(words)
        whole = text.encode()
        (a, ends_a, bytes_a), (b, ends_b, bytes_b) = self._ends_a(text), self._ends_b(text)
        if bytes_a != whole or bytes_b != whole:
            if len(words) > 1:
                return [row for word in words for row in self._align([word])]
            zero = np.zeros(1, "i8")
            return [(np.array([False]), zero, zero, zero[:0], zero, pa.array([""], pa.large_string()))]
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        word_ends = np.cumsum([len(w.encode()) for w in words])
        sizes = [np.diff(np.searchsorted(e, word_ends, "right"), prepend=0) for e in (ends_a, ends_b, cuts)]
        # The tokens of a group stand together: first those of A, then those of B.
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        codes = np.empty(len(a) + len(b), "i8")
        codes[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = 2 * a + np.isin(ends_a, cuts, assume_unique=True)
        codes[np.arange(len(b)) + (last_a + 1)[group_b]] = 2 * (len(self.a_bytes) + b) + np.isin(
            ends_b, cuts, assume_unique=True)
        texts = self.texts.take(pa.array(codes))
        bounds = np.frombuffer(texts.buffers()[1], "i8")[np.append(0, np.cumsum(sizes[0] + sizes[1]))]
        groups = pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(bounds), texts.buffers()[2])
        return [(np.ones(len(words), bool), *sizes[:2], a[last_a] << 32 | b[last_b], sizes[2], groups)]

    def align(self, words: list[str]) -> AlignedWords:
        """The alignment of distinct words that each begin with a space."""
        # White space at an edge would join that of the neighbour.
        alone = np.array([w[1:] != w[1:].strip() or len(w) < 2 for w in words], bool)
        order = np.argsort(alone, kind="stable")
        together = int((~alone).sum())
        parts = [order[n:min(n + JOINED_WORDS, together)] for n in range(0, together, JOINED_WORDS)]
        parts += [order[n:n + 1] for n in range(together, len(words))]
        found = [row for part in parts for row in self._align([words[n] for n in part])]
        kept, n_a, n_b, links, link_sizes = (np.concatenate(c) for c in list(zip(*found))[:5])
        rank = np.empty(len(words), "i8")
        rank[order] = np.arange(len(words))
        return AlignedWords(rank, kept, n_a, n_b, links, np.append(0, np.cumsum(link_sizes)),
                            pa.concat_arrays([row[5] for row in found]))


def _decoded(table: pa.LargeBinaryArray, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The joined bytes of ``ids``, and where those of each end."""
    found = table.take(pa.array(ids))
    return (found.buffers()[2] or pa.py_buffer(b"")).to_pybytes(), np.frombuffer(found.buffers()[1], "i8")[1:len(ids) + 1]


def _byte_offsets(text: str) -> np.ndarray:
    """The byte offset of each character of ``text``, and of its end."""
    data = np.frombuffer(text.encode(), "u1")
    return np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))


@functools.lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: str) -> Aligner:
    """This process's aligner for two tokenizer files."""
    return Aligner(byte_level, pieces)


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for each ``i``."""
    total = np.append(0, np.cumsum(values, dtype="i8"))
    return total[bounds[1:]] - total[bounds[:-1]]


def _group_texts(groups: pa.LargeStringArray, numbers: np.ndarray, bounds: np.ndarray, used: np.ndarray,
                 digest: bool) -> pa.Array:
    """The groups of each text as one string, or their SHA-256; '' for a text that isn't used."""
    joined = groups.take(pa.array(numbers))
    ends = np.frombuffer(joined.buffers()[1], "i8")
    data = memoryview(joined.buffers()[2] or b"")
    parts = [data[a:b - 1] if use else b"" for a, b, use in
             zip(ends[bounds[:-1]].tolist(), ends[bounds[1:]].tolist(), used.tolist())]
    if digest:
        return pa.array([hashlib.sha256(p).hexdigest() if use else "" for p, use in zip(parts, used.tolist())], pa.string())
    return pa.array([bytes(p).decode() for p in parts], pa.string())


def _aligned_parts(docs: DataFrame, byte_level: str, pieces: str, digest: bool) -> DataFrame:
    """Two kinds of small rows for each few megabytes of text.

    One row for each document holds its ``links``: each pair of linked ids, and how often
    the document has it. One row for each ``pair`` holds how often these megabytes ``uses`` it.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_a bigint, n_b bigint, n_links bigint, groups string, links map<bigint,bigint>, "
              "pair bigint, uses bigint")

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = batch.column("text")
        words = split_words(pc.binary_join_element_wise(" ", texts, ""))
        found = aligner(byte_level, pieces).align(words.distinct.to_pylist())
        numbers, bounds = found.rank[words.numbers], words.bounds
        used = (_sums(~found.kept[numbers], bounds) == 0) & (pc.binary_length(texts).to_numpy() > 0)
        n_a, n_b, n_links = (_sums(values[numbers], bounds) * used
                             for values in (found.n_a, found.n_b, np.diff(found.link_bounds)))
        pairs, places = np.unique(found.links, return_inverse=True)
        # Two bytes for each link where there are few enough pairs.
        places = places.astype("u2" if len(pairs) <= 1 << 16 else "u4")
        links, _ = gather(places, found.link_bounds, numbers[np.repeat(used, np.diff(bounds))])
        ends = np.append(0, np.cumsum(n_links)).tolist()
        in_docs = [np.unique(links[start:end], return_counts=True) for start, end in pairwise(ends)]
        linked, times = (np.concatenate(c) for c in zip(*in_docs))
        uses = np.bincount(links, minlength=len(pairs))
        met = np.flatnonzero(uses)
        fields = pa.schema([("doc_id", batch.column("doc_id").type), ("n_a", pa.int64()), ("n_b", pa.int64()),
                            ("n_links", pa.int64()), ("groups", pa.string()), ("links", pa.map_(pa.int64(), pa.int64())),
                            ("pair", pa.int64()), ("uses", pa.int64())])
        for size, columns in (
                (len(texts), {"doc_id": batch.column("doc_id"), "n_a": n_a, "n_b": n_b, "n_links": n_links,
                              "groups": _group_texts(found.groups, numbers, bounds, used, digest),
                              "links": pa.MapArray.from_arrays(
                                  np.cumsum([0, *(len(found_in) for found_in, _ in in_docs)], dtype="i4"),
                                  pairs[linked], times)}),
                (len(met), {"pair": pairs[met], "uses": uses[met]})):
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in fields],
                schema=fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text", ALIGNED_BYTES):
            yield from rows(batch)

    return documents_text(docs).mapInArrow(run, schema)


def link_counts(pairs: DataFrame) -> DataFrame:
    """``pair``, ``count`` over the corpus, and whether that is the highest of its second id.

    Linked tokens end at the same byte, so the bytes of one end with those of the other.
    The vocabularies alone limit such pairs, to some hundred thousand, however large the corpus.
    """
    counts = pairs.groupBy("pair").agg(F.sum("uses").alias("count"))
    second = F.col("pair").bitwiseAND((1 << 32) - 1)
    # One row for each id of the second vocabulary.
    highest = counts.groupBy(second.alias("b")).agg(F.max("count").alias("highest"))
    return (counts.withColumn("b", second).join(F.broadcast(highest), "b")
            .select("pair", "count", (F.col("count") == F.col("highest")).alias("best")))


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers line up in each document.

    ``byte_level`` is a ``tokenizers`` file with a byte-level vocabulary (A), ``pieces`` a
    ``sentencepiece`` model (B); both see the text after one space. Returns ``doc_id``;
    ``n_a``, ``n_b`` (tokens); ``n_groups``, ``n_links``; ``n_best`` (links whose pair is
    the most frequent of its B id in the corpus); ``count_sum`` (over the links, how often
    the corpus links their pair); and ``groups`` (``a1,a2|b1;a3|b2``), or with ``digest``
    its ``groups_sha256``.

    A null or empty text, or one whose bytes a tokenizer changes, has zeros and ''. Rows
    with equal or null ``doc_id`` are aligned one by one; other columns are left out.
    """
    parts = written(_aligned_parts(docs, byte_level, pieces, digest), "aligned-words")
    texts = parts.where("pair is null").select("doc_id", "n_a", "n_b", "n_links", "groups", "links")
    counts = link_counts(parts.where("pair is not null").select("pair", "uses")).toArrow().sort_by("pair")
    pair, count, best = (counts[c].to_numpy() for c in ("pair", "count", "best"))
    last = "groups_sha256" if digest else "groups"
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, COUNTED_ROWS) for b in batches for start in range(0, b.num_rows, COUNTED_ROWS)):
            links, n_links = batch.column("links"), batch.column("n_links")
            bounds = links.offsets.to_numpy()
            # The keys and items of a slice are those of the whole batch.
            keys, times = (v[bounds[0]:bounds[-1]].to_numpy() for v in (links.keys, links.items))
            places = np.searchsorted(pair, keys)
            count_sum, n_best = (pa.array(_sums(v[places] * times, bounds - bounds[0])) for v in (count, best))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_a"), batch.column("n_b"), n_links, n_links, n_best, count_sum,
                 batch.column("groups")], ["doc_id", *COUNTS, last])

    # The counts are small enough for every task, so the documents stay where they are stored.
    return texts.mapInArrow(totals, f"doc_id {id_type}, {', '.join(f'{c} bigint' for c in COUNTS)}, {last} string")
