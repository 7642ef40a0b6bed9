"""Token ids of whole texts, each distinct word encoded once.

Texts are cut where no token can reach across (see ``words``). Words repeat much
more often than texts do: each worker keeps the ids of those it has met, up to a
fixed number, and joins them to the ids of the texts. Known words, new ones and
their ids stay in arrays; no Python object is made for a single word.
"""

from __future__ import annotations

import functools
import os
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from userloom.llm.batches import by_size
from userloom.llm.words import cut_at_marks, gather, split_words

END_ID = 2
ENCODED_BYTES = 2 << 20
# Byte-level vocabularies write each byte as a character: visible Latin-1 ones as
# themselves, the others as the characters from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + n for n, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}

# The same as a table, but line ends stay as they are: they stand between words.
_LINE_END = ord("\n")
_CHARS = np.array([b if b == _LINE_END else BYTE_CHARS.get(b, b) for b in range(256)], "<u2")
# Words given to the model at once.
_LINES = 50_000


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, without adding special tokens."""

    def __init__(self, path: str, remembered: int = 300_000, longest: int = 64):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered, self.longest = remembered, longest
        self._forget()
        # The model alone, for many plain words at once, and how many characters each id stands for.
        self.lines = Tokenizer(self.tokenizer.model)
        self.lines.pre_tokenizer = pre_tokenizers.CharDelimiterSplit("\n")
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values(), default=0) + 1, "i4")
        for token, number in vocabulary.items():
            self.lengths[number] = len(token.removesuffix(suffix))
        # How this tokenizer hands plain words to its model, if in one of these ways.
        probes = [" Été", "Word", " resh", " a", "Qzxvkéwjq", "Thing"]
        whole = [a.tolist() for a in self._other_ids(probes)]
        forms = (lambda t: t, lambda t: t.replace(" ", "").lower(), lambda t: t.replace(" ", ""), str.lower)
        self.form = next((f for f in forms if [a.tolist() for a in self._plain_ids(probes, f)] == whole), None)

    def _forget(self) -> None:
        """Start without known words. Those of ``known[i]`` are ``ids[bounds[i]:bounds[i + 1]]``."""
        self.known = pa.array([], pa.string())
        self.ids, self.bounds = np.zeros(0, "<u4"), np.zeros(1, "i8")

    def _plain_ids(self, words: list[str], form: Callable[[str], str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that go to the model whole, in one array, and the number of each word's ids."""
        data = np.frombuffer(form("\n".join(words)).encode(), "u1")
        chars = _CHARS[data].tobytes().decode("utf-16-le")
        ids = np.array(self.lines.encode_batch_fast([chars], add_special_tokens=False)[0].ids, "<u4")
        line_ends = np.append(np.flatnonzero(data == _LINE_END), len(data))
        before = np.searchsorted(np.cumsum(self.lengths[ids]), line_ends - np.arange(len(line_ends)), "right")
        return ids, np.diff(before, prepend=0)

    def _other_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any words, with all steps of the tokenizer."""
        codes = [array("I", code.ids) for code in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.frombuffer(b"".join(codes), "<u4"), np.array([len(code) for code in codes], "i8")

    def _encode_new(self, plain: pa.StringArray, others: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the plain words and then of the others, and where each word begins and ends."""
        parts = [(np.zeros(0, "<u4"), np.zeros(1, "i8"))]
        for words, size, ids_of in ((plain, _LINES, lambda w: self._plain_ids(w, self.form)),
                                    (others, 1_000, self._other_ids)):
            for at in range(0, len(words), size):
                parts.append(ids_of(words[at:at + size].to_numpy(zero_copy_only=False).tolist()))
        ids, sizes = zip(*parts)
        return np.concatenate(ids), np.cumsum(np.concatenate(sizes))

    def _ids_of(self, words: pa.StringArray, plain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words in one array, and where each word begins and ends in it."""
        if len(self.known) > self.remembered:
            self._forget()
        places = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy().copy()
        new = places < 0
        order = np.append(np.flatnonzero(new & plain), np.flatnonzero(new & ~plain))
        places[order] = len(self.known) + np.arange(len(order))
        added = words.take(pa.array(order))
        count = np.count_nonzero(new & plain)
        ids, bounds = self._encode_new(added[:count], added[count:])
        found = gather(np.append(self.ids, ids), np.append(self.bounds, self.bounds[-1] + bounds[1:]), places)
        short = np.flatnonzero(pc.binary_length(added).to_numpy() <= self.longest)
        ids, bounds = gather(ids, bounds, short)
        self.known = pa.concat_arrays([self.known, added.take(pa.array(short))])
        self.ids, self.bounds = np.append(self.ids, ids), np.append(self.bounds, self.bounds[-1] + bounds[1:])
        return found

    def encode(self, texts: pa.StringArray, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text begins and ends in it.

        With ``end_id``, that id follows each text.
        """
        words = split_words(texts)
        parts, plain = cut_at_marks(words.distinct, self.longest if self.form else 0)
        ids, bounds = gather(*self._ids_of(parts.distinct, plain), parts.numbers)
        starts = bounds[parts.bounds]
        numbers, bounds = words.numbers, words.bounds
        if end_id is not None:
            numbers = np.insert(numbers, bounds[1:], len(words.distinct))
            bounds = bounds + np.arange(len(bounds))
            ids, starts = np.append(ids, np.array(end_id, "<u4")), np.append(starts, len(ids) + 1)
        ids, ends = gather(ids.view("<i4"), starts, numbers)
        return ids, ends[bounds]


@functools.lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """This process's encoder for ``path``."""
    return WordEncoder(path)


def encoded(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document with ``end_id`` appended.

    ``docs`` has ``doc_id`` and a ``text`` without nulls. Returns ``shard``
    (the partition), ``doc_id``, ``first_token`` (ids of the shard before the
    document), ``n_tokens`` and ``ids``, in the order of the input.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"shard int, doc_id {id_type}, first_token bigint, n_tokens bigint, ids array<int>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in by_size(batches, "text", ENCODED_BYTES):
            values, bounds = encoder(tokenizer).encode(batch.column("text"), end_id)
            counts, ends = np.diff(bounds), bounds[1:]
            ids = pa.ListArray.from_arrays(bounds.astype("i4"), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), shard, "i4")), batch.column("doc_id"),
                 pa.array(before + ends - counts), pa.array(counts), ids],
                ["shard", "doc_id", "first_token", "n_tokens", "ids"])
            before += int(ends[-1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from encode(batches)
        # The process waits for more tasks; what Arrow freed would stay with it.
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def checksums(ids: pa.ListArray) -> pa.Array:
    """Unsigned crc32 of each list's little-endian 32-bit values."""
    data = memoryview(np.ascontiguousarray(ids.values.to_numpy(), "<i4")).cast("B")
    ends = ids.offsets.to_numpy().astype("i8") * 4
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.int64())


def with_checksum(df: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Replace ``ids`` by the unsigned crc32 of its little-endian 32-bit values."""
    kept = [c for c in df.columns if c != "ids"]
    schema = df.select(kept).schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), checksums(batch.column("ids"))], [*kept, name])

    return df.select(*kept, "ids").mapInArrow(run, schema)
