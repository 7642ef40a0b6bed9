"""Token stores and packing against the tokenizer called on whole texts."""

import os
import random
import re
import sys
import tracemalloc
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from userloom.llm import packing, token_store, tokens
from userloom.llm.words import cut_at_marks, split_words

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts: odd white space, joined letters, special token strings, nothing at all.
TEXTS = ["plain words here", "", None, "  two  spaces \n and a line\n\n end ", "\t", " ", "a b\0c d",
         "é ́x    y", "it's 12 345 six İstanbul ΣΣ", "x" * 5000,
         "<|endoftext|> in text", "end \n <|endoftext|> word<|endoftext|> <|startoftext|>x", "word " * 3000, "你好 \U0001f600 \r\n ok", "plain words here"]
SCHEMA = "doc_id long, text string, start string, ids string"


def documents(spark, texts=TEXTS):
    rows = [(i * 3, t, "extra", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows[::-1], SCHEMA).repartition(3)


def expected(path, text):
    tokenizer = Tokenizer.from_file(path)
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_pieces_give_the_ids_of_the_whole_text(path):
    texts = [t or "" for t in TEXTS]
    encoder = tokens.WordEncoder(path, remembered=3)
    for part in (texts, texts[::-1], texts[5:6], []):
        ids, bounds = encoder.encode(pa.array(part, pa.string()), end_id=2)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [expected(path, t) for t in part]


def test_words_join_to_their_texts_and_cuts_stand_between_visible_characters():
    rng = random.Random(5)
    texts = ["".join(rng.choice(" aé\xa0\u2003\n好\x1f") for _ in range(rng.randint(0, 12))) for _ in range(500)]
    found = split_words(pa.array(["before", *texts, "after"])[1:-1])
    words = [found.distinct[n].as_py() for n in found.numbers]
    for text, a, b in zip(texts, found.bounds[:-1], found.bounds[1:], strict=True):
        assert words[a:b] == [w for w in re.split(r"(?<=\S)(?= \S)", text) if w]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_random_texts_have_the_ids_of_the_tokenizer(path):
    rng = random.Random(7)
    signs = ["a", "B", "é", "Ö", "×", "÷", "ß", "the", "Ing", "s", "'", ".", "7", "\n", "\u0301", "好", "ı", *"    "]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 90))) for _ in range(400)]
    encoder = tokens.WordEncoder(path, remembered=500, longest=9)
    for at in range(0, len(texts), 50):
        part = texts[at:at + 50]
        ids, bounds = encoder.encode(pa.array(part), end_id=2)
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [expected(path, t) for t in part]


def test_words_are_cut_where_a_mark_or_digit_follows_plain_letters():
    words = [" plain", "it's", " Été.\nOui", " 12ab", "a×b", "naïve好", "x", ".", " ", "abcdefgh1", "ab\x7f"]
    parts, plain = cut_at_marks(pa.array(["before", *words])[1:], longest=7)
    found = [(parts.distinct[n].as_py(), bool(plain[n])) for n in parts.numbers]
    assert list(zip(found[::2], found[1::2])) == [
        ((" plain", True), ("", False)), (("it", True), ("'s", False)), ((" Été", True), (".\nOui", False)),
        (("", False), (" 12ab", False)), (("", False), ("a×b", False)), (("", False), ("naïve好", False)),
        (("x", True), ("", False)), (("", False), (".", False)), (("", False), (" ", False)),
        (("", False), ("abcdefgh1", False)), (("ab", True), ("\x7f", False))]


def test_new_words_are_encoded_together():
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(5_000))
    encoder, calls = tokens.WordEncoder(BYTES), []
    sys.setprofile(lambda frame, event, arg: calls.append(event))
    try:
        encoder.encode(pa.array([text]))
    finally:
        sys.setprofile(None)
    assert len(calls) < 5_000  # fewer than one for each word


def test_splitting_needs_a_few_bytes_for_each_byte_of_text():
    texts = pa.array(["some words of a plain text " * 40_000])
    tracemalloc.start()
    split_words(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * texts.nbytes


def test_store_round_trip_in_ascending_order(spark, tmp_path):
    path = str(tmp_path / uuid.uuid4().hex)
    token_store.write_token_store(documents(spark), path, BYTES)
    rows = token_store.read_token_store(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = expected(BYTES, text)
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        start += len(ids)
    assert token_store.find_tokens(spark, path, [3]).collect()[0].ids == [2]


def test_store_keeps_null_and_repeated_ids(spark, tmp_path):
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (None, None)], "doc_id long, text string")
    token_store.write_token_store(docs, str(tmp_path / "t"), BYTES)
    rows = token_store.read_token_store(spark, str(tmp_path / "t")).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None", "None"]
    assert sorted(r.start for r in rows)[0] == 0 and sum(r.n_tokens for r in rows) == 7


def test_packing_places_each_id_once_without_gaps(spark):
    rows = packing.pack_documents(documents(spark), WORDS, length=64).collect()
    digests = packing.pack_documents(documents(spark), WORDS, length=64, digest=True).collect()
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in digests) == sorted(
        (r.doc_id, r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in rows)
    by_doc = {}
    for row in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        ids = by_doc.setdefault(row.doc_id, [])
        assert row.start == len(ids) and row.length == len(row.ids)
        ids.extend(row.ids)
    assert by_doc == {i * 3: expected(WORDS, t) for i, t in enumerate(TEXTS)}
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert sorted(filled) == list(range(len(filled)))
    assert all(n == 64 for s, n in filled.items() if s < len(filled) - 1)


def test_checksum_of_little_endian_ids(spark):
    row = tokens.with_checksum(spark.createDataFrame([(1, [5, 70000])], "a int, ids array<int>")).first()
    assert row.ids_crc32 == zlib.crc32(np.array([5, 70000], "<u4").tobytes())


def test_no_documents(spark, tmp_path):
    empty = documents(spark).where("false")
    token_store.write_token_store(empty, str(tmp_path / "none"), BYTES)
    assert token_store.read_token_store(spark, str(tmp_path / "none")).count() == 0
    assert packing.pack_documents(empty, WORDS).count() == 0


def test_packed_ids_are_cut_without_arrow_batches(spark):
    docs = spark.createDataFrame([(i, "some words " * 900) for i in range(9)], "doc_id long, text string")
    packed = packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert "MapInArrow" not in packed._jdf.queryExecution().toString()
    assert {r.length for r in packed.groupBy("sequence_id").agg({"length": "sum"}).toDF("id", "length").collect()} >= {4096}
