"""Aligned tokens against both tokenizers called on whole texts."""

import collections
import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from userloom.llm import alignment

A = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
B = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts: odd white space, characters cut into bytes, strings of special tokens, nothing at all.
TEXTS = ["Plain words, here and there.", "", None, " ", "  two  spaces \n and\ta line\n\n end ", "你好吗 𝒳𓀀 x👩‍🚀é ôé",
         "a ▁ b", "<s> and <|endoftext|> </s><0x41> <unk>", "a\0b \0 c", "ﬁ ½ é İ", "x" * 3000, "word " * 4000,
         "Plain words, here and there.", " wide \xa0 spaces　"]


def plain(texts):
    """The same report from the bytes of all tokens of each whole text."""
    a, b = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(c): c for c in visible} | {chr(256 + n): c for n, c in enumerate(c for c in range(256) if c not in visible)}
    rows, count = [], collections.Counter()
    for text in texts:
        ids_a = a.encode(" " + (text or ""), add_special_tokens=False).ids
        ids_b = b.encode(text or "")
        bytes_a = [bytes(chars[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else
                   b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            rows.append(None)
            continue
        ends = []
        for parts in (bytes_a, bytes_b):
            total, found = 0, {}
            for n, part in enumerate(parts):
                total += len(part)
                found[total] = n
            ends.append(found)
        groups, links, x, y = [], [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            m, n = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, ids_a[x:m])) + "|" + ",".join(map(str, ids_b[y:n])))
            links.append((ids_a[m - 1], ids_b[n - 1]))
            x, y = m, n
        count.update(links)
        rows.append((len(ids_a), len(ids_b), groups, links))
    highest = collections.Counter()
    for (_, second), n in count.items():
        highest[second] = max(highest[second], n)
    return [(0, 0, 0, 0, 0, 0, "") if row is None else
            (row[0], row[1], len(row[2]), len(row[3]), sum(count[p] == highest[p[1]] for p in row[3]),
             sum(count[p] for p in row[3]), ";".join(row[2])) for row in rows]


def test_alignment_equals_whole_texts(spark, monkeypatch):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(" .,'\n") + rng.choice(["the", "Straße", "ñu", "好", "12", "él"])
                             for _ in range(rng.randint(1, 40))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, words int, groups string").repartition(3)
    wanted = plain(texts)
    monkeypatch.setattr(alignment, "ALIGNED_BYTES", 5_000)
    monkeypatch.setattr(alignment, "COUNTED_ROWS", 7)
    found = sorted(map(tuple, alignment.align_tokens(docs, A, B).collect()))
    assert found == [(i, *w) for i, w in enumerate(wanted)]
    hashed = sorted(map(tuple, alignment.align_tokens(docs, A, B, digest=True).collect()))
    assert [h[-1] for h in hashed] == [hashlib.sha256(w[-1].encode()).hexdigest() if w[0] else "" for w in wanted]


def test_no_text_at_all(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [r.n_links for r in alignment.align_tokens(docs, A, B).collect()] == [0, 0, 0]
    assert alignment.align_tokens(docs.where("false"), A, B).count() == 0


def test_no_stored_row_holds_several_documents(spark):
    docs = spark.createDataFrame([(i, "some words " * 50) for i in range(40)], "doc_id long, text string").coalesce(1)
    rows = alignment._aligned_parts(docs, A, B, digest=True).collect()
    assert sorted(r.doc_id for r in rows if r.pair is None) == list(range(40))
    assert all(r.doc_id is None and r.links is None for r in rows if r.pair is not None)


def test_documents_are_not_shuffled(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = alignment.align_tokens(docs, A, B)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_links_are_limited_by_the_vocabularies(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    known = alignment.aligner(A, B)
    pairs = [r.pair for r in alignment._aligned_parts(docs, A, B, digest=True).where("pair is not null").collect()]
    tokens = [(known.a_bytes[p >> 32].as_py(), known.b_bytes[p & 0xFFFFFFFF].as_py()) for p in pairs]
    assert tokens and all(a.endswith(b) or b.endswith(a) for a, b in tokens)
