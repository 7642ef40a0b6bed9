"""Removed passages against a plain search for every window."""

import random

import numpy as np

from userloom.llm import anchors, repeats, suffixes


def plain(rows):
    first = {}
    texts = [(d, (t or "").encode()) for d, t in rows]
    for doc, text in texts:
        for i in range(len(text) - 49):
            window = text[i:i + 50]
            if doc is not None:
                first[window] = min(doc, first.get(window, doc))
    out = []
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if doc is not None and first[text[i:i + 50]] < doc:
                gone[i:i + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((str(doc), len(text), sum(gone), spans, kept))
    return sorted(out)


def found(spark, rows):
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, data string")
    return sorted((str(r.doc_id), r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept))
                  for r in repeats.remove_repeats(docs.repartition(3)).collect())


def made_up_rows(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice(["ab", "née", "the ", "ing", "x", "\n", "\0", "qu"])
    passages = ["".join(word() for _ in range(rng.randint(15, 60))) for _ in range(12)]
    rows = [(i, "".join(rng.choice(passages) if rng.random() < 0.4 else word() for _ in range(rng.randint(0, 60))))
            for i in range(60)]
    rows += [(100, "a" * 300), (101, "a" * 120), (102, None), (103, ""), (104, "b" * 49), (105, "b" * 50),
             (106, "b" * 50), (107, rows[3][1]), (107, rows[4][1]), (None, "a" * 80), (None, None)]
    rng.shuffle(rows)
    return rows


def test_the_same_bytes_go_as_in_a_plain_search(spark):
    rows = made_up_rows(1)
    assert found(spark, rows) == plain(rows)


def test_frequent_anchors_spread_over_shards():
    # Small shards: each batch of stretches is looked up in the earlier ones.
    rng = random.Random(5)
    core = bytes(rng.randrange(97, 123) for _ in range(60))
    texts = [bytes(rng.choice(b"xy") for _ in range(rng.randint(0, 3))) + core[rng.randint(0, 5):] + b"end" * (i % 3)
             for i in range(40)]
    import pyarrow as pa
    stretch = pa.RecordBatch.from_pydict({"anchor": [7] * 40, "doc_id": list(range(40)), "around": list(range(40)),
                                          "data": pa.array(texts, pa.binary())})

    def covered(size):
        repeats.SHARD_BYTES, before = size, repeats.SHARD_BYTES
        try:
            out = [r for b in repeats._equal_windows(iter([stretch])) for r in b.to_pylist()]
        finally:
            repeats.SHARD_BYTES = before
        return {(r["doc_id"], i) for r in out for i in range(r["from"], r["to"])}

    first = {}
    for doc, text in enumerate(texts):
        for i in range(len(text) - 49):
            first.setdefault(text[i:i + 50], doc)
    want = {(d, i) for d, t in enumerate(texts) for i in range(len(t) - 49) if first[t[i:i + 50]] < d}
    assert covered(1 << 20) == want and covered(150) == want


def test_suffix_array_and_common_prefixes():
    rng = random.Random(2)
    for text in (b"", b"a", b"banana", b"a" * 700, bytes(rng.choice(b"ab\0") for _ in range(900))):
        data = np.frombuffer(text, "u1")
        order = suffixes.suffix_array(data, len(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        shared = suffixes.common_prefixes(data, order, 50)
        for n in range(1, len(text)):
            a, b = text[order[n - 1]:][:50], text[order[n]:][:50]
            assert shared[n] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_common_prefixes_of_suffixes_sorted_to_the_window_only():
    # Shared passages in different surroundings: many suffixes differ only after the sorted bytes.
    rng = random.Random(6)
    letters = lambda n: bytes(rng.choice(b"ab") for _ in range(n))
    passages = [letters(70) for _ in range(4)]
    text = b"".join(p[:rng.randint(45, 70)] + letters(rng.randint(0, 9)) for p in rng.choices(passages, k=300))
    data = np.frombuffer(text, "u1")
    order = suffixes.suffix_array(data, anchors.WINDOW)
    shared = suffixes.common_prefixes(data, order, anchors.WINDOW)
    for n in range(1, len(text)):
        a, b = (text[i:i + anchors.WINDOW] for i in order[n - 1:n + 1])
        assert shared[n] == next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_equal_windows_share_their_anchor():
    rng = random.Random(4)
    core = bytes(rng.choice(b"abc ") for _ in range(50))
    hashes = set()
    for _ in range(20):
        text = bytes(rng.choice(b"abc ") for _ in range(rng.randint(0, 80)))
        data = np.frombuffer(text + core + text, "u1")
        row, first, count, anchor, _ = anchors.anchored(data, np.array([len(data)]))
        assert count.sum() == len(data) - 49 and not row.any()
        hashes.add(int(anchor[np.searchsorted(first, len(text), "right") - 1]))
    assert len(hashes) == 1


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(docs).count() == 0
