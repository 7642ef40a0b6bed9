"""SimHash groups against a comparison of all pairs."""

import itertools
import random

import numpy as np
import xxhash

from userloom.llm import golay
from userloom.llm import near_duplicates as N


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=4):
    group = {f: f for f in prints}

    def top(f):
        while group[f] != f:
            f = group[f]
        return f

    for a, b in itertools.combinations(sorted(prints), 2):
        if (a ^ b).bit_count() <= radius:
            group[top(b)] = top(a)
    return {f: top(f) for f in prints}


def near(rng, value, bits):
    return value ^ sum(1 << b for b in rng.sample(range(64), bits))


def test_fingerprints_within_four_bits_share_a_key():
    rng = random.Random(1)
    for _ in range(3000):
        a = rng.getrandbits(64)
        _, x = golay.keys(np.array([a], "u8"))
        _, y = golay.keys(np.array([near(rng, a, rng.randint(0, 4))], "u8"))
        assert set(x.tolist()) & set(y.tolist())


def test_links_connect_the_same_groups_with_and_without_crowds(spark):
    rng = random.Random(2)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        chain = rng.getrandbits(64)
        for _ in range(12):
            chain = near(rng, chain, rng.randint(1, 6))
            prints.add(chain)
    want = plain_groups(prints)
    rows = [(int(np.array(p, "u8").view("i8")),) for p in prints]
    df = spark.createDataFrame(rows, "fingerprint long")
    for crowd in (4096, 3):
        links = N.link_fingerprints(df, crowd).collect()
        group = {p: p for p in prints}
        for _ in prints:
            for a, b in links:
                a, b = a % 2**64, b % 2**64
                assert want[a] == want[b]
                group[a] = group[b] = min(group[a], group[b])
        assert len(set(group.values())) == len(set(want.values()))


def test_groups_of_documents(spark):
    # Made-up texts, among them equal, edited, short and empty ones.
    rng = random.Random(3)
    base = [" ".join(rng.choice("alpha beta gamma delta rho".split()) + str(rng.randint(0, 99))
                     for _ in range(400)) for _ in range(5)]
    texts = base + [b + " tail" for b in base] + [base[0].upper(), base[0].replace(" ", "\n"), "", None,
                                                  " \t", "one", "One", "a b c", "Été x y z w"]
    rows = [(100 - i, t, "src", "x") for i, t in enumerate(texts)]
    out = N.near_duplicates(spark.createDataFrame(
        rows, "doc_id long, text string, fingerprint string, component_id string")).collect()
    prints = {100 - i: plain_simhash(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in out} == prints
    groups = plain_groups(set(prints.values()))
    least = {}
    for doc, p in prints.items():
        least[groups[p]] = min(doc, least.get(groups[p], doc))
    assert {r.doc_id: r.component_id for r in out} == {d: least[groups[p]] for d, p in prints.items()}


def test_null_ids_repeated_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (7, "a"), (7, "a"), (None, "b c d e f")], "doc_id long, text string")
    out = sorted((str(r.doc_id), str(r.component_id)) for r in N.near_duplicates(docs).collect())
    assert out == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert N.near_duplicates(docs.where("false")).count() == 0
