"""Quality ranking, benchmark matches, surrogates, licenses, fingerprints, main text."""

import hashlib
import random
import re

import numpy as np
import pytest

from userloom.llm import decontaminate, fingerprints, licenses, main_text, quality, surrogates

SCHEMA = "doc_id long, text string, score string, edits string, fingerprint string"


def table(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "s", "e", "f") for i, t in enumerate(texts)], SCHEMA)


def prose(rng, words=120):
    return " ".join(rng.choice("the of and river stone carried slowly over morning light in a valley town".split())
                    for _ in range(words)) + "."


# ---- quality

def test_ranking_tells_unseen_good_texts_from_bad(spark):
    rng = random.Random(1)
    texts = [prose(rng) if i % 3 else " ".join(f"{w.upper()}!!" for w in prose(rng).split()) for i in range(300)]
    docs = table(spark, texts + [None, "", " "])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)] + [(None, 1), (7, None)],
                                   "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    assert min(scores[i] for i in range(150, 300) if i % 3) > max(scores[i] for i in range(150, 300) if not i % 3)
    kept = quality.keep_quality(docs, model, 0.0)
    assert kept.columns == docs.columns
    assert {i for i in range(300) if i % 3} <= {r.doc_id for r in kept.collect()}


def test_one_label_or_none_gives_equal_scores(spark):
    docs = table(spark, ["a b", "c"])
    for labels in ([(0, 1)], []):
        model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert len({r.score for r in quality.score_quality(docs, model).collect()}) == 1
        assert quality.keep_quality(docs, model, 0.1).count() == 2


def test_all_labelled_documents_count(spark, monkeypatch):
    monkeypatch.setattr(quality, "BLOCK_ROWS", 100)
    rng = random.Random(5)
    docs = table(spark, [prose(rng, 20 + i % 90) if i % 2 else prose(rng).upper() for i in range(500)])
    model = quality.fit_quality(docs, spark.range(500).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS quality"))
    assert model.known.table.count() == 500
    good = np.sort([r.score for r in model.known.table.where("good").collect()])
    for lost in (0.0, 0.1, 0.5):
        assert (good < model.threshold(lost)).sum() == (good < good[int(lost * 249)]).sum()


def test_texts_are_not_shuffled_to_their_labels(spark):
    docs, labels = table(spark, ["a b", "c"]), spark.createDataFrame([(0, 1), (1, 0)], "doc_id long, quality int")
    known = quality.labelled_features(docs, labels.hint("merge"))
    plan = known._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert any("features" in s for s in shuffled) and not any("text" in s for s in shuffled)


# ---- benchmark items

def distance(a, b):
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a):
        new = [i + 1]
        for j, y in enumerate(b):
            new.append(min(row[j] + (x != y), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(2)
    for _ in range(200):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        b = "".join(rng.choice("abc") for _ in range(rng.randint(1, 90)))
        assert min(decontaminate.edit_distances(a, b)) == min(distance(a, b), len(a))


def test_items_are_found_with_edits_and_clean_texts_are_not(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    item, other = "Start " + letters(200).strip(), letters(150).strip() + " end"
    edited = item[:50] + "Z" + item[51:120] + item[122:]
    docs = table(spark, [f"x {item}\n\ny", f"before   {edited.upper()} after", letters(4000), None, "", item[:100],
                         item.replace(" ", "\n ") + " " + other, "İ " + item])
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "short")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert {k: r.edits for k, r in found.items()} == {(0, 1): 0, (1, 1): 3, (6, 1): 0, (6, 2): 0, (7, 1): 0}
    row = found[0, 1]
    assert f"x {item}\n\ny"[row.start:row.end] == item
    kept = decontaminate.without_benchmark(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontaminate.benchmark_matches(docs, items.where("false")).count() == 0


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Quiz: Who wrote  Hamlet? Nobody knows.", "Who wrote Hamlets?", "Somewho wrote hamlet", "Who wrote Hamlot?",
             "Somewho wrote hamlet. Who wrote Hamlet", "问题是法国的首都是哪里呢", None, ""]
    docs = table(spark, texts)
    items = spark.createDataFrame([(1, "Who wrote Hamlet"), (2, "法国的首都是哪里"), (3, None), (4, " ")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, texts[r.doc_id][r.start:r.end])
             for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert found == {(0, 1, 0, "Who wrote  Hamlet"), (4, 1, 0, "Who wrote Hamlet"), (5, 2, 0, "法国的首都是哪里")}
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(docs, items).collect()) == [1, 2, 3, 6, 7]


# ---- surrogates; all personal data here is made up

PRIVATE = ["Write to ann.lee7@mail.example.com or ANN.LEE7@MAIL.EXAMPLE.COM, not bob@mail.example.com.",
           "Call +1 (212) 555-0147 or +1 212 555 0147; card 4111 1111 1111 1111, host 10.20.30.40.",
           'token = "0123456789abcdef0123456789abcdef" for Mrs. Ada Novak and Mr. Karl Novak, г-жа Анна Петрова']
CLEAN = ["In 2024 we sold 1,234 items for 56.78 at 10:30; see chapter 3.2.1.", "", None, "Mr is a title = word"]


def test_surrogates_keep_kind_format_and_identity(spark):
    docs = table(spark, PRIVATE + CLEAN + [PRIVATE[0]])
    out = {r.doc_id: r for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert [out[i + 3].text for i in range(4)] == CLEAN and out[0].score == "s"
    assert out[7].text == out[0].text
    first, second, third = re.findall(r"[\w.]+@[\w.]+\w", out[0].text)
    assert second == first.upper() and third != first and third.split("@")[1] == first.split("@")[1]
    a, b = re.findall(r"\+1 \(?\d{3}\)? \d{3}[ -]\d{4}", out[1].text)
    assert re.sub(r"\D", "", a) == re.sub(r"\D", "", b) != "12125550147"
    card = re.search(r"4\d{3} \d{4} \d{4} \d{4}", out[1].text)[0].replace(" ", "")
    digits = [int(c) for c in card]
    assert card != "4111111111111111"
    assert sum(sum(divmod(d * (2 - i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert "10.20.30.40" not in out[1].text and re.search(r"host \d+\.\d+\.\d+\.\d+\.$", out[1].text)
    names = re.search(r'token = "[0-9a-f]{32}" for Mrs\. (\w+) (\w+) and Mr\. (\w+) (\w+), г-жа (\w+) (\w+)$', out[2].text)
    assert names[1] in surrogates.FEMALE_NAMES["latin"] and names[3] in surrogates.MALE_NAMES["latin"]
    assert names[2] == names[4] != "Novak" and names[5] in surrogates.FEMALE_NAMES["cyrillic"]


def test_phone_numbers_in_any_groups(spark):
    # Made-up numbers.
    numbers = ["+33 1 23 45 67 89", "+33 (0)1 23 45 67 89", "+34 612 34 56 78", "+7 912 345-67-89", "+43 1 234 5678",
               "+55 11 91234-5678", "+1 (212) 555-0147", "+442079460958", "+44 (0)20 7946 0958", "+41 44 668 18 00", "+33.1.23.45.67.89"]
    docs = table(spark, [f"Call ({n}) 24 hours or {n} 24 hours." for n in numbers] + ["It rose by +12 to 2024, +3 45 6 and +0.1234567."])
    out = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    assert out.pop() == "It rose by +12 to 2024, +3 45 6 and +0.1234567."
    for number, text in zip(numbers, out, strict=True):
        assert number not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call ({number}) 24 hours or {number} 24 hours.")
        if number[:3] not in ("+43", "+55"):  # their numbers have several lengths
            first, second = re.fullmatch(r"Call \((.*)\) 24 hours or (.*) 24 hours\.", text).groups()
            assert first == second


def test_a_person_keeps_one_surrogate_in_the_whole_document(spark):
    # Made-up people.
    docs = table(spark, ["Mrs. Ada Novak met Dr. Karl Weber. Ada Novak left; Novak's dog was late. NOVAK!",
                         "Mr. Will Young will come. Young and young, Will, Young.", "Κυρία Ελένη Παππά και ο Παππά",
                         "Novak is a town without people.", "Prof. J. van der Berg wrote to John Q. Public and Emma Stone-Hill."])
    out = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()]
    found = re.fullmatch(r"Mrs\. (\w+) (\w+) met Dr\. (\w+) (\w+)\. (\w+) (\w+) left; (\w+)'s dog was late\. (\w+)!", out[0]).groups()
    assert found[0] == found[4] in surrogates.FEMALE_NAMES["latin"] and found[2] in surrogates.MALE_NAMES["latin"]
    assert found[1] == found[5] == found[6] == found[7].title() and found[7].isupper()
    assert not {"Ada", "Novak", "Karl", "Weber"} & set(found) and found[1] != found[3]
    young = re.fullmatch(r"Mr\. (\w+) (\w+) will come\. Young and young, Will, Young\.", out[1])
    assert young and "Young" not in young.groups() and "Will" not in young.groups()
    greek = re.fullmatch(r"Κυρία (\w+) (\w+) και ο (\w+)", out[2])
    assert greek[1] in surrogates.FEMALE_NAMES["greek"] and greek[2] == greek[3] != "Παππά"
    assert re.fullmatch("[α-ωά-ώ]+", greek[2].lower()) and out[3] == "Novak is a town without people."
    assert not re.search("Berg|John|Public|Emma|Stone|Hill", out[4]) and "van der" in out[4]


def test_names_in_a_made_up_corpus_are_found(spark):
    # Made-up people in sentences of several kinds; some lack both a title and a common given name.
    rng = random.Random(8)
    given = ["Anna", "Robert", "Maria", "Thomas", "Elena", "Peter", "Zoltan"]
    surnames = ["".join(rng.choice(["bra", "kel", "mon", "tis", "vor", "lun"]) for _ in range(3)).title() for _ in range(60)]
    forms = ["Yesterday {g} {s} called.", "We asked Dr. {s} about it.", "Mr. {g} {s} agreed, and {s} signed.", "It was {g} {s}, said Ms. {s}."]
    people = [(rng.choice(given), s) for s in surnames for _ in range(4)]
    texts = [forms[i % 4].format(g=g, s=s) for i, (g, s) in enumerate(people)]
    out = [r.text for r in surrogates.replace_personal_data(table(spark, texts), "key").orderBy("doc_id").collect()]
    assert sum(s not in text for (_, s), text in zip(people, out, strict=True)) >= 0.9 * len(people)
    new: dict[str, set] = {}
    for (_, s), text in zip(people, out, strict=True):
        if s not in text:
            new.setdefault(s, set()).add(re.findall(r"[A-Z]\w+(?= called| about| agreed|, said)", text)[0])
    assert all(len(v) == 1 for v in new.values()) and len(set().union(*new.values())) == len(new)


def test_account_numbers_keep_valid_check_digits(spark):
    # Published example numbers, no real accounts.
    numbers = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606"]
    out = [r.text for r in surrogates.replace_personal_data(table(spark, numbers), "key").orderBy("doc_id").collect()]
    for number, new in zip(numbers, out, strict=True):
        bare = new.replace(" ", "")
        assert new != number and re.sub(r"\d", "0", new) == re.sub(r"\d", "0", number)
        assert int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1


def test_values_with_the_same_surrogate_are_drawn_again(spark):
    # All 256 x 256 addresses of one network leave few free ones, so draws meet often.
    values = [f"{a}.{b}.1.1" for a in range(60) for b in range(60)]
    drawn = surrogates.draw_surrogates(spark.createDataFrame([(v,) for v in values], "value string"), "key").collect()
    assert len({r.new for r in drawn}) == len(values) == len({r.value for r in drawn})
    assert not {r.new for r in drawn} & set(values)


# ---- licenses

def test_license_texts_and_notices(spark):
    mit = licenses.TEXTS["MIT"]
    words = mit.split()
    changed = " ".join(w for i, w in enumerate(words) if i % 12)
    docs = table(spark, ["Copyright me\n" + mit + "\nbye", changed, "x. Licensed under CC BY-NC 4.0.\nReleased under the MIT License.",
                         "The license was granted by the city to the club.", None, "", " ".join(words[:40])])
    found = sorted((r.doc_id, r.license, r.start, r.end, round(r.coverage, 2)) for r in licenses.find_licenses(docs).collect())
    assert [f[:2] for f in found] == [(0, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0"), (2, "MIT")]
    assert found[0][2:] == (13, 13 + len(mit) - 1, 1.0) and 0.85 < found[1][4] < 0.95


def test_whole_licenses_end_where_their_text_ends(spark, tmp_path):
    rng = random.Random(5)
    # A made-up long license, and a copy of it with words missing and added.
    long = " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5))) for _ in range(3000))
    (tmp_path / "Long-2").write_text(long)
    (tmp_path / "notes").write_text("not a license")
    edited = " ".join(w + " added" * (i % 31 == 0) for i, w in enumerate(long.split()) if i % 19)
    whole = {k: f"{licenses.TEXTS[k]} {v}" for k, v in licenses.ENDINGS.items()}
    texts = [*whole.values(), long, edited, long[:len(long) // 2]]
    docs = table(spark, [f"Before it. {t}\nAfter it, more of the text." for t in texts])
    known = licenses.templates(str(tmp_path))
    found = sorted((r.doc_id, r.license, r.start, r.end) for r in licenses.find_licenses(docs, known).collect())
    names = [*whole, "Long-2.0", "Long-2.0"]
    assert [f[:2] for f in found] == list(enumerate(names))
    for n, _, start, end in found:
        # The edited copy may begin or end with a word that isn't in the license.
        slack = 12 if texts[n] == edited else 0
        assert abs(start - 11) <= slack and abs(end - 11 - len(texts[n].rstrip("."))) <= slack


def test_alignment_equals_the_plain_longest_common_sequence():
    rng = np.random.default_rng(2)
    for _ in range(200):
        a, b = rng.integers(1, 5, rng.integers(1, 12)), rng.integers(1, 5, rng.integers(0, 14))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        matched, first, end = licenses.align(a, b, 20)
        assert matched == best[-1, -1] and (not matched or b[first] in a and b[end - 1] in a and end - first >= matched)


# ---- fingerprints

def test_fingerprints_respond_to_edits(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(80)) for _ in range(30)]
    texts += ["", None, "a", "ab", "é\U0001f600z", texts[0]]
    rows = fingerprints.compare_with_edits(table(spark, texts).repartition(4)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, (row, text) in enumerate(zip(rows, plain, strict=True)):
        half, after = len(text) // 2, plain[(i + 1) % len(plain)]
        edited = text[:len(text) - half] + after[:half]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert row.edited_fingerprint == fingerprints.fingerprint([edited])[0].tobytes().hex()
        if i < 29:
            assert row.near_edited > 0.25 > row.near_next
    assert rows[0].fingerprint == rows[-1].fingerprint


def test_block_tables_find_all_within_the_radius(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 256, (20, 32), dtype="u1")
    near = [base]
    for flips in (1, 4, 6, 7):
        bits = np.unpackbits(base, axis=1)
        for row in bits:
            row[rng.choice(256, flips, replace=False)] ^= 1
        near.append(np.packbits(bits, axis=1))
    prints = np.concatenate(near)
    df = spark.createDataFrame([(p.tobytes().hex(),) for p in prints] + [(None,)], "fingerprint string")
    found = {(r.query, r.fingerprint): r.apart for r in fingerprints.within_radius(df.limit(20), df, 6).collect()}
    want = {(a.tobytes().hex(), b.tobytes().hex()): int(n) for a in prints[:20] for b in prints
            if (n := np.bitwise_count(a ^ b).sum()) <= 6}
    assert found == want


def test_license_after_a_capital_with_a_longer_small_form():
    text = "\u0130 Released under the MIT License"
    (found,) = licenses.LicenseIndex(licenses.templates()).find(text, 0.8)
    assert found[0] == "MIT" and text[found[3]:found[4]] == text[2:]


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED."""
THIRD = """3. Neither the name of {} nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
GNU = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public
License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."""


@pytest.mark.parametrize(("text", "name"), [
    (BSD.format(""), "BSD-2-Clause"), (BSD.format(THIRD.format("the copyright holder")), "BSD-3-Clause"),
    (BSD.format(THIRD.format("Example Inc.")), "BSD-3-Clause"),
    (GNU.format("library", "Lesser ", "2.1"), "LGPL-2.1"), (GNU.format("program", "Lesser ", "3"), "LGPL-3.0"),
    (GNU.format("program", "", "2"), "GPL-2.0"),
    ("Licensed under the GNU Lesser General Public License v2.1.", "LGPL-2.1"),
    ("Licensed under the GNU Lesser General Public License v3.", "LGPL-3.0"),
])
def test_licenses_with_much_text_in_common(text, name):
    found = licenses.LicenseIndex(licenses.templates()).find(text, licenses.COVERAGE)
    assert [f[0] for f in found] == [name]


# ---- main text

@pytest.mark.parametrize(("page", "text"), [
    ("<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Ok.</article><footer>c</footer>",
     "A & B\n\nOne two three\n\nOk."),
    ("<body><div class='sidebar'>The list of the things in the box is here for you and the others.</div><h2>Title</h2>"
     "<div>It was the best of the days in the town, and the people were on the way to the river by noon.</div>"
     "<p>Short.</p><div id=comments><p>I think that this is the best of the texts on the web, and it is so.</p></div>",
     "Title\n\nIt was the best of the days in the town, and the people were on the way to the river by noon.\n\nShort."),
    ("<article><p>Cut off in the mid", "Cut off in the mid"), ("", ""), ("<p></p><script>x</script>", ""),
    ("<html><head><title>t</title><body class='has-sidebar'><main class='with-menu'><p>Kept.</p></main>", "Kept."),
    ("<div class='site-header'>The name of the site is in the head of the page</div><article>x</article>", "x"),
    ("<article><p>a < b</p><!-- no --><style>p{}</style><form>mail</form><p>c</p></article>", "a < b\n\nc"),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


RUSSIAN = ("Утром река медленно несла лодку мимо старого города, где рыбаки чинили сети и пили чай у открытых окон. "
           "К полудню туман рассеялся, и дети побежали к мосту смотреть на первые корабли.")
CHINESE = "清晨，小船沿着河慢慢驶过古老的城镇，渔民们坐在窗边修补渔网，喝着热茶。到了中午，雾气散去，孩子们跑到桥上看船。"
FINNISH = ("Aamulla joki kuljetti venettä hitaasti vanhan kaupungin ohi, ja kalastajat korjasivat verkkojaan avoimien "
           "ikkunoiden ääressä. Puolenpäivän aikaan sumu hälveni ja lapset juoksivat sillalle.")


@pytest.mark.parametrize("text", [RUSSIAN, CHINESE, FINNISH])
def test_main_text_in_other_languages_without_a_main_element(text):
    menu = "<div><a href=a>" + text[:12] + "</a> <a href=b>" + text[12:24] + "</a></div>" * 2
    page = f"<body>{menu}<h1>{text[:9]}</h1><div>{text}</div><p>{text[:5]}</p><footer>{text}</footer>"
    assert main_text.main_text(page) == f"{text[:9]}\n\n{text}\n\n{text[:5]}"


def test_main_text_beside_a_block_in_a_known_language():
    english = "It was the best of the days in the town, and the people were on the way to the river by noon."
    assert main_text.main_text(f"<p>{english}</p><p>{RUSSIAN}</p>") == f"{english}\n\n{RUSSIAN}"


def test_pages_keep_their_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 3), (1, None, "<article>x</article>", 3)],
                                  "page_id long, url string, html string, n_chars int")
    assert sorted((r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()) == [("", 0), ("x", 1)]


def test_article_text_around_foreign_elements():
    # Made-up pages.
    cases = {"<p>Before.</p><svg/><p>After.</p>": "Before.\n\nAfter.", "<p>A<svg a='1' /> b</p>": "A b",
             "<p>If <math><mi>x</mi><annotation>tex</annotation></math> holds.</p>": "If x holds.",
             "<p><a href='/x'>All of this is a link.</a></p>": "All of this is a link.",
             "<h2 class='related-work'>Related work</h2><p>Text.</p>": "Related work\n\nText.",
             "<p>One.</p><svg><text>drawn</text></svg><p>Two.</p>": "One.\n\nTwo."}
    for page, text in cases.items():
        assert main_text.main_text(f"<article>{page}</article>") == text


def test_the_share_of_good_documents_to_lose_sets_the_threshold():
    rng = np.random.default_rng(1)
    good = np.arange(400) % 2 == 0
    model = quality.fit_ranking(rng.normal(good[:, None] * 1.0, 1.0, (400, len(quality.FEATURES))), good)
    for lost in (0.0, 0.1, 0.5):
        assert abs((model.good_scores < model.threshold(lost)).mean() - lost) < 0.01
