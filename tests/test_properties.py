"""Property checks: the Spark rules agree with Python's definitions on
generated values, and the laws of the transforms hold."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain_rules as PY
from userloom.functions import rules as R
from userloom.operators import clean as C
from userloom.sources import documents as D

# Characters that exercise the rules: every white-space code point of the
# name rule, the zero-width space, the email punctuation and some letters.
SPECIAL = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0    "
           "    　​@.@.Aa1é")
text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(SPECIAL), max_size=8),
                 st.text(max_size=6))
ages = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
rows = st.lists(st.tuples(text, text, ages), min_size=1, max_size=60)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_relational_rules_match_python(spark, batch):
    df = spark.createDataFrame(batch, "name string, email string, age int")
    got = [tuple(r) for r in C.clean_relational_users(df).collect()]
    expected = [(PY.name_rule(n), PY.email_rule(e), a if a is not None and a > 0 else None)
                for n, e, a in batch]
    assert got == expected
    assert [tuple(r) for r in C.clean_relational_users(C.clean_relational_users(df)).collect()] == got


@SETTINGS
@given(st.lists(st.tuples(text, text, st.one_of(st.none(), st.text(max_size=5))),
                min_size=1, max_size=40))
def test_document_rules_match_python(spark, batch):
    when = dt.datetime(2026, 1, 1)
    docs = [json.dumps({k: v for k, v in (("_id", i), ("name", n), ("email", e)) if v is not None})
            for n, e, i in batch]
    lines = spark.createDataFrame([("f", i + 1, when, d) for i, d in enumerate(docs)],
                                  D.LINES_SCHEMA)
    got = sorted(tuple(r) for r in C.clean_document_users(D.user_documents(lines)).collect())
    expected = []
    for n, e, i in batch:
        email = PY.email_rule(e)
        if PY.NEEDLE not in email:
            expected.append((PY.name_rule(n), email, PY.keyed_age(i)))
    assert got == sorted(expected)
    assert all(0 <= r[2] <= 80 and PY.NEEDLE not in r[1] for r in got)


def test_keyed_age_ignores_partitioning(spark):
    ids = spark.range(2000).select(F.col("id").cast("string").alias("k"))
    one = {r["k"]: r["a"] for r in ids.coalesce(1).select("k", R.keyed_age("k").alias("a")).collect()}
    many = {r["k"]: r["a"] for r in ids.repartition(13).select("k", R.keyed_age("k").alias("a")).collect()}
    assert one == many


def test_simple_lower_case_mapping(spark):
    # Capital dotted I and a word-final capital sigma lower to one code point.
    words = ["İSTANBUL@X.Y", "ΟΔΟΣ@x.gr", "Straße@X.DE", "ẞ"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(R.simple_lower("w")).collect()]
    assert got == [PY.simple_lower(w) for w in words]
    assert got[0] == "istanbul@x.y" and got[1] == "οδοσ@x.gr"


def test_synthesize_age_modes(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("k"))
    keyed = df.select(R.synthesize_age(key="k").alias("a"), R.keyed_age("k").alias("b"))
    assert keyed.where("a != b").count() == 0
    drawn = df.select(R.synthesize_age(low=3, high=7).alias("a")).collect()
    assert {r["a"] for r in drawn} <= set(range(3, 8))


json_values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-10**20, 10**20),
              st.floats(allow_nan=False, allow_infinity=False),
              st.text(alphabet=st.sampled_from('ab"\\{}[]: ,\n\té€'), max_size=6)),
    lambda inner: st.one_of(st.lists(inner, max_size=3),
                            st.dictionaries(st.text(alphabet="abc{}\"", max_size=3), inner,
                                            max_size=3)),
    max_leaves=8)
suffixes = st.sampled_from(["", " ", "\n", "\t\r\n", " }", "}", "]", " x", ' "x}',
                            "\\}", "{}", " 1", ",{}", '"', "[", " {\"a\":1}"])
prefixes = st.sampled_from(["", " ", "\t", "\n ", "[", "x"])


@SETTINGS
@given(st.lists(st.tuples(prefixes, st.dictionaries(st.text(max_size=4), json_values, max_size=4),
                          st.booleans(), suffixes), min_size=1, max_size=40))
def test_document_test_matches_python_json(spark, batch):
    texts = []
    for prefix, obj, compact, suffix in batch:
        body = json.dumps(obj, ensure_ascii=compact,
                          separators=(",", ":") if compact else (", ", ": "))
        texts.append(prefix + body + suffix)
    when = dt.datetime(2026, 1, 1)
    lines = spark.createDataFrame([("f", i + 1, when, t) for i, t in enumerate(texts)],
                                  D.LINES_SCHEMA)
    got = [r["is_document"] for r in D.parsed_lines(lines).orderBy("line_no").collect()]
    assert got == [PY.classify(t)[0] is None for t in texts]
