"""Relational cleansing: stored users, edge cases, laws and SQL equivalence."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import duck_rows, folder, rows_of
from userloom import folder_jobs as FJ
from userloom.operators import clean as C

# Made-up users as a source table holds them: (name, email, age) in, (email, age) out.
USERS = [
    (("Tove Lind", "tove@lind.example", 61), ("tove@lind.example", 61)),
    (("Rafael Ortega", "r.ortega@mail.example", 0), ("r.ortega@mail.example", None)),
    (("Mina", "mina.example", 33), ("invalid@example.com", 33)),
    (("Osei-Mensah", "osei@.example", -4), ("invalid@example.com", None)),
    (("Yuki Abe", "yuki@abe", 27), ("invalid@example.com", 27)),
    (("Lars Holm", "lars.holm@", 130), ("lars.holm@", 130)),
    (("Pia Roth", "pia.roth@localhost", None), ("pia.roth@localhost", None)),
]

# Made-up edge cases: (name, email, age) in, (name, email, age) out.
EDGES = [
    ((None, None, None), ("Unknown", "invalid@example.com", None)),
    (("", "", 1), ("Unknown", "invalid@example.com", 1)),
    ((" \t\n", "a.@b.c", 0), ("Unknown", "invalid@example.com", None)),
    ((" \u001c　", "a@b.c", -1), ("Unknown", "a@b.c", None)),
    (("​", "a@@b..c", 30), ("​", "a@@b..c", 30)),
    ((" Ann ", " A@B.C ", 2147483647), (" Ann ", " A@B.C ", 2147483647)),
    (("Ned", "n@gameofthron.es", 40), ("Ned", "n@gameofthron.es", 40)),
    (("     \u0085", "x@y.z", 5), ("Unknown", "x@y.z", 5)),
]


def test_stored_users(spark):
    df = spark.createDataFrame([before for before, _ in USERS], "name string, email string, age int")
    out = C.clean_relational_users(df).collect()
    assert [tuple(r) for r in out] == [(before[0], *after) for before, after in USERS]


def test_edge_cases(spark):
    df = spark.createDataFrame([e[0] for e in EDGES], "name string, email string, age int")
    out = [tuple(r) for r in C.clean_relational_users(df).collect()]
    assert out == [e[1] for e in EDGES]


def test_shapes(spark):
    two = spark.createDataFrame([("a", "b")], "x string, y string")
    four = spark.createDataFrame([("a", "b", 1, 2)], "w string, x string, y int, z int")
    for bad in (two, four):
        with pytest.raises(ValueError):
            C.clean_relational_users(bad)
    # Ages of a fractional or text type are not ages.
    for age_type, age in (("double", 25.0), ("string", "25")):
        df = spark.createDataFrame([("a", "a@b.c", age)], f"n string, e string, a {age_type}")
        assert C.clean_relational_users(df).first()["age"] is None
    # Columns are bound by position, whatever their names.
    renamed = spark.createDataFrame([("Ann", "a@b.c", 3)], "x string, y string, z int")
    assert tuple(C.clean_relational_users(renamed).first()) == ("Ann", "a@b.c", 3)
    # Two identical rows both survive; no rows in, no rows out.
    dup = spark.createDataFrame([("a", "a@b.c", 1)] * 2, "name string, email string, age int")
    assert C.clean_relational_users(dup).count() == 2
    empty = spark.createDataFrame([], "name string, email string, age int")
    assert C.clean_relational_users(empty).count() == 0


def test_laws_idempotent(spark, data_dir):
    rows = FJ.user_rows(spark, folder(data_dir, "odd"))
    once = C.clean_relational_users(rows)
    twice = C.clean_relational_users(once)
    assert rows_of(once) == rows_of(twice)
    assert once.count() == rows.count()
    assert once.where(F.col("name").isNull() | F.col("email").isNull()).count() == 0
    assert once.where(F.col("age") <= 0).count() == 0


@pytest.mark.parametrize("name,sql", [
    ("clean_relational_users", C.CLEAN_RELATIONAL_USERS_SQL),
    ("default_blank_name", C.DEFAULT_BLANK_NAME_SQL),
    ("is_valid_email", C.IS_VALID_EMAIL_SQL),
    ("default_invalid_email", C.DEFAULT_INVALID_EMAIL_SQL),
    ("nullify_invalid_age", C.NULLIFY_INVALID_AGE_SQL),
    ("conform_user_record", C.CONFORM_USER_RECORD_SQL),
    ("bind_by_position", C.BIND_BY_POSITION_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, sql, scale):
    path = folder(data_dir, scale)
    assert rows_of(getattr(FJ, name)(spark, path)) == duck_rows(sql, path)


def test_plan_has_no_shuffle_or_python(spark, data_dir):
    df = FJ.clean_relational_users(spark, folder(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "Python" not in plan


@pytest.mark.parametrize("name,sql", [
    ("relational_scan", C.BIND_BY_POSITION_SQL),
    ("relational_batched_scan", C.BIND_BY_POSITION_SQL),
    ("seed_relational_users", C.BIND_BY_POSITION_SQL),
    ("relational_users_to_warehouse", C.CLEAN_RELATIONAL_USERS_SQL),
    ("load_overwrite", C.CLEAN_RELATIONAL_USERS_SQL),
    ("load_schema_autodetect", C.CLEAN_RELATIONAL_USERS_SQL),
    ("load_create_if_needed", C.CREATED_RELATIONAL_USERS_SQL),
])
def test_loads_match_sql(spark, data_dir, name, sql):
    path = folder(data_dir, "odd")
    assert rows_of(getattr(FJ, name)(spark, path)) == duck_rows(sql, path)


def test_duplicates_match_sql(spark, data_dir):
    from userloom.operators.profile import RELATIONAL_DUPLICATE_ROWS_SQL
    path = folder(data_dir, "odd")
    assert rows_of(FJ.relational_duplicate_rows(spark, path)) == duck_rows(
        RELATIONAL_DUPLICATE_ROWS_SQL, path)
