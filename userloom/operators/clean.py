"""Cleansing transforms for both branches.

Relational rows: bind by position, then repair name, email and age. One row
out per row in.

Documents: type-guard name and email, repair them, drop the excluded domain,
then give each survivor a keyed pseudo-random age. Zero or one row out per
document. The drop runs on the *repaired* email and before the age is drawn,
so Catalyst can push it below the projection.

Both are single projections (plus one filter), with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from userloom.functions import rules as R

USER_COLUMNS = ("name", "email", "age")
_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def bind_by_position(df: DataFrame, names: tuple[str, ...] = USER_COLUMNS) -> DataFrame:
    """Name the columns by position. Any other column count is an error."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"expected {len(names)} columns ({', '.join(names)}), got {len(df.columns)}")
    return df.toDF(*names)


def _typed_or_null(df: DataFrame, column: str, accepted: tuple, null_type: str) -> Column:
    """The column when its declared type is accepted, else typed null.

    The source schema is fixed per read, so the decision is made once on the
    driver rather than per row.
    """
    if isinstance(df.schema[column].dataType, accepted):
        return F.col(column)
    return F.lit(None).cast(null_type)


def string_or_null(df: DataFrame, column: str) -> Column:
    """The column when it is a string column, else typed null."""
    return _typed_or_null(df, column, (T.StringType,), "string")


def integral_age(df: DataFrame, column: str = "age") -> Column:
    """The age column when it is an integral type; fractional or text ages
    are not ages and become null, without casting."""
    return _typed_or_null(df, column, _INTEGRAL, "bigint")


def default_blank_name(df: DataFrame, column: str = "name") -> DataFrame:
    """Input name and ``name_clean`` (blank or null names become 'Unknown')."""
    return df.select(F.col(column).alias("name"),
                     R.default_blank_name(string_or_null(df, column)).alias("name_clean"))


def is_valid_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Input email and ``valid`` under the loose check."""
    return df.select(F.col(column).alias("email"),
                     R.is_valid_email(string_or_null(df, column)).alias("valid"))


def default_invalid_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Input email and ``email_clean`` (invalid or null become the default)."""
    return df.select(F.col(column).alias("email"),
                     R.default_invalid_email(string_or_null(df, column)).alias("email_clean"))


def nullify_invalid_age(df: DataFrame, column: str = "age") -> DataFrame:
    """Input age and ``age_clean`` (positive ages kept as bigint, else null)."""
    return df.select(F.col(column).alias("age"),
                     R.nullify_invalid_age(integral_age(df, column)).alias("age_clean"))


def conform_user_record(df: DataFrame) -> DataFrame:
    """Exactly the warehouse columns name, email and a 64-bit age."""
    return df.select(F.col("name").cast("string"), F.col("email").cast("string"),
                     F.col("age").cast("bigint").alias("age"))


def clean_relational_users(df: DataFrame) -> DataFrame:
    """Repair relational rows; one row out per row in, repeats kept.

    Rows in the excluded domain are kept: the drop is a document rule.
    """
    rows = bind_by_position(df)
    return rows.select(
        R.default_blank_name(string_or_null(rows, "name")).alias("name"),
        R.default_invalid_email(string_or_null(rows, "email")).alias("email"),
        R.nullify_invalid_age(integral_age(rows, "age")).alias("age"),
    )


def repair_document_fields(docs: DataFrame) -> DataFrame:
    """Replace type-guarded ``name``/``email`` by their repaired values.

    Keeps every other column; expects null for any non-string value.
    """
    return docs.withColumns({
        "name": R.default_blank_name("name"),
        "email": R.default_invalid_email("email"),
    })


def exclude_email_domain(docs: DataFrame, column: str = "email",
                         needle: str = R.EXCLUDED_DOMAIN) -> DataFrame:
    """Drop rows whose (already repaired) email contains ``needle``; the test
    is a case-sensitive substring test."""
    return docs.where(~F.col(column).contains(needle))


def excluded_by_domain(docs: DataFrame, column: str = "email",
                       needle: str = R.EXCLUDED_DOMAIN) -> DataFrame:
    """The rows ``exclude_email_domain`` would drop."""
    return docs.where(F.col(column).contains(needle))


def clean_document_users(docs: DataFrame, key: str = "_id", seed: int = 42,
                         needle: str = R.EXCLUDED_DOMAIN, low: int = 0,
                         high: int = 80, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type-guarded documents (``name``, ``email``, ``key``) to user rows.

    Repair, drop the excluded domain, then add the keyed age; the document's
    own age is never read. Pass ``key=None`` for an unseeded random age, and
    ``keep`` for columns to carry in front of name, email and age.
    """
    repaired = exclude_email_domain(repair_document_fields(docs), needle=needle)
    age = R.keyed_age(key, seed, low, high) if key else R.random_age(low, high)
    return repaired.select(*keep, "name", "email", age.alias("age"))


# The relational rules stated in DuckDB SQL, used by the tests, over the
# table user_rows.
# The name rule uses the same 29-code-point white-space class as NON_BLANK.
_SQL_NAME = f"CASE WHEN regexp_matches(name, '{R.NON_BLANK}') THEN name ELSE 'Unknown' END"
_SQL_VALID = ("coalesce(contains(email, '@') AND contains(email, '.') "
              "AND NOT contains(email, '@.') AND NOT contains(email, '.@'), false)")
_SQL_EMAIL = f"CASE WHEN {_SQL_VALID} THEN email ELSE 'invalid@example.com' END"
_SQL_AGE = "CASE WHEN age > 0 THEN CAST(age AS BIGINT) END"

DEFAULT_BLANK_NAME_SQL = f"SELECT name, {_SQL_NAME} AS name_clean FROM user_rows"
IS_VALID_EMAIL_SQL = f"SELECT email, {_SQL_VALID} AS valid FROM user_rows"
DEFAULT_INVALID_EMAIL_SQL = f"SELECT email, {_SQL_EMAIL} AS email_clean FROM user_rows"
NULLIFY_INVALID_AGE_SQL = f"SELECT age, {_SQL_AGE} AS age_clean FROM user_rows"
CONFORM_USER_RECORD_SQL = "SELECT name, email, CAST(age AS BIGINT) AS age FROM user_rows"
BIND_BY_POSITION_SQL = "SELECT name, email, age FROM user_rows"
CLEAN_RELATIONAL_USERS_SQL = (
    f"SELECT {_SQL_NAME} AS name, {_SQL_EMAIL} AS email, {_SQL_AGE} AS age FROM user_rows")
# Loading the cleaned rows into a table that did not exist yet.
CREATED_RELATIONAL_USERS_SQL = (
    f"SELECT {_SQL_NAME} AS name, {_SQL_EMAIL} AS email, {_SQL_AGE} AS age, "
    "true AS created FROM user_rows")
