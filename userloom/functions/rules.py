"""Repair rules for user fields, as Spark column expressions.

All rules are built-in expressions, so they run inside whole-stage code
generation and need no Python worker. They never trim or case-fold the values
they keep: a kept name or email is returned exactly as it came in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replacement for a blank or non-string name.
DEFAULT_NAME = "Unknown"
# Replacement for an invalid or non-string email.
DEFAULT_EMAIL = "invalid@example.com"
# Documents whose repaired email contains this text are dropped.
EXCLUDED_DOMAIN = "@gameofthron.es"

# The 29 code points Python's str.strip() treats as white space:
# U+0009..U+000D, U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000. U+200B (zero-width space) is not
# one of them.
WHITESPACE_CLASS = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# A name is kept when it holds at least one character outside that set.
NON_BLANK = f"[^{WHITESPACE_CLASS}]"
_EDGE_BLANKS = f"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def default_blank_name(c: Column | str, default: str = DEFAULT_NAME) -> Column:
    """The name unchanged if it has a non-blank character, else ``default``.

    Null (and, upstream, any non-string value) gets the default too, because
    ``rlike`` on null is null and ``when`` falls through to ``otherwise``.
    """
    c = _col(c)
    return F.when(c.rlike(NON_BLANK), c).otherwise(F.lit(default))


def is_valid_email(c: Column | str) -> Column:
    """The loose email test: has '@' and '.', and neither '@.' nor '.@'.

    The dot may be anywhere, so 'nick.black@' passes and 'a@b' fails. Null is
    never valid.
    """
    c = _col(c)
    valid = (c.contains("@") & c.contains(".")
             & ~c.contains("@.") & ~c.contains(".@"))
    return F.coalesce(valid, F.lit(False))


def default_invalid_email(c: Column | str, default: str = DEFAULT_EMAIL) -> Column:
    """The email unchanged when valid, else ``default`` (also for null)."""
    c = _col(c)
    return F.when(is_valid_email(c), c).otherwise(F.lit(default))


def email_invalid_reason(c: Column | str) -> Column:
    """Why a string email fails the check: the first of no_at, no_dot,
    at_dot, dot_at that applies; null when valid or null."""
    c = _col(c)
    return (F.when(c.isNull(), F.lit(None))
            .when(~c.contains("@"), F.lit("no_at"))
            .when(~c.contains("."), F.lit("no_dot"))
            .when(c.contains("@."), F.lit("at_dot"))
            .when(c.contains(".@"), F.lit("dot_at")))


def nullify_invalid_age(c: Column | str) -> Column:
    """Ages greater than zero as bigint, everything else null. No upper limit.

    Callers must pass an integral column; see ``integral_age`` in the
    operators for how a non-integral column is turned into nulls.
    """
    c = _col(c)
    return F.when(c > 0, c.cast("bigint"))


def keyed_age(key: Column | str, seed: int = 42, low: int = 0, high: int = 80) -> Column:
    """A repeatable pseudo-random age in [low, high] derived from ``key``.

    The first 8 hex digits of MD5("<seed>:<key>") read as an unsigned number,
    modulo the range width. It depends only on the key, never on partitioning
    or row order, so reruns and retried tasks give the same age. A null key
    hashes as the empty string.
    """
    key = _col(key)
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (F.lit(low) + h % F.lit(high - low + 1)).cast("bigint")


def random_age(low: int = 0, high: int = 80, seed: int | None = None) -> Column:
    """A uniform random integer age in [low, high], both ends included.

    Not repeatable across runs or partitionings; prefer ``keyed_age``.
    """
    r = F.rand(seed) if seed is not None else F.rand()
    return (F.lit(low) + F.floor(r * F.lit(high - low + 1))).cast("bigint")


def synthesize_age(low: int = 0, high: int = 80, key: Column | str | None = None,
                   seed: int | None = None) -> Column:
    """An age in [low, high] for a document user: keyed (repeatable, seed 42
    by default) when ``key`` is given, else a random draw."""
    if key is not None:
        return keyed_age(key, 42 if seed is None else seed, low, high)
    return random_age(low, high, seed)


def strip_blank(c: Column | str) -> Column:
    """Remove the 29 white-space code points from both ends."""
    return F.regexp_replace(_col(c), _EDGE_BLANKS, "")


def simple_lower(c: Column | str) -> Column:
    """Lower-case with Unicode simple case mapping (one code point to one).

    Spark's ``lower`` follows Java's full mapping, which turns U+0130 into two
    code points and a word-final capital sigma into U+03C2; mapping those two
    first gives the simple mapping for every character.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def normalize_email(c: Column | str) -> Column:
    """Email with edge white space removed and letters lower-cased."""
    return simple_lower(strip_blank(c))


def email_domain(c: Column | str) -> Column:
    """Text after the last '@', edge white space removed, lower-cased."""
    return simple_lower(strip_blank(F.substring_index(_col(c), "@", -1)))
