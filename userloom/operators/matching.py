"""Near-duplicate users: rows that likely describe the same person although
their names or emails are spelled differently.

A spelling is a name by its letters, and an address by the letters and the digits
before the '@' and its domain; case, separators and punctuation don't count. Two spellings match when

- one of name and letters of the address is equal, and the other differs by few
  edits (one per five letters),
- the digits agree, or one address has none: ann1 and ann2 are two people, also
  beside an ann,
- the domains agree, or the letters of the addresses do.

Two people with similar names differ in both, name and address.

Spellings meet in blocks that share the one part and the first or last letters of the
other, so a slip anywhere leaves them a common block. Each is compared with the most
common spelling of its blocks and joins the best that matches, never one that has
joined another itself: a group has one leader that all its members match, and no
chains. So the work grows with the number of spellings, not of pairs. Counts are
partial aggregations joined back on their keys, so a hot key (a shared placeholder
address) is split by the adaptive skew join. Defaulted names and emails carry no
identity and never match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from userloom.functions import rules as R

LETTERS_PER_EDIT = 5
BLOCK_LETTERS = 3
SPELLING = ["name_key", "email_key", "email_digits", "domain"]


def letters(c: Column) -> Column:
    """Lower-cased letters of ``c`` only."""
    return F.regexp_replace(R.simple_lower(c), r"[^\p{L}]+", "")


def spellings(users: DataFrame) -> DataFrame:
    """Users with the parts of their spelling; rows with a defaulted or
    letterless name or email are left out."""
    local = F.substring_index(F.col("email"), "@", 1)
    keyed = users.withColumns({
        "name_key": letters(F.col("name")),
        "email_key": letters(local),
        "email_digits": F.regexp_replace(local, r"[^0-9]+", ""),
        "domain": R.simple_lower(F.trim(F.substring_index(F.col("email"), "@", -1))),
    })
    usable = ((F.col("name") != R.DEFAULT_NAME) & (F.col("email") != R.DEFAULT_EMAIL)
              & (F.length("name_key") > 0) & (F.length("email_key") > 0))
    return keyed.where(usable)


def _close(a: Column, b: Column, letters_per_edit: int) -> Column:
    """Whether two keys differ by at most one edit, or one per ``letters_per_edit`` letters."""
    allowed = F.greatest(F.lit(1), F.floor(F.greatest(F.length(a), F.length(b)) / letters_per_edit))
    # Most keys are equal or of too different lengths, and need no edit distance.
    return (a == b) | ((F.abs(F.length(a) - F.length(b)) <= allowed) & (F.levenshtein(a, b) <= allowed))


def same_person(a: str, b: str, letters_per_edit: int = LETTERS_PER_EDIT) -> Column:
    """Whether the spellings in the struct columns ``a`` and ``b`` match."""
    part = lambda name: (F.col(f"{a}.{name}"), F.col(f"{b}.{name}"))
    (digits_a, digits_b), (domain_a, domain_b), (local_a, local_b) = map(part, ("email_digits", "domain", "email_key"))
    name_a, name_b = part("name_key")
    return (((digits_a == digits_b) | (digits_a == "") | (digits_b == ""))
            & (((local_a == local_b) & _close(name_a, name_b, letters_per_edit))
               | ((name_a == name_b) & (domain_a == domain_b) & _close(local_a, local_b, letters_per_edit))))


def _leaders(found: DataFrame, letters_per_edit: int) -> DataFrame:
    """``spelling`` and the ``leader`` it joins, for spellings that join another one."""
    part = lambda key, side: getattr(F, side)(F.col(f"spelling.{key}"), F.lit(BLOCK_LETTERS))
    whole = {"name_key": F.concat_ws("@", "spelling.name_key", "spelling.domain"), "email_key": F.col("spelling.email_key")}
    blocks = [F.concat_ws("|", F.lit(f"{same} {side}"), whole[same], part(other, side))
              for same, other in (("name_key", "email_key"), ("email_key", "name_key")) for side in ("left", "right")]
    placed = found.select("n", "spelling", F.explode(F.array(*blocks)).alias("block"))
    heads = placed.groupBy("block").agg(F.max(F.struct("n", "spelling")).alias("head"))
    links = (placed.join(heads, "block").where(F.struct("n", "spelling") < F.col("head"))
             .select("n", "spelling", "head", F.col("head.spelling").alias("leader"))
             .where(same_person("spelling", "leader", letters_per_edit)).select("n", "spelling", "head").distinct())
    joined = links.select(F.col("spelling").alias("other")).distinct()
    best = (links.join(joined, F.col("head.spelling") == F.col("other"), "left_anti")
            .groupBy("n", "spelling").agg(F.max("head")["spelling"].alias("leader")))
    # Of those that join a leader without digits, only one number stays.
    digits = F.col("spelling.email_digits")
    numbers = (best.where((digits != "") & (F.col("leader.email_digits") == ""))
               .groupBy("leader", digits.alias("digits")).agg(F.sum("n").alias("n"))
               .groupBy("leader").agg(F.max(F.struct("n", "digits"))["digits"].alias("number")))
    return (best.join(numbers, "leader", "left")
            .where((digits == "") | (digits == F.coalesce("number", "leader.email_digits")))
            .select("spelling", "leader"))


def near_duplicate_users(users: DataFrame, letters_per_edit: int = LETTERS_PER_EDIT) -> DataFrame:
    """Rows (source, name, email, age) in match groups with at least two
    spellings of name and email, with the group's key, row count and spelling count."""
    keyed = spellings(users).withColumn("spelling", F.struct(*SPELLING))
    found = keyed.groupBy("spelling").agg(F.count(F.lit(1)).alias("n"))
    leader = F.coalesce("leader", "spelling")
    matched = (keyed.join(_leaders(found, letters_per_edit), "spelling", "left")
               .withColumn("match_key", F.concat(leader["name_key"], F.lit("|"), leader["email_key"],
                                                 leader["email_digits"], F.lit("@"), leader["domain"])))
    groups = (matched.groupBy("match_key", "name", "email").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("match_key")
              .agg(F.count(F.lit(1)).alias("spellings"),
                   F.sum("n").cast("bigint").alias("group_rows"))
              .where(F.col("spellings") >= 2))
    return matched.join(groups, "match_key").select(
        "match_key", "source", "name", "email", "age", "group_rows", "spellings")
