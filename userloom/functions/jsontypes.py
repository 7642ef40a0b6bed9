"""JSON helpers over Spark's VARIANT type.

Export lines are parsed once with ``from_json`` into a VARIANT; fields
are then read by path without re-parsing. The parser rejects a
repeated key at any depth but ignores text after the first value, so
``is_single_object`` adds an exact test for trailing text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard JSON without the parser's usual limits on long numbers and strings
# (such as embedded pictures) and deep nesting.
PARSE_OPTIONS = {
    "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1), "maxNestingDepth": "100000",
    "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
}

# JSON white space, the only text allowed around a document.
JSON_WS = " \t\r\n"

# One JSON string literal: a quote, then runs of plain characters or escape
# pairs, then the closing quote. Possessive quantifiers keep long strings
# (such as base64 blobs) from backtracking.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


# The parser takes keys of up to this many characters.
LONGEST_KEY = 50_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(line: Column | str) -> Column:
    """Parse text into a VARIANT; null if it does not start with one valid
    JSON value or any object in it repeats a key. Keys of over 50,000
    characters appear as a digest of themselves."""
    return F.from_json(_short_keys(_col(line)), "variant", PARSE_OPTIONS)


def _short_keys(line: Column) -> Column:
    """``line`` with a digest in place of each key that is too long to parse."""
    space = re.escape(JSON_WS)
    strings = F.regexp_extract_all(line, F.lit(f"({_JSON_STRING}[{space}]*+:?)"), 1)
    keys = F.filter(strings, lambda s: (F.length(s) > LONGEST_KEY) & s.endswith(":"))
    shorter = F.aggregate(keys, line, lambda text, key: F.replace(
        text, key, F.concat(F.lit('"'), F.md5(F.rtrim(key, F.lit(JSON_WS + ":"))), F.lit('":'))))
    return F.when(F.octet_length(line) > LONGEST_KEY, shorter).otherwise(line)


def is_blank_line(line: Column | str) -> Column:
    """True when the line is empty or only spaces, tabs, CR and LF."""
    return F.btrim(_col(line), F.lit(JSON_WS)) == F.lit("")


def is_single_object(line: Column | str, parsed: Column) -> Column:
    """True when the line is exactly one JSON object with no repeated key.

    ``parsed`` is ``parse(line)``. Parsing proves that the text starts with a
    valid value; it is an object when the first non-blank character is '{'.
    What is left to prove is that nothing but white space follows it:

    - the trimmed line must end in '}', the object's last character, and
    - with string literals removed, the brackets of the line must form one
      balanced group: the nesting depth returns to zero once, at the end.

    Text after the object either ends in something other than '}' or adds
    brackets that break the single group, so the test is exact.
    """
    line = _col(line)
    trimmed = F.btrim(line, F.lit(JSON_WS))
    brackets = F.regexp_replace(F.regexp_replace(line, _JSON_STRING, ""), r"[^\[\]{}]", "")

    # One integer of state over the bracket characters: the nesting depth
    # while the first group is open, CLOSED once it has closed, BROKEN if a
    # bracket follows the close or the depth goes negative.
    closed, broken = -1, -2

    def step(state, ch):
        delta = F.when(ch.isin("{", "["), 1).when(ch.isin("}", "]"), -1).otherwise(0)
        depth = state + delta
        return (F.when(delta == 0, state)
                .when(state < 0, F.lit(broken))
                .when(depth == 0, F.lit(closed))
                .when(depth < 0, F.lit(broken))
                .otherwise(depth))

    folded = F.aggregate(F.split(brackets, ""), F.lit(0), step)
    return (parsed.isNotNull()
            & trimmed.startswith("{")
            & trimmed.endswith("}")
            & (folded == F.lit(closed)))


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def field(doc: Column | str, key: str) -> Column:
    """The top-level value of ``key`` as a VARIANT; null when absent. Keys
    match exactly (case-sensitive); nested objects are never searched."""
    return F.try_variant_get(_col(doc), _path(key), "variant")


def json_type(value: Column) -> Column:
    """JSON type of a VARIANT value: 'string', 'number', 'boolean', 'null',
    'array' or 'object'; null when the value itself is null (absent key)."""
    schema = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(schema == "STRING", F.lit("string"))
            .when(schema == "BOOLEAN", F.lit("boolean"))
            .when(schema == "VOID", F.lit("null"))
            .when(schema.startswith("ARRAY"), F.lit("array"))
            .when(schema.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number")))


def field_type(doc: Column | str, key: str) -> Column:
    """'absent' when the top-level key is missing, else its JSON type."""
    return F.coalesce(json_type(field(doc, key)), F.lit("absent"))


def string_field(doc: Column | str, key: str) -> Column:
    """The decoded string of a top-level key when its value is a JSON string.

    Any other type (number, boolean, array, object, null) or an absent key
    gives null: values are never coerced to text, so 7 is not '7'.
    """
    value = field(doc, key)
    return F.when(F.schema_of_variant(value) == "STRING",
                  F.try_variant_get(value, "$", "string"))


def string_at(doc: Column | str, *keys: str) -> Column:
    """The decoded string under nested ``keys``; null for any other type or
    when a key on the way is absent."""
    path = "$" + "".join(_path(k)[1:] for k in keys)
    value = F.try_variant_get(_col(doc), path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def document_id(doc: Column | str) -> Column:
    """``_id`` as a plain string or wrapped as {"$oid": string}."""
    return F.coalesce(string_field(doc, "_id"), string_at(doc, "_id", "$oid"))


def whole_number(doc: Column | str, key: str) -> Column:
    """A number written without fraction or exponent that fits 64 bits."""
    value = field(doc, key)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint"))


def string_list(doc: Column | str, key: str) -> Column:
    """The strings of an array in order; null if any element is no string."""
    items = F.try_variant_get(_col(doc), _path(key), "array<variant>")
    strings = F.forall(items, lambda v: F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False)))
    return F.when(strings, F.transform(items, lambda v: F.try_variant_get(v, "$", "string")))


def instant(text: Column) -> Column:
    """The timestamp of an ISO-8601 string that carries an offset, else null."""
    parts = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?)(Z|[+-]\d\d)(?::?(\d\d))?$"
    minutes = F.regexp_extract(text, parts, 3)
    zone = F.regexp_extract(text, parts, 2)
    offset = F.when(zone == "Z", zone).otherwise(
        F.concat(zone, F.lit(":"), F.when(minutes == "", "00").otherwise(minutes)))
    return F.when(text.rlike(parts), F.concat(F.regexp_extract(text, parts, 1), offset).try_cast("timestamp"))


_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"


def marked(line: Column | str) -> Column:
    """JSON text in which equal values are equal texts, whatever their spelling.

    Each string, key or value, gets an "s" in front. Each number becomes an array of
    one string: "n", its digits without zeros at either end, and the power of ten, so
    that 1e-7 and 0.0000001 agree at every depth and length. Text that isn't JSON
    stays so: an array cannot be a key.
    """
    def token(text: Column) -> Column:
        part = lambda n: F.regexp_extract(text, r"^-?(\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?$", n)
        significant = F.ltrim(F.concat(part(1), part(2)), F.lit("0"))
        digits = F.rtrim(significant, F.lit("0"))
        power = (F.coalesce(part(3).try_cast("decimal(38,0)"), F.lit(0)) - F.length(part(2))
                 + F.length(significant) - F.length(digits))
        number = F.when(digits == "", "0").otherwise(
            F.concat(F.when(text.startswith("-"), "-").otherwise(""), digits, F.lit("e"), power.cast("string")))
        return (F.when(text.rlike(f"^{_NUMBER}$"), F.concat(F.lit('["n'), number, F.lit('"]')))
                .when(text.startswith('"') & (F.length(text) > 1), F.concat(F.lit('"s'), F.substring(text, 2, 2**31 - 1)))
                .otherwise(text))

    tokens = F.regexp_extract_all(_col(line), F.lit(rf'(?s)({_JSON_STRING}|{_NUMBER}|[^"0-9-]++|.)'), 1)
    return F.array_join(F.transform(tokens, token), "")


def marked_string(doc: Column | str, key: str) -> Column:
    """``string_field`` of a document parsed from ``marked`` text."""
    return F.substring(string_field(doc, f"s{key}"), 2, 2**31 - 1)


def unmarked(text: Column) -> Column:
    """Ordinary JSON text of a value in ``marked`` form, numbers with all their digits."""
    def number(token: Column) -> Column:
        part = lambda n: F.regexp_extract(token, r'^\["n(-?)(\d+)(?:e(-?\d+))?"', n)
        digits, power = part(2), F.when(part(3) == "", 0).otherwise(part(3).try_cast("int"))
        whole = F.length(digits) + power
        padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - whole, F.lit(0))), digits)
        point = F.greatest(whole, F.lit(1))
        return F.concat(part(1), F.when(power.between(0, 20), F.concat(digits, F.repeat(F.lit("0"), power)))
                        .when(power.between(-40, -1), F.concat(F.substring(padded, F.lit(1), point), F.lit("."),
                                                              F.substring(padded, point + 1, F.length(padded))))
                        .otherwise(F.concat(digits, F.lit("e"), part(3))))

    def token(part: Column) -> Column:
        return (F.when(part.startswith('["n'), number(part))
                .when(part.startswith('"s'), F.concat(F.lit('"'), F.substring(part, 3, 2**31 - 1)))
                .otherwise(part))

    tokens = F.regexp_extract_all(text, F.lit(rf'(?s)(\["n[^"]*+"\]|{_JSON_STRING}|[^"\[]++|.)'), 1)
    return F.array_join(F.transform(tokens, token), "")


def field_texts(doc: Column | str) -> Column:
    """Each top-level key with its value as ``marked`` text, of a document parsed from
    such text; null if it is no object."""
    fields = F.try_variant_get(_col(doc), "$", "map<string,variant>")
    texts = F.transform_values(fields, lambda _, value: F.coalesce(F.to_json(value), F.lit("null")))
    return F.transform_keys(texts, lambda key, _: F.substring(key, 2, 2**31 - 1))


def field_digests(doc: Column | str) -> Column:
    """``field_texts`` with the 16 bytes of a digest in place of each text."""
    return F.transform_values(field_texts(doc), lambda _, text: F.unhex(F.md5(text)))


def strings(line: Column | str, containing: str) -> Column:
    """The decoded JSON strings of a text that hold the character ``containing``.

    Keys count as well. The text need not be JSON: a string then runs from a double
    quote to the next one that isn't escaped, and one without an end is left out.
    """
    quoted = F.regexp_extract_all(_col(line), F.lit(f"(?s)({_JSON_STRING})"), 1)
    wanted = F.filter(quoted, lambda s: s.contains(containing) | F.lower(s).contains(rf"\u{ord(containing):04x}"))
    lenient = {"allowUnquotedControlChars": "true", "allowBackslashEscapingAnyCharacter": "true"}

    def decoded(text: Column) -> Column:
        plain = F.substring(text, F.lit(2), F.length(text) - 2)
        value = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", lenient)
        return F.when(text.contains("\\"), F.coalesce(F.get(value, F.lit(0)), plain)).otherwise(plain)

    return F.transform(wanted, decoded)
