"""A plain-Python version of the document rules, for brute-force checks.

It decodes every export line with Python's json module and applies the
rules row by row; tests compare the Spark jobs against it on small tables.
"""

from __future__ import annotations

import hashlib
import json

import duckdb

WS = " \t\r\n"
# Python's str.strip() white space is exactly the 29 code points the name
# rule treats as blank.
DEFAULT_EMAIL = "invalid@example.com"
NEEDLE = "@gameofthron.es"


class Repeated(Exception):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(set(keys)) != len(keys):
        raise Repeated()
    return dict(pairs)


def _bad_constant(token):
    raise ValueError(token)


def classify(line: str):
    """(reason or None, parsed dict or None)."""
    text = line.strip(WS)
    if not text:
        return "blank", None
    try:
        value = json.loads(text, parse_constant=_bad_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(value, dict):
        return "not_object", None
    try:
        json.loads(text, object_pairs_hook=_pairs, parse_constant=_bad_constant)
    except Repeated:
        return "repeated_key", None
    return None, value


def load_lines(path: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(
        f"SELECT DISTINCT export_file, line_no, received_at, line FROM read_parquet('{path}')"
    ).fetchall()


def json_type(value, present=True) -> str:
    if not present:
        return "absent"
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, list):
        return "array"
    return "object"


def name_rule(name):
    return name if isinstance(name, str) and name.strip() else "Unknown"


def email_valid(email) -> bool:
    return (isinstance(email, str) and "@" in email and "." in email
            and "@." not in email and ".@" not in email)


def email_rule(email):
    return email if email_valid(email) else DEFAULT_EMAIL


def keyed_age(key, seed=42, low=0, high=80) -> int:
    text = f"{seed}:{key if key is not None else ''}".encode("utf-8")
    return low + int(hashlib.md5(text).hexdigest()[:8], 16) % (high - low + 1)


def documents(path: str):
    """[(export_file, line_no, received_at, line, doc dict)] for documents
    and [(export_file, line_no, received_at, line, reason)] for the rest."""
    docs, bad = [], []
    for f, n, r, line in load_lines(path):
        reason, doc = classify(line)
        if reason:
            bad.append((f, n, r, line, reason))
        else:
            docs.append((f, n, r, line, doc))
    return docs, bad


def string_or_none(doc, key):
    value = doc.get(key)
    return value if isinstance(value, str) else None


def simple_lower(text: str) -> str:
    """Unicode simple lowercase mapping, one code point at a time. Only
    U+0130 lowers to two code points under the full mapping; its simple
    mapping is 'i'."""
    return "".join("i" if ch == "İ" else ch.lower() for ch in text)
