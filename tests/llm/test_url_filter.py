"""Address rules against plain code, and templates on small hosts."""

import re

from userloom.llm import url_filter as U

RULES = [U.rule(r) for r in ("allow com/", "block example.com/en/", "allow www.example.com/en/", "block net/es/")]
URLS = ["https://EXAMPLE.com/en/5?x#y", "http://www.example.com/en/5", "https://m.example.com/en/", "https://example.com/en",
        "https://example.com", "https://notexample.com/en/1", "https://a.net/es/1", "https://net/es/x", "http://xnet/es/1",
        "no scheme/com/", "", None, "://com/", "http://a.b?c=://com/", "http://É.COM/\n/x#", "https://a.org/x/y/z/w/v",
        "x://y://com/", "http://com/?", "http://example.com:80/en/1"]


def plain(url):
    """Host, path, rule and its verdict, read with string methods alone."""
    if url is None or "://" not in url:
        return "", "", None, None
    rest = re.split("[?#]", url.split("://", 1)[1])[0]
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def test_rules_equal_plain_code(spark):
    pages = spark.createDataFrame([(i, u, "kept apart") for i, u in enumerate(URLS + URLS)], "page_id long, url string, rule string")
    rows = {r.page_id: r for r in U.judge_urls(pages, RULES).collect()}
    assert len(rows) == 2 * len(URLS)
    for i, url in enumerate(URLS + URLS):
        host, path, name, verdict = plain(url)
        assert (rows[i].host, rows[i].path, rows[i].rule) == (host, path, name)
        assert rows[i].verdict == (verdict or "allow")


def test_templates_split_by_blocked_share_and_need_labels(spark):
    label = {"spam": "block", "ads": "block", "news": "allow", "about": None}
    rows = [("h.org", f"/{s}/{n}.html", v) for s, v in label.items() for n in range(50)]
    rows += [("h.org", f"/odd{'x' * n}/page", None) for n in range(60)] + [("h.org", "/spam/new-title", None)]
    rows += [("new.org", "/spam/1", None), ("few.org", "/a/1", "block"), ("", "", None)]
    found = {(r.host, "/".join(r.segments)): r for r in U.fit_templates(
        spark.createDataFrame(rows, "host string, path string, verdict string")).collect()}
    assert {s: (found["h.org", f"{s}/*"].template, found["h.org", f"{s}/*"].verdict) for s in label} == {
        "spam": ("/ads|spam/*", "block"), "ads": ("/ads|spam/*", "block"), "news": ("/news/*", "allow"), "about": ("/about/*", "allow")}
    assert found["h.org", "spam/new-title"].verdict == "block"
    assert found["h.org", "oddx/page"].template == "/*/page" and found["h.org", "oddx/page"].verdict == "allow"
    assert found["new.org", "spam/*"].verdict == found["few.org", "a/*"].verdict == found["", ""].verdict == "allow"


def test_no_pages(spark):
    assert U.judge_urls(spark.createDataFrame([], "page_id long, url string"), RULES).count() == 0
