"""The main text of web pages by two-pass block rules.

A page is cut into blocks at its block tags. The first pass decides a block by
where it stands (menus, footers, forms and the like are boilerplate), its share
of linked text, its length and its share of function words. Where these words
cannot tell, as the language is another one, length and sentence ends decide.
Short blocks that tell too little stay open; the second pass gives them the
label of the nearest decided neighbours.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from userloom.llm.batches import map_batches
from userloom.llm.quality import FUNCTION_WORDS

# Elements whose content is never text to read.
UNREAD = ("script", "style", "noscript", "template", "svg", "annotation", "annotation-xml", "iframe", "object", "canvas",
          "textarea", "select", "title")
# Elements that hold what stands around an article.
AROUND = frozenset("nav header footer aside form dialog menu button fieldset".split())
BLOCKS = frozenset((
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol "
    "optgroup option p pre section summary table tbody td tfoot th thead tr ul").split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(("article", "main"))
# Words in class, id or role that name what stands around an article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu\w*|breadcrumb\w*|sidebar|side-bar|"
    r"widget\w*|footer|masthead|cookie\w*|consent|gdpr|notice\w*|popup|modal|newsletter|subscri\w*|signup|login|"
    r"share|sharing|social\w*|related|recommend\w*|comment|comments|comment-\w+|disqus\w*|respond|replies|"
    r"complementary|contentinfo|search\w*|pagination|pager|toolbar|skip-link|site-?header|page-?header|"
    r"top-?bar)(?:$|[\s_-])", re.I)

# Of these elements, only those of drawings and formulas can close themselves.
_HIDDEN = re.compile(r"<(?:svg|annotation(?:-xml)?)(?:\s[^>]*)?/>|<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(" + "|".join(UNREAD) +
                     r")(?=[\s/>])[^>]*+>(?:.*?</\1\s*>|.*\Z)", re.I | re.S)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[!?/a-zA-Z][^<>]*\Z")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Names that only say what else the page has, such as "has-sidebar".
_LAYOUT = re.compile(r"(?<![\w-])(?:has|with|no)[_-][\w-]+", re.I)
_CONCEALED = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

LONG, SHORT, LINKED, FUNCTION_SHARE = 140, 60, 0.3, 0.12
# Kana, Chinese characters and Korean syllables say as much as about three letters.
_DENSE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\uf900-\ufaff]")
_LATIN = re.compile("[A-Za-z\u00c0-\u024f]")
_SENTENCE_END = re.compile("[.!?…。！？؟۔।॥።][\"'»”’)」』）]*$")


def blocks(page: str) -> list[tuple[str, int, bool, bool]]:
    """(text, linked characters, stands around, stands in the main element) of each block."""
    page = _HIDDEN.sub(" ", page)
    out, parts, linked = [], [], 0
    stack: list[tuple[str, bool, bool]] = []  # element, around, main
    around = main = False
    in_link, at = 0, 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append((text, linked, around, main))
        parts.clear()
        linked = 0

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += in_link and tag.start() - at
        at = tag.end()
        name = (tag[2] or "").lower()
        if name == "a":
            in_link = 0 if tag[1] else 1
        elif name == "br":
            parts.append(" ")
        if name not in BLOCKS and not (tag[3] and not tag[1] and _CONCEALED.search(tag[3])):
            if not (tag[1] and any(name == s[0] for s in stack)):
                continue
        close()
        if tag[1]:
            if any(name == s[0] for s in stack):
                while stack.pop()[0] != name:
                    pass
                around, main = stack[-1][1:] if stack else (False, False)
        elif name not in VOID:
            if name == "p" and stack and stack[-1][0] == "p":  # an open paragraph ends here
                stack.pop()
                around, main = stack[-1][1:] if stack else (False, False)
            # A heading in the article may be called "related-work".
            named = tag[3] and name not in ("html", "body") and not (main and name in HEADINGS) and (
                any(ASIDE.search(_LAYOUT.sub("", n.strip("\"'"))) for n in _NAMES.findall(tag[3]))
                or _CONCEALED.search(tag[3]))
            # A heading group inside the article belongs to it.
            around = around or bool(named) or name in AROUND and not (name == "header" and main)
            main = main or name in MAIN
            stack.append((name, around, main))
    parts.append(page[at:])
    close()
    return out


def _reads_as_text(text: str) -> bool | None:
    """What the length and the end of a block tell in any language."""
    size = len(text) + 2 * len(_DENSE.findall(text))
    return True if size >= LONG or size >= SHORT and _SENTENCE_END.search(text) else None


def _first_pass(text: str, linked: int, around: bool, main: bool, known: bool = True) -> bool | None:
    """``known`` tells whether the page is in a language of the function words."""
    if around or linked > LINKED * len(text) and not main:
        return False
    if main:
        return True
    if not known or 2 * len(_LATIN.findall(text)) < sum(map(str.isalpha, text)):
        return _reads_as_text(text)
    if len(text) < SHORT:
        return None
    words = text.lower().split()
    share = sum(w.strip(".,;:!?") in FUNCTION_WORDS for w in words) / len(words)
    if share >= FUNCTION_SHARE:
        return True
    return None if len(text) < LONG or share > 0 else False


def main_text(page: str) -> str:
    """The blocks of the main text in page order, two line ends between them."""
    found = blocks(page)
    labels = [_first_pass(*b) for b in found]
    if not any(labels):
        labels = [_first_pass(*b, known=False) for b in found]
    before, last = [], None
    for n, label in enumerate(labels):
        last = (n, label) if label is not None else last
        before.append(last)
    after = last = None
    for n in range(len(labels) - 1, -1, -1):
        if labels[n] is not None:
            after = (n, labels[n])
        else:
            near = [x for x in (before[n], after) if x]
            gap = min((abs(n - x[0]) for x in near), default=0)
            # At equal distance, one good neighbour is enough.
            labels[n] = any(x[1] for x in near if abs(n - x[0]) == gap)
    return "\n\n".join(b[0] for b, good in zip(found, labels) if good)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    The whole ``html`` is read; a null, empty or textless page has an empty
    text. Repeated rows are returned one by one; other columns are left out.
    """
    types = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batch: pa.RecordBatch) -> dict:
        texts = [main_text(p) for p in batch.column("html").to_pylist()]
        return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    source = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    return map_batches(source, run, f"page_id {types['page_id']}, url {types['url']}, text string, "
                       "n_chars bigint", "html")
