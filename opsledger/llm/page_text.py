"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  Their element trees are aligned by
simple tree matching and merged into the host's wrapper, which knows for every
element on how many pages it occurs and which texts recur there.  Text that most
pages share is template; the smallest container that holds nearly all varying
text, or the ``article`` or ``main`` element, is the host's content slot.  A page
is then aligned with the wrapper and gives the text of its slot without template.

Elements align by tag.  Their class words count only where they recur, so names
made for a single page neither part nor multiply elements.

Markup that states its own role is believed unless the wrapper contradicts it:
navigation, asides, forms, adverts and notices are left out, but not where such
an element holds most of the host's varying text.  Reader comments always go,
however long they are.  Headings inside an article always stay, also those that
recur ("Background").

Wrappers merge in any order, so each task sends one small wrapper per host, these
merge in two levels, and no task sees all pages of a host.

Defined cases: null or empty html gives empty text and says nothing about the
host; a page without the host's slot is judged by itself and keeps all text that
is neither boilerplate nor template; pages without a host share one
wrapper; unclosed elements end with their parent; text nested deeper than
``DEEPEST`` elements keeps its place and role but joins the element at that depth;
an empty table gives an empty result.
"""

from __future__ import annotations

import collections
import functools
import hashlib
import json
import operator
import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Elements that never hold article text.
TEXTLESS_TAGS = {"button", "head", "iframe", "noscript", "script", "select", "style", "svg", "template", "textarea"}
# Elements that hold something else than article text, as a rule.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
# Words in class, id or role that mark an element as something else than article text.
BOILERPLATE_WORDS = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisement|advertising|banner|breadcrumbs?|comments?|comment-?list|consent|cookies?|"
    r"disqus|footer|header|masthead|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|"
    r"share|sharing|sidebar|social|sponsored|subscribe|widget)(?![a-z])", re.I)
# A class or id that names a list of reader comments or one of them; "has-comments" and the like do not.
COMMENT_NAMES = re.compile(
    r"(?<!\S)((reader|user|post|article)[-_]?)?(comments?|commentlist|disqus|replies)"
    r"([-_](area|block|body|box|container|content|list|section|text|thread|wrapper|\d+))*(?!\S)", re.I)
# Inline elements: part of the text around them.
INLINE_TAGS = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
               "i", "ins", "kbd", "label", "mark", "q", "ruby", "rt", "rp", "s", "samp", "small", "span", "strike",
               "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
TEXT_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "pre", "blockquote", "figcaption", "caption"}
CONTENT_TAGS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
DEEPEST = 100              # levels of elements that are told apart; real pages have some tens
SLOT_SHARE = 0.9           # of a container's varying text that an inner container must hold to replace it
TEMPLATE_SHARE = 0.8       # of a host's pages that must have a text for it to be template
TEMPLATE_PAGES = 5         # pages of different text that must share a text inside an article for it to be template
RECURRING = 16             # texts are counted to within a 16th of the pages, so template starts at 74 to 80% of them
PARTS_AT_ONCE = 256        # tasks whose wrappers merge first
HOSTS_AT_ONCE = 2_000      # wrappers a task holds before it sends them on
WHITE_SPACE = re.compile(r"[\x20\x09-\x0D]+")
DIGITS = re.compile(r"\d+")
CONTENT, MARKED, TEXTLESS = range(3)  # what an element says of itself


class Element:
    """A block element: tag, class words, what it says of itself, and what it contains."""

    __slots__ = ("tag", "words", "role", "parts")

    def __init__(self, tag: str, words: frozenset[str] = frozenset([""]), role: int = CONTENT):
        self.tag, self.words, self.role = tag, words, role
        self.parts: list[Element | str] = []

    def blocks(self) -> Iterator[Element | str]:
        """Inner elements and the texts between them, white space folded."""
        run: list[str] = []
        for part in self.parts:
            if isinstance(part, str):
                run.append(part)
                continue
            yield from _folded(run)
            run = []
            yield part
        yield from _folded(run)

    def text_blocks(self, skip: Callable[[Element], bool] = lambda element: element.role != CONTENT) -> Iterator[str]:
        """Text in page order, one string per block."""
        for block in self.blocks():
            if isinstance(block, str):
                yield block
            elif not skip(block):
                yield from block.text_blocks(skip)


def _folded(run: list[str]) -> list[str]:
    text = WHITE_SPACE.sub(" ", "".join(run)).strip(" ")
    return [text] if text else []


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("page")
        self.open = [self.root]
        self.tags = collections.Counter()  # of the open elements
        self.deep: tuple[Element, Element] | None = None  # an element below the deepest level and what holds its text

    def _close(self, first: int) -> None:
        self.tags.subtract(element.tag for element in self.open[first:])
        del self.open[first:]

    def _text(self, data: str) -> None:
        here = self.open[-1]
        if len(self.open) > DEEPEST:
            if self.deep is None or self.deep[0] is not here or self.open[DEEPEST - 1].parts[-1] is not self.deep[1]:
                self.deep = here, Element(here.tag, here.words, here.role)
                self.open[DEEPEST - 1].parts.append(self.deep[1])
            here = self.deep[1]
        here.parts.append(data)

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._text(" ")
        elif tag == "body" and len(self.open) > 1 and self.open[1].tag == "head":
            self._close(1)
        if tag in VOID_TAGS or tag in ("html", "body"):  # every page has these two, written or not
            return
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        own_header = tag == "header" and self.tags["article"] > 0  # holds the article's headline
        role = (TEXTLESS if tag in TEXTLESS_TAGS or tag != "main" and marks and COMMENT_NAMES.search(marks) else
                CONTENT if tag in CONTENT_TAGS else
                MARKED if tag in BOILERPLATE_TAGS and not own_header
                or marks and not own_header and BOILERPLATE_WORDS.search(marks) else CONTENT)
        if tag in INLINE_TAGS and role == CONTENT:
            return
        if tag not in INLINE_TAGS and self.open[-1].tag == "p" or tag == self.open[-1].tag == "li":
            self._close(-1)
        element = Element(tag, frozenset(DIGITS.sub("0", marks).split() or [""]), role)
        if len(self.open) < DEEPEST:
            self.open[-1].parts.append(element)
        elif len(self.open) > DEEPEST:  # no element of the tree holds it, so it takes over the role around it
            element.role = max(role, self.open[-1].role)
        self.open.append(element)
        self.tags[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if self.tags[tag] > 0:
            self._close(next(i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag))

    def handle_data(self, data):
        self._text(data)


def parse_page(html: str) -> Element:
    """Tree of the page's block elements."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# A wrapper element: tag, role, pages it occurs on, class words and own texts with their counts, length of all own
# text, inner elements.  A count is [pages, length, digests of a few different pages].
Wrapper = dict


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def page_wrapper(page: Element) -> Wrapper | None:
    """The wrapper of a single page; None if it has no text."""
    text = (" ".join(page.text_blocks())
            or " ".join(page.text_blocks(lambda element: element.role == TEXTLESS)))
    return _element_wrapper(page, _digest(text)) if text else None


def _element_wrapper(element: Element, page: str) -> Wrapper:
    """Wrapper of one page's element; neighbours that share a name are one repeated element."""
    inner: list[Wrapper] = []
    texts: dict[str, list] = {}
    size = 0
    for block in element.blocks():
        if isinstance(block, str):
            texts[_digest(block)] = [1, len(block), [page]]
            size += len(block)
        elif block.role != TEXTLESS:
            one = _element_wrapper(block, page)
            if inner and _likeness(inner[-1], one) == 2:
                merge_wrappers(inner[-1], one, max)
            else:
                inner.append(one)
    return {"tag": element.tag, "role": element.role, "pages": 1, "words": {w: [1, 0, []] for w in element.words},
            "texts": texts, "most": len(texts), "lost": 0, "size": size, "inner": inner}


def recurring_words(wrapper: Wrapper) -> list[str]:
    """The most common class words of an element, if half of its pages have them; an empty word stands for none."""
    most = max((count[0] for count in wrapper["words"].values()), default=0)
    return [word for word, count in wrapper["words"].items() if count[0] == most and 2 * most >= wrapper["pages"]]


def _likeness(left: Wrapper, right: Wrapper) -> int:
    """0 for different elements, 1 for the same tag, 2 for the same tag and name."""
    if left["tag"] != right["tag"] or left["role"] != right["role"]:
        return 0
    if left["tag"] in TEXT_BLOCKS or not left["words"].keys().isdisjoint(right["words"]):
        return 2
    named = any(x["pages"] > 2 and recurring_words(x) for x in (left, right))
    return int(left["tag"] in CONTENT_TAGS or not named)


def _alignment(left: list[Wrapper], right: list[Wrapper]) -> list[tuple[int, int]]:
    """Simple tree matching of two element lists: matched elements in order, as many below them as possible."""
    if len(left) == len(right) and all(_likeness(a, b) == 2 for a, b in zip(left, right)):
        return [(i, i) for i in range(len(left))]
    weight = [[matched_elements(a, b) for b in right] for a in left]
    best = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i in range(len(left)):
        for j in range(len(right)):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + weight[i][j])
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return pairs[::-1]


def matched_elements(left: Wrapper, right: Wrapper) -> int:
    """Elements that two trees have in common, in order and from the top; a common name counts as one more."""
    alike = _likeness(left, right)
    return alike and alike + sum(matched_elements(left["inner"][i], right["inner"][j])
                                 for i, j in _alignment(left["inner"], right["inner"]))


def _count_in(counts: dict[str, list], more: dict[str, list], room: int, plus: Callable[[int, int], int]) -> int:
    """Add ``more`` to ``counts``, keep the ``room`` most frequent, and return what every count has lost for it."""
    for key, (pages, size, some) in more.items():
        if key in counts:
            old = counts[key]
            counts[key] = [plus(old[0], pages), size, sorted({*old[2], *some})[:TEMPLATE_PAGES]]
        else:
            counts[key] = [pages, size, some]
    if len(counts) <= room:
        return 0
    lost = sorted((count[0] for count in counts.values()), reverse=True)[room]
    for key in [key for key, count in counts.items() if count[0] <= lost]:
        del counts[key]
    for count in counts.values():
        count[0] -= lost
    return lost


def merge_wrappers(left: Wrapper, right: Wrapper, plus: Callable[[int, int], int] = operator.add) -> Wrapper:
    """Align ``right`` with ``left`` and add it there; what only one has is kept in its place.

    ``plus`` adds numbers of pages: ``max`` for two elements of one page.
    """
    inner, i, j = [], 0, 0
    for a, b in [*_alignment(left["inner"], right["inner"]), (len(left["inner"]), len(right["inner"]))]:
        inner += left["inner"][i:a] + right["inner"][j:b]
        if a < len(left["inner"]):
            inner.append(merge_wrappers(left["inner"][a], right["inner"][b], plus))
        i, j = a + 1, b + 1
    one_page = plus is max
    left["most"] = left["most"] + right["most"] if one_page else max(left["most"], right["most"])
    left["lost"] += right["lost"] + _count_in(left["texts"], right["texts"], RECURRING * max(left["most"], 1), plus)
    _count_in(left["words"], right["words"], RECURRING * 4, plus)
    left["pages"] = plus(left["pages"], right["pages"])
    left["size"] += right["size"]
    left["inner"] = inner
    return left


def _template(wrapper: Wrapper, pages: int, different: int = 2) -> Iterator[str]:
    """Digests of an element's own texts that most of the host's pages have, ``different`` ones among them."""
    for text, (count, _, some) in wrapper["texts"].items():
        if count + wrapper["lost"] >= TEMPLATE_SHARE * pages and len(some) >= different:
            yield text


def content_slot(wrapper: Wrapper) -> dict:
    """Where a host's content is and what to leave out there.

    ``path`` leads to the content slot and ``open`` lists the elements that are content against their own
    account, both as tag, role and class words; ``template`` has the digests of the texts that pages share.
    """
    pages = wrapper["pages"]

    def varying(x: Wrapper, skip=lambda y: False) -> int:
        own = x["size"] - sum(x["texts"][t][0] * x["texts"][t][1] for t in _template(x, pages))
        return max(own, 0) + sum(varying(y, skip) for y in x["inner"] if not skip(y))

    # A single page does not show what varies, so there nearly all text must speak against the markup.
    most = (0.5 if pages > 1 else SLOT_SHARE) * varying(wrapper) / pages
    boilerplate = lambda x: x["role"] == MARKED and varying(x) <= most * x["pages"]
    content = lambda x: varying(x, boilerplate)
    name = lambda x: [x["tag"], x["role"], recurring_words(x)]
    path, here = [], wrapper
    while here["tag"] not in CONTENT_TAGS:
        inside = [x for x in here["inner"] if not boilerplate(x)]
        stated = [x for x in inside if x["tag"] in CONTENT_TAGS and 2 * x["pages"] >= here["pages"]]
        inner = max(stated or [x for x in inside if x["tag"] not in TEXT_BLOCKS], key=content, default=None)
        if inner is None or not stated and content(inner) < SLOT_SHARE * max(content(here), 1):
            break
        here = inner
        path.append(name(here))
    template: set[str] = set()
    open_elements: list[list] = []

    def walk(x: Wrapper, different: int) -> None:
        different = TEMPLATE_PAGES if x["tag"] in CONTENT_TAGS else different
        if different != TEMPLATE_PAGES or x["tag"] not in HEADINGS:
            template.update(_template(x, pages, different))
        for y in x["inner"]:
            if not boilerplate(y):
                if y["role"] == MARKED:
                    open_elements.append(name(y))
                walk(y, different)

    walk(wrapper, 2)
    return {"path": path, "open": open_elements, "template": sorted(template)}


def _named(element: Element, tag: str, role: int, words: list[str]) -> bool:
    return element.tag == tag and element.role == role and element.words.issuperset(words)


def main_text(page: Element, slot: dict | None) -> str:
    """Text of the page's content slot; all that is neither boilerplate nor template where the page has no such slot."""
    found = [page] if slot else []
    for tag, role, words in slot["path"] if slot else ():
        near = [part for element in found for part in element.parts if isinstance(part, Element)]
        found = ([part for part in near if _named(part, tag, role, words)]
                 or [part for part in near if tag in CONTENT_TAGS and part.tag == tag])
    template = set(slot["template"]) if slot else set()
    if not found:
        alone = page_wrapper(page)
        found, slot = [page], content_slot(alone) if alone else {"open": []}
    skip = lambda element: element.role == TEXTLESS or element.role == MARKED and not any(
        _named(element, *name) for name in slot["open"])
    return " ".join(block for element in found for block in element.text_blocks(skip)
                    if not template or _digest(block) not in template)


def host_of(url: Column) -> Column:
    """Host name of an address, lower-case; empty where there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1), F.lit("")))


def induce_slots(pages: DataFrame) -> DataFrame:
    """``(host, slot)`` from ``host, html``: the content slot of every host, as JSON."""
    def wrap(batches):
        part = TaskContext.get().partitionId() // PARTS_AT_ONCE
        held: dict[str, Wrapper] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                one = page_wrapper(parse_page(html.as_py() or ""))
                if one is None:
                    continue
                held[host] = merge_wrappers(held[host], one) if host in held else one
                if len(held) >= HOSTS_AT_ONCE:
                    yield _wrappers(held, part)
                    held = {}
        if held:
            yield _wrappers(held, part)

    def merge(wrappers: pd.DataFrame, result: str, of: Callable[[Wrapper], dict]) -> pd.DataFrame:
        merged = functools.reduce(merge_wrappers, map(json.loads, wrappers["wrapper"]))
        return pd.DataFrame({"host": [wrappers["host"].iloc[0]], result: [json.dumps(of(merged))]})

    return (pages.select("host", "html").mapInArrow(wrap, "host string, wrapper string, part int")
            .groupBy("host", "part").applyInPandas(lambda w: merge(w, "wrapper", lambda x: x), "host string, wrapper string")
            .groupBy("host").applyInPandas(lambda w: merge(w, "slot", content_slot), "host string, slot string"))


def _wrappers(held: dict[str, Wrapper], part: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()),
                                       pa.array([json.dumps(w) for w in held.values()], pa.string()),
                                       pa.array([part] * len(held), pa.int32())], names=["host", "wrapper", "part"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)`` with the main text of every page."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                        F.col(html_col).alias("html"))
    slots = induce_slots(rows)
    ready = rows.join(slots, "host", "left").select("page_id", "url", "html", "slot")
    schema = ready.select("page_id", "url", F.lit("").alias("text")).schema

    def extract(batches):
        slots_seen: dict[str | None, dict | None] = {None: None}
        for batch in batches:
            texts = []
            for html, slot in zip(batch.column(2), batch.column(3).to_pylist()):
                if slot not in slots_seen:
                    slots_seen = {None: None, slot: json.loads(slot)}
                texts.append(main_text(parse_page(html.as_py() or ""), slots_seen[slot]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return ready.mapInArrow(extract, schema)


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of all pages, with its length."""
    return extract_main_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn(
        "n_chars", F.length("text").cast("long"))
