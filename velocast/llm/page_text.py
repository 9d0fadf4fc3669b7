"""Main text of web pages by wrapper induction.

Pages of one host are built from one template. Their element trees are aligned by
simple tree matching and merged: an element that says the same on every page
belongs to the template, one that varies is a slot for content. Neighbouring elements of one
kind, such as list items, share a slot, so each of their texts is counted by itself: one
that recurs there on enough pages is template too. Partial templates are
merged inside each task first, then in two steps per host, so a host with
very many pages is no larger than others. What is left of a page after its template,
and after the elements whose tag, class or role says that they are no article, is its text.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.url_rules import host_of

# Elements that hold no article text, by tag; `header` counts only outside an article.
SKIPPED = set(
    "nav footer aside form script style noscript template iframe object svg canvas button select textarea "
    "dialog menu head title".split()
)
# The same by a word of the class, id or role.
SKIPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "notice notices alert menu nav navigation navbar breadcrumb breadcrumbs sidebar comment comments reply replies "
    "footer header masthead related share social newsletter subscribe popup modal widget complementary contentinfo "
    "search login".split()
)
# Beside these, such a word says how a page is laid out: no-sidebar, comments-open.
LAYOUT_WORDS = set("no not with without has have is open closed on off enabled disabled none full hidden".split())
COMMENTS = {"comment", "comments", "reply", "replies"}
SWALLOWING = {"nav", "header", "menu"}  # left open, they would take the rest of the page with them
LONG_BLOCK = 100  # characters; shorter pieces of text outside an article may be leftovers of the template
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CLOSES_P = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section "
    "table ul".split()
)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S)
NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"[\x20\x09-\x0D]+")
PROSE = set("article main h1 h2 h3 h4 h5 h6 p pre blockquote".split())
REPEATED = set("p li dt dd tr td th".split())  # what may stand alone on one page and in a row on the next
ENOUGH = 5  # pages with different text that must agree before an element is template


@dataclass
class Element:
    label: str
    tag: str = ""
    skipped: bool = False
    doubtful: bool = False  # skipped for a hint only: it counts if the element is a small part of the page
    parts: list = field(default_factory=list)  # text pieces, None between blocks, and elements, in page order


def parse(page: str) -> Element:
    """The page's elements; inline tags vanish into the text around them."""
    root = Element("page")
    stack, at, doubts = [root], 0, False
    opened: Counter[str] = Counter()  # tags on the stack
    while m := TAG.search(page, at):
        if m.start() > at:
            stack[-1].parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        names = NAMED.findall(m[3]) if m[3] else []
        if m[1]:
            closed = "" if opened[tag] else tag
            while closed != tag:
                last = stack.pop()
                closed = last.tag
                opened[closed] -= 1
                if closed != tag:
                    _left_open(last)
            continue
        if tag in VOID:
            if tag not in INLINE:
                stack[-1].parts.append(None)
            continue
        exact, hinted, labels = _names(" ".join("".join(n) for n in names).lower())
        doubtful = tag == "form" or (hinted and not exact and tag not in SKIPPED)
        skipped = tag in SKIPPED or exact or (hinted and tag not in ("article", "main"))
        if tag == "header" or tag == "body" or tag == "html":
            skipped, doubtful = tag == "header" and not (opened["article"] or opened["main"]), False
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            if tag not in INLINE:
                stack[-1].parts.append(None)
            continue
        if tag in INLINE and not skipped:
            continue
        if tag in CLOSES_P and stack[-1].tag == "p":
            stack.pop()
            opened["p"] -= 1
        element = Element(".".join([tag, *labels]), tag, skipped, skipped and doubtful)
        doubts = doubts or element.doubtful
        stack[-1].parts.append(element)
        stack.append(element)
        opened[tag] += 1
    stack[-1].parts.append(page[at:])
    for element in stack[1:]:
        _left_open(element)
    if doubts:
        _settle(root)
    return root


@lru_cache(maxsize=10_000)
def _names(named: str) -> tuple[bool, bool, list[str]]:
    """Whether classes, ids and roles name boilerplate: as a whole, or by a word of a longer one; and the words without digits."""
    split = [[w for w in re.split(r"[^a-z0-9]+", t) if w] for t in named.split()]
    longer = [words for words in split if LAYOUT_WORDS.isdisjoint(words) and not SKIPPED_NAMES.isdisjoint(words)]
    exact = any(len(words) == 1 or not COMMENTS.isdisjoint(words) for words in longer)
    return exact, bool(longer), [w for words in split for w in words if not any(c.isdigit() for c in w)]


def _left_open(element: Element) -> None:
    """Without its end tag, only the lists of a menu are known to belong to it."""
    if element.tag in SWALLOWING and element.skipped:
        element.skipped = False
        for part in element.parts:
            if isinstance(part, Element) and part.tag in ("ul", "ol"):
                part.skipped = True


def _settle(root: Element) -> None:
    """Keep doubtful elements that hold more than half of the page's text."""
    elements = [root]
    for element in elements:  # grows on the way, so that children come after their parents
        elements += [e for e in element.parts if isinstance(e, Element) and (e.doubtful or not e.skipped)]
    sizes: dict[int, int] = {}
    for element in reversed(elements):
        sizes[id(element)] = sum(len(p) if isinstance(p, str) else sizes.get(id(p), 0) for p in element.parts if p is not None)
    for element in elements:
        if element.doubtful and 2 * sizes[id(element)] > sizes[id(root)]:
            element.skipped = False


def below(path: int, label: str) -> int:
    """The path of an element under the one at `path`, as a hash, since pages can be nested very deeply."""
    return int.from_bytes(blake2b(f"{path}/{label}".encode(), digest_size=8).digest(), "big", signed=True)


def own_text(element: Element) -> str:
    return SPACE.sub(" ", html.unescape("".join(p for p in element.parts if isinstance(p, str)))).strip()


@dataclass
class Slot:
    """One element of a host's template: its text's checksum where all pages agree, else None."""

    label: str
    text: int | None
    pages: list[int]  # checksums of up to ENOUGH different pages that have it
    children: list[Slot] = field(default_factory=list)


def slots_of(page: Element, mark: int) -> Slot:
    """The page as a template of its own; elements of one kind in a row are one slot."""
    elements = [page]
    for element in elements:  # grows on the way, so that children come after their parents
        elements += [e for e in element.parts if isinstance(e, Element) and not e.skipped]
    done: dict[int, Slot] = {}
    for element in reversed(elements):
        slot = Slot(element.label, zlib.crc32(own_text(element).encode()), [mark])
        for part in element.parts:
            if isinstance(part, Element) and not part.skipped:
                child = done.pop(id(part))
                if slot.children and slot.children[-1].label == child.label:
                    slot.children[-1] = merged(slot.children[-1], child)
                else:
                    slot.children.append(child)
        done[id(element)] = slot
    return done[id(page)]


def _matches(a: list[Slot], b: list[Slot]) -> Generator[tuple[list[Slot], list[Slot]], int, list[list[int]]]:
    """`matches`, which is asked for the number of elements that two lists of children share."""
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            both = int(x.label == y.label)
            if both and x.children and y.children:
                both += yield x.children, y.children
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + both)
    return best


def matches(a: list[Slot], b: list[Slot]) -> list[list[int]]:
    """Simple tree matching: most elements that both lists of trees can share in order."""
    stack, answer = [_matches(a, b)], None
    while True:
        try:
            children = stack[-1].send(answer)
        except StopIteration as end:
            stack.pop()
            if not stack:
                return end.value
            answer = end.value[-1][-1]
        else:
            stack.append(_matches(*children))
            answer = None


def _aligned(a: list[Slot], b: list[Slot], joined: Callable[[Slot, Slot], Slot]) -> list[Slot]:
    """Both lists as one, with matching elements joined."""
    if not a or not b:
        return [*a, *b]
    best, i, j, children = matches(a, b), len(a), len(b), []
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
            children.append(a[i])
        elif best[i][j] == best[i][j - 1]:
            j -= 1
            children.append(b[j])
        else:
            i, j = i - 1, j - 1
            children.append(joined(a[i], b[j]))
    return [*a[:i], *b[:j], *reversed(children)]


def merged(a: Slot, b: Slot) -> Slot:
    """Two aligned templates as one."""
    todo: list[tuple[Slot, Slot, Slot]] = []

    def joined(x: Slot, y: Slot) -> Slot:
        out = Slot(x.label, x.text if x.text == y.text else None, sorted({*x.pages, *y.pages})[:ENOUGH])
        todo.append((out, x, y))
        return out

    top = joined(a, b)
    while todo:
        out, a, b = todo.pop()
        if [c.label for c in a.children] == [c.label for c in b.children]:
            out.children = [joined(x, y) for x, y in zip(a.children, b.children, strict=True)]
            continue
        # Children that are the same in both stay together; tree matching aligns what lies between.
        names = [[(c.label, c.text) for c in side.children] for side in (a, b)]
        i = j = 0
        for i_next, j_next, size in SequenceMatcher(None, *names, autojunk=False).get_matching_blocks():
            out.children += _aligned(a.children[i:i_next], b.children[j:j_next], joined)
            i, j = i_next + size, j_next + size
            out.children += [joined(x, y) for x, y in zip(a.children[i_next:i], b.children[j_next:j], strict=True)]
    return top


def _packed(slot: Slot) -> list:
    """Parents before their children, each with the number of these."""
    rows, todo = [], [slot]
    while todo:
        one = todo.pop()
        rows.append([one.label, one.text, one.pages, len(one.children)])
        todo += reversed(one.children)
    return rows


def _unpacked(rows: list) -> Slot:
    done: list[Slot] = []
    for label, text, pages, n in reversed(rows):
        done.append(Slot(label, text, pages, [done.pop() for _ in range(n)]))
    return done[0]


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One partial template per host of each batch."""
    for batch in batches:
        known: dict[str, Slot] = {}
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            own = slots_of(parse(page), zlib.crc32(page.encode()))
            known[host] = merged(known[host], own) if host in known else own
        rows = [list(known), [json.dumps(_packed(s)) for s in known.values()]]
        yield pa.RecordBatch.from_arrays([pa.array(r, pa.string()) for r in rows], names=["host", "template"])


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    template = None
    for text in rows["template"]:
        one = _unpacked(json.loads(text))
        template = merged(template, one) if template else one
    return pd.DataFrame({"host": [rows["host"].iloc[0]], "template": [json.dumps(_packed(template))]})


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, path, text, page) of elements that share a slot; text and page are checksums."""
    for batch in batches:
        rows = set()
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            mark, todo = zlib.crc32(page.encode()), [(0, parse(page), False)]
            while todo:
                above, element, in_row = todo.pop()
                path = below(above, element.label)
                if (in_row or element.tag in REPEATED) and (text := own_text(element)):
                    rows.add((host, path, zlib.crc32(text.encode()), mark))
                children = [e for e in element.parts if isinstance(e, Element) and not e.skipped]
                labels = [None, *(e.label for e in children), None]
                todo += [(path, e, e.label in (labels[k], labels[k + 2])) for k, e in enumerate(children)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(arrays, names=["host", "path", "text", "page"])


@lru_cache(maxsize=256)
def fixed_parts(template: str, recurring: str | None = None) -> set[tuple[int, int]]:
    """(path, checksum of the text) of the elements that enough pages share."""
    out = {(r["path"], r["text"]) for r in json.loads(recurring or "[]")}
    todo = [(0, _unpacked(json.loads(template)))]
    while todo:
        above, slot = todo.pop()
        path = below(above, slot.label)
        if slot.text and len(slot.pages) >= ENOUGH:
            out.add((path, slot.text))
        todo += [(path, c) for c in slot.children]
    return out


def main_text(page: str, fixed: set[tuple[int, int]]) -> str:
    """What is left of the page after its template: text in article and main elements, unless there is far more around them."""
    blocks: list[str] = []
    inside: list[str] = []

    def entered(element: Element, above: int, article: bool) -> tuple[Iterator, int, bool, bool, list[str]]:
        path = below(above, element.label)
        article = article or element.tag in ("article", "main")
        # An article's headings and paragraphs are content even where copies of it fill a host.
        template = (
            bool(fixed)
            and not (article and element.tag in PROSE)
            and (path, zlib.crc32(own_text(element).encode())) in fixed
        )
        return iter(element.parts), path, article, template, []

    stack = [entered(parse(page), 0, False)]
    while stack:
        parts, path, article, template, piece = stack[-1]
        part = next(parts, stack)
        if isinstance(part, str):
            piece.append(part)
            continue
        text = "" if template else SPACE.sub(" ", html.unescape("".join(piece))).strip(" ")
        piece.clear()
        if text:
            (inside if article else blocks).append(text)
        if part is stack:
            stack.pop()
        elif isinstance(part, Element) and not part.skipped:
            stack.append(entered(part, path, article))
    around = sum(len(b) for b in blocks if len(b) >= LONG_BLOCK)
    return " ".join(inside if inside and around <= 2 * sum(map(len, inside)) else blocks)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        columns = [batch.column(c).to_pylist() for c in ("template", "recurring", "html")]
        for template, recurring, page in zip(*columns, strict=True):
            texts.append(main_text(page or "", fixed_parts(template, recurring) if template else set()))
        sizes = [len(t) for t in texts]
        columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of `pages` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space in page order. Null and empty pages have an
    empty text. Pages without a host are aligned with each other. Repeated pages count
    once towards the template and each get the same text.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).withColumn("host", host_of(F.col("url")))
    partial = pages.where("html != ''").select("host", "html").mapInArrow(_learn, "host string, template string")
    schema = "host string, template string"
    partial = partial.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(64)).alias("part")).applyInPandas(
        lambda rows: _merge(rows[["host", "template"]]), schema
    )
    templates = partial.groupBy("host").applyInPandas(_merge, schema)
    items = pages.where("html != ''").select("host", "html").mapInArrow(_repeated, "host string, path long, text long, page long")
    items = items.distinct().groupBy("host", "path", "text").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= ENOUGH)
    recurring = items.groupBy("host").agg(F.to_json(F.collect_list(F.struct("path", "text"))).alias("recurring"))
    return pages.join(templates.join(recurring, "host", "left"), "host", "left").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long"
    )
