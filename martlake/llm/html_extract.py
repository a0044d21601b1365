"""Main text of web pages: the best-scoring contiguous run of words and tags.

Each word scores one point and each tag costs some. What a tag costs is learned from pages that
mark their main text with an ``article`` or ``main`` element: tags that mostly stand outside it are
dear, tags of running text are free. A linear scan then finds the run of tokens with the highest
sum. Elements that never hold main text (menus, forms, adverts, reader comments, …) are left out
beforehand, by their names and by the words in their class and id; the latter only if they hold no
``article`` or ``main``. Elements without an end tag end where HTML ends them.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs of a tag: the most that is learned, and that of a tag which no labelled page has.
HIGHEST_COST = 3.0
UNKNOWN_COST = 1.0
# All names outside STANDARD_TAGS, of which there is no end, share one learned cost.
OTHER_TAGS = ""

CONTENT_TAGS = frozenset(["article", "main"])
SKIPPED_TAGS = frozenset(
    "title nav header footer aside form button select textarea noscript template iframe "
    "object svg canvas audio video dialog menu".split())
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header footer sidebar comment comments disqus cookie cookies consent "
    "notice notices notification popup modal newsletter subscribe share sharing social related "
    "login signup".split())
# A class or id that begins so tells of something else than the element itself: has-sidebar.
ABOUT_OTHERS = frozenset("has no not with without".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 "
    "h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())

STANDARD_TAGS = BLOCK_TAGS | SKIPPED_TAGS | VOID_TAGS | CONTENT_TAGS | frozenset(
    "a abbr acronym applet b basefont bdi bdo bgsound big blink caption center cite code colgroup "
    "data datalist del dfn dir em font frame frameset head hgroup i image ins isindex kbd keygen "
    "label legend listing map mark marquee math meter multicol nextid nobr noembed noframes "
    "optgroup option output param picture plaintext progress q rb rp rt rtc ruby s samp script "
    "search selectedcontent slot small spacer span strike strong style sub sup time tt u var "
    "xmp".split())

HEADINGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])
# Open elements that a start tag ends, if none of the barriers was opened since.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "h1": ("h1",),
            "option": ("option",), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("caption", "colgroup", "tr")} | dict.fromkeys(
                ("thead", "tbody", "tfoot"), ("caption", "colgroup", "thead", "tbody", "tfoot"))
TABLE_PARTS = frozenset("caption colgroup thead tbody tfoot tr td th".split())
CELLS = frozenset("table td th caption template object button".split())
# End tags of other elements leave open what was begun within them.
BLOCKS = BLOCK_TAGS | SKIPPED_TAGS - frozenset(
    "title button select textarea noscript template iframe object svg canvas audio video".split())
ENDS_PARAGRAPH = BLOCKS - TABLE_PARTS
SECTIONS = (BLOCKS | CELLS) - {"address", "div", "p"}
# Where an open element has the place of the last table, of CELLS and of SECTIONS.
TABLE, CELL, SECTION = 2, 3, 4

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style)\b.*?(?:</(?P=raw)[^>]*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[a-z/!?][^>]*(?:>|\Z)""", re.I | re.S | re.X)
_NAME_PARTS = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# A tag (name, closing) or a piece of text between tags.
Token = tuple[str, bool] | str


def _is_named_skipped(attributes: str) -> bool:
    """Whether a class, id or role names something that never holds main text."""
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            parts = [part.lower() for part in _NAME_PARTS.split(name) if part]
            if parts and parts[0] not in ABOUT_OTHERS and not SKIPPED_NAMES.isdisjoint(parts):
                return True
    return False


def element_ends(tags: list[tuple[str, bool]]) -> list[int]:
    """For each start tag, the number of the tag at which its element ends, as HTML has it.

    That is its own end tag, or the tag that ends it implicitly; ``len(tags)`` if none does.
    """
    ends = [len(tags)] * len(tags)
    # Open elements: number, name, and the places of the last table, cell and section up to here.
    stack: list[tuple[int, str, int, int, int]] = []
    places: dict[str, list[int]] = {}  # of the open elements of a name in the stack

    def end(name: str, barrier: int, at: int) -> bool:
        """End the last open ``name`` and all within it, unless a barrier was opened in it."""
        if not places.get(name) or stack and stack[-1][barrier] > places[name][-1]:
            return False
        place = places[name][-1]
        while len(stack) > place:
            number, inner, *_ = stack.pop()
            if places[inner] and places[inner][-1] == len(stack):  # else ended before
                places[inner].pop()
                ends[number] = at
        return True

    for at, (tag, closing) in enumerate(tags):
        if tag in ("html", "body"):  # open to the end of the page, whatever their tags say
            continue
        name = "h1" if tag in HEADINGS else tag  # any heading's end tag ends any heading
        within = TABLE if name in TABLE_PARTS or name == "table" else CELL
        if closing and (name in BLOCKS or name in CELLS or name in SKIPPED_TAGS):
            end(name, within, at)
        elif closing or name == "a":
            if places.get(name) and stack[-1][CELL] <= places[name][-1]:
                ends[stack[places[name].pop()][0]] = at
        if closing:
            continue
        if name in ENDS_PARAGRAPH:
            end("p", CELL, at)
        for other in ENDED_BY.get(name, ()):
            end(other, TABLE if name in TABLE_PARTS else SECTION, at)
        if tag not in VOID_TAGS:
            place = len(stack)
            _, _, table, cell, section = stack[-1] if stack else (0, "", -1, -1, -1)
            stack.append((at, name, place if name == "table" else table,
                          place if name in CELLS else cell, place if name in SECTIONS else section))
            places.setdefault(name, []).append(place)
    return ends


def page_tokens(page: str) -> Iterator[Token]:
    """Tags and texts of a page in order, without the elements that never hold main text."""
    markup = list(_MARKUP.finditer(page))
    tags = [(m["tag"].lower(), bool(m["close"])) for m in markup if m["tag"]]
    ends = element_ends(tags)
    content = [k for k, (tag, closing) in enumerate(tags) if tag in CONTENT_TAGS and not closing]
    at, number = 0, -1
    skipped, until = "", -1  # the element being skipped and the number of the tag that ends it
    for found in markup:
        if until < 0 and found.start() > at:
            yield page[at:found.start()]
        at = found.end()
        if not found["tag"]:
            continue
        number += 1
        tag, closing = tags[number]
        if until >= 0:
            if number < until:
                continue
            until = -1
            if closing and tag == skipped:
                continue
        if not closing and tag not in VOID_TAGS:
            inner = bisect_right(content, number)
            if tag in SKIPPED_TAGS or (
                    found["attributes"] and tag not in CONTENT_TAGS and tag not in ("html", "body")
                    and _is_named_skipped(found["attributes"])
                    and not (inner < len(content) and content[inner] < ends[number])):
                skipped, until = tag, ends[number]
                continue
        yield tag, closing
    if until < 0 and at < len(page):
        yield page[at:]


def tag_places(page: str) -> Counter[tuple[str, bool]]:
    """How often each tag stands inside and outside the page's marked main text, if it has one."""
    places: Counter[tuple[str, bool]] = Counter()
    depth = marked = 0
    for token in page_tokens(page):
        if isinstance(token, str):
            continue
        tag, closing = token
        if tag in CONTENT_TAGS:
            depth = max(0, depth + (-1 if closing else 1))
            marked = 1
        else:
            places[tag if tag in STANDARD_TAGS else OTHER_TAGS, depth > 0] += 1
    return places if marked else Counter()


def learn_tag_costs(pages: DataFrame) -> dict[str, float]:
    """Cost of each standard tag and of all others, from the pages that mark their main text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[tuple[str, bool]] = Counter()
        for batch in batches:
            for page in batch.column("html"):
                total.update(tag_places(page.as_py() or ""))
        yield pa.RecordBatch.from_arrays(
            [pa.array([t for t, _ in total], pa.string()), pa.array([i for _, i in total], pa.bool_()),
             pa.array(list(total.values()), pa.int64())], names=["tag", "inside", "n"])

    rows = pages.select("html").mapInArrow(count, "tag string, inside boolean, n bigint") \
        .groupBy("tag").agg(F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
                            F.sum("n").alias("n")).collect()
    return {r.tag: min(HIGHEST_COST, max(0.0, math.log((r.n - r.inside + 1) / (r.inside + 1))))
            for r in rows}


def main_text(page: str, costs: dict[str, float]) -> str:
    """Blocks of the best-scoring run of tokens, one a line."""
    blocks: list[list[str]] = [[]]
    total = best = 0.0
    start = first = last = 0  # blocks: where the present run began, and the best run's ends
    for token in page_tokens(page):
        if isinstance(token, str):
            words = len(token.split())
            if words and total <= 0:
                total, start = 0.0, len(blocks) - 1
            total += words
            blocks[-1].append(token)
            if words and total > best:
                best, first, last = total, start, len(blocks)
        else:
            total -= costs.get(token[0] if token[0] in STANDARD_TAGS else OTHER_TAGS,
                               UNKNOWN_COST if token[0] not in CONTENT_TAGS else 0.0)
            if token[0] in BLOCK_TAGS:
                blocks.append([])
            elif token[0] == "br":
                blocks[-1].append(" ")
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks[first:last])
    return "\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, costs: dict[str, float] | None = None) -> DataFrame:
    """(page_id, url, text) of every page; ``costs`` are learned from the same pages by default.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line ends. A null or empty page, or one without words, has an empty text. Repeated
    rows are each extracted; other columns are ignored.
    """
    costs = learn_tag_costs(pages) if costs is None else costs

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "", costs) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                names=["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(
        extract, f"page_id {id_type}, url string, text string")
