"""Main text of web pages: page furniture goes by its markup and by how often a site repeats it."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A subtree is part of a site's template if it stands on so many of its pages with different texts.
TEMPLATE_PAGES = 10

#: A comment, declaration or tag, as browsers read them: quotes only hold a ``>`` behind an equals sign,
#: and what never ends runs to the end of the page.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
ATTRIBUTE = re.compile(r"""(class|id|role|hidden|aria-hidden)(?=[\s=/]|$)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements below so many others are no template part of their own.
DEEPEST = 256

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that run on within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks of running text. They close an open paragraph and never count as template.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre figcaption caption td th tr tbody thead table".split())
#: Elements that never hold main text; a header belongs to it only inside an article.
FURNITURE = RAW | frozenset("nav footer aside form noscript template svg canvas object button select dialog menu head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("article main section div aside nav header footer form body ul ol dl table blockquote td th".split())

#: Words in class and id names, or in roles, that mark page furniture.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|overlay|newsletter|subscribe|"
    r"subscription|share|sharing|social|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|disqus|respond|replies|"
    r"related|recommended|recommendations|login|signup|search|pagination|pager|complementary|contentinfo|alert|alertdialog)(?:$|[\s_-])", re.I)
#: Those of them that a chapter of an article can be about.
SUBJECTS = re.compile(r"(?<![a-z0-9])(?:notices?|sharing|menu|navigation|respond|replies|related|search|alert|subscription|login)(?![a-z0-9])", re.I)
READERS = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.I)
HEADERS = re.compile(r"(?:^|[\s_-])(?:header|page-header|site-header)(?:$|[\s_-])", re.I)
#: Names that tell how a page is laid out, not what an element holds.
LAYOUT = re.compile(r"(?<![a-z0-9])(?:(?:has|no|with|without)[_-][\w-]+|comments?[_-](?:open|closed))", re.I)
COMMENTS = re.compile(r"comment|disqus|respond|replies", re.I)


@dataclass
class Element:
    tag: str
    drops: bool
    in_article: bool
    first_block: int
    always_drops: bool = False
    is_named: bool = False
    #: Hashes of the texts and elements inside, in order.
    parts: list[bytes] = field(default_factory=list)
    #: Text in paragraphs that stood before the element in its page.
    prose: int = 0
    #: For an outermost article, the containers inside.
    boxes: list[Box] = field(default_factory=list)
    #: The stretch of text of an article or of an element that goes by its name, if it is one.
    stretch: Stretch | None = None


@dataclass
class Box:
    """A container's hash, its blocks, and how much text in paragraphs stood before it and up to its end."""
    number: int
    blocks: list[Block]
    start: int
    end: int


@dataclass
class Stretch:
    """Where an element begins in its page, and how much text stood before it and up to its end: all but links in elements named like furniture, and all outside links."""
    at: int
    tag: str
    is_named: bool
    is_comments: bool
    start: tuple[int, int]
    end: tuple[int, int] = (0, 0)
    #: Whether its name can be the subject of a chapter, and whether it has a heading and text in paragraphs.
    is_subject: bool = False
    is_chapter: bool = False

    def holds(self, other: Stretch) -> bool:
        return self.start[0] <= other.start[0] and other.end[0] <= self.end[0]


@dataclass
class Block:
    text: list[str]
    in_article: bool
    #: Length of its text outside links.
    running: int = 0
    #: Hashes of the containers around the block, filled in as they close.
    inside: list[int] = field(default_factory=list)


def _is_named_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether class, id or role mark an element as furniture."""
    if tag in ("html", "body") or tag in ARTICLE and "comment" not in attributes.lower():
        return False
    for match in ATTRIBUTE.finditer(attributes) if attributes.strip() else ():
        value = match[2] or match[3] or match[4] or ""
        if in_article and match[1].lower() == "id":  # a link target, which tells nothing but for reader comments
            if READERS.search(value):
                return True
        elif match[1].lower() in ("class", "id", "role") and (MARKED.search(value) and MARKED.search(LAYOUT.sub("", value)) or not in_article and HEADERS.search(value)):
            return True
    return False


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is furniture whatever it holds."""
    if tag in FURNITURE or tag == "header" and not in_article:
        return True
    if tag in ("html", "body", *ARTICLE):
        return False
    return any(match[1].lower() == "hidden" or match[1].lower() == "aria-hidden" and (match[2] or match[3] or match[4] or "").lower() == "true"
               for match in (ATTRIBUTE.finditer(attributes) if attributes.strip() else ()))


def _main_parts(stretches: list[Stretch], total: int) -> frozenset[int]:
    """Where elements begin that are named like furniture but hold the page's article or most of its running text.

    The longest article is the page's. Links are no running text. Reader comments are never the main
    part, however long, unless they hold the article.
    """
    named = [s for s in stretches if s.is_named]
    comments = [s for s in named if s.is_comments]
    articles = [s for s in stretches if s.tag in ARTICLE and not s.is_named and s.end[0] > s.start[0]]
    articles = [s for s in articles if s.tag == "article"] or articles
    own = [s for s in articles if not any(c.holds(s) for c in comments)] or articles
    page = Stretch(0, "", False, False, (0, 0), (total, total))
    main = max(own, key=lambda s: s.end[0] - s.start[0], default=page)
    size, reached = main.end[0] - main.start[0], 0
    for part in comments:
        if main.holds(part) and not part.holds(main) and part.start[0] >= reached:
            size -= part.end[0] - part.start[0]
            reached = part.end[0]
    return frozenset(s.at for s in named if s.is_chapter or main is not page and s.holds(main)
                     or not s.is_comments and main.holds(s) and 2 * (s.end[1] - s.start[1]) > size)


def page_blocks(page: str, main_parts: frozenset[int] = frozenset()) -> list[Block]:
    """The blocks of text of a page that its markup doesn't mark as furniture, in page order.

    Elements that begin at ``main_parts`` stay whatever their name.
    """
    root = Element("", False, False, 0)
    stack, blocks, dropped = [root], [Block([], False)], 0
    at = always_dropped = named_open = links = length = running = prose = 0
    is_open, last_heading = Counter(), -1
    stretches: list[Stretch] = []

    def close(until: int) -> None:
        nonlocal dropped, always_dropped, named_open, links
        while len(stack) > until:
            element = stack.pop()
            is_open[element.tag] -= 1
            dropped -= element.drops
            always_dropped -= element.always_drops
            named_open -= element.is_named
            links -= element.tag == "a"
            if element.stretch:
                element.stretch.end = (length, running)
                element.stretch.is_chapter = element.in_article and element.stretch.is_subject and last_heading >= element.stretch.at and prose > element.prose
            digest = blake2b(b"".join([element.tag.encode("utf-8", "replace"), b">", *element.parts]), digest_size=8).digest()
            stack[-1].parts.append(digest)
            if len(stack) <= DEEPEST and element.tag in CONTAINERS and element.tag not in TEXT_BLOCKS and not element.drops and element.tag not in ("body", *ARTICLE):
                own = [b for b in blocks[element.first_block:] if b.text]
                box = Box(int.from_bytes(digest, "little", signed=True), own, element.prose, prose)
                article = next((e for e in stack if e.tag in ARTICLE), None) if element.in_article else None
                if article:
                    article.boxes.append(box)
                else:
                    mark(box)
            # What stands between the paragraphs of an article belongs to it, however often it recurs.
            for box in element.boxes:
                if box.start == element.prose or box.end == prose:
                    mark(box)

    def mark(box: Box) -> None:
        if box.blocks and not (len(box.blocks) == 1 and box.blocks[0].inside):  # a wrapper says no more than what it wraps
            for block in box.blocks:
                block.inside.append(box.number)

    def new_block() -> None:
        if blocks[-1].text:
            blocks.append(Block([], stack[-1].in_article))
        else:
            blocks[-1].in_article = stack[-1].in_article

    def add(text: str) -> None:
        nonlocal length, running, prose
        if text and not always_dropped:
            size = len(text.strip())
            length += 0 if links and named_open else size
            running += 0 if links else size
            prose += size if is_open["p"] and not links else 0
            if size:
                stack[-1].parts.append(blake2b(" ".join(text.split()).encode("utf-8", "replace"), digest_size=8).digest())
        if text and not dropped:
            blocks[-1].text.append(html.unescape(text))
            blocks[-1].running += 0 if links else len(text.strip())

    match = TOKEN.search(page)
    while match:
        add(page[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if tag and match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0) if is_open[tag] else 0
            if depth:
                close(depth)
            if tag not in INLINE:
                new_block()
        elif tag in VOID:
            if tag not in INLINE:
                new_block()
        elif tag:
            if tag not in INLINE:
                scope = next((i for i in range(len(stack) - 1, -1, -1) if stack[i].tag in CONTAINERS or not i), 0)
                ends = SIBLINGS.get(tag, {"p"} if tag != "span" else set())
                open_at = next((i for i in range(scope if scope and stack[scope].tag in ends else scope + 1, len(stack)) if stack[i].tag in ends), 0)
                if open_at:
                    close(open_at)
            in_article = stack[-1].in_article or tag in ARTICLE
            always = _is_furniture(tag, match[3], stack[-1].in_article)
            named = not always and _is_named_furniture(tag, match[3], stack[-1].in_article)
            drops = always or named and match.start() not in main_parts
            stretch = None
            if (named or tag in ARTICLE) and not always_dropped:
                stretch = Stretch(match.start(), tag, named, named and bool(COMMENTS.search(match[3])), (length, running),
                                  is_subject=named and bool(SUBJECTS.search(match[3])) and not MARKED.search(SUBJECTS.sub("", match[3])))
                stretches.append(stretch)
            stack.append(Element(tag, drops, in_article, len(blocks) - (not blocks[-1].text), always, named, prose=prose, stretch=stretch))
            is_open[tag] += 1
            last_heading = match.start() if tag in HEADINGS else last_heading
            dropped += drops
            always_dropped += always
            named_open += named
            links += tag == "a"
            if tag not in INLINE:
                new_block()
            if tag in RAW:
                end = re.compile(f"</{re.escape(tag)}[\\s/>]", re.I).search(page, at)
                at = end.start() if end else len(page)
        match = TOKEN.search(page, at)
    add(page[at:])
    close(1)
    if not main_parts and (kept := _main_parts(stretches, length)):
        return page_blocks(page, kept)
    found = [block for block in blocks if "".join(block.text).strip()]
    own = [b for b in found if b.in_article]
    return own if own and 2 * sum(b.running for b in own) >= sum(b.running for b in found) else found


BLOCKS = "array<struct<text: string, inside: array<bigint>>>"


def _blocks(column: pa.Array) -> pa.Array:
    pages = [[{"text": " ".join("".join(b.text).split()), "inside": b.inside} for b in page_blocks(page or "")] for page in column.to_pylist()]
    return pa.array(pages, pa.list_(pa.struct([("text", pa.string()), ("inside", pa.list_(pa.int64()))])))


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """One row per page: page_id, url and ``text``, the page's main text.

    If a page marks articles that hold at least half of its running text, only those count, else its
    whole body. Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and reader comments go by element, class, id or role;
    an element that holds the article or most of the running text stays whatever its class, id or role.
    So does a chapter of an article, with heading and paragraphs, that is about menus, say. Then every
    container that stands on at least ``template_pages`` pages of its host goes as part of the site's
    template; running text alone never does, nor what stands between the paragraphs of an article. Pages of a host with the same text count as one,
    so that copies of a page don't make its text a template.

    Very long pages take time in proportion to their length. A null or empty page has an empty text. A page without a host has no template. Repeated rows
    stay. Other columns are not read.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    read = pages.select("page_id", "url", F.when(host != "", F.xxhash64(host)).alias("site"), F.arrow_udf(_blocks, BLOCKS)("html").alias("blocks"))
    read = read.withColumn("page", F.xxhash64(F.array_join("blocks.text", " ")))

    # a large site can have many template parts, so each page gets only its own
    parts = read.where("site is not null").select("site", "page", F.explode(F.array_distinct(F.flatten("blocks.inside"))).alias("part")).distinct()
    common = parts.groupBy("site", "part").agg(F.count("*").alias("n")).where(F.col("n") >= template_pages).drop("n")
    templates = parts.join(common, ["site", "part"]).groupBy("site", "page").agg(F.collect_list("part").alias("template"))

    def stays(block: Column) -> Column:
        return F.col("template").isNull() | ~F.arrays_overlap(block["inside"], F.col("template"))
    text = F.array_join(F.transform(F.filter("blocks", stays), lambda b: b["text"]), " ")
    return read.join(templates, ["site", "page"], "left").select("page_id", "url", text.alias("text"))
