"""Main text of web pages, from containers that the pages of a host agree on.

Every page scores its containers (articles, sections, table cells and the like) by the text
that stands directly in them.  The best one's path, its chain of tags and classes with
numbers left out, gets the page's vote.  Pages of one host come from few templates, so the
host's winning paths are where its main texts are, and every page is read again from the one
that holds its own.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import by_batch, broadcast_if_small, durable
from .urls import host_and_path
from .words import slices

CONTAINERS = frozenset("html body main article section div td center".split())
#: Elements that start and end a block of text; other ones stand within a line.
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr th caption figure "
    "figcaption details summary address hr title".split())
#: Elements whose content is never part of the main text.
LEFT_OUT = frozenset(
    "head nav aside footer header form menu dialog button select option label input noscript "
    "iframe object svg canvas template audio video map".split())
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies discussion disqus feedback footer form header login masthead menu modal "
    "nav navbar navigation newsletter notice notification pagination pager popup promo promotion "
    "recommended related replies reply respond search share sharing sidebar signup skip social "
    "sponsor sponsored subscribe tags toc toolbar widget".split())

#: Names that tell which surroundings a page has, such as ``has-sidebar``; they mark none themselves.
LAYOUT_NAME = re.compile(r"(?:has|no|with|without)[-_]")
#: What may stand in a head; anything else ends it.
HEAD_CONTENT = frozenset("title meta link base basefont bgsound noscript template object".split())
_CELLS, _ROWS = frozenset("td th".split()), frozenset("tr thead tbody tfoot".split())
#: Start tags that end an element whose own closing tag may be omitted, unless within one of the others.
ENDED_BY = {
    "p": (BLOCKS | frozenset("nav aside footer header form menu dialog".split()), frozenset(["button", "object"])),
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())),
    "dt": (frozenset("dt dd".split()), frozenset(["dl"])), "dd": (frozenset("dt dd".split()), frozenset(["dl"])),
    "td": (_CELLS | _ROWS, frozenset(["table"])), "th": (_CELLS | _ROWS, frozenset(["table"])),
    "tr": (_ROWS, frozenset(["table"])),
    **{tag: (_ROWS - {"tr"}, frozenset(["table"])) for tag in ("thead", "tbody", "tfoot")},
    "option": (frozenset("option optgroup".split()), frozenset()),
}
_VOID = frozenset("hr input".split())
#: Closing tags within a table's cell end nothing outside the table, save for the table's own parts.
_CELL_WALLS, _TABLE_PARTS = _CELLS | {"table", "caption"}, _ROWS | _CELLS | {"table", "body", "html"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|xmp)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_SPACE = re.compile(r"\s+")
#: Share of a host's votes that makes a path one of its templates'.
LEAST_VOTES = 0.05
#: Share of the text in a page's own best container that an agreed path has to hold.
LEAST_SHARE = 0.25
_FORM = re.compile(r"<form\b", re.IGNORECASE)


@dataclass
class _Container:
    path: str
    around: _Container | None = None
    blocks: list[str] = field(default_factory=list)
    own: int = 0  # characters of text that stand in it, in no container within, less those of links
    whole: int = 0  # the same with the containers within

    def in_article(self) -> bool:
        """Whether an ``article`` element is somewhere around it."""
        return any(step.split(".")[0] == "article" for step in self.path.split("/")[:-1])


def _step(tag: str, attributes: str) -> tuple[str, bool]:
    """A container's part of a path, and whether its names mark it as surroundings."""
    if not attributes:
        return tag, False
    names, aside = [], False
    for kind, *values in _NAMES.findall(attributes):
        value = "".join(values).lower()
        aside |= any(not SURROUNDINGS.isdisjoint(re.split(r"[^a-z]+", name)) for name in value.split()
                     if not LAYOUT_NAME.match(name))
        if kind.lower() == "class":
            names = sorted(re.sub(r"\d+", "0", value).split())
    return ".".join([tag, *names]), aside


def containers(page: str) -> list[_Container]:
    """All containers of a page in order, each with the blocks of text anywhere within it.

    Forms are left out unless they hold most of the page's text, as where one is the frame around
    everything.  Where the names of surroundings leave nothing, as when they also name that frame,
    only the tags tell what to leave out.
    """
    has_form = _FORM.search(page) is not None
    for by_name in (True, False):
        found = _read(page, by_name)
        if has_form:
            with_forms = _read(page, by_name, forms=True)
            if _size(with_forms[:1]) > 2 * _size(found[:1]):
                found = with_forms
        if found[0].blocks:
            break
    return found


def _size(found: list[_Container]) -> int:
    return sum(len(block) for container in found for block in container.blocks)


class _LeftOut:
    """An element that is left out, up to where it ends, with or without its own closing tag."""

    def __init__(self, tag: str, around: list[str]) -> None:
        self.tag, self.around = tag, around
        self.within: list[str] = []  # open elements in it

    def ends_before(self, tag: str, closing: bool) -> bool:
        """Take in the next tag, or tell that the element has ended before it."""
        if closing:
            if tag in self.within:
                while self.within.pop() != tag:
                    pass
                return False
            walled = not _CELL_WALLS.isdisjoint([self.tag, *self.within]) and tag not in _TABLE_PARTS
            return tag in self.around and not walled
        if self.tag == "head":
            if not self.within and tag not in HEAD_CONTENT:
                return True
        elif self.tag in ENDED_BY:
            by, unless = ENDED_BY[self.tag]
            if tag in by and unless.isdisjoint(self.within):
                return True
        if (tag in BLOCKS or tag in LEFT_OUT) and tag not in _VOID:
            self.within.append(tag)
        return False


def _read(page: str, by_name: bool, forms: bool = False) -> list[_Container]:
    top = _Container("")
    found, stack = [top], [top]
    around: list[str] = []  # open blocks
    left_out: _LeftOut | None = None
    line: list[str] = []
    links = linked = at = 0

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            stack[-1].own += len(text) - 2 * linked
            for container in stack:
                container.whole += len(text) - 2 * linked
                container.blocks.append(text)
        linked = 0

    for token in _TOKEN.finditer(page):
        if left_out and left_out.tag == "head" and not left_out.within and page[at:token.start()].strip():
            left_out = None
        if not left_out and token.start() > at:
            line.append(page[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        closing = bool(token["end"])
        if left_out:
            if closing and tag == left_out.tag and tag not in left_out.within:
                left_out = None
                continue
            if not left_out.ends_before(tag, closing):
                continue
            left_out = None
        if tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            line.append(" ")
        if tag in BLOCKS or tag in LEFT_OUT:
            end_block()
            if not closing and around and around[-1] == "p":
                around.pop()
            if closing and tag in around:
                while around.pop() != tag:
                    pass
        if tag in CONTAINERS and closing:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].path.rpartition("/")[2].split(".")[0] == tag:
                    del stack[k:]
                    break
        elif not closing:
            name, aside = _step(tag, token["attributes"])
            aside &= by_name and tag in BLOCKS and tag not in ("html", "body", "hr")
            headline = tag == "header" and "article" in around
            if aside or tag in LEFT_OUT and tag != "input" and not headline and not (forms and tag == "form"):
                left_out = _LeftOut(tag, around)
                continue
            if tag in BLOCKS and tag not in _VOID and not (around and around[-1] == tag and tag in ENDED_BY):
                around.append(tag)
            if tag in CONTAINERS:
                stack.append(_Container(f"{stack[-1].path}/{name}", stack[-1]))
                found.append(stack[-1])
    if not left_out or left_out.tag == "head" and not left_out.within:
        line.append(page[at:])
    end_block()
    return found


def _best(found: list[_Container]) -> _Container:
    """The container of the main text.

    It starts from the one with the most text of its own that is not links, the first of equals.
    Where that is only a part, inside an ``article`` or with less than half of the text of what is
    around it, the article is spread over several containers, and the one around them is taken.
    """
    best = max(found, key=lambda c: c.own)
    while best.around and (best.in_article() or 2 * best.whole < best.around.whole):
        best = best.around
    return best


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            best = [_best(containers(page or "")) for page in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("host"), pa.array([c.path for c in best]),
                 pa.array([max(0, c.whole) for c in best], pa.int64())],
                ["host", "container", "characters"])


def main_text(page: str, agreed: list[str]) -> tuple[str, str]:
    """Blocks of the page's containers at one of the agreed paths, and that path.

    It is the first path that holds at least ``LEAST_SHARE`` of the text in the page's own best
    container.  Where none does, the page has another template and is read from its own best.
    """
    found = containers(page)
    best = _best(found)
    chosen, path = [best], best.path
    for agreed_path in agreed:
        there = [c for c in found if c.path == agreed_path and c.blocks]
        if there and _size(there) >= LEAST_SHARE * _size([best]):
            chosen, path = there, agreed_path
            break
    if not best.blocks and agreed:
        path = agreed[0]
    return "\n".join(block for container in chosen for block in container.blocks), path


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            read = [main_text(page or "", agreed or []) for page, agreed in
                    zip(part.column("html").to_pylist(), part.column("containers").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array([text for text, _ in read], pa.string()),
                 pa.array([len(text) for text, _ in read], pa.int64()),
                 pa.array([path for _, path in read], pa.string())],
                ["page_id", "url", "text", "n_chars", "container"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The article of every page, without what surrounds it.

    Menus, page headers, footers, sidebars, notices, adverts, forms, comments, scripts and styles are
    left out; an article's own header, with its headline and byline, stays.  Character references are decoded, white space within a block becomes one space,
    and blocks are joined in page order by a line break.  Returns for each row ``page_id``,
    ``url``, ``text`` (empty for null and empty pages), ``n_chars`` and ``container``, the path
    that the text was read from.  A host's pages agree on the path with most votes, then most text,
    then first in order, and on every other one with a twentieth of the votes.  Pages without a host
    vote together.  A page that has little or nothing at its host's paths is read from its own best
    container.
    """
    host, _ = host_and_path(F.col("url").cast("string"))
    pages = pages.select("page_id", "url", F.col("html").cast("string"), host.alias("host"))
    votes = durable(
        pages.select("host", "html").transform(by_batch, _votes, "host string, container string, characters long")
        .where("characters > 0")
        .groupBy("host", "container").agg(F.count("*").alias("votes"), F.sum("characters").alias("characters")))
    order = F.struct((-F.col("votes")).alias("votes"), (-F.col("characters")).alias("characters"), "container")
    hosts = durable(votes.groupBy("host").agg(F.sum("votes").alias("all_votes"), F.min(order).alias("most")))
    agreed = (votes.join(broadcast_if_small(hosts), "host")
              .where((F.col("votes") >= LEAST_VOTES * F.col("all_votes"))
                     | (F.col("container") == F.col("most.container")))
              .groupBy("host").agg(F.sort_array(F.collect_list(order)).alias("best"))
              .select("host", F.col("best.container").alias("containers")))
    return (pages.join(broadcast_if_small(durable(agreed)), "host", "left")
            .select("page_id", "url", "html", "containers")
            .transform(by_batch, _extract, pages.select("page_id", "url").schema.simpleString()[7:-1].replace(":", " ")
                        + ", text string, n_chars long, container string"))
