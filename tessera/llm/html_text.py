"""Main text of web pages by tag-path ratios.

A page's text is read as blocks, each with its tag path from the root. Text length and
punctuation outside links are added up per tag path, smoothed over neighbouring blocks in
page order, and fused with the same figures of the section that holds the block; blocks
of paths that reach a share of the page's best are the main text. An article or main
element is one section with all that it holds, so short sections and small tables in a
long article stay; a page without either is one section as a whole.

Elements that say themselves what they are help: menus, forms, adverts, comments and the
like go, unless they hold most of the page's text, as a wrapper named after a sidebar or a
form around the whole page does. A name that only hints at such a part lowers the score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.text import map_rows

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)"
    r"((?:[^>=]|=\s*+\"[^\"]*\"|=\s*+'[^']*'|=)*+)(?:>|\Z)", re.S)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements whose text is never read; so is a header outside an article.
UNREAD = frozenset("head script style noscript template iframe object svg canvas button select option textarea audio "
                   "video noembed noframes title annotation annotation-xml nav footer aside dialog menu".split())
#: Those of them that may stand within a sentence.
EMBEDDED = frozenset("script style noscript template iframe object svg canvas button select audio video annotation "
                     "annotation-xml".split())
#: Elements that stand within a block's text, formulas included.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr math semantics mfrac mi mn mo mover "
                   "mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
                   "munderover".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Blocks of running text; their ids are anchors and say nothing about them.
TEXTS = frozenset("p li td th dt dd blockquote pre figcaption caption".split())
#: Lists and tables count as one block when they are scored.
GROUPS = frozenset("ul ol dl table".split())
#: Sections, which hold blocks that belong together.
SECTIONS = frozenset("article main section body td".split())
#: An element named here is closed by the start of any of these.
CLOSED_BY = {"p": frozenset("address article aside blockquote center details dialog div dl fieldset figcaption figure "
                            "footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()),
             "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
             "tr": frozenset({"tr", "tbody", "tfoot"}), "td": frozenset({"td", "th", "tr", "tbody", "tfoot"}),
             "th": frozenset({"td", "th", "tr", "tbody", "tfoot"})}
CLOSERS = frozenset().union(*CLOSED_BY.values())
#: Lists and tables, out of which a start tag does not close an element.
HOLDERS = frozenset("ul ol dl table article section div main aside nav blockquote body".split())
#: Words in a class, id or role that name something else than main text.
LABELS = frozenset("ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie "
                   "cookies consent gdpr notice notices alert sidebar sidebars menu menus nav navbar navigation "
                   "breadcrumb breadcrumbs pagination pager comment comments disqus related recommended share sharing "
                   "social newsletter subscribe subscription signup popup modal overlay widget masthead footer "
                   "contentinfo complementary toolbar paywall search".split())
#: Words that say where or what kind of box a labelled part is.
PLACES = frozenset("area articles bar block body bottom box buttons column container content form global group header "
                   "icons inner items left links list main message outer page panel posts primary region right secondary "
                   "section site slot text top unit wrap wrapper".split())
PUNCTUATION = re.compile(r"[.,;:!?…、。，！？]")
#: Share of the best score that a block needs.
THRESHOLD = 0.1
#: What a name that only hints at something else leaves of a score.
HINT = 0.3


def judge(tag: str, attributes: str) -> str:
    """'noise' for an element that says it is not main text, 'hint' if its name has such a word, else ''."""
    if tag == "form":
        return "noise"
    if not attributes or tag in ("html", "body", "main"):
        return ""
    if HIDDEN.search(attributes):
        return "noise"
    found = ""
    for kind, *values in NAMED.findall(attributes):
        if tag in HEADINGS or tag in TEXTS and kind.lower() == "id":
            continue
        for name in "".join(values).lower().split():
            words = set(re.findall(r"[a-z]+", name))
            if words & ({"comment", "comments"} if tag == "article" else LABELS):
                if words <= LABELS | PLACES:
                    return "noise"
                found = "hint"
    return found


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    #: Length and punctuation outside links.
    weight: int
    #: Numbers of the elements around it that say they are noise.
    noise: tuple[int, ...]
    hinted: bool


def plain(pieces: list[str]) -> str:
    return " ".join(unescape("".join(pieces)).split())


def weigh(text: str) -> int:
    return len(text) + 10 * len(PUNCTUATION.findall(text))


def blocks(html: str) -> list[Block]:
    """The page's blocks of text in page order."""
    found, text, links, path = [], [], [], []
    judged: list[str | int] = []  # for each open element '', 'hint' or, for noise, a number
    unread = 0  # elements open at and above the outermost unread element, or 0
    at = elements = open_links = 0

    def leave(k: int) -> None:
        nonlocal open_links
        open_links -= path[k:].count("a")
        del path[k:], judged[k:]

    def close() -> None:
        block = plain(text)
        if block:
            found.append(Block(tuple(x for x in path if x not in INLINE), block, max(0, weigh(block) - weigh(plain(links))),
                               tuple(x for x in judged if isinstance(x, int)), "hint" in judged))
        text.clear()
        links.clear()

    while at < len(html):
        tag = MARKUP.search(html, at)
        if not unread:
            text.append(html[at:tag.start() if tag else len(html)])
            if open_links:
                links.append(text[-1])
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        block = name not in INLINE and name not in EMBEDDED
        if not tag[1]:
            for k in range(len(path) - 1, -1, -1) if name in CLOSERS else ():
                if name in CLOSED_BY.get(path[k], ()):
                    if not unread:
                        close()
                    leave(k)
                    unread = unread if unread <= k else 0
                    break
                if path[k] in HOLDERS:
                    break
            if not unread and (block or name == "br"):
                text.append(" ") if name == "br" else close()
            if name in VOID:
                continue
            verdict = judge(name, tag[3])
            if verdict == "noise" and not block and not unread:
                close()
            elements += 1
            path.append(name)
            open_links += name == "a"
            judged.append(elements if verdict == "noise" else verdict)
            if not unread and (name in UNREAD or name == "header" and not {"article", "main"} & set(path)):
                unread = len(path)
            if name in RAW:
                end = re.compile(f"</{name}(?=[\\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
        elif name in path:
            k = len(path) - 1 - path[::-1].index(name)
            if unread and k >= unread:
                leave(k)
                continue
            if not block and any(x not in INLINE and x not in EMBEDDED for x in path[k:]):
                continue
            if not unread and (block or any(isinstance(x, int) for x in judged[k:])):
                close()
            leave(k)
            unread = 0 if k < unread else unread
    if not unread:
        close()
    return found


def in_article(block: Block) -> bool:
    return "article" in block.path or "main" in block.path


def without_noise(found: list[Block]) -> list[Block]:
    """Blocks outside elements that say they are noise.

    An element that holds most of the page's text, and of its article if there is one, is
    not noise, whatever it says.
    """
    for part in ([block for block in found if in_article(block)] or found, found):
        held = defaultdict(int)
        for block in part:
            for element in block.noise:
                held[element] += len(block.text)
        most = sum(len(block.text) for block in part) / 2
        noise = {element for block in found for element in block.noise if held[element] <= most}
        found = [block for block in found if not noise & set(block.noise)]
    return found


def section_of(path: tuple[str, ...]) -> tuple[str, ...]:
    """Path of the outermost article or main element, or else of the innermost section."""
    whole = next((k for k, tag in enumerate(path) if tag in ("article", "main")), None)
    if whole is None:
        whole = max((k for k, tag in enumerate(path) if tag in SECTIONS), default=-1)
    return path[:whole + 1]


def main_text(html: str | None) -> str:
    """The blocks of the main text, a blank line between them; empty for null, empty or contentless pages."""
    found = without_noise(blocks(html or ""))
    if not found:
        return ""
    has_article = any(map(in_article, found))
    units: list[list[Block]] = []
    paths: list[tuple[str, ...]] = []
    for block in found:
        group = next((k for k, tag in enumerate(block.path) if tag in GROUPS), None)
        path = block.path if group is None else block.path[:group + 1]
        if group is None or not paths or paths[-1] != path:
            units.append([])
            paths.append(path)
        units[-1].append(block)

    by_path, by_section = defaultdict(lambda: [0, 0]), defaultdict(int)
    sections = [section_of(path) if has_article else () for path in paths]
    for unit, path, section in zip(units, paths, sections):
        weight = sum(block.weight for block in unit)
        by_path[path][0] += weight
        by_path[path][1] += 1
        by_section[section] += weight
    ratios = [by_path[path][0] / by_path[path][1] for path in paths]
    for k in range(len(paths) - 2, -1, -1):
        if paths[k] and paths[k][-1] in HEADINGS:
            ratios[k] = max(ratios[k], ratios[k + 1])  # a heading goes with what follows it
    padded = [ratios[0], *ratios, ratios[-1]]
    # what consists of links only gains nothing from its neighbours
    smooth = [(a + 2 * b + c) / 4 if any(block.weight for block in unit) else 0
              for unit, a, b, c in zip(units, padded, padded[1:], padded[2:])]
    best, largest = max(smooth) or 1, max(by_section.values()) or 1

    kept = []
    for unit, section, score in zip(units, sections, smooth):
        share = by_section[section] / largest
        # all of a large article stays, whatever the paths of its parts
        whole = share / 2 if has_article else 0
        kept += [block.text for block in unit
                 if max(score / best * share * (HINT if block.hinted else 1), whole) >= THRESHOLD or best == 1]
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], names=["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages, {"page_id": pages["page_id"], "url": pages["url"], "html": pages["html"]},
                    f"page_id {kind}, url string, text string", run)
