"""Cuts an HTML page into flat text blocks, each with its word count, link density and place on the page."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements that do not end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output picture q "
                   "rp rt ruby s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, and elements whose text no reader of the page's text sees.
RAW = frozenset("script style textarea title iframe noembed noframes noscript xmp".split())
HIDDEN = frozenset("audio button canvas datalist object select svg template video".split())
#: Elements that end an open one of the same group, up to the element that holds both.
REPEATS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
           "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}

#: Words in class, id and role that mark a part of the page as something other than the article.
CHROME_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright dialog disclaimer discussion disqus feedback footer gdpr legal login masthead menu menubar modal nav navbar navigation newsletter "
    "notice notification overlay pager pagination popup promo promotion reactions recommended related replies reply respond responses search "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar topbar widget".split())
ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
MAIN_WORDS = frozenset("content main".split())
CHROME_TAGS = frozenset("aside dialog footer menu nav".split())

#: Places: in a form, in another part that is no article, unmarked, in the page's main part, in an article.
FORM, CHROME, PLAIN, MAIN, ARTICLE = -2, -1, 0, 1, 2

_TAG = re.compile(r"""<(?:!--(?:.*?--!?>|.*)|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:[^=>]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?)""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_UNSEEN = re.compile(r"""^(?:[^"'=]|=\s*(?:"[^"]*"|'[^']*')?)*?\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_WORD = re.compile(r"(?:(?:has|no|with|without)[-_ ]?[a-z]+)|[a-z]+")
_END = {tag: re.compile(rf"</{tag}(?=[\s/>]|$)", re.I) for tag in RAW}


class Block(NamedTuple):
    text: str
    words: int
    linked: int  #: words inside links
    place: int   #: FORM, CHROME, PLAIN, MAIN or ARTICLE


def _place(tag: str, attributes: str, above: int) -> int:
    """Where an element's content stands, from its own names and the place it is in."""
    if above == CHROME or tag in CHROME_TAGS or tag in HIDDEN or attributes and _UNSEEN.search(attributes):
        return CHROME
    if tag in ("html", "body"):
        return above
    if tag == "form":
        return FORM
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
    if not names and tag not in ("article", "header", "main"):
        return above
    words = set(_WORD.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower()))
    header = tag == "header" or "header" in words
    if words & CHROME_WORDS or header and above == PLAIN and not words & ARTICLE_WORDS:
        return CHROME
    if tag == "article" or words & ARTICLE_WORDS:
        return ARTICLE
    return max(above, MAIN) if tag == "main" or words & MAIN_WORDS else above


def text_blocks(page: str) -> list[Block]:
    """The page's text blocks in order, character references decoded and white space reduced to single spaces.

    A block ends where an element other than inline markup starts or ends.  Comments, scripts, styles and
    titles are left out.  Broken markup is read as browsers read it: elements left open end with what
    holds them, stray end tags are skipped, and a tag cut off at the end is no text.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, int]] = []  # open elements and their places
    open_tags: dict[str, int] = {}
    text: list[str] = []
    words = linked = 0
    link_depth = -1  # depth of the stack at which a link was opened
    place = PLAIN

    def end_block() -> None:
        nonlocal words, linked
        if text:
            joined = " ".join("".join(text).split())
            if joined:
                blocks.append(Block(joined, len(joined.split(" ")), min(linked, words), place))
            text.clear()
        words = linked = 0

    def close(depth: int) -> None:
        nonlocal place, link_depth
        for tag, _ in stack[depth:]:
            open_tags[tag] -= 1
        del stack[depth:]
        place = stack[-1][1] if stack else PLAIN
        if depth < link_depth:
            link_depth = -1

    def add(raw: str) -> None:
        nonlocal words, linked
        part = html.unescape(raw) if "&" in raw else raw
        text.append(part)
        n = len(part.split())
        words += n
        linked += n if link_depth >= 0 else 0

    at, end = 0, len(page)
    while at < end:
        found = _TAG.search(page, at)
        if found is None:
            add(page[at:])
            break
        if found.start() > at:
            add(page[at: found.start()])
        at = found.end()
        closing, tag, attributes = found[1], found[2], found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            link_depth = len(stack) if not closing and "href" in attributes.lower() else -1
        elif tag == "br":
            text.append(" ")
        if tag in INLINE or tag == "br":
            continue
        if closing:
            end_block()
            if open_tags.get(tag):
                depth = len(stack) - 1
                while stack[depth][0] != tag:
                    depth -= 1
                close(depth)
            continue
        if tag in RAW:
            stop = _END[tag].search(page, at)
            at = stop.start() if stop else end
            continue
        end_block()
        if stack and stack[-1][0] == "p":
            close(len(stack) - 1)
        if tag in REPEATS:
            same, holders = REPEATS[tag]
            depth = len(stack) - 1
            while depth >= 0 and stack[depth][0] not in same | holders:
                depth -= 1
            while depth > 0 and stack[depth][0] in same and stack[depth - 1][0] in same:
                depth -= 1
            if depth >= 0 and stack[depth][0] in same:
                close(depth)
        if tag not in VOID and not attributes.endswith("/"):
            place = _place(tag, attributes, place)
            stack.append((tag, place))
            open_tags[tag] = open_tags.get(tag, 0) + 1
    end_block()
    return blocks
