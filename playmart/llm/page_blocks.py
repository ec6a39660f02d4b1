"""Cut HTML into flat text blocks and describe each by its size, its links and what stands around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements whose content is never text of the page.
SKIPPED = "script style title noscript template iframe object svg textarea select datalist".split()
#: Elements inside a line of text; any other tag ends a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that can hold blocks and that a page closes.
CONTAINERS = frozenset("article aside blockquote body button center details dialog div dl fieldset figure footer form "
                       "header main menu nav ol section table tbody td th tr ul".split())
MAIN_ELEMENTS = frozenset(["article", "main"])
SIDE_ELEMENTS = frozenset("aside button dialog footer form menu nav".split())
#: Words in a class, id or role that tell what an element is for.
MAIN_WORDS = frozenset("article articlebody content entry main post story".split())
SIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs consent contentinfo cookie cookies "
    "disclaimer footer gdpr login menu modal nav navbar navigation newsletter notice notification pagination paywall "
    "popup promo promotion recommended related search share sharing sidebar signup skip social sponsor sponsored "
    "subscribe subscription tags toolbar widget".split())
READER_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
HEADER_WORDS = frozenset(["header", "masthead"])

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(SKIPPED)})\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<[a-z!?/][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
PURPOSE = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
HIDDEN = re.compile(r"""\s(?:hidden\b|style\s*=\s*["'][^"']*display\s*:\s*none)""", re.IGNORECASE)
LETTERS = re.compile("[a-z]+")

#: What surrounds a block: nothing telling, the main text, something beside it, or readers' comments.
PLAIN, MAIN, SIDE, READERS = range(4)


class Block(NamedTuple):
    text: str
    words: int
    linked: float
    place: int


def _place(tag: str, attributes: str, around: int) -> int:
    """What an element holds, from its name, its attributes and the element around it."""
    words = set()
    if attributes:
        if HIDDEN.search(attributes):
            return READERS
        for value in PURPOSE.findall(attributes):
            words.update(LETTERS.findall(value.lower()))
    if around == READERS or words & READER_WORDS:
        return READERS
    if tag in SIDE_ELEMENTS or words & SIDE_WORDS and tag not in MAIN_ELEMENTS:
        return SIDE
    if around != MAIN and (tag == "header" or words & HEADER_WORDS and tag not in MAIN_ELEMENTS):
        return SIDE
    # An article inside a frame named for its sidebar is still the article.
    if tag in MAIN_ELEMENTS or around == PLAIN and words & MAIN_WORDS:
        return MAIN
    return around


def text_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, references decoded and white space reduced to single spaces.

    Tags that are never closed, stray end tags and pages that break off are
    read as far as they go.
    """
    blocks: list[Block] = []
    pieces: list[str] = []
    linked_words, in_link = 0, False
    open_elements: list[tuple[str, int]] = [("", PLAIN)]
    place = PLAIN
    at = 0

    def end_block():
        nonlocal linked_words
        text = " ".join("".join(pieces).split())
        if text:
            words = text.count(" ") + 1
            blocks.append(Block(text, words, min(1.0, linked_words / words), place))
        pieces.clear()
        linked_words = 0

    def add(piece: str):
        nonlocal linked_words
        pieces.append(html.unescape(piece) if "&" in piece else piece)
        if in_link:
            linked_words += len(piece.split())

    for match in TAG.finditer(page):
        if match.start() > at:
            add(page[at:match.start()])
        at = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not match[2]
        elif tag == "br":
            pieces.append(" ")
        elif tag not in INLINE:
            end_block()
            in_link = False
            if not match[2]:
                place = _place(tag, match[4], open_elements[-1][1])
                if tag in CONTAINERS and not match[4].endswith("/"):
                    open_elements.append((tag, place if tag != "body" else PLAIN))
            elif tag in CONTAINERS:
                depth = next((n for n in range(len(open_elements) - 1, 0, -1) if open_elements[n][0] == tag), None)
                if depth:
                    del open_elements[depth:]
            if match[2] or tag == "body":
                place = open_elements[-1][1]
    add(page[at:])
    end_block()
    return blocks


def features(blocks: list[Block]) -> list[tuple[float, ...]]:
    """For each block: words and share of linked words of it, the one before and the one after, and its place."""
    around = [(0, 0.0), *((b.words, b.linked) for b in blocks), (0, 0.0)]
    return [(*around[n + 1], *around[n], *around[n + 2], float(block.place == MAIN), float(block.place >= SIDE))
            for n, block in enumerate(blocks)]
