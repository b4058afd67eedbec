"""Cutting web pages into text blocks.

A block is the text between two block-level tags.  With it go the names that
surround it: the tags, classes, ids and roles of all open elements.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>?)|<[!?/][^>]*+>?", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
PART = re.compile(r"[a-z]+")

#: Elements whose content is never text of the page.
HIDDEN = {"script", "style", "title", "noscript", "template", "textarea", "svg", "iframe", "object",
          "annotation", "annotation-xml"}
#: Those that hold no tags, and so last to the end of the page if not closed.
RAW = {"script", "style", "title", "textarea", "iframe"}
#: Those that a slash at the end of their tag closes.
DRAWN = {"svg"}
#: Elements inside a line of text, formulas included; all others end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark output picture q rp rt "
             "ruby s samp small source span strike strong sub sup time tt u var wbr br "
             "math mfrac mi mn mo mover mrow ms mspace msqrt mstyle msub msubsup msup mtext munder munderover semantics".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

#: Hashed names of surrounding elements, and so many hashed words after them.
NAME_SLOTS = WORD_SLOTS = 1024


class Block(NamedTuple):
    text: str
    #: Slots of the surrounding names.
    around: frozenset
    #: Characters inside links.
    linked: int


@lru_cache(1 << 16)
def slot(name: str) -> int:
    return crc32(name.encode("utf-8", "replace")) % NAME_SLOTS


@lru_cache(1 << 14)
def names_of(tag: str, attributes: str) -> frozenset:
    """Slots of a tag and of the words in its class, id and role."""
    words = {f"<{tag}"}
    for found in NAMES.finditer(attributes):
        words.update(PART.findall((found[1] or found[2] or found[3] or "").lower()))
    return frozenset(map(slot, words))


def ends_of(name: str, page: str, at: int) -> dict[int, int]:
    """Where elements of a name end, by where their content begins: the one
    that begins at ``at``, or all later ones if that is never closed."""
    ends, opened = {}, [at]
    while opened and (tag := MARKUP.search(page, at)):
        at = tag.end()
        if (tag[2] or "").lower() == name:
            if tag[1]:
                ends[opened.pop()] = at
            elif name not in DRAWN or not tag[3].endswith("/>"):
                opened.append(at)
    return ends


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with character references decoded
    and white space turned into single spaces."""
    found: list[Block] = []
    around: list[tuple[str, frozenset]] = [("", frozenset())]
    text: list[str] = []
    in_link = linked = at = 0
    page = page or ""
    #: Ends of elements by name, once one was found that is never closed.
    known: dict[str, dict[int, int]] = {}

    def end_block():
        nonlocal linked
        if text:
            words = " ".join(html.unescape("".join(text)).split())
            if words:
                found.append(Block(words, around[-1][1], min(linked, len(words))))
            text.clear()
        linked = 0

    while at < len(page):
        tag = MARKUP.search(page, at)
        plain = page[at:tag.start() if tag else len(page)]
        if plain:
            text.append(plain)
            linked += len(plain) if in_link else 0
        if not tag:
            break
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not closing
        if name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if closing and name in HIDDEN:
            continue
        if name in RAW:
            close = re.compile(f"</{re.escape(name)}[^>]*>?", re.I).search(page, at)
            at = close.end() if close else len(page)
            continue
        if name in HIDDEN:
            # An icon inside a sentence doesn't end it.
            if name not in DRAWN or not tag[3].endswith("/>"):
                ends = known.get(name)
                if ends is None:
                    ends = ends_of(name, page, at)
                    if at not in ends:
                        known[name] = ends
                at = ends.get(at, at)
            continue
        end_block()
        if closing:
            for k in range(len(around) - 1, 0, -1):
                if around[k][0] == name:
                    del around[k:]
                    break
            continue
        # A paragraph, item or cell ends where the next one begins.
        if around[-1][0] == name and name in {"p", "li", "dt", "dd", "td", "th", "tr", "option"} or around[-1][0] == "p":
            around.pop()
        if name not in EMPTY and not tag[3].endswith("/>"):
            around.append((name, around[-1][1] | names_of(name, tag[3])))
    end_block()
    return found
