"""Split an HTML page into blocks of text with the path of elements that each stands in."""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

#: A comment, a tag with its name and attributes, or a declaration; each may be cut off by the page's end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no text.
RAW = frozenset("script style template iframe svg".split())
#: Elements of formulas, which are read as text.
MATH = frozenset(
    "math maction annotation annotation-xml menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts "
    "mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split()
)
#: Elements that stand in a line of text and don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr noscript object q s samp small span strike strong sub sup time tt u var wbr".split()) | MATH
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that a following one of the same kind closes, if they were left open.
SIBLINGS = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())
#: Into how many sorts the names in a path are hashed.
PATHS = 2048


class Block(NamedTuple):
    text: str
    path: int
    linked: float


@lru_cache(maxsize=50_000)
def named(name: str) -> int:
    """The bit that stands for a name in a path."""
    return 1 << xxh3_64_intdigest(name) % PATHS


def blocks(page: str) -> list[Block]:
    """The blocks of a page in order. White space in a block is one blank; empty ones are left out.

    The path holds the names of all open elements and the words of their classes, ids and roles,
    as a set of PATHS bits, so that it stays small in elements that are never closed; `linked` is
    the share of characters inside links.
    """
    out: list[Block] = []
    stack: list[tuple[str, int]] = []
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = at = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, stack[-1][1] if stack else 0, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while at < len(page):
        m = MARKUP.search(page, at)
        run = page[at : m.start() if m else None]
        parts.append(run)
        linked += len(run) if links else 0
        if not m:
            break
        at = m.end()
        ends, tag, attributes = (m[1], m[2], m[3]) if m[2] else (m[4], m[5], m[6])
        tag = (tag or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                links = not ends
            elif tag == "br":
                parts.append(" ")
            continue
        if tag in RAW:
            if not ends and not (tag == "svg" and attributes.endswith("/")):
                end = re.compile(rf"</{tag}\b[^>]*>?", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
            continue
        close()
        links = 0
        if ends:
            while opened[tag]:
                opened[last := stack.pop()[0]] -= 1
                if last == tag:
                    break
        elif tag not in VOID and not attributes.endswith("/"):
            while stack and (stack[-1][0] == "p" or tag in SIBLINGS and stack[-1][0] == tag):
                opened[stack.pop()[0]] -= 1
            path = (stack[-1][1] if stack else 0) | named(f"<{tag}")
            for names in NAMES.findall(attributes) if attributes else ():
                for part in NAME_PARTS.findall("".join(names)):
                    path |= named(part.lower())
            stack.append((tag, path))
            opened[tag] += 1
    close()
    return out
