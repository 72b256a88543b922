"""A forgiving HTML reader that gives the block elements of a page and their text."""

from __future__ import annotations

import re
from html import unescape

#: Elements whose content is never text of the page.
DROPPED = frozenset("script style noscript template title textarea select option button svg math iframe object "
                    "canvas audio video head".split())
_DRAWN = frozenset(("svg", "math"))
#: Elements that never hold one of their own kind: the next one shows that the one before was left open.
_ALONE = frozenset(("select", "button", "canvas", "audio", "video"))
_SKIPPED = _ALONE | _DRAWN | {"object"}
#: Elements whose content browsers read as raw text, up to the end of the page if they are left open; and drawings.
_RAW = frozenset("script style title textarea noscript template iframe svg".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta link q s "
                    "samp small span strike strong sub sup time tt u var wbr input".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the group when they start.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}}
_HOLDS = frozenset("ul ol dl table div section article main aside nav header footer body form blockquote".split())
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S)
_ATTRIBUTE = re.compile(r"([a-zA-Z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")


class Node:
    """A block element: its tag, attributes, parent, children, and measures of its own text."""

    __slots__ = ("tag", "attributes", "parent", "children", "depth", "chars", "linked", "inline")

    def __init__(self, tag: str, attributes: str, parent: "Node | None"):
        self.tag, self.attributes, self.parent = tag, attributes, parent
        self.children: list[Node] = []
        self.depth = parent.depth + 1 if parent else 0
        self.chars = self.linked = self.inline = 0
        if parent:
            parent.children.append(self)

    def attribute(self, *names: str) -> str:
        """The values of the named attributes, joined by spaces."""
        return " ".join(a or b or c for n, a, b, c in _ATTRIBUTE.findall(self.attributes) if n.lower() in names)


def read_page(html: str) -> tuple[list[Node], list[tuple[Node, str]]]:
    """All block elements in page order, the root first, and the page's blocks of text with their elements.

    White space inside a block is one space. Unclosed and stray tags are
    taken as browsers take them in the common cases. A drawing, button or
    player that is never closed takes nothing of the page with it.
    """
    root = Node("html", "", None)
    nodes, blocks, parts, at = [root], [], [], root
    links = place = 0

    def flush() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            at.chars += len(text)
            blocks.append((at, text))

    def add(text: str) -> None:
        parts.append(text)
        if links:
            at.linked += len(text.strip())

    length = len(html)
    while place < length:
        found = _TOKEN.search(html, place)
        if not found:
            add(html[place:])
            break
        if found.start() > place:
            add(html[place:found.start()])
        place = found.end()
        name = found[2] or found[5]
        if not name:
            continue
        name, closing = name.lower(), found[1] or found[4]
        if name in DROPPED and not closing:
            if name in _RAW or name in _SKIPPED:
                tags = re.compile(rf"</{name}\s*>" + (rf"|<{name}[\s>]" if name in _ALONE else ""), re.I)
                end = tags.search(html, place)
                empty = name in _DRAWN and (found[3] or found[6] or "").endswith("/")
                if end and end[0][1] == "/" and not empty:
                    place = end.end()
                elif not end and name in _RAW - _DRAWN:
                    place = length
            continue
        if name in _INLINE or name in DROPPED:
            if name == "a":
                links = 0 if closing else 1
            if name in ("br", "img", "input"):
                parts.append(" ")
            at.inline += 1
            continue
        flush()
        if closing:
            above = at
            while above and above.tag != name:
                above = None if above.tag in _HOLDS and name not in _HOLDS else above.parent
            if above and above.parent:
                at, links = above.parent, 0
            continue
        links = 0
        if name in ("html", "body") and at is root:
            root.attributes += found[3] or found[6] or ""
            continue
        if at.tag == "p" or (at.tag[0] == "h" and at.tag[1:].isdigit() and name[0] == "h" and name[1:].isdigit()):
            at = at.parent
        ends, above = _ENDS.get(name, ()), at
        while ends and above and above.tag not in _HOLDS:
            if above.tag in ends:
                at = above.parent
            above = above.parent
        node = Node(name, found[3] or found[6] or "", at)
        nodes.append(node)
        if name not in _VOID:
            at = node
    flush()
    return nodes, blocks
