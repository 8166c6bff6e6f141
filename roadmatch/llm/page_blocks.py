"""Text blocks of web pages, each with the path of elements that it stands in."""

from __future__ import annotations

import re
from html import unescape

#: Elements that a line of text runs through; every other element starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content isn't text of the page, or is no markup.
SKIPPED = frozenset("script style title template iframe textarea noframes svg math canvas object".split())
#: What a start tag closes if it is open, up to the element that confines it.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
_PARAGRAPH = ({"p"}, {"td", "th", "table", "button", "object"})

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+'|["'])*+)>""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


class Paths:
    """Numbers for paths of elements. Path 0 is the page itself."""

    def __init__(self) -> None:
        self.elements: list[tuple[int, str]] = [(0, "")]
        self._known: dict[tuple[int, str], int] = {}

    def below(self, parent: int, element: str) -> int:
        """The path of an element, given as its name and its class, id and role, below another path."""
        number = self._known.get((parent, element))
        if number is None:
            number = self._known[parent, element] = len(self.elements)
            self.elements.append((parent, element))
        return number

    def of(self, path: int) -> list[str]:
        """The elements of a path, the innermost first."""
        out = []
        while path:
            path, element = self.elements[path]
            out.append(element)
        return out


def page_blocks(html: str, paths: Paths) -> list[tuple[str, int, float]]:
    """The text blocks of a page in order: text, path, and the share of the text that is in links.

    Character references are decoded and white space within a block becomes one space. Broken markup is
    read the way browsers do: an end tag without a start is ignored, an element left open ends with the
    one around it, and a paragraph ends where the next block starts.
    """
    blocks: list[tuple[str, int, float]] = []
    stack: list[tuple[str, int]] = []
    parts: list[str] = []
    path = links = linked = place = 0

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = "".join(parts)
            shown = " ".join((unescape(text) if "&" in text else text).split())
            if shown:
                blocks.append((shown, path, min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def leave(names: set[str], within: set[str]) -> None:
        """Close the innermost open element with one of these names, unless an element of ``within`` is in between."""
        nonlocal path
        for i in range(len(stack) - 1, -1, -1):
            name = stack[i][0]
            if name in names:
                path = stack[i][1]
                del stack[i:]
                return
            if name in within:
                return

    for tag in _TAG.finditer(html):
        start = tag.start()
        if start < place:
            continue
        if start > place:
            parts.append(html[place:start])
            if links:
                linked += start - place
        place = tag.end()
        name = tag[2]
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                links = 0 if tag[1] else 1
            continue
        close_block()
        links = 0
        if tag[1]:
            leave({name}, set())
            continue
        if name in SKIPPED:
            end = re.compile(rf"</{name}\b[^>]*>", re.IGNORECASE).search(html, place)
            place = end.end() if end else len(html)
            continue
        if name in VOID:
            continue
        leave(*_PARAGRAPH)
        if name in CLOSES:
            leave(*CLOSES[name])
        names = " ".join([a or b or c for a, b, c in _NAMES.findall(tag[3])]) if "=" in tag[3] else ""
        stack.append((name, path))
        path = paths.below(path, f"{name} {names.lower()}" if names else name)
    if place < len(html):
        parts.append(html[place:])
    close_block()
    return blocks
