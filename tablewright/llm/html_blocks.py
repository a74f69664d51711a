"""Parse HTML into text blocks and the element tree that contains them. Accepts any string."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

# Tag names from the HTML standard, grouped by how they are parsed and rendered.
_UNRENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre search section summary table tbody td tfoot th thead tr ul""".split()
)
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "br": set(),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({_UNRENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)


@dataclass(slots=True)
class Element:
    """An HTML element spanning the text runs from ``first`` (inclusive) to ``end`` (exclusive).

    ``digest`` hashes the tag names and text in its subtree. Attributes are excluded because they
    often mark the active menu item or contain a session id.
    """

    name: str
    attributes: str
    first: int
    end: int = 0
    digest: int = 0


class Page:
    """A parsed page: decoded text ``runs`` in document order, and non-empty ``elements`` in post-order.

    Runs from different blocks are separated by a space. Missing and unmatched end tags are tolerated.
    """

    def __init__(self, html: str | None) -> None:
        self.runs: list[str] = []
        self.elements: list[Element] = []
        self._open: list[tuple[Element, list[str]]] = [(Element("html", "", 0), [])]
        self._open_counts: dict[str, int] = {}
        self._open_blocks = ["html"]
        self._gap = ""

        parts = iter(_MARKUP.split(html or ""))
        self._add_text(next(parts))
        for _, slash, name, attributes, text in zip(*[parts] * 5):
            if name:
                self._add_tag(name.lower(), attributes, bool(slash))
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close_innermost()

    def _add_text(self, raw_text: str) -> None:
        text = unescape(raw_text)
        if not text or text.isspace():
            self._gap = self._gap or text
        else:
            self.runs.append(self._gap + text)
            self._open[-1][1].append(text.strip())
            self._gap = ""

    def _add_tag(self, name: str, attributes: str, is_end: bool) -> None:
        if name in _BLOCK_TAGS:
            self._gap = " "
            while not is_end and self._open_blocks[-1] in _IMPLIED_END_TAGS.get(
                name, ("p",)
            ):
                self._close(self._open_blocks[-1])
        if is_end:
            self._close(name)
        elif name not in _VOID_TAGS and (
            name in _BLOCK_TAGS or not attributes.endswith(('"/', " /"))
        ):
            self._open.append((Element(name, attributes, len(self.runs)), [name]))
            self._open_counts[name] = self._open_counts.get(name, 0) + 1
            if name in _BLOCK_TAGS:
                self._open_blocks.append(name)

    def _close(self, name: str) -> None:
        if self._open_counts.get(name):
            while self._close_innermost() != name:
                pass

    def _close_innermost(self) -> str:
        element, content = self._open.pop()
        self._open_counts[element.name] -= 1
        if element.name in _BLOCK_TAGS:
            self._open_blocks.pop()
            self._gap = " "
        if len(self.runs) > element.first:
            element.end = len(self.runs)
            element.digest = xxh3_64_intdigest("\0".join(content).encode()) >> 1
            self.elements.append(element)
            self._open[-1][1].append(str(element.digest))
        return element.name
