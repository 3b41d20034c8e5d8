"""Parse the visible text of a web page into lines, each annotated with its position in the element tree."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple


class BoilerplateLevel(IntEnum):
    """Confidence that an element is boilerplate, based on its markup."""

    NONE = 0
    # A form, or a class such as content-sidebar-wrap.
    VAGUE = 1
    # A class or id such as ad-slot or comments-open.
    LIKELY = 2
    # A class, id or role that exactly matches a boilerplate keyword.
    NAMED = 3
    # A boilerplate tag or a hidden element.
    CERTAIN = 4


class Line(NamedTuple):
    """A block's text. ``path`` hashes the enclosing tags; ``region`` is the innermost element flagged as boilerplate."""

    text: str
    tag: str
    path: int
    parent: int
    region: int
    in_article: bool
    only_links: bool


class _Element(NamedTuple):
    tag: str
    number: int
    path: int
    parent: int
    region: int
    in_article: bool
    silent: bool


# Elements that start and end a line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot "
    "th thead tr ul".split()
)
# Elements without an end tag, and elements implicitly closed by a sibling with the same tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ENDED_BY_SIBLING = frozenset("dd dt li option td th tr".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Class, id and role keywords for boilerplate that varies from page to page.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts comment comments promo sponsor sponsored".split()
)
# Tags and keywords for template elements, as a fallback when diffing against other pages of the site misses them.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer label menu nav select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies footer masthead menu nav navbar "
    "navigation newsletter notice pagination popup related share sidebar social subscribe widget".split()
)

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
    | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s/>]){_ATTRIBUTES}(?:>.*?(?:</(?P=raw)\s*>|\Z)|\Z)
    | (?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
    | [!?/][^>]*(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# A numeric character reference that is too long for a code point and may exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#0*[0-9]{8,};?")


@lru_cache(maxsize=4096)
def _classify_element(tag: str, attributes: str, in_content: bool) -> BoilerplateLevel:
    """Return an element's boilerplate level.

    Inside an article or the main element, a header counts as content and a form cannot be a page wrapper.
    """
    attrs = {
        name: "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes.lower())
    }
    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    if tag in ("html", "body", "main"):
        return BoilerplateLevel.NONE
    if is_hidden or tag in _BOILERPLATE_TAGS or tag == "header" and not in_content:
        return BoilerplateLevel.CERTAIN
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    if tag == "article":
        return (
            BoilerplateLevel.NAMED
            if re.search(r"(?<!\S)comment\b", names)
            else BoilerplateLevel.NONE
        )
    if tag in _HEADING_TAGS or tag not in _BLOCK_TAGS:
        return (
            BoilerplateLevel.NAMED
            if _ADVERT_WORDS.intersection(attrs.get("class", "").split())
            else BoilerplateLevel.NONE
        )
    boilerplate_words = (
        _BOILERPLATE_WORDS if in_content else _BOILERPLATE_WORDS | {"header"}
    )
    if (
        (_ADVERT_WORDS | boilerplate_words).intersection(names.split())
        or tag == "form"
        and in_content
    ):
        return BoilerplateLevel.NAMED
    if _ADVERT_WORDS.intersection(re.findall("[a-z]+", names)):
        return BoilerplateLevel.LIKELY
    # Check only the class inside main content, where ids are usually generated from headings.
    words = re.findall("[a-z]+", attrs.get("class", "") if in_content else names)
    return (
        BoilerplateLevel.VAGUE
        if tag == "form" or boilerplate_words.intersection(words)
        else BoilerplateLevel.NONE
    )


def _decode(text: str) -> str:
    if "&#" in text:
        text = _OVERLONG_REFERENCE.sub(
            lambda match: f"&#{match[0][2:].lstrip('0').rstrip(';')[:8] or 0};", text
        )
    return html.unescape(text)


class Page:
    """A parsed HTML page. Malformed markup never raises.

    ``lines`` has one entry per block, with character references decoded and whitespace collapsed.
    ``regions`` has the parent and boilerplate level of each flagged element, parents first; region 0 is the page root.
    ``holders`` maps ``article`` and ``main`` to the regions in which those elements open.
    """

    def __init__(self, markup: str) -> None:
        self.lines: list[Line] = []
        self.regions: list[tuple[int, BoilerplateLevel]] = [(0, BoilerplateLevel.NONE)]
        self.holders: dict[str, set[int]] = {"article": set(), "main": set()}
        self._block = _Element("", 0, 0, 0, 0, False, False)
        self._open, self._opened = [self._block], 0
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._only_links = True
        self._read(markup.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}"))

    def _read(self, markup: str) -> None:
        offset = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > offset:
                self._text(markup[offset : match.start()])
            offset = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if closing_slash:
                self._close(tag.lower())
            elif tag:
                self._begin(tag.lower(), attributes)
        self._text(markup[offset:])
        self._end_line()

    def _text(self, text: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(_decode(text))
            if self._only_links and not self._open_tags.get("a"):
                self._only_links = not any(map(str.isalnum, self._pieces[-1]))

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            tag, _, path, parent, region, in_article, _ = self._block
            self.lines.append(
                Line(text, tag, path, parent, region, in_article, self._only_links)
            )
        self._pieces.clear()
        self._block, self._only_links = self._open[-1], True

    def _close(self, tag: str) -> None:
        if self._open_tags.get(tag):
            closed_tag = None
            while closed_tag != tag:
                closed_tag = self._open.pop().tag
                self._open_tags[closed_tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_line()

    def _begin(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and self._open_tags.get("p"):
            self._close("p")
        if tag in _ENDED_BY_SIBLING and self._open[-1].tag == tag:
            self._close(tag)
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _VOID_TAGS and (
            tag in _BLOCK_TAGS or not attributes.endswith("/")
        ):
            self._open.append(self._element(tag, attributes))
            self._open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self._end_line()

    def _element(self, tag: str, attributes: str) -> _Element:
        """Build an element and record its region. Flagged inline elements (e.g. buttons) are ``silent``: they emit no text."""
        parent = self._open[-1]
        region = self._open[-1].region
        if level := _classify_element(
            tag, attributes, parent.in_article or bool(self._open_tags.get("main"))
        ):
            self.regions.append((region, level))
            region = len(self.regions) - 1
        elif tag in self.holders:
            self.holders[tag].add(region)
        self._opened += 1
        path = zlib.crc32(tag.encode(), parent.path)
        silent = tag not in _BLOCK_TAGS and (
            parent.silent or level > BoilerplateLevel.NONE
        )
        return _Element(
            tag,
            self._opened,
            path,
            parent.number,
            region,
            parent.in_article or tag == "article",
            silent,
        )
