"""Strip the markup from a web page and split its text into lines.

Pages are often minified to a single line, so lines are derived from block elements rather than
source line breaks. Malformed markup is handled much as a browser would handle it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Layout containers, block-level elements, and void elements (which have no end tag).
_CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside form dialog menu center".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    """p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption tr td th blockquote pre figure
    figcaption address details summary fieldset br hr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav aside footer dialog menu button select label template svg object video audio".split()
)
_NEVER_BOILERPLATE_TAGS = frozenset("html body main h1".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager search masthead
    banner topbar footer contentinfo copyright sidebar complementary widget related share social
    cookie cookies consent notice alert dialog modal popup newsletter subscribe signup login
    ad ads advert adverts advertisement advertising sponsor sponsored promo
    comment comments reply replies""".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z])(?=[A-Z][a-z])")
# Classes such as ``has-sidebar`` or ``tag-ads`` do not describe the element's own role.
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Element:
    """An HTML element with the ancestor context needed to classify the lines inside it."""

    tag: str
    parent: Element | None = None
    classes: str = ""
    is_furniture: bool = False
    is_link: bool = False
    in_main: bool = False
    article: Element | None = None
    container: Element | None = None
    suspect: Element | None = None
    chars_before: int = 0
    landmarks_before: int = 0


@dataclass(frozen=True)
class Line:
    """A block of text. ``weight`` is its length excluding links; ``region`` is its container."""

    text: str
    weight: int
    region: Element
    is_headline: bool = False


def extract_text_lines(html: str) -> list[Line]:
    """Return a page's text blocks in document order, excluding scripts, styles and boilerplate."""
    parser, position = _PageParser(), 0
    for match in _MARKUP.finditer(html):
        parser.add_text(html[position : match.start()])
        position = match.end()
        if match[2]:
            parser.close(match[3].lower())
        elif match[3]:
            parser.open(match[3].lower(), match[4])
    parser.add_text(html[position:])
    return parser.finish()


class _PageParser:
    """Tracks the stack of open elements and accumulates text blocks.

    A form, or an element flagged only by keyword, is provisional boilerplate (``suspect``) until
    it closes, because some sites wrap the whole page in one.
    """

    def __init__(self) -> None:
        self._top = Element("")
        self._top.container = self._top
        self._open: Counter[str] = Counter()
        self._suspects: list[Element] = []
        self._blocks: list[list[tuple[str, Element]]] = [[]]
        self._chars = self._landmarks = 0
        self._wrapped: dict[Element, int] = {}

    def add_text(self, text: str) -> None:
        if text and not self._top.is_furniture:
            decoded = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._blocks[-1].append((decoded, self._top))
            self._chars += len(text.strip()) * (not self._open["h1"])

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if (
            tag in _VOID_TAGS
            or raw_attrs.endswith("/")
            and tag not in _BLOCK_TAGS
            and tag != "a"
        ):
            return
        if tag in _BLOCK_TAGS:
            self._pop_through("p")
        if (
            tag == "a"
            or tag == self._top.tag
            and tag in ("li", "dt", "dd", "td", "th", "tr")
        ):
            self._pop_through(tag)
        self._top = self._element(tag, raw_attrs)
        self._open[tag] += 1
        self._landmarks += tag in ("h1", "main")

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._pop_through(tag)

    def finish(self) -> list[Line]:
        while self._top.parent:
            self._pop_through(self._top.tag)
        for candidate in self._suspects:
            ancestor = candidate.parent.suspect
            wraps_page = 2 * self._wrapped.get(candidate, 0) > self._chars
            candidate.is_furniture = not wraps_page or bool(
                ancestor and ancestor.is_furniture
            )
        return [line for block in self._blocks if (line := _build_line(block))]

    def _element(self, tag: str, raw_attrs: str) -> Element:
        parent = self._top
        normalised = _CAMEL_CASE_BOUNDARY.sub("-", raw_attrs).lower()
        attrs = {
            name: value.strip("\"'") for name, value in _ATTRIBUTE.findall(normalised)
        }
        classes = attrs.get("class", "")
        role = attrs.get("role", "")
        element = Element(tag, parent, classes, chars_before=self._chars)
        element.landmarks_before = self._landmarks
        element.is_furniture = (
            parent.is_furniture
            or tag in _BOILERPLATE_TAGS
            or (tag == "header" and not parent.in_main)
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
        )
        element.is_link = parent.is_link or (tag == "a" and "href" in attrs)
        element.in_main = (
            parent.in_main or tag in ("article", "main") or role in ("article", "main")
        )
        element.article = parent.article or (
            element if "article" in (tag, role) else None
        )
        element.container = element if tag in _CONTAINER_TAGS else parent.container
        element.suspect = parent.suspect
        if tag == "form" or (attrs and self._is_named_as_furniture(element, attrs)):
            element.suspect = element
            self._suspects.append(element)
        return element

    def _is_named_as_furniture(self, element: Element, attrs: dict[str, str]) -> bool:
        """Check whether the element's class, role or id contains a boilerplate keyword.

        Ignores heading ids, which are only anchors, and elements inside code, whose classes are
        for syntax highlighting.
        """
        if (
            element.tag in _NEVER_BOILERPLATE_TAGS
            or self._open["pre"]
            or self._open["code"]
        ):
            return False
        element_id = "" if re.fullmatch("h[2-6]", element.tag) else attrs.get("id", "")
        identifiers = f"{element.classes} {attrs.get('role', '')} {element_id}"
        tokens = set(re.findall("[a-z]+", _MODIFIER_CLASS.sub("", identifiers)))
        return bool(tokens & _BOILERPLATE_KEYWORDS) or (
            "header" in tokens and not element.in_main
        )

    def _pop_through(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._top = self._top, self._top.parent
            self._open[closed.tag] -= 1
            if closed.suspect is closed and self._landmarks > closed.landmarks_before:
                self._wrapped[closed] = self._chars - closed.chars_before
            if closed.tag == tag:
                return

    def _end_block(self) -> None:
        if self._blocks[-1]:
            self._blocks.append([])


def _build_line(block: list[tuple[str, Element]]) -> Line | None:
    fragments = [
        (text, el) for text, el in block if not (el.suspect and el.suspect.is_furniture)
    ]
    if not (line_text := " ".join("".join(text for text, _ in fragments).split())):
        return None
    block_el = next(el for text, el in fragments if text.strip())
    while block_el.parent and block_el.tag not in _BLOCK_TAGS:
        block_el = block_el.parent
    link_chars = sum(len(text.strip()) for text, el in fragments if el.is_link)
    is_prose = block_el.tag == "h1" or (
        block_el.article and block_el.tag not in ("li", "div")
    )
    is_menu = 3 * link_chars > 2 * len(line_text) and not is_prose
    weight = 0 if is_menu else max(1, len(line_text) - link_chars)
    container = (
        block_el.container
        if block_el.tag == "main"
        else (block_el.parent or block_el).container
    )
    return Line(line_text, weight, block_el.article or container, block_el.tag == "h1")
