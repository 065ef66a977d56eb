"""Parse a page's HTML into nested block elements and their text, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import xxhash

# Elements that format text without starting a separate content container.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure hgroup ol p pre summary table "
    "tbody tfoot th thead tr ul".split()
)
LANDMARK_TAGS = {"article", "main"}
BOILERPLATE_BLOCK_TAGS = {
    "aside",
    "dialog",
    "fieldset",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
}
BLOCK_TAGS = (
    PROSE_TAGS
    | LANDMARK_TAGS
    | BOILERPLATE_BLOCK_TAGS
    | {"body", "center", "div", "li", "section", "td"}
)
BOILERPLATE_INLINE_TAGS = {
    "audio",
    "button",
    "canvas",
    "label",
    "object",
    "select",
    "svg",
    "video",
}
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that are implicitly closed by a block's start tag.
CLOSED_BY_ANY_BLOCK = HEADING_TAGS | {"p"}
IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that commonly indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related share sidebar social sponsor "
    "sponsored subscribe widget".split()
)

TAG_ATTRIBUTES_PATTERN = r"""((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
MARKUP_PATTERN = re.compile(
    rf"<(?:(/?)([a-z][^\s/>]*){TAG_ATTRIBUTES_PATTERN}|!--.*?(?:-->|\Z)|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE,
)
NON_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE)
    for tag in (
        "iframe",
        "noscript",
        "script",
        "style",
        "template",
        "textarea",
        "title",
    )
}
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Numeric character references with thousands of digits exceed Python's int conversion limit.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(eq=False)
class Element:
    """A block element. ``path`` is a hash of the tags and classes from the root to this element.

    ``furniture`` is the boilerplate depth: how many elements on that path are marked as boilerplate.
    """

    tag: str
    path: int
    parent: Element | None
    furniture: int
    landmark: Element | None
    is_named: bool = False
    children: int = 0
    first_block: int = 0
    end_block: int = 0
    container: Element | None = None

    @property
    def is_prose(self) -> bool:
        """Whether the element only formats text. This includes leaves with at most one block."""
        if self.parent is None or self.tag in LANDMARK_TAGS:
            return False
        is_simple_leaf = self.children == 0 and self.end_block - self.first_block < 2
        return (
            is_simple_leaf
            or self.tag in PROSE_TAGS
            or self.tag == "section"
            and not self.is_named
        )


@dataclass
class Block:
    """The text between two block boundaries. ``token`` is a hash of the text and its path."""

    text: str
    link_chars: int
    element: Element
    token: int


class Outline:
    """A parsed page, with its ``elements``, ``blocks`` and ``tokens`` in document order.

    Each element emits the start token ``path`` and the end token ``path ^ 1``. Its ``container`` is
    the nearest element enclosing its text that is not a prose element, such as a paragraph or list.
    """

    def __init__(self, source: str):
        self.elements = [Element("", 0, None, 0, None)]
        self.blocks = []
        self.tokens = []
        self._open = self.elements[0]
        self._open_tags = Counter()
        self._pending = []
        self._link_chars = 0
        self._in_link = False
        self._muting = {}
        pos = 0
        while match := MARKUP_PATTERN.search(source, pos):
            if match.start() > pos:
                self._text(source[pos : match.start()])
            closing_slash, tag, attributes = match.groups("")
            tag, pos = tag.lower(), match.end()
            if closing_slash:
                self._end_tag(tag)
            elif tag in NON_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = NON_TEXT_END_PATTERNS[tag].search(source, pos).end()
            elif tag:
                self._start_tag(tag, attributes)
        self._text(source[pos:])
        while self._open:
            self._close()
        for element in self.elements:
            element.container = (
                element.parent.container if element.is_prose else element
            )

    def _text(self, raw_text: str) -> None:
        if not self._muting:
            self._pending.append(
                html.unescape(OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", raw_text))
            )
            self._link_chars += self._in_link * len(self._pending[-1].strip())

    def _end_block(self) -> None:
        if self._pending and (text := " ".join("".join(self._pending).split())):
            token = _hash(text, self._open.path ^ 1)
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open, token)
            )
            self.tokens.append(token)
        self._pending, self._link_chars = [], 0

    def _start_tag(self, tag: str, attributes: str) -> None:
        names, has_boilerplate_hint = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag in BLOCK_TAGS:
            self._open_element(tag, names, has_boilerplate_hint)
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag not in VOID_TAGS and tag != "html":
            self._in_link |= tag == "a"
            suppress_text = (
                tag in self._muting
                or has_boilerplate_hint
                or tag in BOILERPLATE_INLINE_TAGS
            )
            if suppress_text and not attributes.endswith("/"):
                self._muting[tag] = self._muting.get(tag, 0) + 1

    def _open_element(self, tag: str, names: str, has_boilerplate_hint: bool) -> None:
        self._end_block()
        while (
            self._open.tag in CLOSED_BY_ANY_BLOCK
            or self._open.tag in IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close()
        parent = self._open
        boilerplate_depth = parent.furniture + _is_boilerplate(
            tag, has_boilerplate_hint, parent.landmark
        )
        path = _hash(f"{tag} {names}", parent.path)
        element = Element(
            tag, path, parent, boilerplate_depth, parent.landmark, bool(names)
        )
        element.first_block = len(self.blocks)
        if tag in LANDMARK_TAGS:
            element.landmark = element
        parent.children += 1
        self._open = element
        self._open_tags[tag] += 1
        self.elements.append(element)
        self.tokens.append(path)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._close().tag != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()
        else:
            self._in_link &= tag != "a"
            if (depth := self._muting.pop(tag, 0)) > 1:
                self._muting[tag] = depth - 1

    def _close(self) -> Element:
        self._end_block()
        element, self._open = self._open, self._open.parent
        element.end_block = len(self.blocks)
        self._open_tags[element.tag] -= 1
        self._muting, self._in_link = {}, False
        if element.parent:
            self.tokens.append(element.path ^ 1)
        return element


def _is_boilerplate(
    tag: str, has_boilerplate_hint: bool, landmark: Element | None
) -> bool:
    """Return whether an element's markup identifies it as boilerplate.

    Inside an article, a header holds the headline, while a nested article is treated as a comment.
    """
    if tag in ("body", "main"):
        return False
    if landmark and tag in ("header", "article"):
        return has_boilerplate_hint or tag == landmark.tag
    return has_boilerplate_hint or tag in BOILERPLATE_BLOCK_TAGS


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the class, id and role words (without digits) and a hidden-or-boilerplate flag."""
    values = {
        name: value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values[name] for name in ("class", "id", "role") if name in values)
    # Ignore classes such as has-sidebar or tag-social: they describe content, not a page region.
    filtered_names = (
        re.sub(r"\b(?:has|with|no|tag|category)[-_]\S*", "", names) if names else ""
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    words = re.findall("[a-z]+", filtered_names) if filtered_names else []
    return " ".join(words), is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(words)


def _hash(text: str, seed: int) -> int:
    """Return a hash that fits in a signed 64-bit column."""
    return xxhash.xxh64_intdigest(text.encode(errors="replace"), seed) >> 1
