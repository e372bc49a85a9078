"""Parse HTML into text blocks annotated with features from the surrounding markup."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# How explicitly the enclosing markup identifies a block as main content.
UNDECLARED, IN_MAIN, IN_ARTICLE = range(3)

# Element categories from the HTML standard.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template textarea
    title video""".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, ARIA roles and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe toolbar""".split()
)
# Class names with these prefixes describe a layout or topic ("has-sidebar"), not the element.
_MODIFIERS = frozenset("category has no tag with without".split())
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_ARTICLE_NAME = re.compile(
    r"(?:article|entry|post|story)[-_]*(?:body|content|text)", re.IGNORECASE
)
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(\d{9,})", re.ASCII)


class Block(NamedTuple):
    """Text between block-level tags, with whitespace collapsed and character references decoded.

    Blocks share a ``container`` if their ancestors have the same tags and classes.
    """

    text: str
    link_density: float
    tag: str
    furniture: bool
    declared: int
    container: int


class _ElementContext(NamedTuple):
    """Parser state for an open element, including properties inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    hidden: bool = False
    link: bool = False
    furniture: bool = False
    title_area: bool = False
    declared: int = UNDECLARED
    path: int = 0
    container: int = 0


def blocks_of(html: str) -> list[Block]:
    """Return the visible, non-empty blocks in order, handling malformed HTML like a browser."""
    parser = _BlockParser()
    # Truncate long references: eight digits already exceed Unicode, and int() rejects thousands.
    parser.feed(
        _LONG_CHAR_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", html)
    )
    parser.close()
    parser.end_block()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._link_chars = 0
        self._block = self._open[0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while (
            tag in _IMPLICITLY_CLOSED_BY.get(self._open[-1].block, ())
            and not self._in_embedded()
        ):
            self.handle_endtag(self._open[-1].block)
        if tag in _BLOCK_TAGS and not self._open[-1].hidden:
            self.end_block()
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._open.append(
                _build_child_context(
                    self._open[-1], tag, {k: v or "" for k, v in attrs}
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS and not self._open[-1].hidden:
                self.end_block()
        if closed_tag is None and tag == "p":
            self.end_block()

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.hidden:
            self._block = context
            self._parts.append(data)
            if context.link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        """Flush the buffered text as a block if it is non-empty."""
        if text := " ".join("".join(self._parts).split()):
            context = self._block
            is_boilerplate = (
                context.furniture
                or context.title_area
                and context.block not in _HEADING_TAGS
            )
            link_density = self._link_chars / len(text)
            location = (context.declared, context.container)
            self.blocks.append(
                Block(text, link_density, context.block, is_boilerplate, *location)
            )
        self._parts, self._link_chars = [], 0

    def _in_embedded(self) -> bool:
        return self._open[-1].hidden and any(
            self._open_tags[tag] for tag in _NON_TEXT_TAGS
        )


def _build_child_context(
    parent: _ElementContext, tag: str, attrs: dict[str, str]
) -> _ElementContext:
    """Build an element's context from its parent, tag and attributes."""
    class_and_id = f"{attrs.get('class', '')} {attrs.get('id', '')}"
    role = attrs.get("role", "").lower()
    boilerplate_markers = {tag} & _BOILERPLATE_TAGS | {role} & _BOILERPLATE_ROLES
    content_level = {"article": IN_ARTICLE, "main": IN_MAIN}.get(
        role or tag, UNDECLARED
    )
    is_hidden = tag in _NON_TEXT_TAGS
    if attrs and tag not in ("html", "body", "main"):
        boilerplate_markers |= _find_boilerplate_words(class_and_id)
        is_hidden |= "hidden" in attrs or bool(
            _INVISIBLE_STYLE.search(attrs.get("style", ""))
        )
        if _ARTICLE_NAME.search(f"{class_and_id} {attrs.get('itemprop', '')}"):
            content_level = IN_ARTICLE
    if parent.block == "pre" or parent.tag == "code":
        boilerplate_markers = (
            set()
        )  # Syntax highlighters use class names like "comment".
    # An article header contains the title as well as the byline and date.
    is_title_area = boilerplate_markers == {"header"} and parent.declared != UNDECLARED
    is_boilerplate = bool(boilerplate_markers) and not is_title_area
    return _ElementContext(
        tag=tag,
        block=tag if tag in _BLOCK_TAGS else parent.block,
        hidden=parent.hidden or is_hidden or is_boilerplate and tag not in _BLOCK_TAGS,
        link=parent.link or tag == "a" and "href" in attrs,
        furniture=parent.furniture and content_level != IN_MAIN or is_boilerplate,
        title_area=parent.title_area or is_title_area,
        declared=max(parent.declared, content_level),
        path=hash((parent.path, tag, attrs.get("class"))),
        container=parent.path if tag in _BLOCK_TAGS else parent.container,
    )


def _find_boilerplate_words(class_and_id: str) -> set[str]:
    matches: set[str] = set()
    for name in class_and_id.split():
        words = [word.lower() for word in _NAME_WORDS.findall(name)]
        if _MODIFIERS.isdisjoint(words[:-1]):
            matches |= _BOILERPLATE_WORDS.intersection(words)
    return matches
