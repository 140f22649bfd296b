"""Split an HTML page into text blocks annotated with the kinds of their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntFlag, auto
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

from breachlake.functions.text import BYTE_ORDER_MARK

# Inline elements, void elements (no end tag), and elements with no visible page text.
_INLINE_TAGS = frozenset("""
    a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp
    small span strike strong sub sup time tt u var wbr
    """.split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset("""
    audio button canvas iframe noscript object script select style svg template textarea title video
    """.split())

# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = (
    dict.fromkeys(
        """
        address article aside blockquote details dialog div dl fieldset figcaption figure footer
        form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul
        """.split(),
        ("p",),
    )
    | dict.fromkeys(("dd", "dt"), ("p", "dd", "dt"))
    | dict.fromkeys(("td", "th"), ("p", "td", "th"))
    | {"li": ("p", "li"), "tr": ("p", "td", "th", "tr")}
)

# Tags, roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social
    sponsor sponsored subscribe widget
    """.split())
_ARTICLE_NAME = re.compile(
    r"(?i)\b(?:article|entry|post|story)[-_]*(?:body|content|text)\b"
)
_STATE_NAME = re.compile(r"(?i)(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_PARAGRAPH_CHARS = 200


class ElementKind(IntFlag):
    """Flags for the kinds of element that enclose a piece of text."""

    NOTHING = 0
    UNSEEN = auto()
    FURNITURE = auto()
    HEADER = auto()
    FORM = auto()
    MAIN = auto()
    ARTICLE = auto()
    HEADING = auto()
    TITLE = auto()
    LINK = auto()


_KIND_BY_TAG = (
    dict.fromkeys(_HIDDEN_TAGS, ElementKind.UNSEEN)
    | dict.fromkeys(_BOILERPLATE_TAGS, ElementKind.FURNITURE)
    | {f"h{level}": ElementKind.HEADING for level in range(2, 7)}
    | {"h1": ElementKind.HEADING | ElementKind.TITLE}
    | {
        "header": ElementKind.HEADER,
        "form": ElementKind.FORM,
        "main": ElementKind.MAIN,
        "article": ElementKind.ARTICLE,
    }
)


@dataclass
class Block:
    """Text between two block boundaries; ``frame`` is the ID of its nearest boilerplate ancestor."""

    within: ElementKind
    frame: int
    parts: list[str] = field(default_factory=list)
    linked_chars: int = 0
    text: str = ""


def extract_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    splitter = _BlockSplitter()
    # Browsers treat marked sections as comments, but the stdlib parser fails on unknown ones.
    splitter.feed(html.removeprefix(BYTE_ORDER_MARK).replace("<![", "<!-["))
    splitter.close()
    for block in splitter.blocks:
        block.text = " ".join("".join(block.parts).split())

    # An element with both the title and a long paragraph is a layout wrapper, not boilerplate,
    # even if its class or id mentions a sidebar.
    title_frames = {
        block.frame for block in splitter.blocks if ElementKind.TITLE in block.within
    }
    long_text_frames = {
        b.frame
        for b in splitter.blocks
        if len(b.text) - b.linked_chars > _LONG_PARAGRAPH_CHARS
    }
    for block in splitter.blocks:
        if block.frame in title_frames and block.frame in long_text_frames:
            block.within &= ~ElementKind.FURNITURE
    return splitter.blocks


class _Element(NamedTuple):
    """An open element; ``container`` is the tag of the nearest non-inline element."""

    tag: str
    container: str
    within: ElementKind
    frame: int


class _BlockSplitter(HTMLParser):
    """Tolerates unclosed and unmatched tags: an end tag also closes any open descendants."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", "", ElementKind.NOTHING, 0)]
        self._frames = count(1)
        self._open_counts: Counter[str] = Counter()
        self._current: Block | None = None
        self._after_line_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_line_break:
            self.handle_data(" ")
            self._after_line_break = True
            return
        self._end_block_at(tag)
        while self._open[-1].container in _IMPLIED_END_TAGS.get(tag, ()):
            self.handle_endtag(self._open[-1].container)
        if tag in _VOID_TAGS:
            return
        if tag == self._open[-1].tag == "a":
            self.handle_endtag(tag)
        kind = _KIND_BY_TAG.get(tag, ElementKind.NOTHING)
        if attrs and tag not in ("html", "body"):
            kind |= _classify_by_attributes(tag, dict(attrs))
        _, container, ancestor_kinds, frame = self._open[-1]
        if kind & (ElementKind.MAIN | ElementKind.ARTICLE):
            # Some frameworks wrap the whole page in one form.
            ancestor_kinds &= ~ElementKind.FORM
        frame = next(self._frames) if ElementKind.FURNITURE in kind else frame
        self._open.append(
            _Element(
                tag,
                container if tag in _INLINE_TAGS else tag,
                ancestor_kinds | kind,
                frame,
            )
        )
        self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag != "br":
            self._end_block_at(tag)
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_counts[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        (_, _, ancestor_kinds, frame), visible_chars = self._open[-1], len(data.strip())
        if ElementKind.UNSEEN in ancestor_kinds or not (visible_chars or self._current):
            return
        if self._current is None:
            self._current = Block(ancestor_kinds, frame)
            self.blocks.append(self._current)
        self._current.parts.append(data)
        self._after_line_break &= not visible_chars
        if ElementKind.LINK in ancestor_kinds:
            self._current.linked_chars += visible_chars

    def _end_block_at(self, tag: str) -> None:
        is_visible = (
            tag not in _HIDDEN_TAGS and ElementKind.UNSEEN not in self._open[-1].within
        )
        if is_visible and tag not in _INLINE_TAGS:
            self._current = None


def _classify_by_attributes(tag: str, attributes: dict[str, str | None]) -> ElementKind:
    if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style") or ""):
        return ElementKind.UNSEEN
    if tag in _INLINE_TAGS:
        return (
            ElementKind.LINK
            if tag == "a" and "href" in attributes
            else ElementKind.NOTHING
        )
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    names = _STATE_NAME.sub("", attribute_text)
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    if words & _BOILERPLATE_WORDS:
        return ElementKind.FURNITURE
    if "header" in words:
        return ElementKind.HEADER
    if _ARTICLE_NAME.search(names):
        return ElementKind.ARTICLE
    return (
        ElementKind.MAIN
        if words & {"main", "content", "article", "post"}
        else ElementKind.NOTHING
    )
