"""Parse an HTML page into text blocks, skipping elements whose markup indicates boilerplate."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that begin and end a block of text.
BLOCK_TAGS = HEADINGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
# Elements that have no content and no end tag.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Tags, ARIA roles, and words in classes and ids that indicate boilerplate.
BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar social sponsor sponsored
    subscribe""".split()
)
# Classes and ids commonly used for the main content container.
CONTENT_NAMES = set(
    """article article-body article-content content entry entry-content main main-content post
    post-body post-content story story-body""".split()
)
# A class that starts with one of these words describes the layout or topic, e.g. "has-sidebar".
MODIFIER_WORDS = {"category", "has", "no", "tag", "with"}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class _Zone(IntEnum):
    """An element's classification, inferred from its markup.

    ``FURNITURE`` is boilerplate. From ``PAGE`` up, higher values are more likely main content.
    """

    FURNITURE = 0
    FORM = 1
    HEADER = 2
    PAGE = 3
    NAMED = 4
    MAIN = 5
    ARTICLE = 6


class _Element(NamedTuple):
    tag: str
    zone: _Zone
    # The zone inherited by nested headings, and the depth of the innermost block element.
    heading_zone: _Zone
    block_depth: int


class Block(NamedTuple):
    """The ``text`` directly inside a block element, with its ``tag`` and nesting ``depth``.

    Inside a block quote, every block except headings has the ``tag`` ``blockquote``.
    """

    tag: str
    depth: int
    text: str


class Page(NamedTuple):
    """A page's blocks, and whether they come from an element marked up as main content."""

    blocks: list[Block]
    marked: bool


def read_page(html: str) -> Page:
    """Extract candidate blocks from a page's articles, falling back to its main element, then body.

    An element whose class or id is in ``CONTENT_NAMES`` counts as the main element if it contains
    at least half of the text. Character references are decoded and whitespace is collapsed to
    single spaces. Missing and unmatched end tags are tolerated. Outside articles, blocks with a
    high link density are dropped as navigation.

    If no blocks remain, a wrapper such as "sidebar-layout" may have been misclassified as
    boilerplate. An article with a title is then accepted regardless of its ancestors' classes
    and ids.
    """
    page = _parse_html(html, trust_outer_names=True)
    if not page.blocks:
        fallback = _parse_html(html, trust_outer_names=False)
        if fallback.marked and any(block.tag == "h1" for block in fallback.blocks):
            return fallback
    return page


def _parse_html(html: str, trust_outer_names: bool) -> Page:
    parser = _BlockParser(trust_outer_names)
    # HTMLParser can raise on "<![" and on oversized character references, which browsers treat as
    # a comment and as U+FFFD respectively.
    parser.feed(_OVERSIZED_CHAR_REF.sub("&#65533", html.replace("<![", "<! [")))
    parser.close()
    parser.end_block()
    best_zone = parser.surest_zone
    if best_zone == _Zone.NAMED:
        margin = sum(
            len(b.text) if zone == best_zone else -len(b.text)
            for zone, b in parser.blocks
        )
        best_zone = best_zone if margin >= 0 else _Zone.PAGE
    blocks = [block for zone, block in parser.blocks if zone >= best_zone]
    if blocks and all(block.tag != "h1" for block in blocks):
        # The title often appears just before the content container.
        preceding = takewhile(lambda entry: entry[0] < best_zone, parser.blocks)
        blocks[:0] = [block for _, block in list(preceding)[-1:] if block.tag == "h1"]
    return Page(blocks, best_zone > _Zone.PAGE)


class _BlockParser(HTMLParser):
    def __init__(self, trust_outer_names: bool) -> None:
        super().__init__()
        self._trust_outer_names = trust_outer_names
        self.blocks: list[tuple[_Zone, Block]] = []
        self.surest_zone = _Zone.PAGE
        self._stack = [_Element("", _Zone.PAGE, _Zone.PAGE, 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._zone = _Zone.PAGE
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(self._block_tag(), ()):
                self._leave(self._block_tag())
        if tag == "br":
            self._pieces.append(" ")
        if tag in VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        is_trusted = (
            self._trust_outer_names or tag == "article" or self._open["article"]
        )
        zone = _classify_zone(
            tag, attributes, _names(tag, attributes) if is_trusted else [], parent
        )
        self.surest_zone = max(self.surest_zone, zone)
        heading_zone = parent.heading_zone if zone == _Zone.HEADER else zone
        depth = len(self._stack) if tag in BLOCK_TAGS else parent.block_depth
        self._stack.append(_Element(tag, zone, heading_zone, depth))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        if self._open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        zone = self._stack[-1].zone
        if zone >= _Zone.PAGE:
            self._pieces.append(data)
            self._zone = max(self._zone, zone)
            self._link_chars += len(data.strip()) if self._open["a"] else 0

    def end_block(self) -> None:
        if not self._pieces:
            return
        words = "".join(self._pieces).split()
        tag = self._block_tag()
        if self._open["blockquote"] and tag not in HEADINGS:
            tag = "blockquote"
        text = " ".join(words)
        is_link_heavy = self._link_chars > 0.8 * (len(text) - len(words) + 1)
        if text and (self._zone == _Zone.ARTICLE or tag == "h1" or not is_link_heavy):
            self.blocks.append(
                (self._zone, Block(tag, self._stack[-1].block_depth, text))
            )
        self._pieces, self._zone, self._link_chars = [], _Zone.PAGE, 0

    def _block_tag(self) -> str:
        return self._stack[self._stack[-1].block_depth].tag

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any elements still open inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1


def _classify_zone(
    tag: str,
    attributes: dict[str, str | None],
    names: list[list[str]],
    parent: _Element,
) -> _Zone:
    role = attributes.get("role")
    words = [
        word for name in names if MODIFIER_WORDS.isdisjoint(name[:1]) for word in name
    ]
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or _is_hidden(attributes):
        return _Zone.FURNITURE
    if tag == "main" or role == "main":
        return max(parent.zone, _Zone.MAIN)
    if parent.zone == _Zone.FURNITURE or not BOILERPLATE_WORDS.isdisjoint(words):
        return _Zone.FURNITURE
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        return _Zone.ARTICLE
    if tag == "form":
        return _Zone.FORM
    if tag in HEADINGS:
        return parent.heading_zone
    if tag == "header" or "header" in words:
        return _Zone.HEADER if parent.heading_zone > _Zone.PAGE else _Zone.FURNITURE
    has_content_name = not CONTENT_NAMES.isdisjoint(map("-".join, names))
    return (
        _Zone.NAMED
        if has_content_name and parent.zone in (_Zone.FORM, _Zone.PAGE)
        else parent.zone
    )


def _names(tag: str, attributes: dict[str, str | None]) -> list[list[str]]:
    """Tokenize each class and the id. Heading ids are skipped, as they repeat the heading text."""
    if not attributes or tag in ("html", "body"):
        return []
    names = (attributes.get("class") or "").split()
    if tag not in HEADINGS:
        names.append(attributes.get("id") or "")
    return [[word.lower() for word in _NAME_WORD.findall(name)] for name in names]


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return bool(attributes and _HIDDEN_STYLE.search(attributes.get("style") or ""))
