"""Split an HTML page into blocks of visible text with features derived from the markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

BLOCK_TYPE = (
    "struct<text: string, link_share: double, is_heading: boolean, in_content: boolean, "
    "in_boilerplate: boolean, with_headline: boolean, container: int, distance: int>"
)

# Standard HTML elements, grouped by how they affect text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"br"},
}

# Tags, roles and class/id tokens that indicate main content or boilerplate.
_CONTENT_MARKERS = frozenset(
    "article articlebody content entry main post story".split()
)
_BOILERPLATE_MARKERS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer discussion foot footer form gdpr header legal login masthead menu menubar "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply respond search share sharing side sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class _Box:
    """A block-level element."""

    number: int
    parent: "_Box | None"
    tag: str
    marks: frozenset[str]
    level: int
    chars: int = 0
    holds_headline: bool = False
    in_content: bool = False
    in_boilerplate: bool = False
    plain_chars: float = 0
    with_headline: bool | None = None


def extract_text_blocks(html: str) -> list[tuple]:
    """Return a page's non-empty text blocks in document order, as ``BLOCK_TYPE`` tuples.

    ``with_headline`` is null if no element below ``body`` groups a headline with enough text.
    ``container`` is the index of the parent of the block's element. ``distance`` is the number of
    block-level elements exited and entered on the path from the previous block.
    """
    page = _Page()
    # The trailing space flushes buffered text. A truncated final tag is deliberately left unparsed.
    page.feed(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", html) + " ")
    page.end_block()
    _propagate_region_markers(page.boxes)
    _mark_headline_container(page)
    return [
        (
            text,
            link_density,
            box.tag in _HEADING_TAGS,
            box.in_content,
            box.in_boilerplate,
            box.with_headline,
            (box.parent or box).number,
            distance,
        )
        for text, link_density, box, distance in page.blocks
    ]


def _propagate_region_markers(boxes: list[_Box]) -> None:
    """Propagate content and boilerplate flags from each element to its descendants.

    An element containing the headline and most of the text is a page wrapper, so its boilerplate
    markers are ignored. The same applies to a header inside the content that contains the headline.
    An ``article`` element containing the headline overrides all weaker content markers.
    """
    for box in boxes[:0:-1]:
        box.parent.chars += box.chars
        box.parent.holds_headline |= box.holds_headline
    has_article = any(box.tag == "article" and box.holds_headline for box in boxes)
    for box in boxes[1:]:
        boilerplate_markers = box.marks & _BOILERPLATE_MARKERS
        is_content = (
            box.tag == "article" if has_article else bool(box.marks & _CONTENT_MARKERS)
        )
        is_wrapper = (
            2 * box.chars > boxes[0].chars and "header" not in boilerplate_markers
        )
        is_content_header = boilerplate_markers == {"header"} and box.parent.in_content
        exempt = box.holds_headline and (
            is_wrapper or is_content_header or box.tag == "article"
        )
        box.in_boilerplate = (
            box.parent.in_boilerplate or bool(boilerplate_markers) and not exempt
        )
        box.in_content = (
            box.parent.in_content or is_content
        ) and not box.in_boilerplate


def _mark_headline_container(page: "_Page") -> None:
    """Flag the smallest element containing the headline and at least 25% of the plain text."""
    container = None
    for text, link_density, box, _ in page.blocks:
        if box.tag != "h1" and not box.in_boilerplate:
            box.plain_chars += len(text) * (1 - link_density)
        elif not box.in_boilerplate:
            container = container or box
    for box in page.boxes[:0:-1]:
        box.parent.plain_chars += box.plain_chars
    while container and 4 * container.plain_chars < page.boxes[0].plain_chars:
        container = container.parent
    if container and container.tag not in ("", "html", "body"):
        for box in page.boxes:
            box.with_headline = box is container or bool(
                box.parent and box.parent.with_headline
            )


class _Page(HTMLParser):
    """HTML parser that collects text blocks and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        super().__init__()
        self.boxes = [_Box(0, None, "", frozenset(), 0)]
        self.blocks: list[tuple[str, float, _Box, int]] = []
        self._box = self.boxes[0]
        self._open: list[tuple[str, bool]] = []
        self._open_count: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._hidden = self._link_chars = self._last_level = self._lowest_level = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            if not self._hidden:
                self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._box.tag, ()):
                self.handle_endtag(self._box.tag)
        if tag in _VOID_TAGS:
            return
        attr_map = {name: value or "" for name, value in attrs}
        is_hidden = tag in _IGNORED_TAGS or "hidden" in attr_map
        is_hidden = (
            is_hidden
            or "style" in attr_map
            and bool(_HIDDEN_STYLE_PATTERN.search(attr_map["style"]))
        )
        self._open.append((tag, is_hidden))
        self._open_count[tag] += 1
        self._hidden += is_hidden
        if tag in _BLOCK_TAGS:
            markers = _extract_markers(tag, attr_map)
            self._box = _Box(
                len(self.boxes), self._box, tag, markers, self._box.level + 1
            )
            self._box.holds_headline = tag in ("h1", "main")
            self.boxes.append(self._box)

    def handle_endtag(self, tag: str) -> None:
        if tag in _HEADING_TAGS and self._box.tag in _HEADING_TAGS:
            tag = self._box.tag
        if not self._open_count[tag]:
            return
        while True:
            closed_tag, was_hidden = self._open.pop()
            self._open_count[closed_tag] -= 1
            self._hidden -= was_hidden
            if closed_tag in _BLOCK_TAGS:
                if not self._hidden:
                    self.end_block()
                self._box = self._box.parent
                self._lowest_level = min(self._lowest_level, self._box.level)
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._pieces.append(data)
            if self._open_count["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        """Flush the buffered text into a new block, unless it is blank."""
        if text := " ".join("".join(self._pieces).split()):
            box = self._box
            distance = self._last_level + box.level - 2 * self._lowest_level
            self.blocks.append(
                (text, min(self._link_chars / len(text), 1.0), box, distance)
            )
            box.chars += len(text)
            self._last_level = self._lowest_level = box.level
        self._pieces, self._link_chars = [], 0


def _extract_markers(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return an element's tag and its lowercased class, id, role and itemprop tokens.

    Attributes on ``html`` and ``body`` are ignored because they describe the page layout.
    """
    if not attributes or tag in ("html", "body"):
        return frozenset([tag])
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    return frozenset([tag, *map(str.lower, _NAME_TOKEN_PATTERN.findall(names))])
