"""Parsing of web pages into flat lists of text blocks."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple


class Region(IntEnum):
    """The page region indicated by a block's enclosing markup. Many pages have no such markup."""

    FURNITURE = -2
    FORM = -1
    UNMARKED = 0
    MAIN = 1
    ARTICLE = 2


class Block(NamedTuple):
    """The text between two block-level tags, with its innermost enclosing block-level element."""

    text: str
    tag: str
    region: Region
    words: int
    link_density: float


_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q rp rt "
    "ruby s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_CLOSED_BY_SIBLING = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_CLOSED_BY_SIBLING["tr"] = {"tr", "td", "th"}

# Keywords matched against an element's tag name, class, id or role, grouped by the region they indicate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert adverts advertisement advertising alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment comments commentlist complementary consent contentinfo cookie cookies copyright dialog disqus foot footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_ARTICLE_KEYWORDS = set("article entry post story".split())
_MAIN_KEYWORDS = set("content main".split())
# Classes such as "has-sidebar" and "tag-social" describe the page, not the element they are set on.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category|layout)[-_]\S+|\S+[-_](?:layout|enabled|open)\b"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MIN_IMPLIED_ARTICLE_SHARE = 0.25
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


def _classify_region(
    tag: str, attributes: dict[str, str | None], parent: Region
) -> Region:
    if tag in ("html", "body"):
        return parent
    if tag == "main" or attributes.get("role") == "main":
        return max(parent, Region.MAIN)
    names = (
        " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        if attributes
        else ""
    )
    words = {
        word.lower()
        for word in _NAME_PART.findall(
            f"{tag} {_MODIFIER_CLASS_PATTERN.sub('', names)}"
        )
    }
    if (
        parent == Region.FURNITURE
        or words & _BOILERPLATE_KEYWORDS
        or ("header" in words and parent != Region.ARTICLE)
    ):
        return Region.FURNITURE
    # Some sites wrap the whole page in a form, so an article inside a form must still be recognized.
    if tag == "form":
        return Region.FORM
    return (
        Region.ARTICLE
        if words & _ARTICLE_KEYWORDS
        else max(parent, Region.MAIN) if words & _MAIN_KEYWORDS else parent
    )


class _Element(NamedTuple):
    tag: str
    region: Region
    unseen: bool
    first_block: int


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        # Block index ranges, each running from an <h1> to the end of its parent element.
        self.titled: list[range] = []
        self._titles: dict[int, int] = {}
        self._open = [_Element("body", Region.UNMARKED, False, 0)]
        self._open_tags: Counter[str] = Counter()
        self._parts: list[str] = []
        self._linked_chars = 0
        self._link_depth = 0
        self._after_break = False

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            text, parent = " ".join(words), self._open[-1]
            link_density = self._linked_chars / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, parent.tag, parent.region, len(words), link_density)
            )
        self._parts, self._linked_chars = [], 0

    def _close_innermost(self) -> str:
        if not self._open[-1].unseen:
            self.end_block()
        if (heading_index := self._titles.pop(len(self._open), None)) is not None:
            self.titled.append(range(heading_index, len(self.blocks)))
        tag, _, _, first_block = self._open.pop()
        if (
            tag == "h1"
            and first_block < len(self.blocks)
            and self._open[-1].tag not in ("html", "body")
        ):
            self._titles.setdefault(len(self._open), first_block)
        self._open_tags[tag] -= 1
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            if self._after_break:
                self.end_block()
            self._parts.append(" ")
            self._after_break = True
            return
        attributes = dict(attrs)
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        if tag not in _INLINE_TAGS and tag not in _SKIPPED_TAGS:
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _CLOSED_BY_SIBLING.get(tag, ()):
                self._close_innermost()
            if not self._open[-1].unseen:
                self.end_block()
        parent = self._open[-1]
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        is_skipped = parent.unseen or is_hidden or tag in _SKIPPED_TAGS
        if tag not in _VOID_TAGS and (is_skipped or tag not in _INLINE_TAGS):
            self._open.append(
                _Element(
                    tag,
                    _classify_region(tag, attributes, parent.region),
                    is_skipped,
                    len(self.blocks),
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._link_depth:
                self._linked_chars += sum(map(len, data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat "<![...>" as a comment, whereas the standard library parser fails on most forms of it.
        return self.parse_bogus_comment(i, report)


def _with_implied_article(
    blocks: list[Block], heading_spans: list[range]
) -> list[Block]:
    """If no main content is marked up, infer the article from an element with an <h1>, enough text and no menu."""
    if any(block.region > Region.UNMARKED for block in blocks):
        return blocks
    cum_words = [
        0,
        *accumulate(block.words * (1 - block.link_density) for block in blocks),
    ]
    cum_links = [0, *accumulate(block.link_density > 0.75 for block in blocks)]
    sizes = {
        span: cum_words[span.stop] - cum_words[span.start]
        for span in heading_spans
        if cum_links[span.stop] == cum_links[span.start]
    }
    span = max(sizes, key=sizes.get, default=range(0))
    if len(span) < 2 or sizes[span] < cum_words[-1] * _MIN_IMPLIED_ARTICLE_SHARE:
        return blocks
    return [
        (
            block._replace(region=Region.ARTICLE)
            if index in span and block.region == blocks[span.start].region
            else block
        )
        for index, block in enumerate(blocks)
    ]


def extract_text_blocks(html: str) -> list[Block]:
    """Return a page's visible text blocks in order, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.feed(html)
    # Any input left in the buffer is either text, or a tag or comment truncated by the end of the page.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_block()
    return _with_implied_article(parser.blocks, parser.titled)
