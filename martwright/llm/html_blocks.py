"""Extract the visible text of an HTML page as blocks, each labelled with a page zone inferred from the markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple


class Zone(IntEnum):
    UNMARKED = 0
    ARTICLE = 1
    FURNITURE = 2
    HIDDEN = 3


class Block(NamedTuple):
    tag: str
    zone: Zone
    text: str


# Elements and ARIA roles, grouped by their semantics in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "button canvas iframe noscript object script select style svg template textarea title".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = {
    *_BOILERPLATE_TAGS,
    *_HEADING_TAGS,
    *"address article blockquote body caption center dd details div dl dt fieldset figcaption figure".split(),
    *"hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
}
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords commonly used in class and id attributes to identify page sections.
_BOILERPLATE_NAMES = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies
    reply share sidebar social sponsor sponsored subscribe toolbar""".split()
)
_ARTICLE_NAMES = set(
    "article article-body article-content content entry entry-content main main-content post post-body "
    "post-content story".split()
)
# Modifier names such as has-sidebar or tag-social do not indicate the element's own role.
_MODIFIER_PREFIX_PATTERN = re.compile(r"(category|has|no|tag|with)[-_]")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,}")
_NAME_WORD_PATTERN = re.compile(r"[a-z]+")


def parse_blocks(html: str) -> list[Block]:
    """Return the non-empty blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # HTMLParser can raise on marked sections and oversized numeric character references.
    # Rewrite them so they parse as they do in browsers: as a comment and as U+FFFD, respectively.
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("&#0", html.replace("<![", "<!_[")))
    # This HTML comment closes any truncated tag or comment, which the parser would otherwise rescan repeatedly.
    parser.feed("""<!--"'-->""")
    parser.close()
    return parser.blocks


class _Element(NamedTuple):
    """An open element. ``block`` is the stack index of the innermost block element; ``outer`` is the enclosing zone."""

    tag: str
    zone: Zone
    block: int
    outer: Zone


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [_Element("", Zone.UNMARKED, 0, Zone.UNMARKED)]
        self._open_tags = Counter()
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        parent = self._open[-1]
        is_block = (
            tag in _BLOCK_TAGS
            and not parent.zone == Zone.HIDDEN != self._open[parent.block].zone
        )
        if is_block:
            self._end_block()
            while (
                open_block := self._open[self._open[-1].block]
            ).tag == "p" or open_block.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_block.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            parent = self._open[-1]
            # Inside <pre>, classes such as "comment" are for syntax highlighting, not page structure.
            attributes = (
                {}
                if self._open_tags["pre"]
                else {name: (value or "").lower() for name, value in attrs}
            )
            zone = _classify_zone(tag, attributes, parent)
            # A <header> propagates its enclosing zone, because a heading inside it is that section's title.
            outer_zone = (
                parent.zone
                if tag == "header"
                else parent.outer if zone == parent.zone else zone
            )
            self._open.append(
                _Element(
                    tag, zone, len(self._open) if is_block else parent.block, outer_zone
                )
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        is_inline_boilerplate = (
            element.zone == Zone.FURNITURE != self._open[element.block].zone
        )
        if element.zone != Zone.HIDDEN and not is_inline_boilerplate:
            self._pieces.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = self._open[self._open[-1].block]
                self.blocks.append(Block(block.tag, block.zone, text))
            self._pieces.clear()


def _classify_zone(tag: str, attributes: dict[str, str], parent: _Element) -> Zone:
    style = attributes.get("style", "").replace(" ", "")
    role = attributes.get("role")
    if (
        parent.zone == Zone.HIDDEN
        or tag in _HIDDEN_TAGS
        or "hidden" in attributes
        or "display:none" in style
    ):
        return Zone.HIDDEN
    if (
        tag == "main"
        or role == "main"
        or (tag in _HEADING_TAGS and parent.zone != parent.outer == Zone.ARTICLE)
    ):
        return Zone.ARTICLE
    if tag in ("html", "body"):
        return parent.zone
    if (
        parent.zone == Zone.FURNITURE
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    ):
        return Zone.FURNITURE
    # Ignore heading ids because they are generated from the heading text.
    names = {
        *attributes.get("class", "").split(),
        "" if tag in _HEADING_TAGS else attributes.get("id", ""),
    }
    if names & _ARTICLE_NAMES and not names & _BOILERPLATE_NAMES:
        return Zone.ARTICLE
    words = {
        word
        for name in names
        if not _MODIFIER_PREFIX_PATTERN.match(name)
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    if words & _BOILERPLATE_NAMES:
        return Zone.FURNITURE
    return Zone.ARTICLE if tag == "article" else parent.zone
