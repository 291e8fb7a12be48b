"""Single-pass HTML parser that splits a page into text blocks and tolerates malformed markup."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that end a block of text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is neither parsed as markup nor rendered as page text.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
# Controls and graphics, whose text is not part of the surrounding sentence.
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus foot footer gdpr header masthead menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo promotion recommended related "
    "replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# Tags and names that indicate article content. Names must match in full.
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_NAME_PATTERN = re.compile(
    r"main|article|(article|entry|main|post|story)[-_]*(body|content|text)"
)
# Modifiers like `has-sidebar` and `category-social` describe the page and do not mark boilerplate.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|without|no|category|tag)[-_]"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<end>/)?(?P<tag>[a-zA-Z][^\s/>]*+)
        (?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME_PATTERN = re.compile(r"\d[A-Za-z]")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element, classified by its own tag and attributes.

    It contains the blocks from index `first` (inclusive) to `end` (exclusive).
    """

    tag: str
    first: int
    end: int = 0
    classes: str = ""
    surrounds: bool = False
    is_header: bool = False
    is_article: bool = False
    is_main: bool = False
    is_unread: bool = False
    is_link: bool = False


class Block(NamedTuple):
    """Whitespace-normalized text between two block boundaries.

    `depth` is the number of enclosing elements, and `shared_depth` is how many of those also
    enclose the previous block.
    """

    text: str
    tag: str
    link_density: float
    depth: int
    shared_depth: int


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the text blocks in document order and the elements that contain at least one."""
    parser = _BlockParser()
    for text, tag, is_end_tag, attributes in _tokenize(html):
        if text:
            parser.add_text(text)
        if tag and is_end_tag:
            parser.close(tag)
        elif tag:
            parser.open(tag, attributes)
    parser.close("")
    return parser.blocks, [
        element for element in parser.elements if element.end > element.first
    ]


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield each tag with its preceding text. Comments and raw text elements yield an empty tag."""
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        tag = (markup["tag"] or "").lower()
        is_end_tag = bool(markup["end"])
        text = html[position : markup.start()]
        position = markup.end()
        if (
            tag in _RAW_TEXT_TAGS
            and not is_end_tag
            and not markup["attributes"].endswith("/")
        ):
            position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).start()
        yield text, "" if tag in _RAW_TEXT_TAGS else tag, is_end_tag, markup[
            "attributes"
        ]
    yield html[position:], "", False, ""


def _parse_element(tag: str, raw_attrs: str, first_block: int) -> Element:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    semantic_names = (
        x
        for x in names
        if not _MODIFIER_NAME_PATTERN.search(x)
        and not _GENERATED_NAME_PATTERN.search(x)
    )
    words = {
        word.lower()
        for name in semantic_names
        for word in _NAME_WORD_PATTERN.findall(name)
    }
    is_boilerplate = tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
    is_article = tag in _ARTICLE_TAGS or any(
        _ARTICLE_NAME_PATTERN.fullmatch(x.lower()) for x in names
    )
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
    )
    return Element(
        tag,
        first_block,
        classes=attrs.get("class", ""),
        surrounds=is_boilerplate and tag not in ("html", "body", "main"),
        is_header=tag == "header" or "header" in words,
        is_article=is_article,
        is_main=tag == "main" or (tag != "article" and "main" in names),
        is_unread=tag in _SKIPPED_TAGS or (is_hidden and tag not in ("html", "body")),
        is_link=tag == "a" and "href" in attrs,
    )


class _BlockParser:
    """Tracks the stack of open elements and buffers text since the last block boundary."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self._open = [Element("", 0)]
        self._open_tags = Counter([""])
        self._block_tags = [""]
        self._unread = self._links = self._link_length = self._shared_depth = 0
        self._pieces: list[str] = []

    def add_text(self, text: str) -> None:
        if not self._unread:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pieces.append(text)
            self._link_length += len("".join(text.split())) if self._links else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.close(tag)
        while tag in _IMPLICITLY_CLOSED_BY.get(self._block_tags[-1], ()):
            self.close(self._block_tags[-1])
        if tag in _BLOCK_TAGS:
            self._end_block()
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        element = _parse_element(tag, attributes, len(self.blocks))
        self._open.append(element)
        self._count(element, 1)
        if tag in _BLOCK_TAGS:
            self._block_tags.append(tag)
        self.elements.append(element)

    def close(self, tag: str) -> None:
        """Close the innermost open `tag` and any elements still open inside it."""
        if not self._open_tags[tag]:
            self.add_text(" " if tag in _BLOCK_TAGS or tag == "br" else "")
            return
        while True:
            element = self._open[-1]
            if element.tag == self._block_tags[-1]:
                self._end_block()
                self._block_tags.pop()
                self._shared_depth = min(self._shared_depth, len(self._block_tags))
            self._count(self._open.pop(), -1)
            element.end = len(self.blocks)
            if element.tag == tag:
                return

    def _count(self, element: Element, delta: int) -> None:
        self._open_tags[element.tag] += delta
        self._unread += delta * element.is_unread
        self._links += delta * element.is_link

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            depth = len(self._block_tags)
            link_density = self._link_length / (len(text) - len(words) + 1)
            tag = self._block_tags[-1]
            self.blocks.append(
                Block(text, tag, link_density, depth, self._shared_depth)
            )
            self._shared_depth = depth
        self._pieces, self._link_length = [], 0
