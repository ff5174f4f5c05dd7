"""HTML parsing into blocks of visible text, each with its chain of block-level ancestors.

Parsing takes a single pass and runs in linear time, even on malformed markup. Inline tags neither end a block nor
appear among its ancestors, so an unclosed ``<b>`` is harmless.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr "
    "ul".split()
)
# Raw text elements (not parsed as markup), elements that render no body text, and void elements.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PAGE_TAGS = frozenset(["html", "head", "body"])
# Elements whose end tag may be omitted, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    **dict.fromkeys(["p", *HEADINGS], _BLOCK_TAGS),
    "li": {"li"},
    **dict.fromkeys(["dt", "dd"], {"dt", "dd"}),
    **dict.fromkeys(["td", "th"], {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
    **dict.fromkeys(["thead", "tbody"], {"tbody", "tfoot"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | !\[CDATA\[ .*? (?: \]\]> | \Z )
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_AD_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:ads?|adsbygoogle|advert[a-z]*|sponsored)(?![a-z0-9])", re.IGNORECASE
)
# A longer aria-label is a caption rather than a name.
_MAX_LABEL_WORDS = 2
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``labels`` holds identifiers such as its class, id and role. Only the root has no parent."""

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    labels: str = ""
    is_hidden: bool = False
    role: str = ""


@dataclass(slots=True, eq=False)
class Block:
    element: Element
    text: str
    linked_chars: int


def parse_blocks(html: str) -> tuple[list[Element], list[Block]]:
    """Return elements (parents first) and blocks (in document order), with text unescaped and whitespace collapsed."""
    parser, position = _BlockParser(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        is_end_tag, tag, raw_attrs = match.groups("")
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_END_TAG_PATTERNS:
            position = (
                position
                if raw_attrs.endswith("/")
                else _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
            )
        elif tag:
            parser.start(tag, raw_attrs)
    parser.add_text(html[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser:
    def __init__(self):
        self._current = Element("body")
        self._open: Counter[str] = Counter()
        self._link_holder: Element | None = None
        self._texts: list[str] = []
        self._linked_chars = 0
        self.elements, self.blocks = [self._current], []

    def add_text(self, text: str) -> None:
        if self._current.is_hidden or not (self._texts or text.strip()):
            return
        text = (
            unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        self._texts.append(text)
        if self._link_holder:
            self._linked_chars += len(" ".join(text.split()))

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(Block(self._current, text, self._linked_chars))
        self._texts, self._linked_chars = [], 0

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in ("br", "hr") and not self._current.is_hidden:
            self.end_block()
        if tag in _VOID_TAGS or tag in _PAGE_TAGS:
            return
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
            self._close()
        is_hidden = (
            self._current.is_hidden
            or tag in _NON_CONTENT_TAGS
            or bool(attrs)
            and _is_hidden_element(tag, attrs)
        )
        # Treat a custom element as block-level unless it appears inline in text.
        is_custom_block = (
            "-" in tag
            and not self._texts
            and self._current.tag not in _IMPLICITLY_CLOSED_BY
        )
        if tag in _BLOCK_TAGS or (
            (is_hidden or is_custom_block) and not raw_attrs.endswith("/")
        ):
            if not is_hidden:
                self.end_block()
            classes = attrs.get("class", "")
            role = attrs.get("role", "")
            self._current = Element(
                tag,
                self._current,
                classes,
                _extract_labels(tag, attrs),
                is_hidden,
                role,
            )
            self._open[tag] += 1
            self.elements.append(self._current)
        elif tag == "a" and "href" in attrs:
            self._link_holder = self._current

    def end(self, tag: str) -> None:
        if self._open[tag]:
            while self._close() != tag:
                continue
        elif tag == "a":
            self._link_holder = None
        elif tag in _BLOCK_TAGS or tag == "br":
            self.add_text(" ")

    def _close(self) -> str:
        element = self._current
        if not element.is_hidden:
            self.end_block()
        if element is self._link_holder:
            self._link_holder = None
        self._open[element.tag] -= 1
        self._current = element.parent
        return element.tag


def _is_hidden_element(tag: str, attrs: dict[str, str]) -> bool:
    """Return whether the element is hidden or is an inline ad."""
    if "hidden" in attrs or attrs.get("aria-hidden") == "true":
        return True
    is_inline_ad = tag in ("a", "ins", "span") and _AD_CLASS_PATTERN.search(
        attrs.get("class", "")
    )
    return bool(is_inline_ad or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))


def _extract_labels(tag: str, attrs: dict[str, str]) -> str:
    labels = [
        attrs[name] for name in ("class", "id", "role", "itemprop") if name in attrs
    ]
    if "-" in tag:
        labels.append(tag)
    if (
        0 < len(attrs.get("aria-label", "").split()) <= _MAX_LABEL_WORDS
        and tag != "article"
    ):
        labels.append(attrs["aria-label"])
    return " ".join(labels)
