"""HTML boilerplate removal based on tags, attributes and headings."""

import re
from collections import Counter
from functools import lru_cache

from fleetvitals.llm.html_blocks import HEADINGS, Block, Element

# Tag names and class, id or role keywords that identify page headers, user comments and other boilerplate.
_HEADER_WORDS = frozenset("banner header masthead topbar".split())
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus feedback replies reply respond responses".split()
)
_OTHER_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising alertdialog aside breadcrumb breadcrumbs complementary "
    "consent contentinfo cookie cookies copyright dialog foot footer form gdpr login menu menubar modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related search share sharing sidebar "
    "side signup social sponsor sponsored subscribe toolbar widget".split()
)
_BOILERPLATE_WORDS = _HEADER_WORDS | _COMMENT_WORDS | _OTHER_BOILERPLATE_WORDS
# Keywords that also match inside a compound word, such as "cookiebar" or "topnav".
_BOILERPLATE_STEM_PATTERN = re.compile(r"advert|cookie|footer|sidebar|menu\b|nav\b")
# Modifier classes such as "has-sidebar" or "tag-cookies" describe the content rather than identify the element.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*", re.IGNORECASE
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Generated names such as "x3ad9f" can contain a short keyword by chance.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*+"
)
# Comment section headings in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""(?P<before> \d+\ | readers?'?\ | user\ )?
        (?: comments? | replies | responses | kommentare? | commentaires? | comentarios?
          | leave\ a\ (?:comment|reply) )
        (?P<after> \ \(?\d+\)? )? :?""",
    re.IGNORECASE | re.VERBOSE,
)
_MIN_WRAPPED_CHARS = 300


def is_landmark(element: Element) -> bool:
    """Return whether the element's tag or role marks it as an article or the page's main content."""
    return element.tag in ("article", "main") or element.role in ("article", "main")


def remove_boilerplate_blocks(
    elements: list[Element], blocks: list[Block]
) -> list[Block]:
    """Filter out blocks in menus, headers, footers, sidebars, notices, ads, forms and comments.

    Elements that match a boilerplate keyword but wrap the page's content are kept, as are the headings in an
    article's own header. A container can also be identified as boilerplate by its leading heading.
    """
    char_counts: Counter[Element] = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text) - block.linked_chars
    title_ancestors, main_ancestors = set(), set()
    for element in reversed(elements[1:]):
        char_counts[element.parent] += char_counts[element]
        for ancestors, tag in (title_ancestors, "h1"), (main_ancestors, "main"):
            if element.tag == tag or element in ancestors:
                ancestors.update((element, element.parent))

    def wraps_content(element: Element, keywords: frozenset[str]) -> bool:
        min_fraction = (
            0.5
            if element in title_ancestors
            else float("inf") if keywords & _COMMENT_WORDS else 0.9
        )
        is_title_elsewhere = (
            bool(title_ancestors)
            and element not in title_ancestors
            and "form" not in keywords
        )
        is_large = char_counts[element] >= max(
            _MIN_WRAPPED_CHARS, min_fraction * max(char_counts[elements[0]], 1)
        )
        return element in main_ancestors or (is_large and not is_title_elsewhere)

    in_landmark, headings_only = set(), set()
    boilerplate = (
        _find_boilerplate_by_heading(elements, blocks)
        - title_ancestors
        - main_ancestors
    )
    for element in elements[1:]:
        keywords = _match_boilerplate_words(
            element.tag, "" if element.tag in HEADINGS else element.labels
        )
        if is_landmark(element) or element.parent in in_landmark:
            in_landmark.add(element)
        if element.parent in boilerplate:
            boilerplate.add(element)
        elif keywords and not wraps_content(element, keywords):
            (
                headings_only
                if keywords <= _HEADER_WORDS and element in in_landmark
                else boilerplate
            ).add(element)
        elif element.parent in headings_only and element.tag not in HEADINGS:
            headings_only.add(element)
    return [
        block
        for block in blocks
        if block.element not in boilerplate and block.element not in headings_only
    ]


def _find_boilerplate_by_heading(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the innermost containers that start with a heading such as "12 comments" and include the next block.

    Inside an article, a bare "Comments" is treated as an ordinary section heading.
    """
    headings = (block for block in blocks[1:] if block.element.tag in HEADINGS)
    heading_matches = {
        block: match
        for block in headings
        if (match := _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text))
    }
    if not heading_matches:
        return set()
    in_article: set[Element] = set()
    for element in elements:
        if element.tag == "article" or element.parent in in_article:
            in_article.add(element)

    seen, boilerplate, candidates = set(), set(), []
    for block in blocks:
        element, unseen = block.element, []
        while element and element not in seen:
            unseen.append(element)
            element = element.parent
        seen.update(unseen)
        if element in candidates:
            boilerplate.add(element)
        match = heading_matches.get(block)
        candidates = (
            unseen
            if match
            and (match["before"] or match["after"] or block.element not in in_article)
            else []
        )
    return boilerplate


@lru_cache(maxsize=4096)
def _match_boilerplate_words(tag: str, labels: str) -> frozenset[str]:
    words = _WORD_PATTERN.findall(
        _GENERATED_NAME_PATTERN.sub("", _MODIFIER_CLASS_PATTERN.sub("", labels))
    )
    stems = _BOILERPLATE_STEM_PATTERN.findall(" ".join(words).lower())
    return _BOILERPLATE_WORDS.intersection([tag, *map(str.lower, words), *stems])
