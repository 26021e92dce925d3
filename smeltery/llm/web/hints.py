"""Heuristics that classify elements as content or boilerplate by tag, role, class and id."""

import re
from collections import Counter
from collections.abc import Set

from smeltery.llm.web.outline import HEADING_TAGS, Element, Outline

# Tags, ARIA roles, and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment commentlist comments consent cookie cookiebar cookies copyright disclaimer
    disqus feedback footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo recommended related replies reply respond responses share sharing
    sidebar sidenav signup social sponsor sponsored subnav subscribe toolbar topbar topnav
    widget""".split()
)
# Class/id keywords that make an element more likely, or less likely, to be article content.
_ARTICLE_KEYWORDS = {"article", "entry", "post", "story"}
_CONTENT_KEYWORDS = _ARTICLE_KEYWORDS | {"content", "main"}
_UNLIKELY_CONTENT_KEYWORDS = set(
    "aside bottom discussion foot legal rail side teaser top".split()
)
# Prefixes of class names and ids that describe a layout or a topic, such as `has-sidebar`.
_MODIFIER_KEYWORDS = set("category has no tag with without".split())

UNLIKELY_CONTENT_WEIGHT = 0.25

_GENERIC_CONTAINER_TAGS = ("div", "section")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")


def is_article(element: Element) -> bool:
    """Return whether the element is explicitly marked up as an article."""
    return (
        element.tag == "article" or element.attributes.get("itemprop") == "articleBody"
    )


def is_main_content(element: Element) -> bool:
    """Return whether the element is explicitly marked up as the page's main content."""
    return element.tag == "main" or element.attributes.get("role") == "main"


def promise(element: Element) -> float:
    """Return the element's score multiplier, based on its tag and attributes."""
    tokens = _get_name_tokens(element)
    if not _UNLIKELY_CONTENT_KEYWORDS.isdisjoint(tokens):
        return 1 if is_article(element) else UNLIKELY_CONTENT_WEIGHT
    if is_article(element):
        return 4
    return (
        2 if is_main_content(element) or not _CONTENT_KEYWORDS.isdisjoint(tokens) else 1
    )


def find_boilerplate(outline: Outline) -> set[int]:
    """Return the ids of boilerplate elements and their descendants.

    Article wrappers are exempt, as are code blocks, where a `comment` is part of the content.
    Headings in the article's own headers are preserved. A container that holds only a heading
    and boilerplate is flagged entirely.
    """
    elements = outline.elements
    char_counts = _count_paragraph_chars(outline)
    flagged = {element.number for element in elements if _is_boilerplate(element)}
    flagged -= outline.within(lambda element: element.tag in ("code", "pre"))
    flagged -= _find_content_wrappers(outline, flagged, char_counts)
    articles = outline.within(is_article)
    flagged |= _find_comment_articles(outline, articles, flagged)
    unflagged_chars = _count_paragraph_chars(outline, flagged)
    title_ancestors = outline.around(lambda e: e.tag == "h1")
    parents = (
        {elements[i].parent for i in flagged if char_counts[i]} - title_ancestors - {0}
    )
    flagged |= {
        i
        for i in parents
        if elements[i].tag in _GENERIC_CONTAINER_TAGS and not unflagged_chars[i]
    }
    headers = {i for i in flagged if _is_article_header(elements[i], articles)}
    headings = outline.within(lambda element: element.tag in HEADING_TAGS)
    return _find_subtree_elements(outline, flagged - headers) | (
        _find_subtree_elements(outline, headers) - headings
    )


def _find_content_wrappers(
    outline: Outline, flagged: set[int], char_counts: Counter
) -> set[int]:
    """Return the ids of flagged elements that actually wrap the main content.

    Some sites wrap the whole page in a form, or in a class named after its sidebar. Such a wrapper
    contains the page's title or main element, and most of its paragraph text. If no landmark exists
    outside the boilerplate, a form or an element with a content keyword only needs to contain a
    landmark and more text than the unflagged elements.
    """
    candidates = [outline.elements[i] for i in flagged]
    candidates = [
        e for e in candidates if e.tag == "form" or e.tag not in _BOILERPLATE_TAGS
    ]
    ancestors = outline.around(
        lambda element: element.tag == "h1" or is_main_content(element)
    )
    wrappers = {
        e.number
        for e in candidates
        if e.number in ancestors and 2 * char_counts[e.number] > char_counts[0]
    }
    boilerplate = _find_subtree_elements(outline, flagged - wrappers)
    if any(_is_landmark(e) and e.number not in boilerplate for e in outline.elements):
        return wrappers
    landmark_ancestors = outline.around(_is_landmark)
    unflagged_chars = _count_paragraph_chars(outline, boilerplate)[0]
    likely_wrappers = (
        e.number for e in candidates if e.tag == "form" or _has_article_keyword(e)
    )
    return wrappers | {
        i
        for i in likely_wrappers
        if i in landmark_ancestors and char_counts[i] > unflagged_chars
    }


def _find_comment_articles(
    outline: Outline, articles: set[int], flagged: set[int]
) -> set[int]:
    """Find articles nested in one with its own paragraph text, the HTML convention for comments."""
    nested = {
        e.number
        for e in outline.elements
        if e.tag == "article" and e.parent in articles
    }
    if not nested:
        return nested
    nested -= outline.around(lambda element: element.tag == "h1")
    own_chars = _count_paragraph_chars(outline, flagged | nested)
    article_subtrees = outline.within(
        lambda element: is_article(element) and own_chars[element.number] > 0
    )
    return nested & article_subtrees


def _count_paragraph_chars(
    outline: Outline, excluded_ids: Set[int] = frozenset()
) -> Counter:
    """Count non-heading characters under each element, skipping the subtrees of `excluded_ids`."""
    char_counts = Counter()
    skipped = _find_subtree_elements(outline, excluded_ids)
    for block in outline.blocks:
        if outline.elements[block.element].tag not in HEADING_TAGS:
            char_counts[block.element] += sum(
                len(text.strip()) for i, text in block.pieces if i not in skipped
            )
    for element in reversed(outline.elements[1:]):
        char_counts[element.parent] += char_counts[element.number]
    return char_counts


def _find_subtree_elements(outline: Outline, root_ids: Set[int]) -> set[int]:
    return (
        outline.within(lambda element: element.number in root_ids)
        if root_ids
        else set()
    )


def _is_landmark(element: Element) -> bool:
    return element.tag == "h1" or is_main_content(element) or is_article(element)


def _has_article_keyword(element: Element) -> bool:
    return not _CONTENT_KEYWORDS.isdisjoint(_get_name_tokens(element))


def _is_article_header(element: Element, articles: set[int]) -> bool:
    markers = _BOILERPLATE_KEYWORDS.intersection(_get_name_tokens(element)) | (
        {element.tag} & _BOILERPLATE_TAGS
    )
    in_article = element.parent in articles or not _ARTICLE_KEYWORDS.isdisjoint(
        _get_name_tokens(element)
    )
    return markers == {"header"} and in_article and not _is_hidden(element)


def _is_boilerplate(element: Element) -> bool:
    if (
        not element.attributes
        or element.tag in ("body", "html")
        or is_main_content(element)
    ):
        return element.tag in _BOILERPLATE_TAGS
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or _is_hidden(element)
        or (
            element.tag not in HEADING_TAGS
            and not _BOILERPLATE_KEYWORDS.isdisjoint(_get_name_tokens(element))
        )
    )


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    has_hidden_style = (
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _get_name_tokens(element: Element) -> list[str]:
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    tokenized_names = (
        [token.lower() for token in _NAME_TOKEN_PATTERN.findall(name)] for name in names
    )
    return [
        token
        for tokens in tokenized_names
        for token in tokens
        if tokens[0] not in _MODIFIER_KEYWORDS
    ]
