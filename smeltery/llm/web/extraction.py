"""Extract the main article from a web page by scoring its element tree.

Each paragraph is scored by length and comma count, and its score propagates to ancestor containers
with a weight that decays at each level. Scores are penalized by link density.
The top-scoring element is selected, along with siblings that appear to belong to the same article.
"""

from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.common.documents import sanitize_text
from smeltery.llm.common.tasks import Columns, map_texts
from smeltery.llm.web.hints import (
    UNLIKELY_CONTENT_WEIGHT,
    find_boilerplate,
    is_article,
    is_main_content,
    promise,
)
from smeltery.llm.web.outline import HEADING_TAGS, Element, Outline

_CONTAINER_TAGS = set("article body center div form main section td".split())

# Weights for propagating a paragraph's score to its ancestor containers, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CHARS_PER_POINT = 100
_FULL_PARAGRAPH_CHARS = 25
_SIBLING_SCORE_RATIO = 0.2
_LINK_LIST_DENSITY = 0.5
# Score multiplier for a container that has the page's only title among its paragraphs.
_TITLE_WEIGHT = 3
# A comment thread has at least this many posts, each starting with a byline (a short block with a link).
_THREAD_POSTS, _BYLINE_CHARS = 2, 60


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from each row's `html` column.

    Blocks are joined with single spaces in document order. The text is empty for null, empty or
    boilerplate-only pages. Malformed markup is parsed on a best-effort basis. Rows are processed
    independently, so duplicate rows and null ids pass through, and no shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> Columns:
        return [[extract_article_text(html) for html in html_batch.to_pylist()]]

    html_df = pages.select("page_id", "url", sanitize_text("html").alias("text"))
    return map_texts(html_df, extract_batch, "text string")


def extract_article_text(html: str) -> str:
    """Return the article text of one page as a single line."""
    outline = Outline(html)
    paragraphs = _extract_paragraphs(outline, find_boilerplate(outline))
    if not any(paragraph.points() for paragraph in paragraphs):
        return ""
    article_ids = _ScoredTree(outline.elements, paragraphs).article()
    return " ".join(
        paragraph.text for paragraph in paragraphs if paragraph.element in article_ids
    )


class _Paragraph(NamedTuple):
    element: int
    text: str
    link_chars: int

    def points(self) -> float:
        comma_count = sum(map(self.text.count, ",，、،"))
        length = len(self.text)
        base_score = (
            min(length / _FULL_PARAGRAPH_CHARS, 1)
            + comma_count
            + length / _CHARS_PER_POINT
        )
        return base_score * (1 - self.link_chars / length)

    def is_byline(self) -> bool:
        return self.link_chars > 0 and len(self.text) <= _BYLINE_CHARS


class _ScoredTree:
    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]):
        self._elements = elements
        self._chars = Counter()
        self._link_chars = Counter()
        # The nearest ancestor container of each element, excluding the element itself.
        self._container = [0] * len(elements)
        for element in elements[1:]:
            parent_id = element.parent
            is_container = elements[parent_id].tag in _CONTAINER_TAGS
            self._container[element.number] = (
                parent_id if is_container else self._container[parent_id]
            )
        self._promises = list(map(promise, elements))
        for element_id in self._threads(paragraphs):
            self._promises[element_id] = UNLIKELY_CONTENT_WEIGHT
        # An element's own score comes from its direct paragraphs, or from the single child it wraps.
        self._points = Counter()
        self._own_points = Counter()
        for paragraph in paragraphs:
            self._credit(paragraph)
        title_ids = {p.element for p in paragraphs if elements[p.element].tag == "h1"}
        self._title = title_ids.pop() if len(title_ids) == 1 else None
        prose_ids = (
            p.element for p in paragraphs if elements[p.element].tag not in HEADING_TAGS
        )
        self._with_prose = set(map(self._nearest_container, prose_ids))
        for element in reversed(elements[1:]):
            self._chars[element.parent] += self._chars[element.number]
            self._link_chars[element.parent] += self._link_chars[element.number]
        for element in reversed(elements[1:]):
            if self._chars[element.parent] == self._chars[element.number]:
                self._own_points[element.parent] += self._own_points[element.number]

    def article(self) -> set[int]:
        """Return the ids of elements whose own text is part of the article."""
        best = self._elements[max(self._points, key=self._score)]
        best = self._widen(self._out_of_table(best))
        article_ids = {
            best.number,
            *(sibling.number for sibling in self._continuations(best)),
        }
        if self._title and self._elements[best.parent].tag != "body":
            # Ids follow document order, so a title in this range is in a preceding sibling of `best`.
            article_ids |= (
                {self._title} if best.parent < self._title < best.number else set()
            )
        for element in self._elements:
            if element.parent in article_ids and not self._is_link_list(element):
                article_ids.add(element.number)
        return article_ids

    def _threads(self, paragraphs: list[_Paragraph]) -> set[int]:
        """Find containers holding only posts with bylines, regardless of class or id, and those posts."""
        by_container: dict[int, list[_Paragraph]] = {}
        for paragraph in paragraphs:
            if self._elements[paragraph.element].tag not in HEADING_TAGS:
                by_container.setdefault(
                    self._nearest_container(paragraph.element), []
                ).append(paragraph)
        posts = {
            element_id
            for element_id, blocks in by_container.items()
            if len(blocks) > 1 and blocks[0].is_byline()
        }
        mixed_content = {
            *by_container,
            *(
                self._container[element_id]
                for element_id in by_container.keys() - posts
            ),
        }
        post_counts = Counter(self._container[element_id] for element_id in posts)
        threads = {
            element_id
            for element_id, count in post_counts.items()
            if count >= _THREAD_POSTS
        } - mixed_content
        threads = {
            element_id for element_id in threads if self._promises[element_id] <= 1
        }
        return threads | {
            element_id for element_id in posts if self._container[element_id] in threads
        }

    def _credit(self, paragraph: _Paragraph) -> None:
        element_id = paragraph.element
        score = paragraph.points()
        self._chars[element_id] += len(paragraph.text)
        self._link_chars[element_id] += paragraph.link_chars
        element_id = self._nearest_container(element_id)
        self._own_points[element_id] += score
        for weight in _ANCESTOR_WEIGHTS:
            self._points[element_id] += weight * score
            if not element_id:
                break
            score *= min(self._promises[element_id], 1)
            element_id = self._container[element_id]

    def _nearest_container(self, element_id: int) -> int:
        return (
            element_id
            if self._elements[element_id].tag in _CONTAINER_TAGS
            else self._container[element_id]
        )

    def _is_titled(self, element_id: int) -> bool:
        """Return whether a non-body container directly holds the only title and a paragraph."""
        has_title = (
            self._title is not None and self._container[self._title] == element_id
        )
        return (
            has_title
            and element_id in self._with_prose
            and self._elements[element_id].tag != "body"
        )

    def _link_density(self, element_id: int) -> float:
        return self._link_chars[element_id] / max(self._chars[element_id], 1)

    def _score(self, element_id: int) -> float:
        penalized_score = self._points[element_id] * (
            1 - self._link_density(element_id)
        )
        weight = self._promises[element_id]
        if weight >= 1 and self._is_titled(element_id):
            weight = max(weight, _TITLE_WEIGHT)
        return weight * penalized_score

    def _out_of_table(self, best: Element) -> Element:
        """For a cell of a table that stands among the paragraphs of an article, their container."""
        container_id = self._container[best.number]
        return (
            self._elements[container_id]
            if best.tag == "td" and self._is_titled(container_id)
            else best
        )

    def _widen(self, best: Element) -> Element:
        """Return the article containing `best`, or else its outermost wrapper with no other text."""
        element = wrapper = best
        while element.number and not is_article(element):
            element = self._elements[element.parent]
            if self._chars[element.number] == self._chars[best.number]:
                wrapper = element
        return element if element.number else wrapper

    def _continuations(self, best: Element) -> list[Element]:
        """Return siblings that are standalone paragraphs, score well, or share `best`'s tag and class."""
        siblings = [
            e for e in self._elements[1:] if best.number and e.parent == best.parent
        ]
        # Next to a menu or at the top level, a shared lack of a class does not imply related content.
        is_layout = self._elements[best.parent].tag in ("body", "tr")
        is_layout |= any(map(self._is_link_list, siblings))
        min_score = _SIBLING_SCORE_RATIO * max(
            self._own_points[best.number], self._points[best.number]
        )
        best_class = best.attributes.get("class")

        def is_continuation(sibling: Element) -> bool:
            is_similar = (sibling.tag, sibling.attributes.get("class")) == (
                best.tag,
                best_class,
            )
            meets_threshold = self._own_points[sibling.number] >= min_score
            if is_article(best) or is_main_content(best):
                return sibling.tag == "h1" or (
                    is_similar and meets_threshold and not is_main_content(best)
                )
            if (
                sibling.tag not in _CONTAINER_TAGS
                and not self._own_points[sibling.number]
            ):
                return self._link_density(sibling.number) < _LINK_LIST_DENSITY
            both_bare = not (is_layout or best.attributes or sibling.attributes)
            return meets_threshold or (
                is_similar
                and (best_class is not None or both_bare or best.tag == "section")
            )

        candidates = (e for e in siblings if self._promises[e.number] >= 1)
        return [
            e for e in candidates if not self._is_link_list(e) and is_continuation(e)
        ]

    def _is_link_list(self, element: Element) -> bool:
        is_list = element.tag in _CONTAINER_TAGS or element.tag in ("ol", "ul")
        return is_list and self._link_density(element.number) > _LINK_LIST_DENSITY


def _extract_paragraphs(
    outline: Outline, boilerplate_ids: set[int]
) -> list[_Paragraph]:
    """Return a paragraph for each block with non-boilerplate text, with whitespace normalized."""
    link_ids = outline.within(lambda element: "href" in element.attributes)
    paragraphs = []
    for block in outline.blocks:
        fragments = [
            (element_id, text)
            for element_id, text in block.pieces
            if element_id not in boilerplate_ids
        ]
        if text := " ".join("".join(text for _, text in fragments).split()):
            non_link_text = "".join(
                text for element_id, text in fragments if element_id not in link_ids
            )
            link_chars = len(text) - len(" ".join(non_link_text.split()))
            paragraphs.append(_Paragraph(block.element, text, link_chars))
    return paragraphs
