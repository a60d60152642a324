"""Extract the main text of web pages by scoring the element tree.

Paragraphs are scored by length and comma count, and their scores propagate to their ancestors
with decreasing weight. A container's score is discounted by its link density. The top container
is selected, along with siblings that score high enough or look like part of the article.
Boilerplate identifiable by tag, role, class or id is excluded before scoring.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from orbitlake.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, Page, parse_page
from orbitlake.llm.texts import make_text_udf, sanitize_text

# Tags, ARIA roles, and class or id words that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "consent cookie cookies copyright disclaimer foot footer gdpr header masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo recommended related share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments discussion disqus replies reply responses".split()
)
# A class or id made up entirely of these words marks an article.
_ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_ARTICLE_TAGS = frozenset({"article", "main"})
_PARAGRAPH_TAGS = HEADING_TAGS | {
    "p",
    "pre",
    "li",
    "dd",
    "dt",
    "blockquote",
    "figcaption",
}
_PROSE_TAGS = _PARAGRAPH_TAGS | {"ul", "ol", "dl"}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Class names such as `has-sidebar` or `comments-open` describe an element's state, not its purpose.
_STATE_NAME = re.compile(
    r"(?:has|with|no|is|tag|category)[-_].*|.*[-_](?:open|closed|enabled)"
)

_COMMAS = ",，、"
_MIN_PARAGRAPH_CHARS = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_SCORE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_MIN_SIBLING_CHARS = 80
_MAX_LINK_DENSITY = 0.5


def extract_main_text(
    pages: DataFrame, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add each page's article text as the `output` column, replacing any column of that name.

    Character references are decoded, whitespace is collapsed, and blocks are joined by a single
    space in document order. Null or empty HTML and pages without an article yield an empty string.
    There is no limit on page length or nesting depth. Score ties go to the first container.
    Rows are processed independently, so duplicate rows and other columns, including nulls, are
    preserved. Empty input returns no rows.
    """
    return pages.withColumn(
        output, make_text_udf(_extract_main_text_batch, "string")(sanitize_text(html))
    )


def main_text(markup: str) -> str:
    """Return the article text of a single HTML page."""
    return _ScoredPage(parse_page(markup)).main_text()


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(markup) for markup in pages.to_pylist()], pa.string())


class _ScoredPage:
    def __init__(self, page: Page):
        self._page = page
        self._marked = set(filter(_is_marked_article, page.elements))
        self._marks = self._marks_above()
        self._furniture = self._find_furniture()
        self._chars: Counter[Element] = Counter()
        self._link_chars: Counter[Element] = Counter()
        self._points: Counter[Element] = Counter()
        for block, text in self._measure().items():
            self._pass_points(block, text)

    def main_text(self) -> str:
        candidates = [
            element for element in self._page.elements if element in self._points
        ]
        if not candidates:
            return ""
        parts = self._with_siblings(self._widened(max(candidates, key=self._score)))
        excluded = self._furniture | self._foreign_to(parts)
        texts = (
            "".join(
                text
                for text, parent in self._page.pieces[e.start : e.end]
                if parent not in excluded
            )
            for e in parts
        )
        return " ".join(" ".join(texts).split())

    def _marks_above(self) -> dict[Element | None, frozenset[str]]:
        """Map each element to the tags of its article-marked ancestors, including itself."""
        article_tags: dict[Element | None, frozenset[str]] = {None: frozenset()}
        for element in self._page.elements:
            inherited = article_tags[element.parent]
            article_tags[element] = (
                inherited | {element.tag} if element in self._marked else inherited
            )
        return article_tags

    def _find_furniture(self) -> set[Element]:
        """Return the boilerplate elements.

        A form or an element with a boilerplate class or id is exempt if it wraps the only article.
        """
        wrappers = {element for element in self._marked if element.tag in _ARTICLE_TAGS}
        for element in self._marked:
            while (element := element.parent) and element not in wrappers:
                wrappers.add(element)

        boilerplate: set[Element] = set()
        ambiguous: set[Element] = set()
        for element in self._page.elements:
            words = set().union(*_class_and_id_words(element))
            if (
                element.parent in boilerplate
                or _is_boilerplate(element)
                or words & _COMMENT_WORDS
            ):
                boilerplate.add(element)
            elif element.tag == "form" or words & _BOILERPLATE_WORDS:
                (ambiguous if element in wrappers else boilerplate).add(element)
            elif element.parent in ambiguous:
                ambiguous.add(element)
        return (
            boilerplate
            if self._is_only_article(ambiguous, boilerplate)
            else boilerplate | ambiguous
        )

    def _is_only_article(
        self, ambiguous: set[Element], boilerplate: set[Element]
    ) -> bool:
        if not ambiguous or any(
            e.tag == "article" for e in self._marked - ambiguous - boilerplate
        ):
            return False
        char_counts: Counter[bool] = Counter()
        for text, element in self._page.pieces:
            if element not in boilerplate and element.tag != "a":
                char_counts[element in ambiguous] += len(text.strip())
        has_article_tag = any(element.tag in _ARTICLE_TAGS for element in ambiguous)
        return (
            char_counts[False]
            <= (1 if has_article_tag else _SIBLING_SCORE_RATIO) * char_counts[True]
        )

    def _measure(self) -> dict[Element, str]:
        """Count total and link characters per element, and return each block's direct text."""
        enclosing_block: dict[Element, Element] = {}
        link_elements: set[Element] = set()
        for element in self._page.elements:
            enclosing_block[element] = (
                element
                if element.tag in BLOCK_TAGS
                else enclosing_block[element.parent]
            )
            if element.parent in link_elements or (
                element.tag == "a" and "href" in element.attributes
            ):
                link_elements.add(element)

        paragraphs: defaultdict[Element, list[str]] = defaultdict(list)
        for text, element in self._page.pieces:
            if (text := text.strip()) and element not in self._furniture:
                paragraphs[enclosing_block[element]].append(text)
                self._chars[element] += len(text)
                if element in link_elements:
                    self._link_chars[element] += len(text)
        for element in self._page.elements[:0:-1]:
            for counts in (self._chars, self._link_chars):
                if element in counts:
                    counts[element.parent] += counts[element]
        return {block: " ".join(texts) for block, texts in paragraphs.items()}

    def _pass_points(self, block: Element, text: str) -> None:
        """Propagate a block's score to its containers. A container's direct text is one paragraph."""
        score = min(len(text) / 100, 3)
        if len(text) >= _MIN_PARAGRAPH_CHARS:
            score += 1 + sum(map(text.count, _COMMAS))
        score *= 1 - self._link_density(block)
        for weight, container in zip(_ANCESTOR_WEIGHTS, _iter_containers(block)):
            self._points[container] += weight * score

    def _score(self, element: Element) -> float:
        score = self._points[element] + _ARTICLE_SCORE_BONUS * len(self._marks[element])
        return score * (1 - self._link_density(element))

    def _link_density(self, element: Element) -> float:
        return self._link_chars[element] / max(self._chars[element], 1)

    def _widened(self, best: Element) -> Element:
        """Return the enclosing `<article>`, or else the outermost wrapper that adds no text."""
        for container in _iter_containers(best):
            if container.tag == "article":
                return container
        while best.parent and self._chars[best.parent] == self._chars[best]:
            best = best.parent
        return best

    def _with_siblings(self, best: Element) -> list[Element]:
        """Return `best` and its siblings from the same article. An `<article>` is returned alone."""
        if best.tag == "article" or best.parent is None:
            return [best]
        max_subtree_score: Counter[Element | None] = Counter()
        for element in reversed(self._page.elements):
            score = self._points[element] * (1 - self._link_density(element))
            max_subtree_score[element] = max(score, max_subtree_score[element])
            max_subtree_score[element.parent] = max(
                max_subtree_score[element], max_subtree_score[element.parent]
            )
        threshold = max(
            _MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * max_subtree_score[best]
        )
        css_class = best.attributes.get("class")
        in_article = bool(self._marks[best.parent])

        def should_include(sibling: Element) -> bool:
            same_tag_and_class = (
                sibling.tag == best.tag and sibling.attributes.get("class") == css_class
            )
            if sibling is best or (
                same_tag_and_class and (css_class or best.tag == "section")
            ):
                return True
            if sibling.tag in HEADING_TAGS:
                return in_article or sibling.start < best.start
            if self._marks[best] and not self._marks[sibling]:
                return False
            if sibling.tag in _PROSE_TAGS:
                return in_article or self._chars[sibling] >= _MIN_SIBLING_CHARS
            return max_subtree_score[sibling] >= threshold

        siblings = (
            element for element in self._page.elements if element.parent is best.parent
        )
        return [
            e
            for e in siblings
            if should_include(e) and self._link_density(e) <= _MAX_LINK_DENSITY
        ]

    def _foreign_to(self, parts: list[Element]) -> set[Element]:
        """Return nested articles and link-heavy containers within `parts`, with their descendants."""
        in_parts = set(parts)
        in_article = set()
        excluded = set()
        for element in self._page.elements:
            if element.tag == "article" or element.parent in in_article:
                in_article.add(element)
            if element.parent in in_parts:
                in_parts.add(element)
                is_container = (
                    element.tag in BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
                )
                is_link_heavy = (
                    is_container and self._link_density(element) > _MAX_LINK_DENSITY
                )
                is_nested_article = (
                    element.tag == "article" and element.parent in in_article
                )
                if element.parent in excluded or is_link_heavy or is_nested_article:
                    excluded.add(element)
        return excluded


def _iter_containers(element: Element | None) -> Iterator[Element]:
    """Walk up from `element` (inclusive), yielding blocks that could contain a whole article."""
    while element is not None:
        if element.tag in BLOCK_TAGS and element.tag not in _PROSE_TAGS:
            yield element
        element = element.parent


def _class_and_id_words(element: Element) -> list[set[str]]:
    """Split each class name and the id into lowercase words, ignoring state names.

    `<html>` and `<body>` are skipped because their classes and ids only describe the page layout.
    """
    if not element.attributes or element.tag in ("html", "body"):
        return []
    names = f"{element.attributes.get('class', '')} {element.attributes.get('id', '')}".split()
    semantic_names = (name for name in names if not _STATE_NAME.fullmatch(name))
    return [
        {word.lower() for word in _NAME_WORD.findall(name)} for name in semantic_names
    ]


def _is_marked_article(element: Element) -> bool:
    has_article_name = any(
        words and words <= _ARTICLE_WORDS for words in _class_and_id_words(element)
    )
    return (
        has_article_name
        or element.tag in _ARTICLE_TAGS
        or element.attributes.get("role") == "main"
    )


def _is_boilerplate(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _BOILERPLATE_TAGS
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or "display:none" in attributes.get("style", "").replace(" ", "").lower()
    )
