"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Prose has many characters per tag, while menus have few. The per-line ratios are smoothed and clustered into
two groups. The content region is the element that contains most of the dense group; selecting a whole element
preserves the headings and short paragraphs between the dense lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holdover.llm.html_lines import CONTAINER_TAGS, Element, parse_lines
from holdover.llm.texts import annotate, lengths_to_bounds

# Gaussian kernel with a standard deviation of one line, truncated at three lines.
_SMOOTHING_RADIUS = 3
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) ** 2
)
_REGION_SHARE = 0.6
_PARAGRAPH_CHARS = 80


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, adverts, forms, comments and other boilerplate.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are separated
    by a blank line. Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis, and long or deeply nested pages are parsed in full. Pages are processed independently, so
    duplicates get identical text and empty input yields empty output. Input columns are preserved, except that an
    existing ``text`` column is replaced.
    """
    return annotate(pages, _extract_text_batch, "text string", html)


def extract_page_text(html: str) -> str:
    """Extract the article text from a single page."""
    lines, elements = parse_lines(html)
    line_stats = np.array(
        [(len(line.text), line.link_chars, line.n_tags) for line in lines], np.int64
    ).reshape(-1, 3)
    chars, link_chars, n_tags = line_stats.T
    is_boilerplate = _build_line_mask(
        _find_boilerplate(elements, chars - link_chars), len(lines)
    )
    prose_chars = np.where(is_boilerplate, 0, chars - link_chars)
    if not prose_chars.any():
        return ""
    density = gaussian_smooth(np.log1p(prose_chars / np.maximum(n_tags, 1)))
    is_dense = density >= cluster_threshold(density)
    in_region = _build_line_mask(
        _find_content_region(elements, prose_chars, is_dense), len(lines)
    )
    is_content = (
        in_region
        & ~is_boilerplate
        & np.where(is_dense, 5 * prose_chars >= chars, 2 * prose_chars >= chars)
    )
    return "\n\n".join(lines[i].text for i in np.flatnonzero(is_content))


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average, renormalised at the edges over the available neighbours."""
    return (
        np.convolve(values, _GAUSSIAN_KERNEL)
        / np.convolve(np.ones_like(values), _GAUSSIAN_KERNEL)
    )[_SMOOTHING_RADIUS:-_SMOOTHING_RADIUS]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in an optimal 2-means clustering with the lower centroid fixed at zero.

    Fixing that centroid avoids discarding the less dense half of a page that is entirely prose.
    """
    descending = np.sort(values)[::-1]
    explained_sum_squares = np.cumsum(descending) ** 2 / np.arange(1, len(values) + 1)
    return descending[explained_sum_squares.argmax()]


def _extract_text_batch(pages: pa.Array) -> dict[str, list[str]]:
    return {"text": [extract_page_text(html) for html in pages.to_pylist()]}


def _find_boilerplate(
    elements: list[Element], prose_chars: np.ndarray
) -> list[Element]:
    """Return the elements flagged as boilerplate and their headings, excluding page layout wrappers.

    A wrapper, such as a page-wide form, contains most of the page's text. Because long comments can outweigh it,
    it also qualifies if it contains most of the text outside other boilerplate, and at least a paragraph of it.
    """
    candidates = _find_wrapper_candidates(elements)
    flagged = [element for element in elements if element.is_furniture]
    is_known_boilerplate = _build_line_mask(
        (element for element in flagged if element not in candidates), len(prose_chars)
    )
    total_cumsum = lengths_to_bounds(prose_chars)
    remaining_cumsum = lengths_to_bounds(prose_chars * ~is_known_boilerplate)

    def is_wrapper(element: Element) -> bool:
        n_chars, n_remaining = (
            cumsum[element.end] - cumsum[element.first]
            for cumsum in (total_cumsum, remaining_cumsum)
        )
        return 2 * n_chars > total_cumsum[-1] or (
            n_remaining >= _PARAGRAPH_CHARS and 2 * n_remaining > remaining_cumsum[-1]
        )

    boilerplate = [
        element
        for element in flagged
        if not (element in candidates and is_wrapper(element))
    ]
    return [*boilerplate, *_find_boilerplate_headings(boilerplate, elements)]


def _find_wrapper_candidates(elements: list[Element]) -> set[Element]:
    """What holds the title or ``main``; or else a box with an article and its navigation, or a page-wide form."""
    if containers := _find_elements_containing(elements, "main", "h1"):
        return {el for el in containers if el.tag != "header"}
    root = elements[0]
    layouts = _find_elements_containing(
        elements, "article"
    ) & _find_elements_containing(elements, "nav", "aside")
    page_wide = {
        el
        for el in _find_elements_containing(elements, "article", "h2")
        if el.end - el.first == root.end
    }
    return {el for el in layouts if el.tag == "div"} | {
        el for el in page_wide if el.tag == "form"
    }


def _find_boilerplate_headings(
    boilerplate: list[Element], elements: list[Element]
) -> list[Element]:
    """Return the headings of sections that otherwise contain only boilerplate, such as a count above a comment list."""
    headings = [
        el
        for el in elements
        if el.tag in ("h2", "h3", "h4") and el.parent.tag == "section"
    ]
    if not headings:
        return []
    boilerplate_cumsum = lengths_to_bounds(
        _build_line_mask(boilerplate, elements[0].end)
    )
    spans = (
        (heading, heading.parent.first, heading.parent.end) for heading in headings
    )
    return [
        heading
        for heading, start, end in spans
        if 0
        < boilerplate_cumsum[end] - boilerplate_cumsum[heading.end]
        == end - start - 1
    ]


def _find_content_region(
    elements: list[Element], prose_chars: np.ndarray, is_dense: np.ndarray
) -> list[Element]:
    """Return the innermost container with most of the dense text, expanded to include its full article and title."""
    semantic_elements = _find_semantic_content(elements, prose_chars)
    eligible_chars = (
        prose_chars * _build_line_mask(semantic_elements, len(prose_chars))
        if semantic_elements
        else prose_chars
    )
    char_cumsum = lengths_to_bounds(
        eligible_chars * is_dense if eligible_chars[is_dense].any() else eligible_chars
    )

    def count_chars(element: Element) -> int:
        return char_cumsum[element.end] - char_cumsum[element.first]

    containers = [
        el
        for el in elements
        if el.tag in CONTAINER_TAGS
        and count_chars(el) >= _REGION_SHARE * char_cumsum[-1]
    ]
    if article := next(
        (el for el in reversed(containers) if el.tag == "article"), None
    ):
        return [article, *(el for el in elements if _is_title_of(article, el))]
    candidate = containers[-1]
    titles = (
        el for el in reversed(elements) if el.tag == "h1" and el.first < candidate.end
    )
    if title := next(
        (el for el in titles if eligible_chars[el.first : el.end].any()), None
    ):
        candidate = (
            _find_article_by_title(title, elements, eligible_chars, candidate)
            or candidate
        )
    if candidate.tag == "section":
        return [candidate.parent]
    # Adverts can split an article into sibling containers with the same tag and classes.
    is_fragment = candidate.classes or candidate.end - candidate.first == 1
    sibling_key = candidate.parent, candidate.tag, candidate.classes
    fragments = (
        [el for el in elements if (el.parent, el.tag, el.classes) == sibling_key]
        if is_fragment
        else [candidate]
    )
    is_title_near = (
        title and np.count_nonzero(prose_chars[title.end : fragments[0].first]) <= 1
    )
    return (
        [*fragments, replace(title, end=max(title.end, fragments[0].first))]
        if is_title_near
        else fragments
    )


def _is_title_of(article: Element, element: Element) -> bool:
    """Check whether ``element`` is a sibling ``h1`` just before the article, with a parent other than html or body."""
    is_adjacent = element.end == article.first and element.parent is article.parent
    return (
        element.tag == "h1"
        and is_adjacent
        and element.parent.tag not in ("html", "body")
    )


def _find_article_by_title(
    title: Element, elements: list[Element], prose_chars: np.ndarray, candidate: Element
) -> Element | None:
    """Return the container of the title and its first paragraphs, if the rest of the page has only isolated paragraphs.

    Notices and comments that are not flagged as boilerplate can outweigh a short article. However, each has its own
    container, whereas an article's paragraphs are consecutive.
    """
    is_paragraph = prose_chars >= _PARAGRAPH_CHARS
    is_paragraph[title.first : title.end] = False
    paragraph_cumsum = lengths_to_bounds(is_paragraph)
    article = next(
        (
            el
            for el in _self_and_ancestors(title)
            if paragraph_cumsum[el.end] > paragraph_cumsum[el.first]
        ),
        None,
    )
    if article is None or (
        article.first <= candidate.first and candidate.end <= article.end
    ):
        return None
    # Treat single-line containers as paragraphs, not boundaries, and a paragraph after a subheading as a continuation.
    is_boundary = np.zeros(len(prose_chars) + 1, bool)
    is_paragraph_or_heading = is_paragraph | _build_line_mask(
        (el for el in elements if el.tag == "h2"), len(prose_chars)
    )
    for element in elements:
        if element.tag in CONTAINER_TAGS and element.end - element.first > 1:
            is_boundary[[element.first, element.end]] = True
    is_continuation = (
        is_paragraph[1:] & is_paragraph_or_heading[:-1] & ~is_boundary[1:-1]
    )
    return None if is_continuation[article.end :].any() else article


def _find_semantic_content(
    elements: list[Element], prose_chars: np.ndarray
) -> list[Element]:
    """Return the ``article`` and ``main`` elements, unless they contain under 10% of the text and are likely teasers."""
    semantic_elements = [
        element for element in elements if element.tag in ("article", "main")
    ]
    return (
        semantic_elements
        if 10 * prose_chars[_build_line_mask(semantic_elements, len(prose_chars))].sum()
        >= prose_chars.sum()
        else []
    )


def _find_elements_containing(elements: list[Element], *tags: str) -> set[Element]:
    """Return the elements with any of the given tags, plus all their ancestors."""
    containers: set[Element] = set()
    for element in elements:
        if element.tag in tags:
            containers.update(
                takewhile(
                    lambda ancestor: ancestor not in containers,
                    _self_and_ancestors(element),
                )
            )
    return containers


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _build_line_mask(elements: Iterable[Element], n_lines: int) -> np.ndarray:
    deltas = np.zeros(n_lines + 1, np.int64)
    for element in elements:
        deltas[element.first] += 1
        deltas[element.end] -= 1
    return deltas.cumsum()[:-1] > 0
