"""Main text extraction from web pages using text-to-tag ratios (Weninger et al., "CETR", 2010).

Each line is scored by its non-link characters per tag, or zero if the markup identifies it as
boilerplate. The ratios are smoothed with a Gaussian kernel, so that a short line between long ones
counts as content, and the threshold that best splits them into two clusters selects the content
lines. The article consists of those within the element enclosing the highest-scoring group of lines
and its headline. It is then expanded within that element, since smoothing blurs its boundaries.
"""

from bisect import bisect
from collections import Counter, defaultdict
from functools import partial
from itertools import chain, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import Batches, chunk_batches, map_batches
from tallyhouse.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    parse_lines,
)

SIGMA = 1.0

# Weight of the ratios outside the article, on pages that mark it up explicitly.
_OUTSIDE_ARTICLE_WEIGHT = 0.1
_LINK_DENSITY_THRESHOLD = 0.7
# Minimum fraction of a comment's byline taken up by the author link.
_BYLINE_LINK_DENSITY = 0.2
_NEARBY_LINES = 3
# Score multiplier for text associated with a headline.
_HEADLINE_FACTOR = 10
# A run of lines is short if its text length is below this fraction of the best group's.
_SHORT_RUN_RATIO = 0.2
_CHUNK_BYTES = 1 << 22


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Apply `main_text` to each row's `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Null HTML is treated as an empty page. Pages are processed independently, without a shuffle.
    """
    sanitized = pages.select(
        F.col("page_id").cast("bigint"),
        F.col("url").cast("string"),
        corpus.sanitize_text("html"),
    )

    def extract_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, "html", _CHUNK_BYTES):
            texts = [main_text(html, sigma) for html in chunk["html"].to_pylist()]
            yield chunk.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    extracted = map_batches(
        sanitized, extract_batches, "page_id bigint, url string, text string"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str, sigma: float = SIGMA) -> str:
    """Return the article's blocks in page order, joined by spaces, or "" if there is no article.

    Character references are decoded and whitespace is collapsed. `sigma` is the smoothing width,
    in lines. Malformed markup is parsed on a best-effort basis and never raises an error.
    """
    lines = parse_lines(html)
    ratios = compute_tag_ratios(lines)
    if not ratios.any():
        return ""
    # Log scaling keeps one huge paragraph from forming the upper cluster by itself.
    smoothed = smooth(np.log1p(ratios), sigma) * (ratios > 0)
    selected = np.flatnonzero(smoothed >= find_cluster_threshold(smoothed)).tolist()
    content = (
        number
        for number in _find_content_region(lines, selected)
        if _is_prose(lines, number)
    )
    return " ".join(lines[number].text for number in content)


def compute_tag_ratios(lines: list[Line]) -> np.ndarray:
    """Compute each line's non-link characters per tag, down-weighted using hints in the markup."""
    non_link_chars = np.array(
        [len(line.text) * (1 - line.link_share) for line in lines]
    )
    ratios = non_link_chars / [max(line.tags, 1) for line in lines]
    ratios *= [_is_prose(lines, number) for number in range(len(lines))]
    in_article = np.array([line.block.article is not None for line in lines], bool)
    if ratios[in_article].any():
        ratios[~in_article] *= _OUTSIDE_ARTICLE_WEIGHT
    return ratios


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing with zero padding at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def find_cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the two-cluster split with the least squared error.

    A zero is appended so that the lower cluster exists even on a page that is all content.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    deviations = lower_sizes * sorted_values.mean() - np.cumsum(sorted_values)[:-1]
    return sorted_values[
        1 + np.argmax(deviations**2 / (lower_sizes * lower_sizes[::-1]))
    ]


def _find_content_region(lines: list[Line], selected: list[int]) -> range:
    """Return the article's line range: its core lines plus related lines in the same element."""
    core = _find_core_lines(lines, selected)
    core_paths = {_find_container(lines[number].block).path for number in core}
    element = _find_container(lines[core[0]].block)
    while element.end_line <= core[-1]:
        element = element.parent.block
    if element.article is not None and element.article.tag == "article":
        element = element.article
        first, end = element.first_line, element.end_line
    else:

        def extends_region(number: int) -> bool:
            block = lines[number].block
            container = _find_container(block)
            is_related = (
                container is element
                or container.path in core_paths
                or block.tag == "td"
            )
            is_related = (
                is_related
                or container.tag == "section"
                and container.parent.block is element
            )
            return block.furniture or is_related and _is_prose(lines, number)

        first, end = core[0], core[-1] + 1
        while first > element.first_line and extends_region(first - 1):
            first -= 1
        while end < element.end_line and extends_region(end):
            end += 1
    if all(line.block.tag != "h1" for line in lines[first:end]):
        preceding = (
            number
            for number in reversed(range(first))
            if not lines[number].block.furniture
        )
        if (headline := next(preceding, None)) is not None and lines[
            headline
        ].block.tag == "h1":
            first = headline
    return range(first, end)


def _find_core_lines(lines: list[Line], selected: list[int]) -> list[int]:
    """Return high-confidence article lines: those selected in its element or in similar groups.

    Lines are grouped by container and by path of tags and classes. A comment thread can be longer
    than the article, but it is split across many groups, none of which follows a headline.
    """
    headlines = _find_headlines(lines)
    text_length = partial(_total_text_length, lines)
    body = [
        number for number in selected if lines[number].block.tag not in HEADING_TAGS
    ]
    lead_lines = {
        body[index]
        for index in map(partial(bisect, body), headlines)
        if index < len(body)
    }

    def contains_headline(element: Element) -> bool:
        return bisect(headlines, element.end_line - 1) > bisect(
            headlines, element.first_line - 1
        )

    def score_group(key: tuple[Element, int]) -> int:
        has_headline = groups[key][0] in lead_lines or contains_headline(key[0])
        return text_length(groups[key]) * (_HEADLINE_FACTOR if has_headline else 1)

    groups = defaultdict(list)
    for number in body or selected:
        groups[_find_container(lines[number].block), lines[number].block.path].append(
            number
        )
    container, path = best_key = max(groups, key=score_group)
    start = groups[best_key][0]
    min_length = _SHORT_RUN_RATIO * text_length(groups[best_key])
    comment_lines = _find_comment_lines(lines, selected)
    article_start = _find_article_start(lines, headlines, start)
    element = _find_article_element(container, article_start)
    element = _expand_to_adjacent_text(
        lines,
        element,
        set(selected) - comment_lines,
        article_start == start,
        min_length,
    )
    candidates = {
        article_start,
        *(n for n in selected if element.first_line <= n < element.end_line),
    }
    core = sorted(candidates - comment_lines | set(groups[best_key]))
    if element.tag in ("html", "body"):
        # A page-level element gives no indication of where the article ends.
        core = _trim_isolated_runs(lines, core, min_length)
    if (article := container.article) is not None and article.tag == "article":
        core = sorted({*core, article.first_line, article.end_line - 1})
    if contains_headline(container) and container.tag != "section":
        return core
    same_path_lines = [
        number for number in selected if lines[number].block.path == path
    ]
    return sorted({*core, *_trim_isolated_runs(lines, same_path_lines, min_length)})


def _find_article_start(lines: list[Line], headlines: list[int], start: int) -> int:
    """Return the headline's line number for the text at `start`, or `start` if it has none."""
    if not (num_preceding := bisect(headlines, start - 1)):
        return start
    headline = headlines[num_preceding - 1]
    heading = lines[headline].block
    container = _find_container(lines[start].block)
    if heading.article is not None or _find_container(heading).end_line > start:
        return headline
    # Treat a separate heading above a menu as the site name if the text marks its own start.
    has_own_start = (
        container.article is not None
        or lines[container.first_line].block.tag in HEADING_TAGS
    )
    return start if has_own_start and not _is_prose(lines, headline + 1) else headline


def _find_article_element(container: Element, article_start: int) -> Element:
    """Return the element enclosing both the article's main `container` and line `article_start`."""
    element = container.article or container
    while element.first_line > article_start or element.tag == "section":
        element = element.parent.block
    return element


def _expand_to_adjacent_text(
    lines: list[Line],
    element: Element,
    content: set[int],
    search_backwards: bool,
    min_length: float,
) -> Element:
    """Expand an element over adjacent `content` paragraphs totalling at least `min_length`."""

    def find_adjacent_paragraphs(numbers: range) -> list[int]:
        candidates = (n for n in numbers if not lines[n].block.furniture)
        candidates = (n for n in candidates if lines[n].block.tag not in HEADING_TAGS)
        run = takewhile(lambda n: n in content or lines[n].block.tag == "p", candidates)
        paragraphs = [
            n for n in run if n in content and lines[n].block.tag not in CONTAINER_TAGS
        ]
        return paragraphs if _total_text_length(lines, paragraphs) >= min_length else []

    while element.article is None:
        run = find_adjacent_paragraphs(range(element.end_line, len(lines)))
        if search_backwards and not run:
            run = find_adjacent_paragraphs(range(element.first_line)[::-1])
        if not run:
            break
        while not element.first_line <= run[-1] < element.end_line:
            element = element.parent.block
    return element


def _find_comment_lines(lines: list[Line], selected: list[int]) -> set[int]:
    """Find unlabelled comment lines: repeated containers that each start with a linked byline."""

    def has_byline(container: Element) -> bool:
        first_line = lines[container.first_line]
        is_byline = (
            first_line.block is container
            and first_line.link_share >= _BYLINE_LINK_DENSITY
        )
        return is_byline and container.end_line > container.first_line + 1

    candidates = list(
        filter(
            has_byline, {_find_container(lines[number].block) for number in selected}
        )
    )
    path_counts = Counter(container.path for container in candidates)
    spans = (
        range(c.first_line, c.end_line) for c in candidates if path_counts[c.path] > 1
    )
    return set(chain.from_iterable(spans))


def _trim_isolated_runs(
    lines: list[Line], numbers: list[int], min_length: float
) -> list[int]:
    """Trim runs below `min_length` from both ends, splitting runs at gaps between containers."""
    runs = [numbers[:1]]
    for previous, number in pairwise(numbers):
        container_changed = _find_container(
            lines[previous].block
        ) is not _find_container(lines[number].block)
        if container_changed and number - previous > _NEARBY_LINES:
            runs.append([])
        runs[-1].append(number)
    long_runs = [
        run for run in runs if _total_text_length(lines, run) >= min_length
    ] or runs
    return [
        number for number in numbers if long_runs[0][0] <= number <= long_runs[-1][-1]
    ]


def _total_text_length(lines: list[Line], numbers: list[int]) -> int:
    return sum(len(lines[number].text) for number in numbers)


def _find_headlines(lines: list[Line]) -> list[int]:
    """Return the line numbers of `h1` headings, falling back to the `h2` if there is only one."""
    h1_lines, h2_lines = (
        [
            n
            for n, line in enumerate(lines)
            if line.block.tag == tag and not line.block.furniture
        ]
        for tag in ("h1", "h2")
    )
    return h1_lines or (h2_lines if len(h2_lines) == 1 else [])


def _find_container(block: Element) -> Element:
    while block.tag not in CONTAINER_TAGS:
        block = block.parent.block
    return block


def _is_prose(lines: list[Line], number: int) -> bool:
    """Check that a line is not boilerplate or a link, allowing a lone linked paragraph or heading."""
    line = lines[number]
    if line.block.furniture:
        return False
    if line.link_share < _LINK_DENSITY_THRESHOLD:
        return True
    nearby = lines[max(number - 1, 0) : number + 2]
    num_link_lines = sum(
        other.link_share >= _LINK_DENSITY_THRESHOLD and not other.block.furniture
        for other in nearby
    )
    return num_link_lines == 1 and (
        line.block.tag == "p" or line.block.tag in HEADING_TAGS
    )
