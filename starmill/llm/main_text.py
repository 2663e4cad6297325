"""Main content extraction from web pages, based on text density per line.

Once markup is stripped, an article is a region of long, closely spaced lines, while boilerplate is
short and separated by blank lines. Text lengths are summed over a sliding window of lines. The
article starts where that sum reaches a density threshold and ends before it drops to zero. If the
layout splits an article into several regions, they are combined through their shared container.

Pages are often minified to one line, so source line breaks are ignored. Each text block counts as a
line, and blank lines represent the layout markup between two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length

from starmill.llm.markup import Block, Element, extract_text_blocks

WINDOW_LINES = 3
DENSITY_THRESHOLD_CHARS = 160

# Minimum number of consecutive link-only lines treated as a menu.
MENU_LINES = 3

# Score multiplier, applied once if a region is marked up as content and once if it has a headline.
CONTENT_MARKUP_WEIGHT = 20

Line = Block | None


def _find_container(element: Element) -> Element | None:
    """Return the nearest layout container, treating a plain-text cell as part of its table."""
    container = element.container
    is_plain_cell = container and container.tag == "td" and not container.holds_blocks
    return container.parent.container if is_plain_cell else container


def _are_similar_containers(a: Element, b: Element) -> bool:
    """Return whether two containers look like consecutive sections of the same text."""
    is_section = a.style or a.tag == "section" or not (a.holds_blocks or b.holds_blocks)
    return (a.tag, a.style) == (b.tag, b.style) and a.tag != "article" and is_section


def _are_adjacent_containers(a: Element | None, b: Element | None) -> bool:
    """Return whether two containers are parent and child, or siblings under one headline."""
    parent_a = a and _find_container(a.parent)
    parent_b = b and _find_container(b.parent)
    share_headline = parent_a and parent_a is parent_b and parent_a.has_headline
    return bool(a and parent_a is b or b and parent_b is a or share_headline)


def _count_blank_lines(above: Element, below: Element) -> int:
    """Return the number of blank lines to insert between two blocks.

    This is 0 within one text flow, `WINDOW_LINES - 1` between adjacent containers or after a
    headline, and `WINDOW_LINES` otherwise.
    """
    if above.article and above.article is below.article:
        return 0
    a = _find_container(above)
    b = _find_container(below)
    while a and b and a is not b and _are_similar_containers(a, b):
        a = _find_container(a.parent)
        b = _find_container(b.parent)
    if a is b:
        return 0
    same_region = above.article is below.article and above.in_main == below.in_main
    is_near = (
        same_region and _are_adjacent_containers(a, b) or above.tag == "h1" != below.tag
    )
    return WINDOW_LINES - 1 if is_near else WINDOW_LINES


def page_lines(page: str) -> list[Line]:
    """Convert a page to lines, stripping markup and menus. Blank lines are None."""
    lines: list[Line] = []
    for only_links, group in groupby(
        extract_text_blocks(page), lambda block: not block.plain_size
    ):
        blocks = list(group)
        if only_links and len(blocks) >= MENU_LINES:
            blocks = [block for block in blocks if block.element.tag == "h1"]
        for block in blocks:
            n_blanks = (
                _count_blank_lines(lines[-1].element, block.element) if lines else 0
            )
            lines += [*[None] * n_blanks, block]
    return lines


def window_sums(lines: Sequence[Line]) -> list[int]:
    """Sum text lengths over a sliding window, including the partial windows at both ends."""
    padding = [0] * (WINDOW_LINES - 1)
    sizes = [max(line.plain_size, 1) if line else 0 for line in lines]
    prefix_sums = [0, *accumulate(padding + sizes + padding)]
    return [high - low for low, high in zip(prefix_sums, prefix_sums[WINDOW_LINES:])]


def _split_at_empty_windows(lines: Sequence[Line]) -> Iterator[Sequence[Line]]:
    start = 0
    for window, size in enumerate([*window_sums(lines), 0]):
        if not size:
            if start < window:
                yield lines[start : window - WINDOW_LINES + 1]
            start = window + 1


def _trim_to_dense_region(lines: Sequence[Line]) -> list[Block]:
    """Return the blocks from the first dense window to the last, plus adjacent short lines."""
    sums = window_sums(lines)
    threshold = min(DENSITY_THRESHOLD_CHARS, max(sums))
    dense_windows = [window for window, size in enumerate(sums) if size >= threshold]
    first, last = sorted((dense_windows[0], dense_windows[-1] - WINDOW_LINES + 1))
    headlines = [
        i for i, line in enumerate(lines[:first]) if line and line.element.tag == "h1"
    ]
    first = headlines[-1] if headlines else first
    while first > 0 and lines[first - 1]:
        first -= 1
    while last + 1 < len(lines) and lines[last + 1]:
        last += 1
    runs = (
        list(run)
        for has_text, run in groupby(lines[first : last + 1], bool)
        if has_text
    )
    return [block for run in runs if any(map(_is_prose, run)) for block in run]


def _is_prose(block: Block) -> bool:
    return bool(block.plain_size or block.element.tag == "h1")


def _has_headline(blocks: Sequence[Block]) -> bool:
    return any(block.element.tag == "h1" for block in blocks)


def _score_region(blocks: Sequence[Block]) -> int:
    has_content_markup = any(
        block.element.article or block.element.in_main for block in blocks
    )
    has_headline = len(blocks) > 1 and _has_headline(blocks)
    size = sum(block.plain_size + 1 for block in blocks)
    return size * CONTENT_MARKUP_WEIGHT ** (has_content_markup + has_headline)


def _find_enclosing_article(block: Block) -> Element | None:
    """Return the enclosing `<article>`. Class names are ignored, as they may mark only a part."""
    article = block.element.article
    return article if article and article.tag == "article" else None


def _article_blocks(regions: Sequence[list[Block]]) -> Iterator[Block]:
    """Yield the blocks of the top-scoring region and any related content.

    This includes the rest of its article and dense regions in the same content container.
    """
    best = max(regions, key=_score_region, default=[])
    articles = {block.element.article for block in best} - {None}
    containers = {block.element.content for block in best} - {None}
    threshold = min(DENSITY_THRESHOLD_CHARS, max(window_sums(best)))
    has_headline = _has_headline(best)
    # An article with its own headline is complete. If there are several, the others are teasers.
    if has_headline and all(map(_find_enclosing_article, best)):
        containers = set()
    container_blocks = (
        block for block in chain(*regions) if block.element.content in containers
    )
    has_teasers = len(set(map(_find_enclosing_article, container_blocks)) - {None}) > 1

    def is_candidate(block: Block) -> bool:
        return block.element.content in containers and not (
            has_teasers and _find_enclosing_article(block)
        )

    for region in regions:
        candidates = list(filter(is_candidate, region))
        keep = (
            max(window_sums(candidates)) >= threshold
            or _has_headline(candidates)
            and not has_headline
        )
        for block in region:
            if (
                region is best
                or block.element.article in articles
                or keep
                and is_candidate(block)
            ):
                yield block


def main_text(page: str | None) -> str:
    """Return the page's article text, one block per line in document order."""
    regions = list(
        map(_trim_to_dense_region, _split_at_empty_windows(page_lines(page or "")))
    )
    return "\n".join(block.text for block in _article_blocks(regions))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, the article extracted from `html`, and its length `n_chars` to every row.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. HTML entities are decoded, whitespace within a block is collapsed, and blocks are
    joined with newlines. A null or empty page, or one without an article, yields an empty string.
    Long and malformed pages are parsed in full. If two regions tie on score, the first is used.
    Nulls, duplicate rows and other columns pass through, but existing `text` and `n_chars` columns
    are overwritten. Empty input returns an empty result. No shuffle is required.
    """

    @arrow_udf("string")
    def extract(column):
        pages = (page.as_py() or b"" for page in column.cast(pa.large_binary()))
        return pa.array(
            (main_text(page.decode(errors="replace")) for page in pages), pa.string()
        )

    # Mark the UDF nondeterministic so Spark does not re-parse a page for each later use of `text`.
    extracted = pages.withColumn("text", extract.asNondeterministic()("html"))
    return extracted.withColumn("n_chars", length("text").cast("long"))
