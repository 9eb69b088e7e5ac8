"""Extract the main text of web pages by text-to-tag ratio (Weninger, Hsu and Han, 2010).

Prose has a high text-to-tag ratio and menus have a low one. Per-line ratios are smoothed with a
Gaussian kernel and thresholded into two clusters. Lines in the upper cluster determine which page
regions are content, and those regions are kept in full, including short lines. Adjacent dense
sections with the same parent are scored and kept as a group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Hashable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from threadmill.llm.html_lines import CONTAINER_TAGS, HEADING_TAGS, Line, LineParser
from threadmill.llm.texts import decode_utf8, apply_text_udf

SIGMA = 1.0
# Content regions need this fraction of the maximum region weight. The headline's region is boosted.
_MIN_SHARE = 0.5
_HEADLINE_BONUS = 3
# Boosts `<article>` and `<main>` regions without raising the threshold for other regions.
_DECLARED_ARTICLE_BONUS = 2
_MAX_INTRO_LINES = 4
# A comments heading preceded by fewer characters is treated as coming before the article.
_MIN_ARTICLE_CHARS = 200
# Bare text up to this length at the start of a container is a label, e.g. a comment's author name.
_MAX_LABEL_CHARS = 80


class _Section(NamedTuple):
    """Consecutive lines of one region. `boxes` holds their common container and its parent."""

    region: Hashable
    first: int
    last: int
    weight: int
    boxes: set[int]
    has_body: bool


def with_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add a `text` column with the main content of `html`, with blocks separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles,
    hidden elements, and anything marked up as a menu, header, footer, sidebar, notice, ad, form or
    comment contribute tags but no text. Null or boilerplate-only pages yield an empty string.
    Containers that follow the article under a heading such as "Comments" are excluded regardless
    of length. Malformed HTML is parsed on a best-effort basis.

    Args:
        sigma: the standard deviation of the Gaussian smoothing kernel, in lines.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")
    return pages.withColumn(
        "text",
        apply_text_udf(
            lambda html: extract_main_text(decode_utf8(html), sigma), "html", "string"
        ),
    )


def extract_main_text(html: str, sigma: float = SIGMA) -> str:
    """Extract the main text from a single HTML page."""
    page = LineParser(html)
    blocks = _extract_content(page, sigma)
    if not blocks and page.around_headline:
        # Some sites wrap the whole page in a form, or in a container named like boilerplate.
        fallback_blocks = _extract_content(
            LineParser(html, page.around_headline), sigma
        )
        blocks = fallback_blocks if len(fallback_blocks) > 1 else []
    return "\n\n".join(blocks)


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth `values` with a normalized Gaussian kernel truncated at three sigmas."""
    radius = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    unpadded = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[unpadded]
        / np.convolve(np.ones(len(values)), kernel)[unpadded]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split with the least within-cluster variance.

    The lower cluster is seeded with a zero so that a page containing only prose is not split.
    """
    sorted_values = np.sort(values)
    n_upper = np.arange(len(sorted_values), 0, -1)
    n_lower = len(sorted_values) + 1 - n_upper
    upper_sums = sorted_values[::-1].cumsum()[::-1]
    mean_diffs = upper_sums / n_upper - (upper_sums[0] - upper_sums) / n_lower
    return float(sorted_values[np.argmax(n_upper * n_lower * mean_diffs**2)])


def _extract_content(page: LineParser, sigma: float) -> list[str]:
    regions = _assign_regions(page)
    lines = _remove_comments(page.lines, regions)
    ratios = np.log1p([_prose_chars(line) / max(line.n_tags, 1) for line in lines])
    if not ratios.any():
        return []
    smoothed = gaussian_smooth(ratios, sigma)
    dense_mask = (smoothed >= cluster_threshold(smoothed)).tolist()

    keep_mask = [False] * len(lines)
    for first, last in _content_spans(page, lines, regions, dense_mask):
        first = _find_intro_start(page, first)
        keep_mask[first : last + 1] = [True] * (last + 1 - first)
    return [
        line.text for line, keep in zip(lines, keep_mask) if keep and _is_prose(line)
    ]


def _find_intro_start(page: LineParser, first: int) -> int:
    """Extend a region's start to preceding headings, or to a headline and intro in its parent container."""
    lines = page.lines
    parent_box = page.boxes[page.lines[first].box][0]
    if lines[first].tag == "h1":
        return first
    min_start = max(first - _MAX_INTRO_LINES, 0)
    for start in reversed(range(min_start, first)):
        if not _is_prose(lines[start]) or lines[start].article != lines[first].article:
            break
        if lines[start].tag == "h1" and lines[start].box == parent_box:
            return start
    while (
        first > min_start
        and lines[first - 1].tag in HEADING_TAGS
        and lines[first].tag != "h1"
    ):
        first -= 1
    return first


def _prose_chars(line: Line) -> int:
    return max(len(line.text) - line.n_link_chars, 0)


def _is_prose(line: Line) -> bool:
    """Return whether the line is neither boilerplate nor an entry in a list of links."""
    is_menu = 4 * _prose_chars(line) < len(line.text)
    return bool(line.text) and (
        not is_menu or line.tag == "p" or line.tag in HEADING_TAGS
    )


def _assign_regions(page: LineParser) -> list[Hashable]:
    """Assign each line to its `<article>` or `<main>`, or else to its nearest multi-line container.

    Sibling containers with the same CSS class belong to one region.
    """
    n_lines = Counter(line.box for line in page.lines)
    for box in range(len(page.boxes) - 1, 0, -1):
        n_lines[page.boxes[box][0]] += n_lines[box]
    box_regions: list[Hashable] = [0]
    for box, (parent, classes) in enumerate(page.boxes[1:], 1):
        box_regions.append(
            (parent, classes)
            if classes
            else box if n_lines[box] > 1 else box_regions[parent]
        )
    return [line.article or box_regions[line.box] for line in page.lines]


def _remove_comments(lines: list[Line], regions: list[Hashable]) -> list[Line]:
    """Clear the text of regions that start at or after a comments heading below the article body.

    This runs before clustering, as long comments would raise the threshold and exclude the article.
    """
    headline_index = max(
        (i for i, line in enumerate(lines) if line.tag == "h1" and line.text), default=0
    )
    n_chars = 0
    for start, line in enumerate(lines[headline_index:], headline_index):
        if n_chars >= _MIN_ARTICLE_CHARS and line.opens_discussion:
            body_regions, remaining = set(regions[headline_index:start]), zip(
                lines[start:], regions[start:]
            )
            return lines[:start] + [
                block if region in body_regions else block._replace(text="")
                for block, region in remaining
            ]
        n_chars += _prose_chars(line)
    return lines


def _content_spans(
    page: LineParser, lines: list[Line], regions: list[Hashable], dense_mask: list[bool]
) -> list[tuple[int, int]]:
    """Return the inclusive line range of each region or section group with enough dense text."""
    candidates = [i for i, line in enumerate(lines) if line.text]
    char_counts = [
        _prose_chars(line) * is_dense for line, is_dense in zip(lines, dense_mask)
    ]
    char_counts = (
        char_counts if any(char_counts) else [_prose_chars(line) for line in lines]
    )
    sections = list(_split_sections(page, candidates, regions, char_counts))
    weights: Counter[Hashable] = Counter()
    for section in sections:
        weights[section.region] += section.weight
    base_threshold = _MIN_SHARE * max(weights.values())
    headline_regions = {
        regions[b] for a, b in zip(candidates, candidates[1:]) if lines[a].tag == "h1"
    }
    for region in headline_regions:
        weights[region] *= _HEADLINE_BONUS
    boosted_threshold = _MIN_SHARE * max(weights.values())
    article_regions = {regions[i] for i in candidates if lines[i].article}
    for region in article_regions:
        weights[region] *= _DECLARED_ARTICLE_BONUS

    # The headline bonus does not raise the threshold for siblings of the same kind (article or not).
    lead_sections = [
        section for section in sections if section.region in headline_regions
    ]
    sibling_keys = {
        (box, lead.region in article_regions)
        for lead in lead_sections
        for box in lead.boxes
    }

    def min_weight(section: _Section) -> float:
        is_sibling = any(
            (box, section.region in article_regions) in sibling_keys
            for box in section.boxes
        )
        return base_threshold if is_sibling else boosted_threshold

    selected = {
        section.region
        for section in sections
        if weights[section.region] >= min_weight(section)
    }
    spans: dict[Hashable, tuple[int, int]] = {}
    for i in candidates:
        if regions[i] in selected and not lines[i].opens_discussion:
            spans[regions[i]] = (spans.get(regions[i], (i, i))[0], i)
    group_spans = [
        (group[0].first, group[-1].last)
        for group in _group_adjacent_sections(lines, sections)
        if any(s.region in selected for s in group)
        or sum(s.weight for s in group) >= min(map(min_weight, group))
    ]
    return [*spans.values(), *group_spans]


def _split_sections(
    page: LineParser,
    candidates: list[int],
    regions: list[Hashable],
    char_counts: list[int],
) -> Iterator[_Section]:
    """Split non-empty lines at region boundaries. Wrappers that add no lines do not count as parents."""
    lines = page.lines
    direct_parents = [box[0] for box in page.boxes]
    n_lines = Counter(lines[i].box for i in candidates)
    for box in range(len(direct_parents) - 1, 0, -1):
        n_lines[direct_parents[box]] += n_lines[box]
    effective_parents = [0]
    for box, parent in enumerate(direct_parents[1:], 1):
        effective_parents.append(
            parent if n_lines[parent] > n_lines[box] else effective_parents[parent]
        )

    for region, group in groupby(candidates, regions.__getitem__):
        indices = list(group)
        box, other_box = lines[indices[0]].box, lines[indices[-1]].box
        while box != other_box:
            box, other_box = min(box, other_box), direct_parents[max(box, other_box)]
        weight = sum(char_counts[i] for i in indices)
        has_body = any(char_counts[i] and _is_body(lines[i]) for i in indices)
        yield _Section(
            region,
            indices[0],
            indices[-1],
            weight,
            {box, effective_parents[box]},
            has_body,
        )


def _group_adjacent_sections(
    lines: list[Line], sections: list[_Section]
) -> list[list[_Section]]:
    """Group adjacent dense sections that share a parent.

    Sections inside `<article>` or `<main>` are never grouped, and sections before the headline are
    not grouped with it. Text under a label or a different parent ends a group, but a later section
    with a heading can resume it.
    """
    groups: list[list[_Section]] = []
    group_by_box: dict[int, list[_Section]] = {}
    active_boxes: set[int] = set()
    after_headline = False
    for section in sections:
        section_lines = lines[section.first : section.last + 1]
        headings = HEADING_TAGS & {
            line.tag
            for line in section_lines
            if line.text and not line.opens_discussion
        }
        if "h1" in headings and not after_headline:
            group_by_box = {}
            active_boxes = set()
            after_headline = any(map(_prose_chars, section_lines))
        if section_lines[0].article:
            continue
        if (
            section_lines[0].opens_discussion
            or _is_label(section_lines[0])
            and not headings
        ):
            # A standalone label is a caption and does not end the current group.
            active_boxes = active_boxes if len(section_lines) == 1 else set()
            continue
        if headings and (shared_boxes := section.boxes & group_by_box.keys()):
            group = group_by_box[min(shared_boxes)]
        elif active_boxes.isdisjoint(section.boxes):
            group, active_boxes = [], set()
            groups.append(group)
        active_boxes |= section.boxes
        for box in section.boxes:
            group_by_box.setdefault(box, group)
        if section.has_body:
            group.append(section)
    return [group for group in groups if len(group) > 1]


def _is_body(line: Line) -> bool:
    return _is_prose(line) and line.tag not in HEADING_TAGS


def _is_label(line: Line) -> bool:
    return (
        _is_prose(line)
        and line.tag in CONTAINER_TAGS
        and len(line.text) <= _MAX_LABEL_CHARS
    )
