"""Extract the main text of web pages using the line-block length distribution (Chen Xin, 2010).

With the markup stripped, an article is a run of long lines, while menus and teasers are short, linked or far apart.
Text lengths are summed over a sliding window of lines. The sum rises sharply where content starts and drops to zero
where it ends, and the text between those two points is kept.

Lines with high link density count as empty, as does the markup between two containers. An interrupted article spans
several regions, so the highest-scoring region is kept together with the others in its container.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotorwatch.llm.batches import iter_utf8
from rotorwatch.llm.markup import Box, Doubt, Line, parse_lines
from rotorwatch.llm.rows import field, prefix_columns, restore_columns

MAX_LINK_DENSITY = 0.6
# Score multiplier for a region inside an article element. Applied again if the region is under the page's headline.
LANDMARK_WEIGHT = 6
SUSPECT_WEIGHT = 0.5
# Minimum character count credited to a region under a headline, however short the headline is.
HEADLINE_CHARACTERS = 30

_ROOT_TAGS = ("", "body")


def extract_main_text(
    pages: DataFrame, html_col: str = "html", window: int = 3, min_chars: int = 86
) -> DataFrame:
    """Add a ``text`` column with each page's article as decoded, whitespace-normalized blocks joined by newlines.

    Content starts where ``window`` lines total ``min_chars`` characters, or the page's maximum if that is lower.
    Null pages, empty pages and pages without an article yield an empty string. Pages are parsed in full, even if very
    long, deeply nested or truncated. Ties between regions go to the first. Duplicate rows are preserved, empty input
    yields empty output, and any existing ``text`` column is replaced.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one line, not {window}.")

    @F.arrow_udf("string")
    def extract_articles(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text(html.decode(errors="replace"), window, min_chars)
                for html in iter_utf8(htmls)
            ],
            pa.string(),
        )

    return restore_columns(
        prefix_columns(pages), text=extract_articles(field(html_col))
    )


class _TextRegion(NamedTuple):
    """A run of lines with nonzero window sums. ``home`` is its container and ``peak`` is its maximum window sum."""

    lines: range
    home: Box
    characters: int
    peak: int
    headline: int | None = None

    def emphasised(self, char_count: int) -> int:
        has_headline = self.headline is not None
        min_count = (
            HEADLINE_CHARACTERS
            if has_headline and self.lines[-1] != self.headline
            else 0
        )
        return max(char_count, min_count) * LANDMARK_WEIGHT ** (
            (self.home.tag == "article") + has_headline
        )


def main_text(html: str, window: int = 3, min_chars: int = 86) -> str:
    lines = _drop_suspect_lines(
        _unflag_dense_prose(parse_lines(html.removeprefix("\ufeff")), window, min_chars)
    )
    regions = list(
        _with_headlines(_find_regions(lines, window), lines, window, min_chars)
    )
    if not regions:
        return ""
    threshold = min(
        min_chars, max(region.emphasised(region.peak) for region in regions)
    )
    candidates = [
        region for region in regions if region.emphasised(region.peak) >= threshold
    ]
    best_region = max(
        candidates, key=lambda region: region.emphasised(region.characters)
    )
    headline_index = best_region.headline
    if best_region.home.tag in _ROOT_TAGS:
        article_regions = [
            region for region in candidates if region.home is best_region.home
        ]
    else:
        article_regions = _select_article_regions(
            best_region.home,
            (
                None
                if headline_index is None
                else _effective_container(lines[headline_index].box)
            ),
            regions,
            min_chars,
        )
    line_indices = {index for region in article_regions for index in region.lines} | {
        headline_index
    } - {None}
    return "\n".join(lines[index].text for index in sorted(line_indices))


def _select_article_regions(
    main_box: Box, headline_box: Box | None, regions: list[_TextRegion], min_chars: int
) -> list[_TextRegion]:
    """Return all regions from the first to the last that belongs to the article in ``main_box``.

    A region belongs if it is in that container, or if its peak reaches ``min_chars`` and it is nested one level deeper
    or shares the headline. Comments and teasers are lists of records, so they are nested two levels deep.
    """
    has_headline = (
        headline_box is main_box.parent and headline_box.tag not in _ROOT_TAGS
    )

    def is_article_region(region: _TextRegion) -> bool:
        box = region.home
        is_related = (box.parent and _is_continuation(main_box, box.parent)) or (
            has_headline and (box is headline_box or _is_similar_sibling(main_box, box))
        )
        is_lead = (
            has_headline
            and box is headline_box
            and region.headline is not None
            and region.lines.start < main_box.first
        )
        return (
            _is_continuation(main_box, box)
            or is_lead
            or (is_related and region.peak >= min_chars)
        )

    indices = [
        index for index, region in enumerate(regions) if is_article_region(region)
    ]
    return regions[indices[0] : indices[-1] + 1]


def _unflag_dense_prose(lines: list[Line], window: int, min_chars: int) -> list[Line]:
    """Clear the boilerplate flag on ambiguously named elements whose down-weighted peak still reaches ``min_chars``.

    A section only needs one paragraph of its own. Comments and teasers have none, because they are lists of records.
    """
    resolved: dict[Doubt | None, Doubt | None] = {None: None}

    def should_clear(flag: Doubt) -> bool:
        peak = np.convolve(
            [0, *map(_content_length, flag.prose)], np.ones(window)
        ).max()
        return not flag.firm and (
            peak > 0 if flag.tag == "section" else SUSPECT_WEIGHT * peak >= min_chars
        )

    for line in lines:
        unresolved, flag = [], line.doubt
        while flag not in resolved:
            unresolved.append(flag)
            flag = flag.outer
        for flag in reversed(unresolved):
            resolved[flag] = resolved[flag.outer] if should_clear(flag) else flag
    return [
        line._replace(doubt=resolved[line.doubt]) if line.doubt else line
        for line in lines
    ]


def _drop_suspect_lines(lines: list[Line]) -> list[Line]:
    """Drop lines in forms and elements with boilerplate-like names, unless they wrap most of the page's text."""
    unflagged = [line for line in lines if not line.doubt]
    if any(line.box.tag == "article" for line in unflagged):
        return unflagged
    with_wrappers = [
        line for line in lines if not line.doubt or line.doubt.holds_article
    ]
    return (
        with_wrappers
        if _total_content_length(with_wrappers) > 2 * _total_content_length(unflagged)
        else unflagged
    )


def _total_content_length(lines: list[Line]) -> int:
    return sum(map(_content_length, lines))


def _content_length(line: Line) -> int:
    return (
        len(line.text)
        if line.headline or line.linked <= MAX_LINK_DENSITY * len(line.text)
        else 0
    )


def _effective_container(box: Box) -> Box:
    """Return the container that a line shares with its neighbors, skipping single-line wrappers."""
    while box.parent and box.end - box.first < 2 and box.tag not in ("article", "main"):
        box = box.parent
    return box


def _is_similar_sibling(box: Box, other: Box) -> bool:
    return box.tag != "article" and (box.parent, box.tag, box.classes) == (
        other.parent,
        other.tag,
        other.classes,
    )


def _is_continuation(box: Box, other: Box) -> bool:
    """Return whether the containers hold one text: the same element, sibling sections or siblings of the same class."""
    return box is other or (
        _is_similar_sibling(box, other) and (box.tag == "section" or bool(box.classes))
    )


def _find_regions(lines: list[Line], window: int) -> Iterator[_TextRegion]:
    if not lines:
        return
    containers = [_effective_container(line.box) for line in lines]
    positions = np.cumsum(
        [
            0,
            *(
                1 if _is_continuation(*pair) else 1 + window
                for pair in zip(containers, containers[1:])
            ),
        ]
    )
    lengths = np.zeros(positions[-1] + 1, np.int64)
    lengths[positions] = list(map(_content_length, lines))
    window_sums = np.convolve(lengths, np.ones(window, np.int64))
    for run_start, run_end in np.flatnonzero(
        np.diff(window_sums > 0, prepend=False, append=False)
    ).reshape(-1, 2):
        first, end = np.searchsorted(positions, [run_start, run_end - window + 1])
        yield _TextRegion(
            range(first, end),
            containers[first],
            lengths[run_start:run_end].sum(),
            window_sums[run_start:run_end].max(),
        )


def _with_headlines(
    regions: Iterator[_TextRegion], lines: list[Line], window: int, min_chars: int
) -> Iterator[_TextRegion]:
    """Assign each region the headline at its start, or an earlier one separated only by a byline, links or a lead."""
    last_headline, chars_since_headline = None, 0
    for region in regions:
        start = region.lines.start
        parent = region.home.parent
        own_headline = next(
            (index for index in region.lines[:window] if lines[index].headline), None
        )
        if own_headline is not None:
            last_headline = own_headline
            chars_since_headline = -len(lines[own_headline].text)
        if last_headline is not None:
            headline_box = _effective_container(lines[last_headline].box)
            shares_container = (
                parent
                and parent.tag not in _ROOT_TAGS
                and parent in (headline_box, headline_box.parent)
            )
            # If the headline already has body text, a single top-level line is a footer rather than a continuation.
            is_footer = (
                chars_since_headline
                and len(region.lines) == 1
                and region.home.tag in _ROOT_TAGS
            )
            is_near = start - last_headline <= window and not is_footer
            follows_lead = shares_container and headline_box is parent
            if (chars_since_headline < min_chars and (is_near or shares_container)) or (
                is_near and follows_lead
            ):
                region = region._replace(headline=last_headline)
        chars_since_headline += region.characters
        yield region
