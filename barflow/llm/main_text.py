"""Main text extraction from web pages using the line-block distribution method (Chen, 2009).

With the markup stripped, an article is a dense run of long lines, while menus and other
boilerplate are short, link-heavy or sparse. Text lengths are summed over a sliding window of
lines. Content lies between a sharp rise in that sum and its next drop to zero.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barflow.llm.html_lines import Element, Line, strip_markup
from barflow.llm.texts import map_texts, slice_batches, sanitize_text

# Score multiplier, applied once if a segment has a headline and once if it is marked as content.
_BONUS = 3


@dataclass(frozen=True)
class _TextSegment:
    """A run of lines with nonzero window sums, with its total weight and maximum window sum."""

    lines: list[Line]
    mass: int
    peak: int

    @property
    def box(self) -> Element:
        return self.lines[0].element.box

    @property
    def headlines(self) -> list[Line]:
        return [line for line in self.lines if line.element.name == "h1"]

    @property
    def prominence(self) -> tuple[bool, int]:
        has_headline = bool(self.headlines)
        is_titled_article = has_headline and self.box.name == "article"
        return is_titled_article, self.mass * _BONUS ** (
            has_headline + self.box.in_content
        )


def extract_main_text(
    pages: DataFrame, window: int = 3, min_peak_chars: int = 80
) -> DataFrame:
    """Return `page_id`, `url` and the article `text` extracted from each row's full `html`.

    Requires no shuffle. A null, empty or boilerplate-only page yields an empty string. Rows with
    null or duplicate ids and URLs are processed like any other.
    """
    if window < 1:
        raise ValueError("the window must hold at least one line")

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            texts = [
                extract_article_text(html, window, min_peak_chars)
                for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    return map_texts(pages, extract_batches, "page_id long, url string, text string")


def extract_article_text(html: str, window: int = 3, min_peak_chars: int = 80) -> str:
    """Extract a page's article, one line per block, with entities decoded and whitespace collapsed.

    The top-scoring segment is the article, however short. Other segments match if they are in the
    same container or a sibling of the same kind, or if they resemble it and their sum over `window`
    lines reaches `min_peak_chars`. All segments from the first match to the last are kept. If none
    has a headline, the preceding segment's headline, if any, is prepended.
    """
    segments = list(_find_segments(strip_markup(html), window))
    if not segments:
        return ""
    main_segment = max(segments, key=lambda segment: segment.prominence)
    match_indices = [
        index
        for index, segment in enumerate(segments)
        if _is_same_or_sibling_container(segment.box, main_segment.box)
        or (
            segment.peak >= min_peak_chars
            and _is_article_continuation(segment, main_segment)
        )
    ]
    article_segments = segments[match_indices[0] : match_indices[-1] + 1]
    lines = [line for segment in article_segments for line in segment.lines]
    if match_indices[0] and not any(segment.headlines for segment in article_segments):
        lines = (
            _lines_from_headline(segments[match_indices[0] - 1], min_peak_chars) + lines
        )
    return "\n".join(line.text for line in lines)


def _lines_from_headline(segment: _TextSegment, min_peak_chars: int) -> list[Line]:
    """Return the last headline, plus the lines after it if the peak reaches `min_peak_chars`."""
    if not segment.headlines or segment.peak < min_peak_chars:
        return segment.headlines[-1:]
    return segment.lines[segment.lines.index(segment.headlines[-1]) :]


def _weight(line: Line) -> int:
    """Return a line's non-link text length, or 0 if it is link-heavy. Headlines count in full."""
    non_link_chars = len(line.text) - line.link_characters
    if line.element.name == "h1":
        return len(line.text)
    return (
        non_link_chars
        if non_link_chars > 3 * line.links and 3 * non_link_chars > line.link_characters
        else 0
    )


def _find_segments(lines: list[Line], window: int) -> Iterator[_TextSegment]:
    """Yield text segments. A container boundary acts as a blank window, so no segment spans it."""
    for _, container_lines in groupby(lines, key=lambda line: line.element.box):
        container_lines = list(container_lines)
        weights = list(map(_weight, container_lines))
        prefix_sums = list(accumulate([0, *weights, *[0] * window]))
        window_sums = [
            after - before for before, after in zip(prefix_sums, prefix_sums[window:])
        ]
        start = None
        for index, window_sum in enumerate(window_sums):
            if start is None and window_sum and weights[index]:
                start = index
            elif start is not None and not window_sum:
                content_lines = [
                    line
                    for line in container_lines[start:index]
                    if _weight(line) or line.links == 1
                ]
                yield _TextSegment(
                    content_lines,
                    prefix_sums[index] - prefix_sums[start],
                    max(window_sums[start:index]),
                )
                start = None


def _is_same_or_sibling_container(container: Element, main_container: Element) -> bool:
    """Check for the same container, or non-article siblings with equal tag and nonempty classes."""
    key, main_key = (
        (element.parent, element.name, element.classes)
        for element in (container, main_container)
    )
    return container is main_container or (
        key == main_key and container.classes != "" and container.name != "article"
    )


def _is_article_continuation(segment: _TextSegment, main_segment: _TextSegment) -> bool:
    """Check for a similar container and at least half the weight of the main segment.

    An `<article>` element marks its own end, so it is never continued.
    """
    key, main_key = (
        (seg.box.in_content, seg.box.classes) for seg in (segment, main_segment)
    )
    return (
        main_segment.box.name != "article"
        and key == main_key
        and 2 * segment.mass >= main_segment.mass
    )
