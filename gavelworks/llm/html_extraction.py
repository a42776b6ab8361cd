"""Main text extraction from web pages using line-block distribution (Chen, 2010).

After stripping markup, line lengths are summed over a sliding window. The sum rises sharply where
body text begins and drops to zero where only layout and links follow. The text between those two
points is the article. Pages are processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gavelworks.llm.batches import readable, sliced_udf, with_struct_fields
from gavelworks.llm.html_lines import Element, Line, extract_text_lines
from gavelworks.llm.tables import read_corpus

# Elements that may contain both an article and a headline marked up separately from it.
_CONTAINER_TAGS = ("div", "section")


@dataclass(frozen=True)
class CandidateRegion:
    """Consecutive lines with a non-zero window sum, and the peak sum over those lines."""

    lines: list[Line]
    peak: int

    @property
    def region(self) -> Element:
        return self.lines[0].region

    @property
    def weight(self) -> int:
        return sum(line.weight for line in self.lines)

    @property
    def has_headline(self) -> bool:
        return any(line.is_headline for line in self.lines)


@dataclass(frozen=True)
class LineBlockExtractor:
    """Extracts a page's main text from its line-block distribution.

    Line weights are summed over ``window`` lines. The highest-scoring candidate is the article,
    with no minimum length. A candidate with a headline has its weight multiplied by
    ``headline_factor``, and candidates inside an ``article`` or ``main`` element take priority.
    The article is extended to other candidates in the same element, and to those in a similar
    sibling element whose peak reaches both ``surge_chars`` and ``surge_share`` of its own peak.
    """

    window: int = 3
    surge_chars: int = 80
    surge_share: float = 0.3
    headline_factor: float = 4.0

    def main_text(self, html: str) -> str:
        """Return the text blocks from the article's first candidate to its last, one per line."""
        if not (candidates := self.stretches(extract_text_lines(html))):
            return ""
        best = max(candidates, key=self._claim)
        indices = [
            i
            for i, candidate in enumerate(candidates)
            if self._continues(best, candidate)
        ]
        selected = candidates[indices[0] : indices[-1] + 1]
        return "\n".join(
            line.text for candidate in selected for line in candidate.lines
        )

    def stretches(self, lines: list[Line]) -> list[CandidateRegion]:
        """Find candidate regions: runs of lines where the trailing window sum is non-zero."""
        lines = self._spaced(lines)
        prefix_sums = [0] * self.window + list(
            accumulate(line.weight for line in lines)
        )
        window_sums = [
            after - before
            for before, after in zip(prefix_sums, prefix_sums[self.window :])
        ]
        candidates, start = [], None
        for i, window_sum in enumerate(window_sums):
            if window_sum and start is None:
                start = i
            elif not window_sum and start is not None:
                candidates.append(
                    CandidateRegion(
                        lines[start : i - self.window + 1], max(window_sums[start:i])
                    )
                )
                start = None
        return candidates

    def _spaced(self, lines: list[Line]) -> list[Line]:
        """Insert ``window`` blank lines at each region boundary and after the last line."""
        padded = []
        for line, next_line in zip(lines, [*lines[1:], None]):
            padded.append(line)
            if next_line is None or next_line.region is not line.region:
                padded += [Line("", 0, line.region)] * self.window
        return padded

    def _claim(self, candidate: CandidateRegion) -> tuple[bool, float]:
        should_boost = candidate.has_headline and len(candidate.lines) > 1
        return candidate.region.in_main, candidate.weight * (
            self.headline_factor if should_boost else 1
        )

    def _continues(self, main: CandidateRegion, candidate: CandidateRegion) -> bool:
        main_region = main.region
        region = candidate.region
        if main_region is region or (
            main_region.in_main and region.in_main and not main_region.article
        ):
            return True
        adds_headline = candidate.has_headline and not main.has_headline
        parent = main_region.parent
        if (
            adds_headline
            and parent
            and parent.tag in _CONTAINER_TAGS
            and parent in (region, region.parent)
        ):
            return True
        is_similar = (main_region.parent, main_region.tag, main_region.classes) == (
            region.parent,
            region.tag,
            region.classes,
        )
        # Sibling divs without a class always match, so compare their weights instead.
        if is_similar and (main_region.tag, main_region.classes) == ("div", ""):
            is_similar = candidate.weight >= 2 * self.surge_share * main.weight
        meets_threshold = candidate.peak >= max(
            self.surge_chars, self.surge_share * main.peak
        )
        return meets_threshold and (is_similar or region.parent is main_region)


def extract_main_text(
    pages: DataFrame,
    html_col: str = "html",
    extractor: LineBlockExtractor = LineBlockExtractor(),
) -> DataFrame:
    """Add each page's main ``text`` and ``n_chars``, replacing any columns with those names.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null or boilerplate-only pages produce an empty string. Pages
    are never truncated, and duplicate rows are preserved.
    """

    def extract_batch(batch: pa.Array) -> list[tuple[str, int]]:
        return [
            (text, len(text)) for text in map(extractor.main_text, batch.to_pylist())
        ]

    extract_udf = sliced_udf(extract_batch, "struct<text: string, n_chars: bigint>")
    return with_struct_fields(pages, extract_udf(readable(html_col)))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")
