"""Licence detection using a word-level generalised suffix automaton.

Each text is streamed through the automaton and matched against all templates in one pass.
Sufficiently long matches that occur in the same order in the text and a template are chained, so a
notice is detected even if it is reflowed, commented out or edited. Scanning requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.llm.batches import readable, sliced_udf, with_struct_fields
from gavelworks.llm.licence_texts import BASE_PHRASES, TEMPLATES
from gavelworks.llm.suffix_automaton import Match, SuffixAutomaton
from gavelworks.llm.tables import read_corpus
from gavelworks.llm.words import ALPHANUMERIC_TABLE, WordBatch, combine_hashes

_SCAN_RESULT_SCHEMA = """struct<
    n_words: bigint,
    phrases: array<struct<label: string, start: bigint>>,
    notices: array<struct<label: string, start: bigint, end: bigint, coverage: double>>,
    score: double>"""
_SEED_SHIFT = 64 - 20


class NoticeMatch(NamedTuple):
    """A notice at word offsets [``start``, ``end``) and the fraction of its template it covers."""

    label: str
    start: int
    end: int
    coverage: float


class LicenceScanner:
    """Match ``phrases`` exactly and ``templates`` approximately; both are (label, text) pairs.

    A match must span at least ``min_match_words`` words, or the whole pattern if that is shorter.
    Matches are chained across gaps of up to ``max_gap`` words in the text. A chain counts as a
    notice if it covers at least ``min_coverage`` of its template. Templates with fewer than
    ``short_template_words`` words must be fully covered.
    """

    def __init__(
        self,
        phrases: Sequence[tuple[str, str]] = BASE_PHRASES,
        templates: Sequence[tuple[str, str]] = TEMPLATES,
        min_match_words: int = 4,
        max_gap: int = 30,
        min_coverage: float = 0.5,
        short_template_words: int = 20,
    ) -> None:
        self._labels, texts = zip(*phrases, *templates)
        self._phrase_count = len(phrases)
        self._max_gap = max_gap
        words = WordBatch.of(pa.array(texts), ALPHANUMERIC_TABLE)
        self._sizes = np.diff(words.bounds).tolist()
        if not all(self._sizes):
            raise ValueError("every phrase and template must have a word")
        self._long = [min(size, min_match_words) for size in self._sizes]
        self._enough = [
            1.0 if size < short_template_words else min_coverage for size in self._sizes
        ]
        self._automaton = SuffixAutomaton(
            map(words.spelled, words.bounds, words.bounds[1:])
        )
        ngrams = dict(self._hashed_runs(words))
        spans = zip(words.bounds, self._sizes, self._long)
        self._seeds = np.concatenate(
            [ngrams[n][pos : pos + size - n + 1] for pos, size, n in spans]
        )

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, phrase matches, notices and best coverage for each text."""
        words = WordBatch.of(texts, ALPHANUMERIC_TABLE)
        matches = [defaultdict(list) for _ in range(len(texts))]
        for text_idx, span_start, span_end in self._stretches(words):
            span_words = words.spelled(span_start, span_end)
            for match in self._automaton.maximal_matches(span_words, min(self._long)):
                if match.length >= self._long[match.template]:
                    start = match.start + span_start - int(words.bounds[text_idx])
                    matches[text_idx][match.template].append(
                        match._replace(start=start)
                    )
        sizes = np.diff(words.bounds).tolist()
        return [
            (size, *self._findings(text_matches))
            for size, text_matches in zip(sizes, matches)
        ]

    def _hashed_runs(self, words: WordBatch) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each minimum match length n with the truncated hashes of all word n-grams."""
        ngram_hashes = word_hashes = words.hashes()
        for length in range(1, max(self._long) + 1):
            if length > 1:
                ngram_hashes = combine_hashes(
                    ngram_hashes[:-1], word_hashes[length - 1 :]
                )
            if length in self._long:
                yield length, (ngram_hashes >> _SEED_SHIFT).view(np.int64)

    def _stretches(self, words: WordBatch) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, start, end) for each word span that could contain a qualifying match.

        The automaton runs one Python step per word, so this hash prefilter limits what it scans.
        """
        is_seed = np.zeros(1 << 64 - _SEED_SHIFT, bool)
        is_seed[self._seeds] = True
        covered = [
            (np.flatnonzero(is_seed[ngram_hashes])[:, None] + np.arange(length)).ravel()
            for length, ngram_hashes in self._hashed_runs(words)
        ]
        if (positions := np.unique(np.concatenate(covered))).size:
            text_ids = np.searchsorted(words.bounds, positions, "right") - 1
            splits = np.flatnonzero((np.diff(positions) > 1) | (np.diff(text_ids) > 0))
            first_idx = np.append(0, splits + 1)
            last_idx = np.append(splits, -1)
            ends = positions[last_idx] + 1
            yield from zip(
                text_ids[first_idx].tolist(),
                positions[first_idx].tolist(),
                ends.tolist(),
            )

    def _findings(
        self, matches: dict[int, list[Match]]
    ) -> tuple[list, list[NoticeMatch], float]:
        phrases, candidates, score = [], [], 0.0
        for template, template_matches in matches.items():
            label = self._labels[template]
            if template < self._phrase_count:
                phrases += [(label, match.start) for match in template_matches]
                continue
            for covered, start, end in _chain_matches(
                sorted(template_matches), self._max_gap
            ):
                coverage = covered / self._sizes[template]
                if coverage >= self._enough[template]:
                    candidates.append(
                        (covered * coverage, NoticeMatch(label, start, end, coverage))
                    )
                if coverage >= self._enough[template] or self._enough[template] < 1:
                    score = max(score, coverage)
        return (
            sorted(phrases, key=lambda hit: hit[::-1]),
            _resolve_overlaps(candidates),
            score,
        )


def _chain_matches(
    matches: list[Match], max_gap: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (words covered, start, end) for the best chain ending at each match, in text order."""
    active_chains: list[tuple[int, int, int, int]] = []
    for match in matches:
        end = match.start + match.length
        template_end = match.offset + match.length
        active_chains = [
            chain for chain in active_chains if chain[2] + max_gap >= match.start
        ]
        best = (match.length, match.start)
        for covered, start, prev_end, prev_template_end in active_chains:
            added = min(match.length, end - prev_end, template_end - prev_template_end)
            if added > 0:
                best = max(best, (covered + added, start))
        active_chains.append((*best, end, template_end))
        yield *best, end


def _resolve_overlaps(candidates: list[tuple[float, NoticeMatch]]) -> list[NoticeMatch]:
    """Select non-overlapping notices, best score first, as related licences share most wording."""
    used_positions: set[int] = set()
    notices = []
    for _, notice in sorted(candidates, reverse=True):
        if used_positions.isdisjoint(span := range(notice.start, notice.end)):
            used_positions.update(span)
            notices.append(notice)
    return sorted(notices, key=lambda notice: notice.start)


def scan_licences(docs: DataFrame, scanner: LicenceScanner | None = None) -> DataFrame:
    """Scan each full ``text`` for licences and add the results, replacing same-named columns.

    Words are runs of ASCII letters, digits and non-ASCII characters. They are indexed from 0 and
    compared case-insensitively for A-Z only. ``n_words`` is the word count. ``phrases`` lists the
    label and start of each base phrase, and ``notices`` the label, span and coverage of each
    matched template. ``score`` is the highest coverage, including notices too incomplete to list.
    Ties between overlapping notices go to the label that sorts last. A null or empty text has no
    matches and a score of 0. Duplicate rows are preserved.
    """
    scan_udf = sliced_udf((scanner or LicenceScanner()).scan, _SCAN_RESULT_SCHEMA)
    return with_struct_fields(docs, scan_udf(readable("text")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which licences each document names or quotes."""
    return scan_licences(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _format_labels(F.col("phrases.label")).alias("base_labels"),
        _format_labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        "score",
    )


def _format_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
