"""PII detection and masking with regexes and a skip-chain conditional random field (CRF).

Regexes detect e-mail and IP addresses, card numbers and international phone numbers. The CRF adds
context-dependent entities: names, secrets, account numbers, local phone numbers and street
addresses. Its skip edges propagate evidence between mentions, so a name that is introduced once
is detected throughout its document. Texts are processed without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.llm.batches import readable, sliced_udf, with_struct_fields
from gavelworks.llm.pii_examples import generate_synthetic_examples
from gavelworks.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from gavelworks.llm.pii_tokens import HINT_PATTERN, TokenGraph
from gavelworks.llm.skip_chain import Graph, SkipChainCRF
from gavelworks.llm.tables import read_corpus

MAX_EXAMPLES = 5_000

_SPANS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint>>"
_SINGLE_TOKEN_KINDS = ("account", "secret")
_PHONE_PREFIX = re.compile(r"\+|\([0-9]+\) ")
_SECRET_SUFFIX = re.compile(r"""(?:[^\s"'`,;<>()\[\]{}]*[\w=+/])?""")


@dataclass(frozen=True)
class Tagger:
    """A trained CRF and its label names. The first label marks non-entity tokens."""

    field: SkipChainCRF
    kinds: Sequence[str]
    feature_numbers: dict[str, int]

    @classmethod
    def train(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        max_examples: int = MAX_EXAMPLES,
    ) -> Tagger:
        """Train on up to ``max_examples`` texts, each annotated with all its non-regex spans."""
        feature_ids, graphs, labels = {"": 0}, [], []
        for text, spans in islice(examples, max_examples):
            tokens = TokenGraph(text, find_pattern_spans(text))
            if tokens.nodes:
                graphs.append(
                    _build_graph(
                        tokens,
                        lambda name: feature_ids.setdefault(name, len(feature_ids)),
                    )
                )
                kind_by_pos = {
                    pos: kind for kind, start, end in spans for pos in range(start, end)
                }
                labels += [
                    kind_by_pos.get(tokens.starts[idx], "") for idx in tokens.nodes
                ]
        if not graphs:
            raise ValueError("the examples hold nothing that could be personal data")
        kinds = sorted({"", *labels})
        label_ids = np.searchsorted(kinds, labels)
        crf = SkipChainCRF.fit(Graph.side_by_side(graphs), label_ids, len(kinds))
        return cls(crf, kinds, feature_ids)

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's regex spans followed by its CRF spans, ordered by kind, then start."""
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        pending = {}
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, HINT_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            spans_by_row[row] = find_pattern_spans(text)
            if (tokens := TokenGraph(text, spans_by_row[row])).nodes:
                pending[row] = text, tokens
        if pending:
            get_feature_id = self.feature_numbers.get
            graphs = [
                _build_graph(row_tokens, lambda name: get_feature_id(name, 0))
                for _, row_tokens in pending.values()
            ]
            labels = self.field.propagate(Graph.side_by_side(graphs)).marginals.argmax(
                axis=1
            )
            kinds = map(self.kinds.__getitem__, labels.tolist())
            for row, (text, tokens) in pending.items():
                spans_by_row[row] += sorted(
                    _merge_entity_spans(text, tokens, islice(kinds, len(tokens.nodes)))
                )
        return spans_by_row


@cache
def default_tagger() -> Tagger:
    """Return a cached tagger trained on synthetic examples. Training takes a second or two."""
    return Tagger.train(generate_synthetic_examples())


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Add or replace a ``spans`` column with the PII spans found in each full ``text``.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans of different
    kinds may overlap. Null or empty texts have no spans, and duplicate rows are preserved.
    """
    spans = sliced_udf((tagger or default_tagger()).spans, _SPANS_SCHEMA)(
        readable("text")
    )
    return with_struct_fields(docs, F.struct(spans.alias("spans")))


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace PII in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are masked as one. All other text and null values are preserved.
    """
    tagger = tagger or default_tagger()

    def mask_batch(texts: pa.Array) -> list[str | None]:
        spans_by_row = tagger.spans(texts)
        return [
            _mask_spans(text.as_py(), spans) if spans else None
            for text, spans in zip(texts, spans_by_row)
        ]

    return docs.withColumn(
        "text", F.coalesce(sliced_udf(mask_batch, "string")(readable("text")), "text")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the PII spans in every document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[f] for f in Span._fields))
    )
    return F.array_join(formatted, ",")


def _build_graph(tokens: TokenGraph, get_feature_id: Callable[[str], int]) -> Graph:
    return Graph(
        features=np.array(
            [
                [get_feature_id(name) for name in tokens.features(idx)]
                for idx in tokens.nodes
            ]
        ),
        hinted=np.array([idx in tokens.hinted for idx in tokens.nodes]),
        first_mention=np.fromiter(tokens.first_mentions(), np.int64),
        chain=np.array(list(tokens.chain_edges()), np.int64).reshape(-1, 2),
    )


def _merge_entity_spans(
    text: str, tokens: TokenGraph, kinds: Iterable[str]
) -> list[Span]:
    """Merge adjacent tokens of the same kind. Secrets and phone numbers include their symbols."""
    spans: list[Span] = []
    for idx, kind in zip(tokens.nodes, kinds):
        start, end = tokens.starts[idx], tokens.end(idx)
        if not kind or (spans and start < spans[-1].end):
            continue
        if kind == "secret":
            end = _SECRET_SUFFIX.match(text, end).end()
        elif kind == "local_phone" and start and _PHONE_PREFIX.match(text, start - 1):
            start -= 1
        can_merge = spans and kind not in _SINGLE_TOKEN_KINDS and tokens.is_glued(idx)
        if can_merge and (spans[-1].kind, spans[-1].end) == (kind, tokens.end(idx - 1)):
            start = spans.pop().start
        spans.append(Span(kind, start, end))
    return spans


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
