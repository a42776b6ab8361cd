"""Test PII patterns against reference definitions, and the CRF on held-out and hand-written text.

All names, addresses, numbers and secrets in this module are synthetic.
"""

from __future__ import annotations

import re
from dataclasses import replace
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelworks.llm.pii import (
    default_tagger,
    document_personal_data,
    find_personal_data,
    mask_personal_data,
)
from gavelworks.llm.pii_examples import generate_synthetic_examples
from gavelworks.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from gavelworks.llm.skip_chain import Graph, SkipChainCRF
from tests.llm.support import frame, generate_prose, with_clashing_columns, write_corpus
from tests.support import read_input_records, rows, sample_dir


def digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def passes_luhn(text):
    weighted_digits = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(text)))
    )
    return sum(digits("".join(map(str, weighted_digits)))) % 10 == 0


PII_DEFINITIONS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}
FRAGMENTS = [
    *"a_@.+- ()é0٣",
    "a@b.c",
    "1.2.",
    "255",
    "0256",
    "+1 555",
    "4111 1111",
    "111111110",
]


def extract_tagged_spans(text, tagger=None):
    (spans,) = (tagger or default_tagger()).spans(pa.array([text]))
    return [(kind, text[start:end]) for kind, start, end in spans]


@settings(deadline=None, database=None, derandomize=True, max_examples=600)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=30).map("".join))
def test_pattern_spans_match_reference_definitions(text):
    assert find_pattern_spans(text) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.mark.parametrize("run", ["a", "1", "@a", "1.", "+1", "key "])
def test_long_repetitive_input_takes_linear_time(run):
    assert ("email", "a@b.c") in extract_tagged_spans(run * 100_000 + "\na@b.c")


def test_belief_propagation_is_exact_on_acyclic_graph():
    rng = np.random.default_rng(1)
    crf = SkipChainCRF(
        rng.normal(size=(4, 3)), rng.normal(size=(3, 3)), np.array([1.5])
    )
    chain_edges = np.array([[0, 1], [2, 3]])
    graph = Graph(
        np.arange(4)[:, None], np.zeros(4, bool), np.array([0, 1, 1, 3]), chain_edges
    )
    expected = np.zeros((4, 3))
    for a, b, c, d in product(range(3), repeat=4):
        unary_score = crf.unary[range(4), [a, b, c, d]].sum()
        weight = np.exp(
            unary_score + crf.chain[a, b] + crf.chain[c, d] + 1.5 * (b == c)
        )
        expected[range(4), [a, b, c, d]] += weight
    assert crf.propagate(graph).marginals == pytest.approx(expected / expected[0].sum())


def test_tagger_has_high_precision_and_recall_on_held_out_examples():
    texts, gold_spans = zip(*generate_synthetic_examples(300, seed=99))
    predicted, expected = (
        {(row, span) for row, spans in enumerate(spans_by_row) for span in spans}
        for spans_by_row in (default_tagger().spans(pa.array(texts)), gold_spans)
    )
    predicted = {
        (row, span) for row, span in predicted if span.kind not in PATTERN_KINDS
    }
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tags_pii_in_example_letter():
    letter = """Dear Priya Raman, yesterday Dr. Okonkwo met John Smith at 12 Baker Street. The key
        to London is the river, as Smith's report of 2019 says. Call me at (415) 555-0134.
        db_password = "hunter2!x", SSN 078-05-1120. It was signed by RAMAN in May."""
    assert extract_tagged_spans(letter) == [
        ("account", "078-05-1120"),
        ("address", "12 Baker Street"),
        ("local_phone", "(415) 555-0134"),
        *(
            ("name", name)
            for name in ("Priya Raman", "Okonkwo", "John Smith", "Smith", "RAMAN")
        ),
        ("secret", "hunter2!x"),
    ]


def test_crf_detects_adjacent_numbers_missed_by_patterns():
    text = "so +1 (605) 555-0105 4111111111111111 and 5500005555555559 10.0.0.1 too"
    assert extract_tagged_spans(text) == [
        ("ip", "10.0.0.1"),
        ("account", "4111111111111111"),
        ("account", "5500005555555559"),
        ("local_phone", "+1 (605) 555-0105"),
    ]


def test_name_label_propagates_to_distant_mentions_only_via_skip_edges():
    mentions = f" {generate_prose(1, 50)} Then we saw Zorb again." * 100
    text_with_honorific = f"{mentions} We met Mr. Zorb there.{mentions}"
    assert extract_tagged_spans(text_with_honorific) == [("name", "Zorb")] * 201
    assert (
        extract_tagged_spans(f"{mentions} It is the name of the Zorb.{mentions}") == []
    )
    tagger = default_tagger()
    linear_chain_tagger = replace(
        tagger, field=replace(tagger.field, agreement=np.zeros(1))
    )
    assert extract_tagged_spans(text_with_honorific, linear_chain_tagger) == [
        ("name", "Zorb")
    ]


def test_crf_adds_only_secrets_and_adjacent_numbers_on_sample_documents():
    texts = [
        doc["text"] for doc in read_input_records(sample_dir("sf0.01"), "documents")
    ]
    for text, spans in zip(texts, default_tagger().spans(pa.array(texts))):
        crf_spans = [
            span for span in spans if span.kind in ("address", "name", "secret")
        ]
        secret_matches = re.finditer("[0-9a-fA-F]{40}|AKIA[0-9A-Z]{16}", text)
        assert crf_spans == [("secret", *match.span()) for match in secret_matches]
        assert all(
            passes_luhn(text[start:end])
            for kind, start, end in spans
            if kind == "account"
        )


def test_report_uses_code_point_offsets_and_separates_pattern_spans(spark, tmp_path):
    text = "😀 10.0.0.1 a@b.co, Mrs. Quill, 4111-1111-1111-1111, 4111111111111112, 10.0.0.256"
    report_df = document_personal_data(
        spark, write_corpus(tmp_path, documents=[(1, text), (2,)])
    )
    pattern_spans = "email:11:17,ip:2:10,card:31:50"
    assert rows(report_df) == [
        (
            1,
            1,
            1,
            1,
            0,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},name:24:29",
        ),
        (2, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 100_000)
    overlapping = "at +4222222222222 now"
    edge_cases = [
        (None,),
        (1, ""),
        (2, overlapping),
        (2, overlapping),
        (3, f"{long_text} a@b.co"),
    ]
    docs_df = with_clashing_columns(frame(spark, "documents", edge_cases))
    assert rows(find_personal_data(docs_df), "doc_id", "spans.kind") == [
        (None, []),
        (1, []),
        *[(2, ["card", "phone"])] * 2,
        (3, ["email"]),
    ]
    assert rows(mask_personal_data(docs_df), "doc_id", "text") == [
        (None, None),
        (1, ""),
        *[(2, "at [PHONE] now")] * 2,
        (3, f"{long_text} [EMAIL]"),
    ]
    assert find_personal_data(docs_df.limit(0)).isEmpty()
