"""Test the suffix automaton against brute force, and licence detection on realistic notices."""

from __future__ import annotations

import textwrap
from itertools import product
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gavelworks.llm.licence_texts import TEMPLATES
from gavelworks.llm.licences import LicenceScanner, document_licences, scan_licences
from gavelworks.llm.suffix_automaton import SuffixAutomaton
from gavelworks.plain_sql import load_sql
from tests.llm.support import (
    assert_extends_sql_result,
    frame,
    generate_prose,
    with_clashing_columns,
    write_corpus,
)
from tests.support import rows

NOTICES = {label: text for label, text in TEMPLATES if len(text) > 150}


def scan(text):
    ((_, _, notices, score),) = LicenceScanner().scan(pa.array([text]))
    return notices, score


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=14))
def test_automaton_finds_all_maximal_matches(templates, text):
    automaton = SuffixAutomaton(templates)
    expected = [
        (template_id, start, offset, length)
        for template_id, template in enumerate(templates)
        for start, offset in product(range(len(text)), range(len(template)))
        if not (start and offset and text[start - 1] == template[offset - 1])
        and (length := len(commonprefix([text[start:], template[offset:]])))
    ]
    assert sorted(automaton.maximal_matches(text, 2)) == [
        m for m in expected if m[3] >= 2
    ]
    assert [length for _, length in automaton.matching_statistics(text)] == [
        max(
            (
                end - start
                for _, start, _, size in expected
                if start < end <= start + size
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize("label", NOTICES)
def test_notice_in_block_comment_is_not_confused_with_similar_licences(label):
    comment = textwrap.indent(textwrap.fill(NOTICES[label].upper(), 50), " * ")
    ((detected_label, start, _, coverage),), score = scan(
        f"{generate_prose(1, 18)}\n/*{comment}*/\n{generate_prose(2)}"
    )
    assert (detected_label, start, coverage, score) == (label, 18, 1.0, 1.0)


def test_matches_are_chained_across_edits_unless_reordered_or_far_apart():
    words = NOTICES["mit"].split()
    fragments = [" ".join(words[i : i + 9]) for i in range(0, len(words), 10)]
    (notice,), score = scan(" something else ".join(fragments))
    assert notice.label == "mit"
    assert 0.85 < notice.coverage == score < 0.95
    for scattered_text in (
        " x ".join(reversed(fragments)),
        f" {generate_prose(1, 40)} ".join(fragments),
    ):
        notices, score = scan(scattered_text)
        assert not notices
        assert 0 < score < 0.5


def test_ordinary_text_has_no_licence_matches():
    assert scan(
        f"{generate_prose(1, 5000)} It is licensed under the table. All rights matter."
    ) == ([], 0)


def test_base_phrase_detection_matches_reference_sql(spark, sample, tmp_path):
    texts = [
        "CC-BY, cc by-nc and\n_MIT_\tLicense",
        "the GNU General Public",
        "License: émit license, mit licenses, mit\xa0license, apache\0license",
        "cc cc by by",
        "",
        None,
    ]
    edge_case_dir = write_corpus(tmp_path, documents=enumerate(texts))
    for data_dir in (sample, edge_case_dir):
        assert_extends_sql_result(
            document_licences(spark, data_dir),
            load_sql("document_base_licences"),
            data_dir,
        )
    assert rows(document_licences(spark, edge_case_dir), "doc_id", "labels")[0] == (
        0,
        "cc-by,cc-by-nc,mit",
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_prose(1, 200_000)} {NOTICES['isc']}"
    docs_df = with_clashing_columns(
        frame(spark, "documents", [(None,), (1, long_text), (1, long_text)])
    )
    assert rows(scan_licences(docs_df), "doc_id", "notices.start", "score", "id") == [
        (None, [], 0.0, "extra"),
        *[(1, [200_000], 1.0, "extra")] * 2,
    ]
    assert scan_licences(docs_df.limit(0)).isEmpty()
