"""Tests for batch slicing, word hashing and connected components."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gavelworks.llm import links
from gavelworks.llm.batches import readable, sliced_udf, slices, with_struct_fields
from gavelworks.llm.lookups import hash_key
from gavelworks.llm.words import ALPHANUMERIC_TABLE, WHITESPACE_TABLE, WordBatch
from tests.llm.support import frame, naive_connected_components
from tests.support import rows


def test_slices_preserve_values_and_limit_byte_size():
    texts = ["a" * 30, None, "", "b" * 500, *["c" * 10] * 50]
    chunks = [chunk.to_pylist() for chunk in slices(pa.array(texts), 100)]
    assert sum(chunks, []) == texts
    assert all(sum(len(text or "") for text in chunk[1:]) < 100 for chunk in chunks)


@pytest.mark.parametrize(
    ("rule", "pattern"),
    [
        (WHITESPACE_TABLE, rb"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.text("aaaaAbÉé\0\x1f\x0b \n.😀", max_size=40), min_size=1))
def test_words_match_regex_and_hash_without_collisions(rule, pattern, texts):
    words = WordBatch.of(pa.array(texts), rule)
    expected = [re.findall(pattern, text.encode().lower()) for text in texts]
    assert list(map(words.spelled, words.bounds, words.bounds[1:])) == expected
    word_hashes = set(zip(sum(expected, []), words.hashes().tolist()))
    assert (
        len(word_hashes)
        == len(dict(word_hashes))
        == len({value for _, value in word_hashes})
    )


def test_filter_on_udf_output_does_not_evaluate_udf_twice(spark):
    invalid_utf8_df = spark.range(2).select(
        F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    length_udf = sliced_udf(
        lambda texts: [(len(text),) for text in texts.to_pylist()], "size long"
    )
    filtered_df = (
        with_struct_fields(invalid_utf8_df, length_udf(readable("text")))
        .filter("size = 2")
        .select("size")
    )
    assert rows(filtered_df) == [(2,), (2,)]
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_hash_key_distinguishes_nulls_and_column_positions(spark):
    pairs_df = frame(
        spark, "a string, b string", [(None, "x"), ("x", None), ("", "x"), (None, None)]
    )
    assert pairs_df.select(hash_key("a", "b")).distinct().count() == 4


@pytest.mark.parametrize("one_task_links", [0, links.ONE_TASK_LINKS])
def test_single_task_and_distributed_components_match(
    spark, monkeypatch, one_task_links
):
    monkeypatch.setattr(links, "ONE_TASK_LINKS", one_task_links)
    rng = Random(1)
    edges = [tuple(rng.sample(range(-20, 60), 2)) for _ in range(50)]
    components_df = links.find_link_components(frame(spark, "a long, b long", edges))
    assert dict(rows(components_df)) == naive_connected_components(
        {node for edge in edges for node in edge}, edges
    )
