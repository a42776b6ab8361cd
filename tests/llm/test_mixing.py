"""Test that raked sampling rates meet the target marginals and that samples follow the rates."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from gavelworks.llm.mixing import (
    TARGETS,
    calibrate_sampling_rates,
    document_mixture,
    draw,
    with_topics,
)
from gavelworks.llm.raking import Raking
from tests.llm.support import documents, frame, with_clashing_columns, write_corpus
from tests.support import records, rows

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed towards one source, with language correlated with source."""
    rng, doc_rows = Random(1), []
    for doc_id in range(20_000):
        source = rng.choice(["web", "web", "web", "web", "books", "code", None])
        lang = rng.choice(
            ["en", "en", "de"] if source == "web" else ["en", "de", "fr", None]
        )
        doc_rows.append(
            (doc_id, source, lang, rng.choice([0, 0, 1, 2]), rng.randint(1, 200))
        )
    return frame(spark, SCHEMA, doc_rows)


def margin(docs, column, weight_fn):
    totals = Counter()
    for doc in docs:
        totals[doc[column]] += weight_fn(doc)
    return totals


def expected_tokens(doc):
    return doc["rate"] * doc["n_tokens"]


def test_calibrated_and_sampled_marginals_match_targets(corpus):
    calibrated_df = calibrate_sampling_rates(corpus)
    docs = records(calibrated_df)
    sampled = records(draw(calibrated_df))
    assert all(0 < doc["rate"] <= 1 for doc in docs)
    for column, exponent in TARGETS.items():
        token_counts = margin(docs, column, lambda doc: doc["n_tokens"])
        scale = (
            token_counts.total()
            / 2
            / sum(tokens**exponent for tokens in token_counts.values())
        )
        targets = {
            value: scale * tokens**exponent for value, tokens in token_counts.items()
        }
        assert margin(docs, column, expected_tokens) == pytest.approx(targets, rel=2e-3)
        assert margin(sampled, column, lambda doc: doc["n_tokens"]) == pytest.approx(
            targets, rel=0.05
        )
    resampled_df = draw(calibrated_df.repartition(5))
    assert rows(resampled_df, "doc_id") == sorted((doc["doc_id"],) for doc in sampled)


@pytest.mark.parametrize("local_cells", [0, 4])
def test_local_and_distributed_raking_preserve_odds_ratio(spark, local_cells):
    cells = [
        (0, "a", "x", 0, 800),
        (1, "a", "y", 0, 200),
        (2, "b", "x", 0, 100),
        (3, "b", "y", 0, 100),
    ]
    uniform_targets = {"source": 0.0, "lang": {"x": 1, "y": 1}}
    calibrated_df = calibrate_sampling_rates(
        frame(spark, SCHEMA, cells),
        uniform_targets,
        0.1,
        raking=Raking(local_cells=local_cells),
    )
    sorted_docs = sorted(records(calibrated_df), key=lambda doc: doc["doc_id"])
    assert list(map(expected_tokens, sorted_docs)) == pytest.approx(
        [40, 20, 20, 40], rel=1e-3
    )


def test_small_source_is_capped_at_max_copies_and_unlisted_source_is_dropped(spark):
    sources = [
        (0, "big", "", 0, 900),
        (1, "small", "", 0, 50),
        (2, "unlisted", "", 0, 50),
    ]
    targets = {"source": {"big": 1, "small": 1, "absent": 5}}
    calibrated_df = calibrate_sampling_rates(
        frame(spark, SCHEMA, sources), targets, 0.6, max_copies=3
    )
    assert [rate for _, rate in rows(calibrated_df, "doc_id", "rate")] == pytest.approx(
        [0.5, 3, 0]
    )
    assert rows(draw(calibrated_df).filter("doc_id > 0"), "doc_id") == [(1,)] * 3


def test_texts_with_same_keyword_share_topic(spark):
    texts = [
        "Gardens, gardens and a spade",
        "a b " * 100_000 + "GARDENS",
        "a b",
        "",
        None,
    ]
    actual = rows(
        with_topics(documents(spark, texts), topics=1000), "doc_id", "n_tokens", "topic"
    )
    topic = actual[0][2]
    assert topic is not None
    assert actual == [
        (0, 5, topic),
        (1, 200_001, topic),
        (2, 2, None),
        (3, 0, None),
        (4, 0, None),
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    docs_df = with_topics(
        with_clashing_columns(frame(spark, "documents", [(None,), (1, ""), (1, "")]))
    )
    sampled_df = draw(
        calibrate_sampling_rates(
            docs_df.withColumn("n_tokens", F.nullif("n_tokens", F.lit(0))),
            token_share=1,
        )
    )
    assert rows(sampled_df, "doc_id", "rate", "cell", "copy") == [
        (doc_id, 1.0, "extra", "extra") for doc_id in (None, 1, 1)
    ]
    assert document_mixture(spark, write_corpus(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        calibrate_sampling_rates(docs_df, {"source": {"web": -1}})
