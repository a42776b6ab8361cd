"""Tests for the quality classifier on held-out labels and site priors on synthetic sites."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from gavelworks.llm.quality import (
    document_quality,
    filter_by_quality,
    fit_priors,
    score_quality,
    parse_site,
    train_classifier,
)
from gavelworks.llm.tables import read_corpus
from tests.llm.support import frame, generate_prose, with_clashing_columns, write_corpus
from tests.support import records, rows, sample_dir


def test_classifier_predicts_held_out_labels(spark):
    docs_df, labels_df = (
        read_corpus(spark, sample_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    classifier = train_classifier(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_labelled=1000
    )
    scored_df = (
        score_quality(docs_df, classifier).drop("quality").join(labels_df, "doc_id")
    )
    labels, predictions = np.array(
        rows(scored_df.filter("doc_id % 2 = 1"), "quality", "kept")
    ).T
    assert predictions[labels == 1].mean() > 0.99
    assert predictions[labels == 0].mean() < 0.03


def test_site_prior_shifts_borderline_scores_according_to_site_evidence(spark):
    # The stub classifier parses each document's text as its logit.
    classifier = SimpleNamespace(
        logits=lambda texts: texts.cast(pa.float64()), base_logit=0.0
    )
    sites = [(f"good{n}", path, "3", 30) for n in range(4) for path in "abc"]
    sites += [(f"bad{n}", path, "-3", 30) for n in range(4) for path in "abc"]
    sites += [("good0", "spam", "-3", 30), ("sparse", "a", "-3", 1)]
    prior_docs = [
        (0, text, path, host) for host, path, text, count in sites for _ in range(count)
    ]
    prior_docs += [
        (0, text, path, host)
        for host, path, *_ in sites[:-1]
        for text in ("3", "-3") * 4
    ]
    cases = {
        "good": ("0", "a", "good1"),
        "bad": ("0", "a", "bad1"),
        "bad path of a good host": ("0", "spam", "good0"),
        "new path of a good host": ("0", "new", "good2"),
        "sparse": ("0", "a", "sparse"),
        "unknown": ("0", None, None),
        "clearly good on a bad site": ("6", "a", "bad2"),
    }
    docs = [
        *prior_docs,
        *((doc_id, *row) for doc_id, row in enumerate(cases.values(), 1)),
    ]
    scores_df = score_quality(frame(spark, "documents", docs), classifier).filter(
        "doc_id > 0"
    )
    quality = {
        name: score
        for name, (_, score) in zip(cases, rows(scores_df, "doc_id", "quality"))
    }

    assert (
        quality["bad"]
        < quality["sparse"]
        < quality["unknown"]
        == pytest.approx(0.5, abs=0.03)
    )
    assert (
        quality["unknown"] + 0.2 < quality["new path of a good host"] < quality["good"]
    )
    assert quality["bad"] < quality["bad path of a good host"] < 0.5
    assert quality["clearly good on a bad site"] > 0.9


def test_fit_priors_recovers_prior_strengths(spark):
    rng = np.random.default_rng(1)
    hosts = np.repeat(np.arange(1500), 4)
    rates = 0.6 + rng.normal(0, 0.1, 1500)[hosts] + rng.normal(0, 0.05, len(hosts))
    doc_counts = rng.integers(1, 200, len(hosts))
    good_counts = rng.binomial(doc_counts, rates.clip(0, 1))
    site_stats = np.column_stack(
        [hosts, np.arange(len(hosts)), doc_counts, good_counts, good_counts]
    ).tolist()
    schema = "host long, path long, documents double, good double, squares double"
    priors = fit_priors(frame(spark, schema, site_stats))
    within_variance = 0.6 * 0.4 - 0.1**2 - 0.05**2
    assert priors.rate == pytest.approx(0.6, abs=0.01)
    assert priors.host_strength == pytest.approx(within_variance / 0.1**2, rel=0.1)
    assert priors.path_strength == pytest.approx(within_variance / 0.05**2, rel=0.1)


def test_parse_site_extracts_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/blog/1?x=/y/",
        "http://example.org/page",
        "no url",
        None,
    ]
    sites_df = frame(spark, "url string", zip(urls)).select(*parse_site("url"))
    assert rows(sites_df) == [
        (None, None),
        (None, None),
        ("example.org", ""),
        ("example.org", "blog"),
    ]


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    classifier = SimpleNamespace(
        logits=lambda texts: texts.cast(pa.float64()), base_logit=0.0
    )
    docs_df = frame(
        spark, "documents", [(None, "9"), (None, "-9"), (1, "9"), (1, "-9"), (2, "-9")]
    )
    assert rows(filter_by_quality(docs_df, classifier), "doc_id", "text") == [
        (None, "9"),
        (1, "9"),
    ]


def test_handles_edge_case_rows_and_missing_labels(spark, tmp_path):
    edge_cases = [
        (None, "a"),
        (1, None),
        (2, " \n"),
        (3, generate_prose(1, 200_000)),
        (4, "b c"),
        (4, "b c"),
    ]
    docs_df = with_clashing_columns(frame(spark, "documents", edge_cases))
    classifier = train_classifier(docs_df, frame(spark, "labels", [(3,), (1, 1)]))
    scores_df = score_quality(docs_df, classifier)
    assert {row["doc_id"]: row["quality"] for row in records(scores_df)} == {
        None: 0.5,
        1: 0,
        2: 0,
        3: 0.5,
        4: 0.5,
    }
    filtered_df = filter_by_quality(docs_df, classifier)
    assert filtered_df.columns == docs_df.columns
    assert rows(filtered_df, "doc_id") == [(None,), (3,), (4,), (4,)]
    assert document_quality(spark, write_corpus(tmp_path)).isEmpty()
