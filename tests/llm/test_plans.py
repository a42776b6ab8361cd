"""Test the operators' query plans: scans, shuffles, broadcasts and skew handling."""

from __future__ import annotations

import re
from random import Random

import pytest

from gavelworks.llm import links
from gavelworks.llm.embedding_dedup import near_duplicate_vectors
from gavelworks.llm.html_extraction import page_main_texts
from gavelworks.llm.licences import document_licences
from gavelworks.llm.lookups import materialise_lookup
from gavelworks.llm.minhash_dedup import cluster_near_duplicates
from gavelworks.llm.mixing import calibrate_sampling_rates, draw, with_topics
from gavelworks.llm.pii import document_personal_data
from gavelworks.llm.quality import filter_by_quality, train_classifier
from gavelworks.llm.tables import read_corpus
from gavelworks.operators import joins
from tests.llm.support import documents, frame, generate_prose
from tests.support import largest_task_share, rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job", [page_main_texts, document_licences, document_personal_data]
)
def test_scan_job_reads_input_once_without_shuffle(spark, sample, job):
    physical_plan = plan(job(spark, sample))
    assert (
        physical_plan.count("ArrowEvalPython") == physical_plan.count("FileScan") == 1
    )
    assert not re.search("Exchange|lang#|source#", physical_plan)


def test_mixing_does_not_shuffle_documents(spark, sample):
    sampled_df = draw(
        calibrate_sampling_rates(with_topics(read_corpus(spark, sample, "documents")))
    )
    assert re.findall(r"\w*Exchange", plan(sampled_df)) == ["BroadcastExchange"]


def test_quality_filter_avoids_shuffle_when_rejects_exceed_broadcast_limit(
    spark, sample, monkeypatch
):
    docs_df = read_corpus(spark, sample, "documents")
    classifier = train_classifier(docs_df, read_corpus(spark, sample, "labels"))
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    filtered_df = filter_by_quality(docs_df, classifier, host="lang")
    assert re.findall(r"\w*Exchange", plan(filtered_df)) == ["BroadcastExchange"]
    assert plan(filtered_df).count("ArrowEvalPython") == 1
    assert 0 < filtered_df.count() < docs_df.count() - 10


@pytest.fixture
def narrow_lanes(at_scale, monkeypatch):
    """Scale down the salt bucket size to match the reduced planner thresholds."""
    monkeypatch.setattr(links, "LANE_COPIES", 200)


@pytest.mark.parametrize("common", [generate_prose(0, 9), None], ids=["a text", "null"])
def test_skewed_text_is_distributed_across_tasks(spark, narrow_lanes, common):
    docs_df = documents(
        spark, (generate_prose(i, 9) if i % 3 else common for i in range(18_000))
    )
    clusters_df = cluster_near_duplicates(docs_df.repartition(12))
    assert largest_task_share(clusters_df) < 0.15
    expected = [(i, i if i % 3 or not common else 0) for i in range(18_000)]
    assert rows(clusters_df, "doc_id", "component_id") == expected


@pytest.mark.parametrize("common", [[1.0] * 32, None], ids=["a vector", "null"])
def test_skewed_vector_is_distributed_across_tasks(spark, narrow_lanes, common):
    rng = Random(1)
    vectors = [
        [rng.gauss() for _ in range(32)] if i % 3 else common for i in range(18_000)
    ]
    embeddings_df = frame(
        spark, "embeddings", [(i, vec, i % 3) for i, vec in enumerate(vectors)]
    )
    clusters_df = near_duplicate_vectors(embeddings_df.repartition(12))
    assert largest_task_share(clusters_df) < 0.15
    expected = [
        (i, i, 0) if i % 3 or not common else (i, 0, 5999) for i in range(18_000)
    ]
    assert rows(clusters_df, "vec_id", "component_id", "n_links") == expected


@pytest.mark.parametrize("size", [10, 11])
def test_lookup_is_broadcast_only_up_to_row_limit(spark, monkeypatch, size):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    lookup_df = materialise_lookup(spark.range(size))
    assert ("broadcast" in lookup_df._jdf.queryExecution().analyzed().toString()) == (
        size == 10
    )
