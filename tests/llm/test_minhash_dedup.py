"""Test b-bit MinHash clusters and estimates against exact pairwise Jaccard similarity."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gavelworks.llm import minhash_dedup
from gavelworks.llm.batches import to_padded_matrix
from gavelworks.llm.minhash_dedup import (
    document_near_duplicates,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gavelworks.llm.minhash_sketch import MinHash
from gavelworks.plain_sql import load_sql
from tests.llm.support import (
    assert_extends_sql_result,
    documents,
    frame,
    generate_prose,
    naive_connected_components,
    with_clashing_columns,
    write_corpus,
)
from tests.support import read_input_records, rows


def mutate_text(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared", [0, 60, 160])
def test_corrected_estimate_is_unbiased_and_matches_spark(spark, bits, shared):
    minhash = MinHash(shingle_words=1, bits=bits)
    n_unshared = (200 - shared) // 2
    word_lists = [[f"w{pair}.{i}" for i in range(200)] for pair in range(100)]
    left, right = (
        to_padded_matrix(
            minhash.sketch(
                pa.array(" ".join(words[span]) for words in word_lists)
            ).field("signature")
        )
        for span in (slice(n_unshared, None), slice(-n_unshared))
    )
    estimates = minhash.estimates(left, right)
    assert left.shape[1] * 64 == bits * minhash.permutations
    assert estimates.mean() == pytest.approx(shared / 200, abs=0.02)
    assert (estimates >= minhash.least_estimate).all() == (shared == 160)
    estimate_col = minhash.estimate(
        *(F.lit(np.ascontiguousarray(side[0])) for side in (left, right))
    )
    assert spark.range(1).select(estimate_col).first()[0] == pytest.approx(estimates[0])


def test_borderline_duplicates_in_oversized_buckets_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash_dedup, "PART_SIGNATURES", 16)
    monkeypatch.setattr(minhash_dedup, "PART_TEXTS", 32)
    rng, minhash = Random(1), MinHash()
    texts = [
        mutate_text(generate_prose(n % 3 % 2, 100), rng.choice([1, 2, 2, 3, 3]), rng)
        for n in range(400)
    ]
    shingles = [{tuple(t.lower().split()[i : i + 5]) for i in range(96)} for t in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(400), 2)
        if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    expected = naive_connected_components(range(400), edges)
    assert 50 < len(set(expected.values())) < 350
    clusters_df = cluster_near_duplicates(documents(spark, texts), minhash)
    assert dict(rows(clusters_df, "doc_id", "component_id")) == expected


def test_star_shaped_cluster_is_mostly_resolved_before_cross_component_search(
    spark, monkeypatch
):
    max_component_sizes = []
    original_search = minhash_dedup._links_between_classes

    def search_spy(members_df, components_df, *args):
        max_component_sizes.append(
            components_df.groupBy("class").count().agg(F.max("count")).first()[0]
        )
        return original_search(members_df, components_df, *args)

    monkeypatch.setattr(minhash_dedup, "_links_between_classes", search_spy)
    rng = Random(1)
    original_text = generate_prose(1, 200)
    texts = [*(mutate_text(original_text, 3, rng) for _ in range(1500)), original_text]
    assert (
        rows(cluster_near_duplicates(documents(spark, texts)), "component_id")
        == [(0,)] * 1501
    )
    assert max_component_sizes[0] > 1450


def test_query_matches_reference_sql(spark, sample, tmp_path):
    borderline_texts = ["a b c d e f g h i j k", "a b c d e f g h i", "a b c d e f g"]
    short_texts = [
        None,
        "",
        " \n",
        "",
        "One",
        "oNE\t",
        "É",
        "é",
        "one\xa0one",
        "x\0y z",
        "x\x0by\x1cz",
    ]
    texts = (
        [doc["text"] for doc in read_input_records(sample, "documents")]
        + borderline_texts
        + short_texts
    )
    data_dir = write_corpus(tmp_path, documents=enumerate(texts, -3))
    reference_sql = load_sql("document_near_duplicates")
    assert_extends_sql_result(
        document_near_duplicates(spark, data_dir), reference_sql, data_dir
    )


def test_different_texts_with_same_id_are_clustered_independently(spark):
    docs_df = frame(
        spark,
        "documents",
        [(1, generate_prose(1)), (2, generate_prose(1)), (2, generate_prose(2))],
    )
    actual = rows(cluster_near_duplicates(docs_df), "doc_id", "component_id", "kept")
    assert actual == [(1, 1, True), (2, 1, False), (2, 2, True)]


def test_handles_edge_case_rows(spark):
    prefix = generate_prose(1, 30_000)
    long_text = f"{prefix} {generate_prose(2, 30_000)}"
    same_prefix_text = f"{prefix} {generate_prose(3, 30_000)}"
    edge_cases = [
        (None, "a b"),
        (1, None),
        (2, None),
        (3, "a b"),
        (3, "a b"),
        (4, "A  b"),
    ]
    edge_cases += [
        (5, long_text),
        (6, mutate_text(long_text, 500, Random(1))),
        (7, same_prefix_text),
    ]
    docs_df = with_clashing_columns(frame(spark, "documents", edge_cases))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id") == [(None,), (1,), (2,), (3,), (5,), (7,)]
