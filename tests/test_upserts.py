"""Tests for upsert writes, compaction, file retention and reads."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gavelworks.operators.upsert import AggregateTable, UpsertTable
from gavelworks.sources import files
from tests.support import get_data_file_mtimes, rows


def add_up(tallies):
    return tallies.groupBy("id").agg(F.sum("count").alias("count"))


def make_unit_counts(spark, *range_args):
    return spark.range(*range_args).withColumn("count", F.lit(1))


def test_small_merge_writes_only_incoming_rows(spark, tmp_path):
    table = AggregateTable(spark, str(tmp_path), "id", add_up)
    table.merge(make_unit_counts(spark, 5000))
    before = get_data_file_mtimes(tmp_path)
    table.merge(make_unit_counts(spark, 0, 5000, 250))

    after = get_data_file_mtimes(tmp_path)
    assert before.items() < after.items()
    assert sum(pq.read_metadata(file).num_rows for file in after.keys() - before) == 20
    assert rows(table.read().groupBy("count").agg(F.count("id"))) == [
        (1, 4980),
        (2, 20),
    ]
    assert rows(table.read_matching(spark.range(249, 251))) == [(249, 1), (250, 2)]
    assert table.read_matching(spark.range(0, 5000, 5)).count() == 1000
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_repeated_merges_compact_small_files_without_rewriting_base_files(
    spark, tmp_path
):
    table = AggregateTable(spark, str(tmp_path), "id", add_up)
    table.merge(make_unit_counts(spark, 1000))
    base_mtimes = get_data_file_mtimes(tmp_path)
    for key in range(18):
        table.merge(make_unit_counts(spark, key, key + 1))

    assert base_mtimes.items() < get_data_file_mtimes(tmp_path).items()
    assert len(get_data_file_mtimes(tmp_path)) <= len(base_mtimes) + 3
    assert table.read().agg(F.count("*"), F.sum("count")).first() == (1000, 1018)


def test_previous_run_batches_are_compacted_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = AggregateTable(spark, str(tmp_path), "id", add_up)
    table.merge(make_unit_counts(spark, 1))
    (previous_file,) = get_data_file_mtimes(tmp_path)
    monkeypatch.setattr(files, "_own_paths", set())
    table.merge(make_unit_counts(spark, 3))

    assert rows(table.stored.read()) == [(0, 2), (1, 1), (2, 1)]
    (archive_dir,) = table.stored.unused_folders()
    assert Path(table.stored.path, archive_dir, Path(previous_file).name).exists()


def test_upsert_keeps_last_written_rows_per_key(spark, tmp_path):
    def make_counts(*records):
        return spark.createDataFrame(records, "day int, name string, count int")

    table = UpsertTable(spark, str(tmp_path), "day", "name")
    table.merge(make_counts((1, "a", 1), (2, None, 1), (2, "b", 1)))
    base_mtimes = get_data_file_mtimes(tmp_path)
    table.merge(make_counts((2, None, 5), (2, None, 5)))
    assert rows(table.read()) == [(1, "a", 1), (2, None, 5), (2, None, 5), (2, "b", 1)]
    assert base_mtimes.items() < get_data_file_mtimes(tmp_path).items()

    new_rows = [(3, "c", count) for count in range(20)]
    table.replace_keys(
        make_counts((2, None, 0), (3, "c", 0)).drop("count"), make_counts(*new_rows)
    )
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 1), *new_rows]
    table.replace_all(make_counts((2, None, 7)))
    assert rows(table.read()) == [(2, None, 7)]
