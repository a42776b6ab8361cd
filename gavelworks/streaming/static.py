"""Lookup tables for stream-static joins."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from gavelworks.operators.joins import key_pruning_filter
from gavelworks.sources import files


class StaticLookup:
    """A lookup table materialized from ``build_fn`` and sorted by the join ``key``.

    It is computed once and refreshed only when its set of input files changes. Each batch reads
    only the row groups that can contain its keys.
    """

    def __init__(self, build_fn: Callable[[], DataFrame], key: str) -> None:
        self._build = build_fn
        self._key = key
        self._folder: str | None = None
        self._built_from: set[str] | None = None

    def joined_to(self, batch_df: DataFrame) -> DataFrame:
        """Inner join a batch to the lookup table. The batch's join keys must be unique."""
        return batch_df.join(
            self._stored().filter(key_pruning_filter(batch_df, self._key)), self._key
        )

    def _stored(self) -> DataFrame:
        lookup_df = self._build()
        spark = lookup_df.sparkSession
        input_files = set(lookup_df.inputFiles())
        if input_files != self._built_from:
            output_dir = files.create_unique_folder(
                spark, files.new_job_folder(spark, "static")
            )
            sorted_df = lookup_df.repartitionByRange(self._key).sortWithinPartitions(
                self._key
            )
            sorted_df.write.parquet(f"{output_dir}/rows")
            if self._folder:
                files.remove_if_owned(spark, self._folder)
            self._folder, self._built_from = output_dir, input_files
        return spark.read.schema(lookup_df.schema).parquet(f"{self._folder}/rows")
