"""Merge-on-read upserts whose cost scales with the batch size rather than the table size.

Writes append a batch, and reads merge the appended rows into the current state. The most recent
batches are periodically compacted into one, so the number of batches grows logarithmically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.operators.joins import lookup_join, key_pruning_filter
from gavelworks.operators.reuse import cached
from gavelworks.sources.stored import CommitMetadata, StoredTable

_BATCHES = "batches"
_VERSION = "_version"
_REMOVED = "_removed"

# A batch is compacted only once the later batches total this many times its row count.
_MAX_GROWTH_FACTOR = 3


class AggregateTable:
    """A merge-on-read table in which ``merge_fn`` reduces each key's rows to a single row.

    ``merge_fn`` must accept its own output. Files are sorted by ``key``, the leading key column.
    They are stored in a hidden folder because reading them unmerged would return superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.stored = StoredTable(spark, f"{path}/_changes/rows")
        self._key = key
        self._fold = merge_fn

    def read(self) -> DataFrame:
        """Return all current rows."""
        return self._current(self.stored.read())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the given distinct leading keys, using a pruned scan."""
        candidates = self.stored.read().filter(key_pruning_filter(keys_df, self._key))
        return self._current(lookup_join(candidates, keys_df, [self._key], "left_semi"))

    def merge(self, batch: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Insert new keys and update existing ones."""
        self._add(self._fold(batch), metadata)

    def _current(self, df: DataFrame) -> DataFrame:
        return self._fold(df) if len(self._batches()) > 1 else df

    def _batches(self) -> dict[str, int]:
        """Return the row count of each stored batch by name, oldest first."""
        return self.stored.notes().get(_BATCHES, {})

    def _add(self, df: DataFrame, metadata: CommitMetadata | None) -> None:
        self._write(df, [], metadata)
        names = list(self._batches())
        sizes = list(self._batches().values())
        for index, size in enumerate(sizes):
            if sum(sizes[index + 1 :]) >= _MAX_GROWTH_FACTOR * size:
                self._write(
                    self._fold(self.stored.read(self._files(names[index:]))),
                    names[index:],
                )
                return

    def _files(self, batch_names: Sequence[str]) -> list[str]:
        stored_files = self.stored.files() if batch_names else []
        return [
            file for file in stored_files if any(name in file for name in batch_names)
        ]

    def _write(
        self,
        df: DataFrame,
        replaced: Sequence[str],
        metadata: CommitMetadata | None = None,
    ) -> None:
        staged = self.stored.draft(df.hint("rebalance").sortWithinPartitions(self._key))
        sizes = {**self._batches(), staged.name: staged.records}
        active = {
            name: size for name, size in sizes.items() if size and name not in replaced
        }
        self.stored.publish(
            [staged], self._files(replaced), {**(metadata or {}), _BATCHES: active}
        )


class UpsertTable(AggregateTable):
    """A last-write-wins table that keeps each key's most recent rows. Null is a valid key."""

    def __init__(self, spark: SparkSession, path: str, *keys: str) -> None:
        super().__init__(spark, path, keys[0], self._newest)
        self._keys = keys

    def merge(self, batch: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Upsert a batch, replacing all stored rows for the keys it contains."""
        self._add_version(batch.withColumn(_REMOVED, F.lit(False)), metadata)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Upsert ``df`` and delete any of the distinct keys in ``keys_df`` that it lacks."""
        with cached(df.withColumn(_REMOVED, F.lit(False))) as upserts:
            batch_keys = upserts.select(F.struct(*self._keys).alias("_key")).distinct()
            deletes = keys_df.join(
                batch_keys, F.struct(*self._keys) == F.col("_key"), "left_anti"
            )
            tombstones = deletes.withColumn(_REMOVED, F.lit(True))
            self._add_version(
                upserts.unionByName(tombstones, allowMissingColumns=True), metadata
            )

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        initial_version = df.withColumns({_REMOVED: F.lit(False), _VERSION: F.lit(0)})
        self._write(initial_version, list(self._batches()), {_VERSION: 0})

    def _add_version(self, df: DataFrame, metadata: CommitMetadata | None) -> None:
        version = self.stored.notes().get(_VERSION, -1) + 1
        self._add(
            df.withColumn(_VERSION, F.lit(version)),
            {**(metadata or {}), _VERSION: version},
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return super()._current(df).filter(~F.col(_REMOVED)).drop(_REMOVED, _VERSION)

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the rows of each key's latest version.

        Version 0 supersedes nothing, so the bulk of the table is excluded from the aggregation.
        """
        key = F.struct(*self._keys)
        version = F.col(_VERSION)
        updates_by_key = df.filter(version > 0).groupBy(key.alias("_key"))
        latest = updates_by_key.agg(F.max(version).alias("_new"))
        return df.join(
            latest, (key == F.col("_key")) & (version < F.col("_new")), "left_anti"
        )
