"""Plain partitioned Parquet tables with crash-recoverable commits.

Any reader can open these tables by path or through the catalog::

    <table>/export_date=2018-12-10/part-....parquet

As with Spark's own committer, files are staged in a hidden folder and then moved into place. The
move is also recorded in a write-ahead journal, so the next access through this module completes an
interrupted commit. Replaced files are deleted if this run wrote them, and otherwise archived in
``<table>/_replaced``.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from posixpath import join, split
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gavelworks.sources import files
from gavelworks.sources.evolution import conform_to_schema
from gavelworks.sources.journal import Journal
from gavelworks.sources.writing import write_and_count

CommitMetadata = Mapping[str, Any]

_DRAFTS, _REPLACED = "_drafts", "_replaced"


@dataclass(frozen=True)
class PendingWrite:
    """A staged, uncommitted write. Its name is embedded in the data file names on commit."""

    name: str
    schema: StructType
    records: int


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table at ``path``, created on first write. File paths are relative to ``path``."""

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        """Return whether any batch, even an empty one, has been committed."""
        return bool(self._state())

    def notes(self) -> CommitMetadata:
        """Return the commit metadata stored by writers, such as a stream's last batch id."""
        return self._state().get("notes", {})

    def file_schema(self) -> StructType:
        """Return the schema as seen when reading by path, with the partition columns last."""
        schema = self.read([]).schema
        partition_cols = self._state()["partition_by"]
        names = [
            name for name in schema.names if name not in partition_cols
        ] + partition_cols
        return StructType([schema[name] for name in names])

    def partitions(self) -> list[str]:
        """List the top-level partition folders."""
        names = files.list_names(self.spark, self.path) if self.exists() else []
        return [name for name in names if "=" in name]

    def files(self) -> list[str]:
        """List all data files."""
        return self._files_below(self.path, self._state().get("partition_by", ()))

    def read(self, subpaths: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or files."""
        if not (state := self._state()):
            raise FileNotFoundError(f"no table at {self.path}")
        return self._scan(self.path, StructType.fromJson(state["schema"]), subpaths)

    def inventory(self) -> DataFrame:
        """Return each file's partition, path (``file``), ``bytes`` and ``written_at``.

        The values come from file metadata rather than file contents.
        """
        files_df = self.read()
        if not files_df.isEmpty():
            files_df = self.spark.read.format("binaryFile").load(self.path)
        return files_df.select(
            *self.partition_by,
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("bytes"),
            F.col("_metadata.file_modification_time").alias("written_at"),
        )

    def files_named(self, files_df: DataFrame) -> list[str]:
        """Return the distinct full paths in the ``file`` column as table-relative paths."""
        depth = len(self.partition_by) + 1
        paths = files_df.select("file").distinct().collect()
        return sorted(unquote(join(*path.split("/")[-depth:])) for (path,) in paths)

    def files_holding(
        self,
        filter_rows: Callable[[DataFrame], DataFrame],
        subpaths: Collection[str] | None = None,
    ) -> list[str]:
        """List the files with rows matching ``filter_rows``, optionally only in ``subpaths``."""
        if subpaths is not None and not subpaths:
            return []
        df_with_path = self.read(subpaths).withColumn(
            "file", F.col("_metadata.file_path")
        )
        return self.files_named(filter_rows(df_with_path))

    def unused_folders(self) -> list[str]:
        """List folders of replaced or uncommitted files, to expire only while no job is running."""
        return [
            f"{parent}/{name}"
            for parent in (_DRAFTS, _REPLACED)
            if self.exists()
            for name in files.list_names(self.spark, f"{self.path}/{parent}")
        ]

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None, *, widen: bool = False
    ) -> int:
        """Append ``df`` and return its row count. Set ``widen`` to allow new columns."""
        return self.publish([self.draft(df, widen=widen)], notes=notes)

    def replace(self, old_files: Collection[str], df: DataFrame) -> int:
        """Replace ``old_files`` with ``df`` and return the number of rows written."""
        return self.publish([self.draft(df)], old_files)

    def draft(
        self, df: DataFrame, *, arranged: bool = False, widen: bool = False
    ) -> PendingWrite:
        """Stage ``df`` without making it visible to readers.

        Set ``arranged`` to skip a shuffle if ``df`` is already clustered by the partition columns.
        """
        if state := self._state():
            if tuple(state["partition_by"]) != self.partition_by:
                raise ValueError(
                    f"{self.path} is partitioned by {state['partition_by']}"
                )
            df = conform_to_schema(
                df, StructType.fromJson(state["schema"]), widen=widen
            )
        folder = files.create_unique_folder(self.spark, f"{self.path}/{_DRAFTS}/write")
        row_count = write_and_count(
            df, folder, "parquet", self.partition_by, arranged=arranged
        )
        return PendingWrite(split(folder)[1], df.schema.toNullable(), row_count)

    def read_draft(self, pending_write: PendingWrite) -> DataFrame:
        """Read the rows of a staged, uncommitted write."""
        return self._scan(
            f"{self.path}/{_DRAFTS}/{pending_write.name}", pending_write.schema
        )

    def publish(
        self,
        pending_writes: Sequence[PendingWrite],
        old_files: Collection[str] = (),
        notes: CommitMetadata | None = None,
    ) -> int:
        """Add staged writes, remove ``old_files`` and store metadata in a single commit.

        Returns the number of rows added. Concurrent writers, such as a stream and a compaction,
        are supported unless they replace the same file.
        """
        while True:
            state = self._state()
            if not all(
                files.exists(self.spark, f"{self.path}/{file}") for file in old_files
            ):
                raise RuntimeError(f"another writer changed {self.path}")
            with suppress(FileExistsError):
                self._journal.record(
                    state,
                    schema=pending_writes[0].schema.jsonValue(),
                    partition_by=self.partition_by,
                    notes={**state.get("notes", {}), **(notes or {})},
                    drafts={write.name: write.records for write in pending_writes},
                    replacing=sorted(old_files),
                )
                break
        self._state()
        return sum(write.records for write in pending_writes)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.path}/_journal")

    def _state(self) -> dict[str, Any]:
        """Return the latest commit, first completing it if any of its staging folders remain."""
        state = self._journal.latest()
        for name, row_count in state.get("drafts", {}).items():
            if files.exists(
                self.spark, staging_path := f"{self.path}/{_DRAFTS}/{name}"
            ):
                archive_path = f"{self.path}/{_REPLACED}/{name}"
                for file in state["replacing"]:
                    files.retire(
                        self.spark, f"{self.path}/{file}", f"{archive_path}/{file}"
                    )
                for file in (
                    self._files_below(staging_path, state["partition_by"])
                    if row_count
                    else ()
                ):
                    partition, file_name = split(file)
                    target = join(
                        self.path, partition, file_name.replace("-", f"-{name}-", 1)
                    )
                    files.move(self.spark, staging_path, file, target)
                files.retire(self.spark, staging_path, f"{archive_path}/draft")
        return state

    def _scan(
        self, root: str, schema: StructType, subpaths: Collection[str] | None = None
    ) -> DataFrame:
        paths = (
            [root]
            if subpaths is None
            else [f"{root}/{subpath}" for subpath in subpaths]
        )
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*paths).select(*schema.names)

    def _files_below(self, root: str, partition_cols: Sequence[str]) -> list[str]:
        paths = [""]
        for prefix in (*(f"{column}=" for column in partition_cols), "part-"):
            paths = [
                join(folder, name)
                for folder in paths
                for name in files.list_names(self.spark, join(root, folder))
                if name.startswith(prefix)
            ]
        return paths
