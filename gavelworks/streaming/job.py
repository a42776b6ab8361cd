"""Base class for streaming jobs, with helpers for Parquet sinks and idempotent batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from gavelworks.functions.clock import SLICE_MS
from gavelworks.operators.upsert import AggregateTable
from gavelworks.sources.stored import CommitMetadata, StoredTable
from gavelworks.sources.tables import SCHEMAS

_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_POLL_SECONDS = 0.1
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_LAST_BATCH = "last_batch"


class StreamJob(ABC):
    """A streaming job that reads ``source_table`` and stores its output tables under ``home``.

    Checkpoints are stored there too, so a restarted job resumes where it stopped.
    """

    source_table: ClassVar[str]

    # Maximum files per micro-batch. If unset, batches are capped at 256 MB per core.
    files_per_batch: int | None = None
    # State store partition count, fixed at first start. Defaults to spark.sql.shuffle.partitions.
    state_partitions: int | None = None

    def __init__(self, spark: SparkSession, home: str) -> None:
        self.spark = spark
        self.home = home

    @abstractmethod
    def sinks(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the job's sinks for the source stream, keyed by name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def read(self, input_dir: str) -> DataFrame:
        """Read the Parquet files under ``<input_dir>/<source table>`` as a stream."""
        return self.table_stream(input_dir, self.source_table)

    def table_stream(self, input_dir: str, name: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return self.reader().schema(SCHEMAS[name]).parquet(f"{input_dir}/{name}")

    def reader(self) -> DataStreamReader:
        """Create a file stream reader with a bounded micro-batch size."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch)
        batch_bytes = _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        return reader.option("maxBytesPerTrigger", batch_bytes)

    def run(
        self, input_dir: str, *, live: bool = False, batches: int | None = None
    ) -> None:
        """Process the files in ``input_dir``. If ``live``, poll for new ones every two minutes.

        ``batches`` stops the run after that many micro-batches. If one query fails, all are stopped.
        """

        def is_done(query: StreamingQuery) -> bool:
            terminated = query.awaitTermination(_POLL_SECONDS)
            return terminated or (
                batches is not None and len(query.recentProgress) >= batches
            )

        trigger = (
            {"processingTime": f"{SLICE_MS} milliseconds"}
            if live
            else {"availableNow": True}
        )
        queries = []
        with ExitStack() as stack:
            for name, sink in self.sinks(self.read(input_dir)).items():
                with self._sized_state():
                    checkpoint_dir = f"{self.home}/progress/{name}"
                    queries.append(
                        sink.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                    )
                stack.callback(queries[-1].stop)
            while queries:
                queries = [query for query in queries if not is_done(query)]

    @contextmanager
    def _sized_state(self) -> Iterator[None]:
        """Temporarily override the shuffle partition count with ``state_partitions``, if set.

        A query copies the session config at startup and never coalesces small state partitions.
        """
        original_partitions = self.spark.conf.get(_SHUFFLE_PARTITIONS)
        self.spark.conf.set(
            _SHUFFLE_PARTITIONS, self.state_partitions or original_partitions
        )
        try:
            yield
        finally:
            self.spark.conf.set(_SHUFFLE_PARTITIONS, original_partitions)


def parquet_sink(df: DataFrame, path: str) -> DataStreamWriter:
    """Create a Parquet append sink that relies on Spark's file commit log for exactly-once output."""
    return df.writeStream.format("parquet").option("path", path)


def write_batch_once(
    table: StoredTable, batch_id: int, write: Callable[[CommitMetadata], object]
) -> None:
    """Call ``write`` unless this batch is already committed, as can happen after a restart.

    ``write`` must store the given metadata in the same commit as its rows.
    """
    last_batch_id = table.notes().get(_LAST_BATCH, -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream's progress, which was reset"
        )
    if batch_id > last_batch_id:
        write({_LAST_BATCH: batch_id})


def merge_once(table: AggregateTable, batch: DataFrame, batch_id: int) -> None:
    """Merge a batch idempotently, so that a retry does not double-count additive aggregates."""
    write_batch_once(
        table.stored, batch_id, lambda metadata: table.merge(batch, metadata)
    )
