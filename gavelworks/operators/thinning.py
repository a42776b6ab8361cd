"""Map-side deduplication before a shuffle, for cases where Spark has no partial aggregation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for every key in each Arrow batch (typically thousands of rows).

    On a stream, ``dropDuplicates`` shuffles every duplicate to the task that holds the key's state.
    Deduplicating locally first stops a sender stuck in a retry loop from overloading that task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.table(batch).append_column("_row", [np.arange(len(batch))])
            first_rows = table.group_by(list(keys), use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)
