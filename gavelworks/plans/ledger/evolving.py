"""Load records from the accounting service with support for schema evolution."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame

from gavelworks.sources.evolution import SchemaConflictError
from gavelworks.sources.stored import StoredTable

log = logging.getLogger(__name__)


def append_with_schema_evolution(
    table: StoredTable, batches: Iterable[DataFrame]
) -> dict[int, SchemaConflictError]:
    """Append batches in order, matching columns by name; return schema conflicts by batch number.

    A batch may add columns, which are null for existing rows. A batch that changes a column's type
    is rejected entirely, before any of it is written, and does not block later batches.
    """
    conflicts = {}
    for batch_number, batch_df in enumerate(batches, start=1):
        try:
            record_count = table.append(batch_df, widen=True)
        except SchemaConflictError as conflict:
            log.warning("%s: refused batch %d: %s", table.path, batch_number, conflict)
            conflicts[batch_number] = conflict
        else:
            log.info(
                "%s: batch %d added %d records", table.path, batch_number, record_count
            )
    return conflicts
