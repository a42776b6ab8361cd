"""Schema enforcement and evolution, applied to a batch before it is written to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaConflictError(ValueError):
    """Batch and table schemas conflict. ``columns`` maps each name to (table type, batch type)."""

    def __init__(self, columns: dict[str, tuple[str | None, str]]) -> None:
        self.columns = columns
        super().__init__(
            "; ".join(
                f"column {name} is {table_type or 'absent'} in the table but {batch_type} in the batch"
                for name, (table_type, batch_type) in columns.items()
            )
        )


def conform_to_schema(
    batch: DataFrame, schema: StructType, *, widen: bool = False
) -> DataFrame:
    """Align a batch to the table schema by column name, filling missing columns with null.

    Type changes are rejected. New columns require ``widen`` and are appended last. Existing files
    need no rewrite, because Parquet reads a missing column as null.
    """
    table_types = {field.name: field.dataType.simpleString() for field in schema}
    batch_types = dict(batch.dtypes)
    new_columns = (
        [name for name in batch_types if name not in table_types] if widen else []
    )
    conflicts = {
        name: (table_types.get(name), batch_type)
        for name, batch_type in batch_types.items()
        if name not in new_columns and table_types.get(name) != batch_type
    }
    if conflicts:
        raise SchemaConflictError(conflicts)
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in schema
        if field.name not in batch_types
    }
    return batch.withColumns(missing_columns).select(*table_types, *new_columns)
