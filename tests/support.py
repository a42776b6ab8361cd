"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelworks.sources.tables import SCHEMAS

Record = Mapping[str, Any]


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def utc(text: str) -> datetime:
    """Parse a naive ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def ms(text: str) -> int:
    """Convert a naive ISO timestamp to epoch milliseconds, treating it as UTC."""
    return (utc(text) - utc("1970-01-01")) // timedelta(milliseconds=1)


def _arrow_table(name: str, records: Iterable[Record]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = list(records)
    assert {column for record in records for column in record} <= set(schema.names)
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, *records: Record) -> DataFrame:
    """Create a DataFrame with the named input table's schema; omitted columns are null."""
    return spark.createDataFrame(_arrow_table(name, records), SCHEMAS[name])


def write_tables(data_dir: Path, **tables: Iterable[Record]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_input_records(data_dir: str, name: str) -> list[dict[str, Any]]:
    """Read an input table's records without Spark."""
    return _to_records(pq.read_table(f"{data_dir}/{name}.parquet"))


def assert_same_records(found: Iterable[Record], wanted: Iterable[Record]) -> None:
    """Assert that both inputs contain the same records, including duplicates, in any order."""
    assert sorted(map(_to_canonical_json, found)) == sorted(
        map(_to_canonical_json, wanted)
    )


def parse_strict_json(text: str | None) -> Any:
    """Parse strict JSON, returning the ``ValueError`` class as a sentinel for invalid input."""
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return ValueError


def fail_once(
    monkeypatch: pytest.MonkeyPatch, target_cls: type, method_name: str, *, after: bool
) -> None:
    """Patch a method to fail on its next call, running the original first if ``after`` is set."""
    original = getattr(target_cls, method_name)

    def inject_failure(*args: Any, **kwargs: Any) -> None:
        monkeypatch.setattr(target_cls, method_name, original)
        if after:
            original(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(target_cls, method_name, inject_failure)


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect rows as dictionaries, with timezone-aware timestamps converted to UTC."""
    return _to_records(df.toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in records(selected_df)), key=_nulls_first
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(
    df: DataFrame, query: str, data_dir: str, json_columns: Collection[str] = ()
) -> None:
    """Assert ``df`` matches the query's columns, types and rows; ``json_columns`` compare by value."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert _get_column_types(actual) == _get_column_types(expected)
    columns = sorted(
        actual.column_names,
        key=lambda name: _get_column_types(actual)[name] == "double",
    )
    actual_rows, expected_rows = (
        _normalise_rows(result, columns, json_columns) for result in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows), data_dir
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            data_dir,
            columns,
            actual_row,
            expected_row,
        )


def get_data_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time in nanoseconds."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
        if path.is_file()
    }


def _to_records(arrow_table: pa.Table) -> list[dict[str, Any]]:
    utc_fields = [
        (
            field.with_type(pa.timestamp("us", "UTC"))
            if _type_name(field.type) == "instant"
            else field
        )
        for field in arrow_table.schema
    ]
    return arrow_table.cast(pa.schema(utc_fields)).to_pylist()


def _to_canonical_json(record: Record) -> str:
    return json.dumps(record, sort_keys=True, default=str)


def _get_column_types(arrow_table: pa.Table) -> dict[str, str]:
    return {field.name: _type_name(field.type) for field in arrow_table.schema}


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "instant" if data_type.tz else "wall clock"
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return str(data_type)


def _normalise_rows(
    arrow_table: pa.Table, columns: list[str], json_columns: Collection[str]
) -> list[tuple]:
    def normalise_cell(name: str, value: Any) -> Any:
        if name in json_columns and value is not None:
            return json.dumps(json.loads(value), sort_keys=True)
        return repr(value) if isinstance(value, list) else value

    normalised_rows = (
        tuple(normalise_cell(name, record[name]) for name in columns)
        for record in _to_records(arrow_table)
    )
    return sorted(normalised_rows, key=_nulls_first)


def _nulls_first(row: tuple) -> list[tuple]:
    return [
        (value is not None, repr(value) if isinstance(value, (list, dict)) else value)
        for value in row
    ]


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
