"""Helpers for building small test corpora. All text, people and conversations are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gavelworks.llm.tables import SCHEMAS
from tests.support import records, assert_same_records

_SYLLABLES = "ba de fi go ku la me ni po ra su ti vo".split()

# Names of the operators' output and intermediate columns.
CLASHING_NAMES = """
    id key digest class cell copy rate part low high label_key copies host path own logit spans
    score n_words phrases notices token_ids round_trip position topic n_tokens kept rank opening
    span fingerprint _packed_key dotted.name
""".split()


def generate_prose(seed: int, word_count: int = 80) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no bigrams."""
    rng = Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(word_count)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, word_count, 9)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with a named table's schema or a DDL one, padding rows with nulls."""
    return spark.createDataFrame(_arrow_table(schema, rows))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents from ``texts``, with ids starting at 0 and all other columns null."""
    return frame(spark, "documents", enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_NAMES))


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            _arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def assert_extends_sql_result(result_df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the result's leading columns match the DuckDB query in names, types and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(query))
    assert result_df.columns[: expected.num_columns] == expected.column_names
    actual_df = result_df.select(*expected.column_names)
    assert to_arrow_schema(actual_df.schema).types == expected.schema.types
    assert_same_records(records(actual_df), expected.to_pylist())


def naive_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest id in its component (slow reference implementation)."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def _arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
