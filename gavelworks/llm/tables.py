"""Schemas and a reader for the training corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the declared columns of ``<data_dir>/<table_name>.parquet`` (a file or directory)."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)
