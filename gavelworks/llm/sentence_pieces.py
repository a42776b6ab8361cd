"""SentencePiece encoding and decoding, with a max-plus parallel scan for large documents.

Texts that fit in one chunk are encoded without a shuffle. Longer texts are split into chunks whose
transfer matrices are computed in parallel. Only these small matrices are grouped and multiplied;
each chunk is then backtraced independently between its known entry and exit states.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from operator import eq
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.llm.batches import (
    to_struct_array,
    readable,
    sliced_udf,
    unique_column_name,
    with_struct_fields,
)
from gavelworks.llm.piece_lattice import Chunk, PieceModel, boundary_states
from gavelworks.llm.tables import read_corpus
from gavelworks.operators.joins import lookup_join

MODEL_FILE = "piece_bpe_32k.model"
CHUNK_CHARS = 32_768

# Larger slices have a higher proportion of repeated words.
_SLICE_SIZE = 4 << 20
_CHUNKS_SCHEMA = "array<struct<text: string, offset: bigint, begin: int, end: int>>"
_MATRIX_SCHEMA = "array<struct<entry: bigint, exit: bigint, score: double>>"
_STATES_SCHEMA = "array<struct<entry: bigint, exit: bigint>>"


class SentencePieceTokenizer:
    """A tokenizer for DataFrames. Loads the model from ``$TOKENIZER_DIR`` if no path is given.

    The file is read on the driver and serialised with the tasks, so executors need no local copy.
    """

    def __init__(self, model_path: str | Path | None = None) -> None:
        self._model = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)
        ).read_bytes()

    def encode(self, docs: DataFrame, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
        """Add ``token_ids`` for each full ``text``, and ``round_trip`` (whether they decode to it).

        The ids match SentencePiece's own output regardless of ``chunk_chars``. Null or empty texts
        produce no ids, and control token literals in a text are treated as ordinary text.
        Existing columns with either name are replaced. Duplicate rows are preserved, but identical
        large texts are encoded only once.
        """
        text = readable("text")
        docs, digest_col = docs.drop("token_ids", "round_trip"), unique_column_name(
            docs, "digest"
        )
        is_large = F.coalesce(F.octet_length("text") > chunk_chars, F.lit(False))
        large_docs = docs.filter(is_large).withColumn(
            digest_col, F.unhex(F.sha2(text, 256))
        )
        ids_by_digest = self._scan(
            large_docs.select(digest_col, text).toDF("digest", "text"), chunk_chars
        )
        encode_udf = self._function(
            _encode_whole, "token_ids array<int>, round_trip boolean"
        )
        return with_struct_fields(docs.filter(~is_large), encode_udf(text)).union(
            lookup_join(
                large_docs, ids_by_digest.toDF(digest_col, "token_ids"), [digest_col]
            )
            .withColumn("round_trip", self.decode("token_ids") == text)
            .drop(digest_col)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text; null decodes to an empty string.

        Control tokens are dropped, and invalid UTF-8 bytes become U+FFFD. The output reflects the
        model's normalisation, so at a minimum its whitespace marker U+2581 becomes a space.
        """
        return self._function(PieceModel.decode, "string")(token_ids)

    def _scan(self, texts: DataFrame, chunk_chars: int) -> DataFrame:
        """Return the ``digest`` and token ids of each distinct text."""

        def split_into_chunks(model: PieceModel, batch: pa.Array) -> list[list[Chunk]]:
            return [model.chunks(text, chunk_chars) for text in batch.to_pylist()]

        chunks = texts.select(
            "digest",
            F.posexplode(
                self._function(split_into_chunks, _CHUNKS_SCHEMA)("text")
            ).alias("position", "chunk"),
        ).dropDuplicates(["digest", "position"])
        states = (
            chunks.withColumn(
                "matrix",
                self._function(_compute_transfer_matrices, _MATRIX_SCHEMA)("chunk"),
            )
            .groupBy("digest")
            .agg(_collect_ordered("matrix").alias("matrices"))
            .select(
                "digest",
                F.posexplode(
                    sliced_udf(_compute_boundary_states, _STATES_SCHEMA)("matrices")
                ),
            )
            .toDF("digest", "position", "states")
        )
        chunk_token_ids = self._function(_backtrace, "array<int>")(
            F.struct("chunk.*", "states.*")
        )
        return (
            chunks.join(states, ["digest", "position"])
            .withColumn("ids", chunk_token_ids)
            .groupBy("digest")
            .agg(F.flatten(_collect_ordered("ids")))
        )

    def _function(
        self, func: Callable[[PieceModel, pa.Array], pa.Array | list], return_type: str
    ) -> Callable[[Column | str], Column]:
        """Wrap ``func`` in a UDF that lazily loads the model once per task."""
        model_bytes, model_cache = self._model, []

        def apply_with_model(values: pa.Array) -> pa.Array | list:
            if not model_cache:
                model_cache.append(PieceModel(model_bytes))
            return func(model_cache[0], values)

        return sliced_udf(apply_with_model, return_type, _SLICE_SIZE)


def document_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and flag whether its ids decode back to the original text."""
    encoded = SentencePieceTokenizer().encode(read_corpus(spark, data_dir, "documents"))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "token_ids", "round_trip")


def _collect_ordered(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("position", column)))[column]


def _encode_whole(model: PieceModel, texts: pa.Array) -> pa.StructArray:
    raw_texts = texts.to_pylist()
    ids = model.encode(list(map(model.normalise, raw_texts)))
    return to_struct_array(
        token_ids=ids, round_trip=pa.array(map(eq, model.decode(ids), raw_texts))
    )


def _compute_transfer_matrices(model: PieceModel, chunks: pa.Array) -> list:
    return [model.transfer(Chunk(**chunk)) for chunk in chunks.to_pylist()]


def _compute_boundary_states(texts: pa.Array) -> list:
    return [
        boundary_states(
            [[tuple(entry.values()) for entry in matrix] for matrix in matrices.as_py()]
        )
        for matrices in texts
    ]


def _backtrace(model: PieceModel, chunks: pa.Array) -> list:
    rows = [tuple(row.values()) for row in chunks.to_pylist()]
    return model.backtrace(
        [Chunk(*row[:-2]) for row in rows], [row[-2:] for row in rows]
    )
