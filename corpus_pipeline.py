"""Convert raw documents to token ids: filter, deduplicate, mask PII, mix and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All but the last return the ``documents`` columns.
Extra columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.llm.minhash_dedup import drop_near_duplicates
from gavelworks.llm.mixing import calibrate_sampling_rates, draw, with_topics
from gavelworks.llm.pii import mask_personal_data
from gavelworks.llm.quality import filter_by_quality, train_classifier
from gavelworks.llm.sentence_pieces import SentencePieceTokenizer
from gavelworks.llm.tables import read_corpus
from gavelworks.session import build_session
from gavelworks.sources import files

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including those with null text or no words."""
    classifier = train_classifier(docs, read_corpus(spark, sf_dir, "labels"))
    return filter_by_quality(docs.select(*COLUMNS), classifier)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Duplicate rows are kept
    once. Documents with null text or no words are never treated as near-duplicates.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for changed text. Keep all rows, even with null text."""
    masked_df = mask_personal_data(
        docs.select(*COLUMNS, F.xxhash64("text").alias("before"))
    )
    is_unchanged = F.xxhash64("text") == F.col("before")
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.char_length("text"))
    return masked_df.withColumn("n_chars", n_chars).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, balancing sources, languages and topics.

    Null is treated as a separate category in each dimension.
    """
    return draw(calibrate_sampling_rates(with_topics(docs.select(*COLUMNS)))).select(
        *COLUMNS
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids without truncation; null or empty text has no ids."""
    encoded_df = SentencePieceTokenizer().encode(docs.select(*COLUMNS))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", "lang", "source", n_tokens, "token_ids")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", mask_people),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor recomputes at most part of one stage. Each checkpoint is deleted once the
    next one is written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        checkpoint_dir = files.create_unique_folder(
            spark, files.new_job_folder(spark, name)
        )
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/documents")
        docs = spark.read.parquet(f"{checkpoint_dir}/documents")
        if previous_dir:
            files.remove_if_owned(spark, previous_dir)
        previous_dir = checkpoint_dir
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("out", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)
