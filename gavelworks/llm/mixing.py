"""Resample a corpus to match target weights for source, language and topic simultaneously.

Token counts are aggregated into one cell per combination of these columns, and the table is raked
(iterative proportional fitting) until every marginal matches its target. Each document is then
sampled at its cell's rate. Only aggregates are shuffled, so skew towards one source is harmless.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.llm.batches import (
    readable,
    sliced_udf,
    unique_column_name,
    with_struct_fields,
)
from gavelworks.llm.lookups import (
    materialise_and_count,
    hash_key,
    deterministic_uniform,
)
from gavelworks.llm.raking import Raking
from gavelworks.llm.tables import read_corpus
from gavelworks.llm.words import ALPHANUMERIC_TABLE, WordBatch
from gavelworks.operators.joins import broadcast_if_small
from gavelworks.operators.reuse import materialise

# A column's target is either a weight per value, or an exponent applied to its current
# distribution: 1 leaves it unchanged, and 0 makes it uniform.
Target = Mapping[object, float] | float

TARGETS: Mapping[str, Target] = {"topic": 0.8, "lang": 0.7, "source": 0.5}
TOKEN_SHARE = 0.5


def with_topics(
    docs: DataFrame, topics: int = 8, min_keyword_bytes: int = 6
) -> DataFrame:
    """Add ``n_tokens`` (word count) and ``topic`` columns, for corpora that have neither.

    A text's keyword is its most frequent word of at least ``min_keyword_bytes`` bytes. Keywords
    are hashed into ``topics`` buckets, so texts with the same keyword share a topic. Texts without
    a keyword get a null topic.
    """

    def extract_features(texts: pa.Array) -> list[tuple[int, int | None]]:
        words = WordBatch.of(texts, ALPHANUMERIC_TABLE)
        keyword_masks = words.by_text(words.ends - words.starts >= min_keyword_bytes)
        features = []
        for word_hashes, mask in zip(words.by_text(words.hashes()), keyword_masks):
            keywords, counts = np.unique(word_hashes[mask], return_counts=True)
            topic = int(keywords[counts.argmax()]) % topics if counts.size else None
            features.append((len(word_hashes), topic))
        return features

    features_udf = sliced_udf(extract_features, "struct<n_tokens: bigint, topic: int>")
    return with_struct_fields(docs, features_udf(readable("text")))


def calibrate_sampling_rates(
    docs: DataFrame,
    targets: Mapping[str, Target] = TARGETS,
    token_share: float = TOKEN_SHARE,
    max_copies: int = 1,
    raking: Raking = Raking(),
) -> DataFrame:
    """Add each row's sampling ``rate``, replacing any existing column of that name.

    In expectation, the sample contains ``token_share`` of the total ``n_tokens``, distributed over
    each column's values as specified in ``targets``. Rates are capped at ``max_copies``: a value
    with too few tokens is sampled at the cap, and the remaining budget is split among the others
    by weight. Null is treated as a distinct value, and values missing from explicit weights are
    not sampled. A row with a null or zero token count is counted as one token.
    """
    if not targets or token_share <= 0 or max_copies < 1:
        raise ValueError(
            "name at least one target, a positive token_share and max_copies"
        )
    axes = list(enumerate(targets.items()))
    cells = materialise(
        docs.groupBy(
            hash_key(*targets).alias("cell"),
            *(
                hash_key(col_name).alias(f"level_{axis}")
                for axis, (col_name, _) in axes
            ),
            *(
                _explicit_weight(*target).alias(f"weight_{axis}")
                for axis, target in axes
            ),
        ).agg(F.sum(F.greatest("n_tokens", F.lit(1))).cast("double").alias("tokens"))
    )
    cell_targets = _with_token_targets(
        cells, list(targets.values()), token_share, max_copies
    )
    key_col = unique_column_name(docs, "cell")
    rates = raking.rates(cell_targets, len(axes), max_copies).withColumnRenamed(
        "cell", key_col
    )
    return (
        docs.withColumn(key_col, hash_key(*targets))
        .drop("rate")
        .join(rates, key_col)
        .drop(key_col)
    )


def draw(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Sample each row ``floor(rate)`` times, plus once more with probability ``rate % 1``.

    The random value depends only on ``doc_id`` and ``seed``, so a retried task samples the same
    rows. Rows with the same id, including null, share the same random value.
    """
    copies = F.ceil(
        F.col("rate") - deterministic_uniform(seed, F.lit("mix"), "doc_id")
    ).cast("int")
    copy_col = unique_column_name(docs, "copy")
    return docs.withColumn(copy_col, F.explode(F.array_repeat(F.lit(0), copies))).drop(
        copy_col
    )


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, rebalancing sources, languages and topics."""
    docs = with_topics(read_corpus(spark, data_dir, "documents"))
    doc_features = materialise(
        docs.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return draw(calibrate_sampling_rates(doc_features))


def _explicit_weight(name: str, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.lit(1.0)
    if min(target.values(), default=0) < 0:
        raise ValueError(f"the weights of {name} must not be negative")
    weight_exprs = (
        F.when(F.col(name).eqNullSafe(value), float(w)) for value, w in target.items()
    )
    return F.coalesce(*weight_exprs, F.lit(0.0))


def _with_token_targets(
    cells: DataFrame, targets: list[Target], token_share: float, max_copies: int
) -> DataFrame:
    """Add the target token count for the cell's level on each axis."""
    marginals = [
        F.struct(
            F.lit(axis).alias("axis"),
            F.col(f"level_{axis}").alias("level"),
            F.col(f"weight_{axis}").alias("listed"),
            F.lit(0.0 if isinstance(target, Mapping) else float(target)).alias("power"),
        )
        for axis, target in enumerate(targets)
    ]
    levels, level_count = materialise_and_count(
        cells.select("tokens", F.inline(F.array(*marginals)))
        .groupBy("axis", "level", "listed", "power")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", F.col("listed") * F.pow("tokens", "power"))
    )
    target_tokens = _allocate_token_budget(
        levels, len(targets), token_share, max_copies
    )
    for axis in range(len(targets)):
        budgets = levels.filter(F.col("axis") == axis).select("level", target_tokens)
        budgets = broadcast_if_small(
            budgets.toDF(f"level_{axis}", f"goal_{axis}"), level_count
        )
        cells = cells.join(budgets, f"level_{axis}").drop(f"weight_{axis}")
    return cells


def _allocate_token_budget(
    levels: DataFrame, num_axes: int, token_share: float, max_copies: int
) -> Column:
    """Allocate each axis's tokens by weighted water-filling until budget or capacity runs out."""
    weight = F.col("weight")
    capacity = max_copies * F.col("tokens")
    tokens_per_weight = [0.0] * num_axes
    num_capped = -1
    while True:
        requested = weight * F.lit(tokens_per_weight)[F.col("axis")]
        is_capped = requested >= capacity
        remaining = F.sum(
            token_share * F.col("tokens") - F.when(is_capped, capacity).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, weight))
        totals = levels.groupBy("axis").agg(
            F.try_divide(remaining, uncapped_weight).alias("per_weight"),
            F.count_if(is_capped).alias("exhausted"),
        )
        axis_rows = totals.collect()
        if num_capped == (num_capped := sum(row.exhausted for row in axis_rows)):
            return F.least(requested, capacity)
        for row in axis_rows:
            tokens_per_weight[row.axis] = max(
                tokens_per_weight[row.axis], row.per_weight or 0.0
            )
