"""Topic modelling of free-text notes to find recurring reasons for unwound sales."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.operators.clusters import k_means
from gavelworks.operators.features import hashed_width
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise, materialise_with_metrics
from gavelworks.plans.warehouse.resolutions import get_first_unwinds
from gavelworks.sources.tables import read_table

MAX_TOPICS = 12
NO_REASON = "no reason given"

# A token is two or more letters in any script, or one character in scripts without word spacing.
_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_TOKEN_PATTERN = (
    rf"[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED_SCRIPTS}]]{{2,}}"
)
_LABEL_WORDS = 5
# Clusters are merged into one topic when their centroids exceed this cosine similarity.
_TOPIC_MERGE_THRESHOLD = 0.5


def assign_topics(statuses: DataFrame, max_topics: int = MAX_TOPICS) -> DataFrame:
    """Assign a ``topic`` and its ``topic_words`` label to each auction's first unwind.

    The notes are deliberately over-clustered as TF-IDF vectors and similar clusters are then
    merged, so the data determines the number of topics. Topics are numbered from 1 in descending
    order of size; topic 0 holds notes that share no token with any other note.
    """
    tokens = F.array_except(
        F.regexp_extract_all(F.lower("unwound_notes"), F.lit(_TOKEN_PATTERN), 0),
        F.split(F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "),
    )
    unwinds = materialise(
        get_first_unwinds(statuses).select(
            "auction_id", "status_id", tokens.alias("words")
        )
    )
    note_tokens = unwinds.select("auction_id", F.explode("words").alias("word"))
    vocabulary, metrics = materialise_with_metrics(
        note_tokens.groupBy("word").count().filter(F.col("count") > 1),
        words=F.count("*"),
    )
    defaults = {"topic": 0, "topic_words": NO_REASON}
    if not metrics["words"]:
        return unwinds.drop("words").withColumns(
            {n: F.lit(v) for n, v in defaults.items()}
        )

    notes = materialise(
        lookup_join(note_tokens, vocabulary, ["word"], "left_semi")
        .groupBy("auction_id")
        .agg(F.collect_list("word").alias("words"))
        .sortWithinPartitions("auction_id")
    )
    notes = materialise(
        _with_topic(notes, hashed_width(vocabulary, "word"), max_topics)
    )
    return (
        unwinds.join(notes.select("auction_id", "topic"), "auction_id", "left")
        .join(F.broadcast(_labels(notes, vocabulary)), "topic", "left")
        .select("auction_id", "status_id", *defaults)
        .fillna(defaults)
    )


def _with_topic(notes: DataFrame, num_features: int, max_topics: int) -> DataFrame:
    model = Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            k_means(max_topics, "cluster"),
        ]
    ).fit(notes)
    kmeans_model = model.stages[-1]
    topics = F.lit(
        _merge_clusters(
            kmeans_model.clusterCenters(), kmeans_model.summary.clusterSizes
        )
    )
    return model.transform(notes).select(
        *notes.columns, topics[F.col("cluster")].alias("topic")
    )


def _labels(notes: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build each topic's ``topic_words`` from words frequent in it and rare in other topics."""
    by_topic_word = notes.select("topic", F.explode("words").alias("word")).groupBy(
        "topic", "word"
    )
    score = F.col("uses") / F.col("count") * F.col("uses")
    rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(score.desc(), "word")
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return (
        by_topic_word.agg(F.count("*").alias("uses"))
        .join(vocabulary, "word")
        .withColumn("place", rank)
        .filter(F.col("place") <= _LABEL_WORDS)
        .groupBy("topic")
        .agg(F.array_join(ranked_words, ", ").alias("topic_words"))
    )


def _merge_clusters(centroids: list[np.ndarray], sizes: list[int]) -> list[int]:
    """Merge clusters by cosine similarity and return each cluster's topic number."""

    def weighted_sum(group: list[int]) -> np.ndarray:
        return sum(centroids[cluster] * sizes[cluster] for cluster in group)

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        return left @ right > _TOPIC_MERGE_THRESHOLD * np.linalg.norm(
            left
        ) * np.linalg.norm(right)

    groups: list[list[int]] = []
    for cluster in sorted(range(len(centroids)), key=lambda cluster: -sizes[cluster]):
        if matches := [
            group
            for group in groups
            if is_similar(weighted_sum(group), centroids[cluster])
        ]:
            matches[0].append(cluster)
        else:
            groups.append([cluster])

    groups.sort(key=lambda group: -sum(sizes[cluster] for cluster in group))
    topics = {
        cluster: topic_id
        for topic_id, group in enumerate(groups, 1)
        for cluster in group
    }
    return [topics[cluster] for cluster in range(len(centroids))]


def unwind_reason_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the recurring reasons for unwound sales and assign each unwind to one."""
    return assign_topics(read_table(spark, data_dir, "auction_status"))
