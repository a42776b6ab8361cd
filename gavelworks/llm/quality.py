"""Document quality scoring with hierarchical empirical Bayes.

A classifier scores each text independently. The scores are aggregated by path and host, and the
between-group variance determines how well a site predicts its documents' quality. A path's rate of
good documents is shrunk toward the host rate, and the host rate toward the corpus rate, with more
shrinkage for smaller samples (Jewell's hierarchical credibility, 1975). The result is a prior that
is then updated with each document's own evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.llm.batches import to_list_array, to_padded_matrix, readable, sliced_udf
from gavelworks.llm.lookups import hash_key, materialise_lookup, deterministic_uniform
from gavelworks.llm.quality_signals import SIGNALS, DocumentClassifier, signals
from gavelworks.llm.tables import read_corpus
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise

MAX_LABELLED = 20_000

# Bounds on prior strength (in pseudo-documents) and a cap on the prior probability, so that a
# document's own text can always override its site prior.
_WEAKEST, _STRONGEST, _SUREST = 1.0, 1e9, 0.99


@dataclass(frozen=True)
class SitePriors:
    """The corpus rate of good documents and the host and path prior strengths. A strength is the
    sample size at which a group's own rate and its parent's rate carry equal weight."""

    rate: float
    host_strength: float
    path_strength: float


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, seed: int = 1
) -> DocumentClassifier:
    """Fit the document classifier on a deterministic sample of at most ``max_labelled`` documents.

    ``labels`` has columns ``doc_id`` and ``quality`` (1 means good); null labels are skipped.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("quality") == 1).alias("good")
    ).dropna()
    sample_key = deterministic_uniform(seed, "doc_id")
    sampled_labels = valid_labels.filter(
        sample_key < max_labelled / max(1, valid_labels.count())
    )
    signals_udf = sliced_udf(
        lambda texts: to_list_array(signals(texts)), "array<double>"
    )
    sample = (
        docs.select("doc_id", "text")
        .join(materialise_lookup(sampled_labels), "doc_id")
        .select(
            sample_key.alias("draw"),
            "good",
            signals_udf(readable("text")).alias("signals"),
        )
    )
    sample = materialise(sample).orderBy(*sample.columns).limit(max_labelled).toArrow()
    features = to_padded_matrix(sample["signals"]).reshape(len(sample), len(SIGNALS))
    has_words = ~np.isnan(features[:, 0])
    return DocumentClassifier.fit(
        features[has_words], sample["good"].to_numpy()[has_words]
    )


def score_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Score every row of ``docs``. Texts are read once and never shuffled.

    Returns ``doc_id``, ``text_quality`` (classifier only), ``host_quality`` (prior from the host's
    other paths), ``path_quality`` (updated with the path's other documents), ``quality`` (updated
    with the text) and ``kept`` (``quality >= threshold``). A null host or path forms its own group.
    Null texts and texts without words get quality 0 and are excluded from site statistics.
    Duplicate rows are each counted, and other columns are ignored.
    """
    classified = materialise(
        docs.select("doc_id", _classify_documents(classifier, host, path))
    )
    scores = _posteriors(classifier)
    return classified.join(_aggregate_site_stats(classified), "path", "left").select(
        "doc_id",
        *(score.alias(name) for name, score in scores.items()),
        (scores["quality"] >= threshold).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame,
    classifier: DocumentClassifier,
    host: Column | str = "source",
    path: Column | str = "lang",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as kept, with all their columns.

    Each row is scored on its own text and site, even if its id is null or duplicated. Texts are
    classified twice, once for site statistics and once for filtering, to avoid shuffling them in a
    join against rejected ids. They are shuffled only if there are too many sites to broadcast.
    """
    evidence = _classify_documents(classifier, host, path)
    return (
        docs.select(F.struct("*").alias("row"), evidence)
        .join(_aggregate_site_stats(docs.select(evidence)), "path", "left")
        .filter(_posteriors(classifier)["quality"] >= threshold)
        .select("row.*")
    )


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract the host and first path segment, for corpora with URLs; null if malformed."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents, using ``source`` as the host and ``lang`` as the path."""
    docs = read_corpus(spark, data_dir, "documents")
    return score_quality(
        docs, train_classifier(docs, read_corpus(spark, data_dir, "labels"))
    )


def fit_priors(path_stats: DataFrame) -> SitePriors:
    """Estimate the priors from per-path statistics using nested analysis of variance (ANOVA)."""
    doc_count = F.col("documents")
    good_count = F.col("good")
    host_stats = path_stats.groupBy("host").agg(
        F.count("path").alias("paths"),
        *(F.sum(name).alias(name) for name in ("documents", "good", "squares")),
        F.sum(good_count * good_count / doc_count).alias("by_path"),
        F.sum(doc_count * doc_count).alias("path_sizes"),
    )
    totals = host_stats.agg(
        F.count("host").alias("hosts"),
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.sum(good_count * good_count / doc_count).alias("by_host"),
        F.sum(doc_count * doc_count).alias("host_sizes"),
        F.sum(F.col("path_sizes") / doc_count).alias("nested_sizes"),
    ).first()
    if not totals.hosts:
        return SitePriors(0.5, _STRONGEST, _STRONGEST)

    total_docs = totals.documents
    within_var = _variance(totals.squares - totals.by_path, total_docs - totals.paths)
    path_var = _variance(
        totals.by_path - totals.by_host - (totals.paths - totals.hosts) * within_var,
        total_docs - totals.nested_sizes,
    )
    path_term = (totals.nested_sizes - totals.path_sizes / total_docs) * path_var
    host_var = _variance(
        totals.by_host
        - totals.good**2 / total_docs
        - (totals.hosts - 1) * within_var
        - path_term,
        total_docs - totals.host_sizes / total_docs,
    )
    strengths = (
        _prior_strength(within_var, between_var) for between_var in (host_var, path_var)
    )
    return SitePriors(totals.good / total_docs, *strengths)


def _classify_documents(
    classifier: DocumentClassifier, host: Column | str, path: Column | str
) -> Column:
    """Emit ``host``, ``path`` and ``logit`` via a generator, so filters do not re-evaluate them."""
    logit = sliced_udf(classifier.logits, "double")(readable("text"))
    fields = (
        hash_key(host).alias("host"),
        hash_key(host, path).alias("path"),
        logit.alias("logit"),
    )
    return F.inline(F.array(F.struct(*fields)))


def _aggregate_site_stats(classified: DataFrame) -> DataFrame:
    """Build a lookup table of per-path statistics and priors."""
    text_quality = _sigmoid(F.col("logit"))
    path_stats = materialise(
        classified.filter(text_quality.isNotNull())
        .groupBy("host", "path")
        .agg(
            F.count(text_quality).cast("double").alias("documents"),
            F.sum(text_quality).alias("good"),
            F.sum(text_quality * text_quality).alias("squares"),
        )
    )
    return materialise_lookup(_path_priors(path_stats, fit_priors(path_stats)))


def _posteriors(classifier: DocumentClassifier) -> dict[str, Column]:
    """Build the score columns for classified rows joined to their site statistics."""
    text_quality = _sigmoid(F.col("logit"))
    strength = F.col("strength")
    host_quality = F.col("host_quality")
    path_quality = (strength * host_quality + F.col("good") - text_quality) / (
        strength + F.col("documents") - 1
    )
    prior = F.least(F.greatest(path_quality, F.lit(1 - _SUREST)), F.lit(_SUREST))
    evidence = F.col("logit") - classifier.base_logit
    scores = {
        "text_quality": text_quality,
        "host_quality": host_quality,
        "path_quality": path_quality,
        "quality": F.zeroifnull(_sigmoid(evidence + F.log(prior / (1 - prior)))),
    }
    return {name: F.round(score, 9) for name, score in scores.items()}


def _path_priors(path_stats: DataFrame, priors: SitePriors) -> DataFrame:
    """Compute each path's prior mean and strength from the corpus and its host's other paths."""
    # A path of any size is a single sample from its host, so ``path_strength`` caps its weight.
    weight = 1 / (1 / F.col("documents") + 1 / priors.path_strength)
    weighted_rate = weight * F.col("good") / F.col("documents")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(weight).alias("worth"), F.sum(weighted_rate).alias("votes")
    )
    host_strength = priors.host_strength + F.col("worth") - weight
    host_quality = (
        priors.host_strength * priors.rate + F.col("votes") - weighted_rate
    ) / host_strength
    return lookup_join(path_stats, host_stats, ["host"]).select(
        "path",
        "documents",
        "good",
        host_quality.alias("host_quality"),
        (1 / (1 / priors.path_strength + 1 / host_strength)).alias("strength"),
    )


def _variance(sum_of_squares: float, degrees_of_freedom: float) -> float:
    return (
        max(0.0, sum_of_squares / degrees_of_freedom)
        if degrees_of_freedom > 1e-6
        else 0.0
    )


def _prior_strength(within_var: float, between_var: float) -> float:
    return (
        min(max(within_var / between_var, _WEAKEST), _STRONGEST)
        if between_var > 1e-12
        else _STRONGEST
    )


def _sigmoid(logit: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(logit / 2)
