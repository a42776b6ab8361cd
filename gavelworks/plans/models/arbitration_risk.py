"""Arbitration risk model trained on the condition reports of historical sales."""

from __future__ import annotations

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gavelworks.functions.numbers import flag
from gavelworks.operators.features import hashed_width
from gavelworks.operators.joins import lookup_join
from gavelworks.operators.reuse import materialise_with_metrics
from gavelworks.sources.tables import read_tables

TRAIN_BEFORE = datetime(2018, 10, 1, tzinfo=UTC)

_NUM_FOLDS = 5
# Number of sales at which a seller's own rate starts to outweigh the global rate.
_SMOOTHING_WEIGHT = 30
# L2 penalty of 1 / 0.5^2, as an answer is expected to shift the log odds by about 0.5.
_RIDGE_STRENGTH = 4.0


def score_sales(
    auctions: DataFrame, answers: DataFrame, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Fit a logistic regression on sales before ``train_before`` and predict ``risk`` for the rest.

    The features are a sparse vector of all condition report answers, the green-light status and
    the seller's arbitration history. A missing or null answer sets neither the yes nor the no
    feature; conflicting answers set both.
    """
    sales = auctions.filter(F.col("sold") & F.isnotnull("end_time")).select(
        F.col("id").alias("auction_id"),
        "dealer_id",
        "green_light",
        F.isnotnull("arbitration_id").alias("arbitrated"),
        (F.col("end_time") < F.lit(train_before)).alias("training"),
    )
    answer_tokens = answers.dropna(
        subset=["auction_id", "question_id", "yes_no"]
    ).select("auction_id", F.concat_ws(" ", "question_id", "yes_no").alias("answer"))
    # Deduplicate answers within each report so that repeated entries count once.
    reports = answer_tokens.groupBy("auction_id").agg(
        F.collect_set("answer").alias("answers")
    )
    features_df, metrics = materialise_with_metrics(
        _with_seller_history(sales).join(reports, "auction_id", "left"),
        sales=F.count_if("training"),
        disputes=F.count_if(F.col("training") & F.col("arbitrated")),
    )
    global_rate = (metrics["disputes"] + 1) / (metrics["sales"] + 2)
    scoring_df = features_df.filter(~F.col("training"))
    if metrics["disputes"] in (0, metrics["sales"]):
        return scoring_df.select(
            "auction_id", "arbitrated", F.lit(global_rate).alias("risk")
        )

    seller_rate = (F.col("seller_disputes") + _SMOOTHING_WEIGHT * global_rate) / (
        F.col("seller_sales") + _SMOOTHING_WEIGHT
    )
    features = {
        "seller_record": F.coalesce(F.log(seller_rate / global_rate), F.lit(0.0)),
        "green": flag("green_light"),
        "not_green": flag(~F.col("green_light")),
        "has_report": flag(F.isnotnull("answers")),
    }
    features_df = features_df.withColumns(
        {
            **features,
            "answers": F.coalesce("answers", F.array()),
            "label": flag("arbitrated"),
        }
    )
    num_features = hashed_width(answer_tokens, "answer")
    hashing_tf = HashingTF(
        inputCol="answers", outputCol="report", numFeatures=num_features
    )
    assembler = VectorAssembler(inputCols=[*features, "report"], outputCol="features")
    features_df = assembler.transform(hashing_tf.transform(features_df))
    reg_param = _RIDGE_STRENGTH / metrics["sales"]
    lr = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-6)
    return _apply_coefficients(
        features_df.filter(~F.col("training")), lr.fit(features_df.filter("training"))
    )


def _apply_coefficients(sales: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Score sales by joining the coefficients, as the model cannot always be sent to executors."""
    coefficients = model.coefficients.toArray()
    nonzero_indices = np.flatnonzero(coefficients)
    weights = sales.sparkSession.createDataFrame(
        pa.table({"at": nonzero_indices, "weight": coefficients[nonzero_indices]})
    )
    vector = F.unwrap_udt("features")
    # Only sparse vectors store indices, so use the array position for dense ones.
    entries = F.transform(
        vector["values"],
        lambda value, i: F.named_struct(
            F.lit("at"), F.coalesce(vector["indices"][i], i), F.lit("value"), value
        ),
    )
    log_odds = model.intercept + F.zeroifnull(F.sum(F.col("value") * F.col("weight")))
    return (
        sales.select("auction_id", "arbitrated", F.inline_outer(entries))
        .join(F.broadcast(weights), "at", "left")
        .groupBy("auction_id", "arbitrated")
        .agg((1 / (1 + F.exp(-log_odds))).alias("risk"))
    )


def _with_seller_history(sales: DataFrame) -> DataFrame:
    """Add the seller's training-set sale and dispute counts, out-of-fold for training rows."""
    fold = F.when(
        F.col("training"), F.pmod(F.xxhash64("auction_id"), F.lit(_NUM_FOLDS))
    ).otherwise(-1)
    sales_with_fold = sales.withColumn("fold", fold)
    counts = {
        "seller_sales": F.count_if("training"),
        "seller_disputes": F.count_if(F.col("training") & F.col("arbitrated")),
    }
    seller_window = Window.partitionBy("dealer_id")
    out_of_fold_counts = (
        sales_with_fold.groupBy("dealer_id", "fold")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns(
            {name: F.sum(name).over(seller_window) - F.col(name) for name in counts}
        )
    )
    return lookup_join(
        sales_with_fold, out_of_fold_counts, ["dealer_id", "fold"], "left"
    )


def arbitration_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an arbitration risk model on condition reports and score later sales."""
    return score_sales(*read_tables(spark, data_dir, "auctions", "condition_answers"))
