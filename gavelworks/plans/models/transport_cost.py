"""Linear regression of transport cost on distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.operators.reuse import materialise_with_metrics
from gavelworks.sources.tables import read_table

OVERPAID_FACTOR = 1.5


def estimate_transport_costs(
    transports: DataFrame, overpaid_factor: float = OVERPAID_FACTOR
) -> DataFrame:
    """Fit least squares on known prices and predict one for each transport with positive distance.

    Coefficients and predictions are null unless the fit has at least two distinct distances.
    """
    price = F.col("price_paid").cast("double")
    training_distance = F.when(price.isNotNull(), F.col("distance"))
    can_fit = F.min(training_distance) < F.max(training_distance)
    valid_df, coefficients = materialise_with_metrics(
        transports.filter("distance > 0")
        .distinct()
        .select("auction_id", "distance", "price_paid"),
        base_price=F.when(can_fit, F.regr_intercept(price, "distance")),
        price_per_mile=F.when(can_fit, F.regr_slope(price, "distance")),
    )
    return (
        valid_df.withColumns(
            {name: F.lit(value).cast("double") for name, value in coefficients.items()}
        )
        .withColumn("expected_price", F.expr("base_price + price_per_mile * distance"))
        .withColumn("overpaid", price > overpaid_factor * F.col("expected_price"))
    )


def transport_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price paid on distance, estimate each transport's cost and flag overpayments."""
    return estimate_transport_costs(read_table(spark, data_dir, "auction_transports"))
