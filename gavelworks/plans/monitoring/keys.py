"""Join key checks: duplicate keys fan out rows in the views, and orphan keys drop rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import local_date, format_month
from gavelworks.operators.joins import union_all
from gavelworks.plans.warehouse.titles import HOUSE_RULES
from gavelworks.sources.tables import read_table, read_tables

# Maps (parent table, foreign key column) to the child tables that reference the parent.
FOREIGN_KEYS = {
    ("auctions", "auction_id"): (
        "auction_status",
        "vehicle_titles",
        "condition_answers",
        "auction_payments",
        "auction_arbitrations",
        "auction_transports",
    ),
    ("vehicle_titles", "title_id"): ("title_notes",),
}


class DuplicateKeyError(ValueError):
    """Raised when a source of the base table has duplicate join keys."""


def find_duplicate_keys(
    auctions: DataFrame,
    answers: DataFrame,
    payments: DataFrame,
    arbitrations: DataFrame,
    transports: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Return each key that would fan out the base table, with the number of auctions affected."""
    title_answers = answers.filter(
        F.col("question_id") == HOUSE_RULES.attached_question
    )
    auction_relations = {
        "title_answer": title_answers.select("auction_id", "yes_no"),
        "payments": payments,
        "arbitrations": arbitrations,
        "transports": transports,
    }
    auction_keys = auctions.select(
        F.col("id").alias("join_key"), F.lit(1).cast("bigint").alias("hits")
    )
    duplicate_ids = union_all(
        _count_key_duplicates(name, df, F.col("auction_id"))
        for name, df in auction_relations.items()
    ).join(auction_keys, "join_key", "left")

    budgets = calendar.filter(F.col("sheet") == "budget").dropna(subset=["yr", "mo"])
    days = calendar.filter(F.col("sheet") == "days")
    day_and_month = F.array(F.col("date").cast("string"), format_month("date"))
    auctions_per_period = (
        auctions.groupBy(local_date("end_time").alias("date"))
        .count()
        .select(F.explode(day_and_month).alias("join_key"), "count")
        .groupBy("join_key")
        .agg(F.sum("count").alias("hits"))
    )
    duplicate_dates = (
        _count_key_duplicates("days", days, F.col("cal_date").cast("string"))
        .unionByName(
            _count_key_duplicates(
                "budget", budgets, F.format_string("%04d-%02d", "yr", "mo")
            )
        )
        .join(auctions_per_period, "join_key", "left")
    )
    return union_all(
        duplicates.select(
            "relation",
            F.col("join_key").cast("string"),
            "copies",
            "variants",
            F.coalesce("hits", F.lit(0)).alias("auctions_hit"),
        )
        for duplicates in (duplicate_ids, duplicate_dates)
    )


def _count_key_duplicates(relation: str, df: DataFrame, key: Column) -> DataFrame:
    return (
        df.filter(key.isNotNull())
        .groupBy(*df.columns)
        .count()
        .groupBy(key.alias("join_key"))
        .agg(F.sum("count").alias("copies"), F.count("*").alias("variants"))
        .filter(F.col("copies") > 1)
        .withColumn("relation", F.lit(relation))
    )


def require_unique_keys(duplicates: DataFrame) -> None:
    """Raise an error listing the affected relations if :func:`find_duplicate_keys` found any."""
    if counts := sorted(duplicates.groupBy("relation").count().collect()):
        raise DuplicateKeyError(
            ", ".join(f"{count} keys repeat in {name}" for name, count in counts)
        )


def audit_foreign_keys(
    parents: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Return referential integrity metrics for each child table's ``key`` against the parent ``id``.

    Keys from all tables are aggregated together, so the parent table is read and shuffled once.
    """
    keys = union_all(
        df.select(key, F.lit(index).alias("table"))
        for index, df in enumerate(
            [parents.select(F.col("id").alias(key)), *children.values()]
        )
    )
    key_counts = keys.groupBy(key).agg(
        *(
            F.count_if(F.col("table") == index).alias(name)
            for index, name in enumerate(["parents", *children])
        )
    )
    has_parent = F.col("parents") > 0
    is_orphan = F.isnotnull(key) & ~has_parent

    def build_child_metrics(child: str) -> Column:
        row_count = F.col(child)
        metrics = {
            "child_rows": F.sum(row_count),
            "null_keys": F.sum(F.when(F.isnull(key), row_count)),
            "orphan_rows": F.sum(F.when(is_orphan, row_count)),
            "orphan_keys": F.count_if(is_orphan & (row_count > 0)),
            "childless_parents": F.count_if(has_parent & (row_count == 0)),
            "max_children": F.max(F.when(has_parent, row_count)),
        }
        return F.struct(
            F.lit(child).alias("child_table"),
            *(
                F.coalesce(metric, F.lit(0)).alias(name)
                for name, metric in metrics.items()
            ),
        )

    audit = key_counts.agg(
        F.array(*map(build_child_metrics, children)).alias("findings")
    )
    return audit.select(F.inline("findings"))


def denorm_fanout_check(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """List duplicate keys that would fan out the base table. If ``strict``, raise when any exist."""
    duplicates = find_duplicate_keys(
        *read_tables(
            spark,
            data_dir,
            "auctions",
            "condition_answers",
            "auction_payments",
            "auction_arbitrations",
            "auction_transports",
            "finance_calendar",
        )
    )
    if strict:
        require_unique_keys(duplicates)
    return duplicates


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count child rows dropped from the views because their foreign key is null or unmatched."""
    return union_all(
        audit_foreign_keys(
            read_table(spark, data_dir, parent),
            key,
            {child: read_table(spark, data_dir, child) for child in children},
        )
        for (parent, key), children in FOREIGN_KEYS.items()
    )
