"""The titles view: the vehicle title status of each auction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavelworks.functions.clock import LOCAL_ZONE, local_time
from gavelworks.functions.numbers import flag
from gavelworks.operators.joins import join_children
from gavelworks.sources.tables import read_tables

TITLES_VIEW = "titles_denorm"
TITLE_TABLES = ("auctions", "vehicle_titles", "title_notes", "condition_answers")

# Maps each title date column to the view column holding its latest value in local time.
TITLE_DATES = {
    "seller_payment_date": "max_seller_payment_dt_est",
    "title_sent_date": "max_title_sent_dt_est",
    "title_received_date": "max_title_recd_dt_est",
}


@dataclass(frozen=True)
class TitleRules:
    """Source system values that identify attached titles and title problems."""

    attached_question: int = 78
    status_note_prefix: str = "Status changed to:"
    problem_labels: tuple[str, ...] = (
        "Returned to Seller",
        "Problem",
        "Buyer Problem",
        "48 Hour Notice",
        "Returned to Seller Unwound",
    )
    problem_states: tuple[str, ...] = (
        "problem",
        "bp",
        "rts",
        "unwound",
        "hr48",
        "at_house_unwound",
    )


HOUSE_RULES = TitleRules()


def problem_notes(notes: DataFrame, rules: TitleRules = HOUSE_RULES) -> DataFrame:
    """Return the status notes that report a problem, with the parsed ``label``."""
    # Skip the prefix and one separator, which can be any character.
    label = F.substr("note_text", F.lit(len(rules.status_note_prefix) + 2))
    return (
        notes.filter(F.col("note_text").startswith(rules.status_note_prefix))
        .select(F.col("id").alias("note_id"), "title_id", label.alias("label"))
        .filter(F.col("label").isin(*rules.problem_labels))
    )


def aggregate_title_facts(
    titles: DataFrame,
    notes: DataFrame,
    rules: TitleRules = HOUSE_RULES,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Aggregate titles in a single pass to one row per auction with an active (non-deleted) title.

    The latest dates come from active titles and are compared in local wall-clock time. The state
    comes from the latest active title that was not unwound. The problem flag covers all titles,
    including deleted ones.
    """
    problem_note_flags = (
        problem_notes(notes, rules)
        .groupBy(F.col("title_id").alias("id"))
        .agg(F.lit(True).alias("has_problem_note"))
    )
    is_active = ~F.col("deleted")
    eligible_title_id = F.when(is_active & ~F.col("unwound"), F.col("id"))
    has_problem = F.col("has_problem_note") | F.col("title_state").isin(
        *rules.problem_states
    )
    return (
        titles.join(problem_note_flags, "id", "left")
        .groupBy("auction_id")
        .agg(
            *(
                F.max(F.when(is_active, local_time(date_col, zone))).alias(output_col)
                for date_col, output_col in TITLE_DATES.items()
            ),
            F.max_by("title_state", eligible_title_id).alias("title_state"),
            F.max_by("seller_payment_date", eligible_title_id).alias(
                "seller_payment_date"
            ),
            F.max(flag(has_problem)).alias("title_problem_ever"),
            F.bool_or(is_active).alias("has_live_title"),
        )
        .filter("has_live_title")
        .drop("has_live_title")
    )


def get_attachment_answers(
    answers: DataFrame, rules: TitleRules = HOUSE_RULES
) -> DataFrame:
    """Return the answers to the title-attached question, the view's only source of join fan-out."""
    return answers.filter(F.col("question_id") == rules.attached_question).select(
        "auction_id", flag("yes_no").alias("title_attached")
    )


def build_titles(
    auctions: DataFrame,
    titles: DataFrame,
    notes: DataFrame,
    answers: DataFrame,
    rules: TitleRules = HOUSE_RULES,
    zone: str = LOCAL_ZONE,
    crowded: Sequence[int] | None = None,
) -> DataFrame:
    """Build the title facts and title-attached flag for every auction with an active title.

    An auction whose condition report has several title-attached answers gets one row per answer.
    ``crowded`` lists the skewed auction ids; if omitted, they are detected from row counts.
    """
    auction_ids = auctions.select(F.col("id").alias("auction_id"))
    facts = aggregate_title_facts(titles, notes, rules, zone).join(
        auction_ids, "auction_id", "left_semi"
    )
    attachment_answers = get_attachment_answers(answers, rules)
    skewed_keys = None if crowded is None else [crowded]
    return join_children(
        facts, "auction_id", attachment_answers, crowded=skewed_keys
    ).select(
        "auction_id",
        *TITLE_DATES.values(),
        "title_state",
        "seller_payment_date",
        F.coalesce("title_attached", F.lit(0)).alias("title_attached"),
        "title_problem_ever",
    )


def titles_denorm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the titles view: latest title dates, current state and problem flag per auction."""
    view = build_titles(*read_tables(spark, data_dir, *TITLE_TABLES))
    view.createOrReplaceTempView(TITLES_VIEW)
    return spark.table(TITLES_VIEW)
