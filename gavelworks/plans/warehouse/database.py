"""A catalog database that lets other sessions query warehouse tables and views by name.

Persistent views must be defined in SQL, so the three views are reimplemented here using the
same constants. Tests verify that they match the DataFrame versions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gavelworks.functions.clock import EPOCH_WALL_CLOCK, LOCAL_ZONE
from gavelworks.plans.warehouse.base import BASE_COLUMNS, BASE_VIEW
from gavelworks.plans.warehouse.resolutions import (
    HOUSE_DEALER,
    RESOLUTIONS_VIEW,
    UNWIND_SUFFIX,
)
from gavelworks.plans.warehouse.titles import (
    HOUSE_RULES,
    TITLE_DATES,
    TITLES_VIEW,
    TitleRules,
)
from gavelworks.sources.stored import StoredTable


class Database:
    """The catalog database ``name``, created if missing. Tables are written under ``folder``.

    Spark caches file listings for ``spark.sql.metadataCacheTTLSeconds``, so a session that has
    already read a table sees changes only after the TTL expires or a ``REFRESH TABLE``.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str) -> None:
        self.spark = spark
        self.name = _validate_identifier(name)
        self.folder = folder
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} LOCATION {_quote_literal(folder)}"
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table, creating the table if it does not exist."""
        table = StoredTable(self.spark, f"{self.folder}/{_validate_identifier(name)}")
        table.append(df)
        self.register(name, table)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with ``df``, creating the table if it does not exist."""
        table = StoredTable(self.spark, f"{self.folder}/{_validate_identifier(name)}")
        table.replace(table.files(), df)
        self.register(name, table)

    def register(self, name: str, table: StoredTable) -> None:
        """Register a stored table at any path, such as an exported feed, as an external table.

        Partitions are not registered in the catalog. Readers use partition discovery, so later
        loads need not update the catalog. Dropping the table does not delete its files.
        """
        qualified_name = f"{self.name}.{_validate_identifier(name)}"
        if not self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.createTable(
                qualified_name, table.path, "parquet", table.file_schema()
            )
        self.spark.catalog.refreshTable(qualified_name)

    def publish_views(
        self,
        rules: TitleRules = HOUSE_RULES,
        house_dealer: int = HOUSE_DEALER,
        zone: str = LOCAL_ZONE,
    ) -> None:
        """Define the titles, resolutions and base views over the input tables of this database."""
        statements = {
            TITLES_VIEW: _build_titles_sql(self.name, rules, zone),
            RESOLUTIONS_VIEW: _build_resolutions_sql(self.name, house_dealer, zone),
            BASE_VIEW: _build_base_sql(self.name, zone),
        }
        for view, statement in statements.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{view} AS {statement}")


def _build_titles_sql(database: str, rules: TitleRules, zone: str) -> str:
    latest_dates = ", ".join(
        f"max({_build_local_time_sql(date_column, zone)}) FILTER (WHERE NOT deleted) AS {alias}"
        for date_column, alias in TITLE_DATES.items()
    )
    return f"""
        WITH noted AS (
            SELECT DISTINCT title_id FROM {database}.title_notes
            WHERE startswith(note_text, {_quote_literal(rules.status_note_prefix)})
                AND substr(note_text, {len(rules.status_note_prefix) + 2})
                    IN {_texts(rules.problem_labels)}
        ), facts AS (
            SELECT auction_id, {latest_dates},
                max_by(title_state, id) FILTER (WHERE NOT deleted AND NOT unwound) AS title_state,
                max_by(seller_payment_date, id) FILTER (WHERE NOT deleted AND NOT unwound)
                    AS seller_payment_date,
                max(if(title_id IS NOT NULL OR title_state IN {_texts(rules.problem_states)}, 1, 0))
                    AS title_problem_ever
            FROM {database}.vehicle_titles LEFT JOIN noted ON id = title_id
            GROUP BY auction_id HAVING bool_or(NOT deleted)
        )
        SELECT facts.auction_id, {", ".join(TITLE_DATES.values())}, title_state,
            seller_payment_date, if(yes_no, 1, 0) AS title_attached, title_problem_ever
        FROM facts
        LEFT SEMI JOIN {database}.auctions known ON known.id = facts.auction_id
        LEFT JOIN {database}.condition_answers answers
            ON answers.auction_id = facts.auction_id
            AND question_id = {rules.attached_question:d}"""


def _build_resolutions_sql(database: str, house_dealer: int, zone: str) -> str:
    return f"""
        WITH unwinds AS (
            SELECT auction_id, min_by(struct(status_time, notes), id) AS entry
            FROM {database}.auction_status WHERE endswith(status_name, {_quote_literal(UNWIND_SUFFIX)})
            GROUP BY auction_id
        ), house_listings AS (
            SELECT vin, min({_build_local_time_sql("end_time", zone)}) AS relist_dt_est
            FROM {database}.auctions WHERE dealer_id = {house_dealer:d} GROUP BY vin
        )
        SELECT auction_id, {_build_local_time_sql("entry.status_time", zone)} AS unwound_dt_est,
            entry.notes AS unwound_notes, relist_dt_est
        FROM unwinds JOIN {database}.auctions ON id = auction_id
        LEFT JOIN house_listings USING (vin)"""


def _build_base_sql(database: str, zone: str) -> str:
    child_tables = (
        TITLES_VIEW,
        RESOLUTIONS_VIEW,
        "auction_payments",
        "auction_arbitrations",
        "auction_transports",
    )
    joins = " ".join(
        f"LEFT JOIN {database}.{table} USING (auction_id)" for table in child_tables
    )
    return f"""
        WITH timed AS (
            SELECT *, id AS auction_id, dealer_id AS s_dealer_id,
                {_build_local_time_sql("start_time", zone)} AS auction_start_dt_est,
                {_build_local_time_sql("end_time", zone)} AS auction_end_dt_est
            FROM {database}.auctions
        ), dated AS (
            SELECT *, CAST(auction_end_dt_est AS DATE) AS cal_date FROM timed
        ), spine AS (
            SELECT *, year(cal_date) AS auction_year, month(cal_date) AS auction_month,
                weekofyear(cal_date) AS auction_week
            FROM dated
        ), days AS (
            SELECT cal_date, work_day_value, cumulative_work_days
            FROM {database}.finance_calendar WHERE sheet = 'days'
        ), budgets AS (
            SELECT yr AS auction_year, mo AS auction_month, budget_unit_sales
            FROM {database}.finance_calendar WHERE sheet = 'budget'
        )
        SELECT {", ".join(BASE_COLUMNS)}
        FROM spine {joins}
        LEFT JOIN days USING (cal_date)
        LEFT JOIN budgets USING (auction_year, auction_month)"""


def _build_local_time_sql(timestamp_column: str, zone: str) -> str:
    """Build SQL for local time in ``zone``, avoiding a cast, which uses the session time zone."""
    micros = (
        f"unix_micros(from_utc_timestamp({timestamp_column}, {_quote_literal(zone)}))"
    )
    return f"{EPOCH_WALL_CLOCK} + {micros} * INTERVAL '0.000001' SECOND"


def _validate_identifier(name: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"{name!r} is not a name for a database or a table")
    return name


def _quote_literal(value: str) -> str:
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def _texts(values: Iterable[str]) -> str:
    return f"({', '.join(map(_quote_literal, values)) or 'NULL'})"
