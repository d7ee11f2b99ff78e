"""Persist the scorecard board for an as-of date, and export the scorecard as a report."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.functions.calendar import resolve_reporting_period
from labtally.plans.scorecard.cards import build_board_cards, format_cards
from labtally.rules import DEFAULT_AS_OF, STANDARD_RULES, Rules
from labtally.sources.csv_files import CsvFiles, write_csv
from labtally.sources.schema import Table
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BOARD_TABLE = Table(
    "scorecard_board",
    {
        "tab_key": "string",
        "range_name": "string",
        "metric": "string",
        "start_date": "date",
        "end_date": "date",
        "metric_value": "double",
        "cut_point": "decimal(18,4)",
        "status": "string",
        "as_of": "date",
    },
    partition="as_of",
)


def scorecard_board(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compute and store each metric and its good/bad status by tab and date range for an as-of date.

    A rerun overwrites only this as-of date's partition; other partitions are preserved.
    """
    store = Store(spark, output)
    cards_df = build_board_cards(Warehouse(spark, data_dir), as_of, rules)
    store.write_partitions(BOARD_TABLE, cards_df.withColumn("as_of", F.lit(as_of)))
    return store.read(BOARD_TABLE).filter(F.col("as_of") == as_of).drop("as_of")


def scorecard_display(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first: date | None = None,
    last: date | None = None,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Export the scorecard with dashboard formatting to a single CSV file in tab order, and return its rows.

    Amounts are in whole dollars, ratios have one decimal place, and missing values appear as a dash.
    """
    formatted_df = format_cards(
        Warehouse(spark, data_dir).during(
            *resolve_reporting_period(first, last, as_of)
        ),
        rules,
    )
    store = Store(spark, output)
    report_table = Table.like("scorecard_display", formatted_df)
    store.write_with(report_table, lambda folder: write_csv(formatted_df, folder))
    (folder,) = store.folders(report_table)
    log.info("the scorecard is in %s", folder)
    csv_files = CsvFiles(spark, folder, report_table.columns)
    return csv_files.parsed(csv_files.fields())
