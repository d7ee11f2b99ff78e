"""Data quality audits of the marts' join keys and grouping columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, FLAG, L1, L2, MONTH, RECEIVED_DATE
from labtally.functions.calendar import month_start
from labtally.functions.numbers import to_money_or_zero, sum_if
from labtally.functions.text import normalize_text, is_blank, is_not_blank
from labtally.operators.catalog import PRODUCT
from labtally.operators.joins import small
from labtally.operators.totals import sum_measures, union_by_name
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.schema import Table
from labtally.sources.warehouse import (
    ACCOUNTS,
    BOOKING_LINES,
    CASES,
    INVOICE_LINES,
    PRODUCTS,
    SHIPMENTS,
    Warehouse,
)

_PROFILED_COLUMNS = {
    SHIPMENTS: (L1, L2, CASE, "account_id"),
    INVOICE_LINES: (L1, L2, CASE),
    BOOKING_LINES: ("product_number",),
    CASES: (CASE, FLAG),
    ACCOUNTS: ("account_number", "market_segment"),
    PRODUCTS: (L1, L2, PRODUCT),
}
_COLUMN_NAMES = [
    [table.name, column]
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns
]


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each key and label column: null, empty, padded and distinct counts, and top value frequency."""
    value, frequency = F.col("value"), F.col("rows")
    name_parts = F.get(F.lit(_COLUMN_NAMES), "column_id")
    return (
        _count_value_frequencies(Warehouse(spark, data_dir))
        .groupBy("column_id")
        .agg(
            name_parts[0].alias("table_name"),
            name_parts[1].alias("column_name"),
            F.sum(frequency).alias("row_count"),
            sum_if(value.isNull(), frequency).alias("null_rows"),
            sum_if(F.trim(value) == "", frequency).alias("empty_rows"),
            sum_if(is_not_blank(value) & (F.trim(value) != value), frequency).alias(
                "padded_rows"
            ),
            F.count_if(value.isNotNull() & (frequency > 0)).alias("distinct_stored"),
            F.count_if(F.trim(value) == value).alias("distinct_trimmed"),
            F.max(F.when(value.isNotNull(), frequency).otherwise(0)).alias(
                "top_value_rows"
            ),
        )
        .drop("column_id")
    )


def orphan_keys(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Check referential integrity: count fact rows per month by how they match the case or account master.

    An unmatched row silently loses its flag or bypasses the segment exclusion. "near" means that the
    key matches only after normalizing whitespace padding and letter case.
    """
    warehouse = Warehouse(spark, data_dir)

    def count_rows_by_key(link_name: str, fact_df: DataFrame, key: str) -> DataFrame:
        grouped = fact_df.filter(rules.reported()).groupBy(
            month_start(), F.col(key).alias("key")
        )
        return grouped.agg(
            F.lit(link_name).alias("link_name"), F.count("*").alias("row_count")
        )

    case_keys = union_by_name(
        count_rows_by_key("shipment_case", warehouse.shipments, CASE),
        count_rows_by_key("invoice_case", warehouse.invoice_lines, CASE),
    )
    account_keys = count_rows_by_key(
        "shipment_account", warehouse.shipments, "account_id"
    ).withColumn("key", F.trim("key"))
    outcomes = union_by_name(
        _count_match_outcomes(case_keys, warehouse.cases.select(CASE)),
        _count_match_outcomes(
            account_keys, warehouse.accounts.select(F.trim("account_number"))
        ),
    )
    return sum_measures(outcomes, ["link_name", MONTH, "outcome"])


def unmapped_bookings(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """List product numbers whose lines the bookings mart drops or duplicates, with the reason and amount."""
    warehouse = Warehouse(spark, data_dir)
    product_bookings = (
        warehouse.booking_lines.filter(rules.reported(RECEIVED_DATE))
        .groupBy(F.trim("product_number").alias("product_number"))
        .agg(
            F.count("*").alias("line_count"),
            to_money_or_zero(F.sum("price_net")).alias("amount"),
        )
    )
    is_trimmed = F.trim(PRODUCT) == F.col(PRODUCT)
    catalog = warehouse.products.groupBy(F.trim(PRODUCT).alias("product_number")).agg(
        F.count_if(is_trimmed & is_not_blank(L2)).alias("matches"),
        F.bool_or(is_trimmed).alias("listed_exactly"),
    )
    match_count = F.zeroifnull("matches")
    has_exact_match = F.col("listed_exactly")
    reason = (
        F.when(match_count > 1, "multiple")
        .when(has_exact_match, "blank_unit")
        .when(~has_exact_match, "padded_id")
        .otherwise("unknown")
    )
    return (
        product_bookings.join(small(catalog), "product_number", "left")
        .filter(match_count != 1)
        .select(
            "product_number",
            match_count.alias("matches"),
            reason.alias("reason"),
            "line_count",
            "amount",
        )
    )


def _count_value_frequencies(warehouse: Warehouse) -> DataFrame:
    """Count ``rows`` per ``value`` of each profiled column, using one scan per table and one shuffle.

    The trimmed form of each padded value is included, with a count of 0 if it never occurs, which avoids a
    second shuffle for the trimmed distinct count. Null is always included so that columns of empty tables appear.
    """

    def unpivot_columns(table: Table) -> DataFrame:
        stack_args = []
        for column in _PROFILED_COLUMNS[table]:
            column_id = _COLUMN_NAMES.index([table.name, column])
            stack_args += [
                f"{column_id}, {column}, 1",
                f"{column_id}, nullif(trim({column}), {column}), 0",
            ]
        unpivoted_df = warehouse.read(table).selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)})"
        )
        return unpivoted_df.toDF("column_id", "value", "rows").filter(
            "rows > 0 OR value IS NOT NULL"
        )

    null_placeholders = warehouse.spark.range(
        len(_COLUMN_NAMES), numPartitions=1
    ).selectExpr("int(id) AS column_id", "0 AS rows")
    return sum_measures(
        union_by_name(null_placeholders, *map(unpivot_columns, _PROFILED_COLUMNS)),
        ["column_id", "value"],
    )


def _count_match_outcomes(key_counts: DataFrame, master_keys: DataFrame) -> DataFrame:
    """Count rows and keys by match outcome, given one row per link, month and key.

    Only keys without an exact match are looked up in the second join, on the normalized key.
    """
    master_df = master_keys.toDF("key")
    exact_keys = master_df.distinct().withColumn("matched", F.lit(True))
    normalized_keys = (
        master_df.select(normalize_text("key").alias("missed_key"))
        .distinct()
        .withColumn("near", F.lit("near"))
    )
    outcome = F.when(is_blank("key"), "blank").when(F.col("matched"), "matched")
    unmatched_key = F.when(outcome.isNull(), normalize_text("key"))
    return (
        key_counts.join(exact_keys.hint("merge"), "key", "left")
        .groupBy(
            "link_name",
            MONTH,
            outcome.alias("outcome"),
            unmatched_key.alias("missed_key"),
        )
        .agg(F.sum("row_count").alias("row_count"), F.count("key").alias("key_count"))
        .join(normalized_keys.hint("merge"), "missed_key", "left")
        .withColumn("outcome", F.coalesce("outcome", "near", F.lit("orphan")))
    )
