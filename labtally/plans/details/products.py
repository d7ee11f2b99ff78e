"""Product-level drill-down for the bookings card."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import MONTH, TAB
from labtally.functions.calendar import month_start
from labtally.functions.numbers import ratio
from labtally.operators.catalog import PRODUCT
from labtally.operators.metrics import BOOKINGS
from labtally.operators.tabs import aggregate_by_tab
from labtally.plans.marts.bookings import read_attributed_booking_lines
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def top_products_by_tab(
    spark: SparkSession, data_dir: str, *, top: int = 10, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the ``top`` products by bookings per tab and month, with their share of the tab total.

    Lines are aggregated by product before ranking, so each window partition is bounded by the catalog size.
    """
    warehouse = Warehouse(spark, data_dir)
    product_totals = aggregate_by_tab(
        [read_attributed_booking_lines(warehouse, rules)],
        warehouse.tabs,
        [month_start(), PRODUCT],
    )
    tab_month_window = Window.partitionBy(TAB, MONTH)
    ranked_df = product_totals.select(
        TAB,
        MONTH,
        F.row_number()
        .over(tab_month_window.orderBy(F.desc("bookings"), PRODUCT))
        .alias("product_rank"),
        PRODUCT,
        BOOKINGS.value(),
        "line_count",
        ratio("bookings", F.sum("bookings").over(tab_month_window)).alias("tab_share"),
    )
    return ranked_df.filter(F.col("product_rank") <= top)
