"""Forecast one month of daily revenue per tab from its level, trend and weekly seasonality.

All three components come from two exponentially weighted means of the daily history. The short-term mean
gives the level, its difference from the long-term mean gives the trend per week, and the long-term mean
per weekday gives the seasonality. Fitting therefore requires only sums.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from labtally.columns import DAY, TAB
from labtally.functions.calendar import explode_date_range, month_end, prior_month
from labtally.functions.numbers import MONEY_TYPE, to_money_or_zero, ratio
from labtally.operators.tabs import aggregate_by_tab
from labtally.plans.scorecard.profiles import select_revenue_measure
from labtally.rules import DATE_FLOOR, DEFAULT_AS_OF
from labtally.sources.schema import Table
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FORECAST = Table(
    "revenue_forecast",
    {
        TAB: "string",
        DAY: "date",
        "actual": MONEY_TYPE,
        "forecast": "double",
        "baseline": "double",
    },
)
FORECAST_QUALITY = Table(
    "revenue_forecast_quality",
    {TAB: "string", "absolute_error": "double", "baseline_absolute_error": "double"},
)

_SHORT_HALF_LIFE_WEEKS = 4
_LONG_HALF_LIFE_WEEKS = 26
_GROWTH_DAMPING = 0.5


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first: date = DATE_FLOOR,
    month: date = prior_month(DEFAULT_AS_OF)[0],
) -> DataFrame:
    """Return forecast and actual revenue per tab for every day of the month containing ``month``.

    The model is fitted only on days from ``first`` up to the start of that month. Each tab's total absolute
    error is stored alongside that of a constant baseline: the previous month's mean per calendar day.
    """
    store = Store(spark, output)
    warehouse = Warehouse(spark, data_dir)
    start = month.replace(day=1)
    bounds = (min(first, start), month_end(start))
    revenue = select_revenue_measure(warehouse.revenue_feed).filter(
        F.col(DAY).between(*bounds)
    )
    daily_df = aggregate_by_tab(
        [revenue],
        warehouse.tabs,
        [DAY],
        warehouse.tabs.select(TAB, explode_date_range(*bounds).alias(DAY)),
    )
    store.write(
        FORECAST,
        _add_forecast(
            daily_df.withColumn("actual", to_money_or_zero("revenue")), start
        ),
    )

    forecast = store.read(FORECAST)
    errors = [
        F.sum(F.abs(F.col(estimate) - F.col("actual")))
        for estimate in ("forecast", "baseline")
    ]
    store.write(
        FORECAST_QUALITY,
        forecast.groupBy(TAB).agg(*errors).toDF(*FORECAST_QUALITY.columns),
    )
    log.info("forecast errors per tab are in %s", *store.folders(FORECAST_QUALITY))
    return forecast.drop("baseline")


def _add_forecast(daily_df: DataFrame, start: date) -> DataFrame:
    """Return the days on or after ``start`` with their forecast. Window partitions have one row per calendar day."""
    unbounded_window = Window.orderBy(DAY).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tab_window = unbounded_window.partitionBy(TAB)
    weekday_window = unbounded_window.partitionBy(TAB, F.weekday(DAY))
    actual = F.col("actual").cast("double")
    week_offset = F.floor(F.datediff(DAY, F.lit(start)) / 7)

    def ewma(value: Column, half_life: int, window: WindowSpec) -> Column:
        weight = F.when(week_offset < 0, F.pow(2.0, week_offset / half_life))
        return ratio(F.sum(weight * value).over(window), F.sum(weight).over(window))

    level, level_week = (
        ewma(value, _SHORT_HALF_LIFE_WEEKS, tab_window)
        for value in (actual, week_offset)
    )
    long_term_level, long_term_week = (
        ewma(value, _LONG_HALF_LIFE_WEEKS, tab_window)
        for value in (actual, week_offset)
    )
    trend = (
        _GROWTH_DAMPING
        * (level - long_term_level)
        / F.greatest(level_week - long_term_week, F.lit(1.0))
    )
    clipped_actual = F.greatest(actual, F.lit(0.0))
    seasonality = ratio(
        *(
            ewma(clipped_actual, _LONG_HALF_LIFE_WEEKS, window)
            for window in (weekday_window, tab_window)
        )
    )
    estimates = {
        "forecast": F.greatest(
            seasonality * (level + trend * (week_offset - level_week)), F.lit(0.0)
        ),
        "baseline": F.avg(F.when(F.col(DAY).between(*prior_month(start)), actual)).over(
            tab_window
        ),
    }
    return daily_df.withColumns(estimates).filter(F.col(DAY) >= start)
