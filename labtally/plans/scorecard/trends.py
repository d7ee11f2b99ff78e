"""Scorecard metric trends. Windows run over one tab's daily totals, so their size is bounded by the date range."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import DAY, L2, MONTH, TAB
from labtally.functions.calendar import (
    RANGES,
    WorkCalendar,
    explode_date_range,
    explode_periods,
    month_start,
    period_start,
)
from labtally.functions.numbers import ratio
from labtally.functions.text import is_not_blank
from labtally.operators.metrics import (
    CARD_METRICS,
    OTD,
    QUALITY,
    RATIO_CARD_METRICS,
    REVENUE,
    unpivot_to_cards,
    card_value,
    with_target_status,
    values,
)
from labtally.operators.ranges import (
    LIVE_RANGES,
    PRIOR_MONTH,
    explode_windows,
    earliest_window_start,
)
from labtally.operators.tabs import aggregate_by_tab, explode_tabs
from labtally.operators.totals import (
    sum_measures,
    get_measure_columns,
    filter_sources,
    merge_source_totals,
    union_source_totals,
)
from labtally.plans.scorecard.profiles import ops_sources, select_revenue_measure
from labtally.rules import DATE_FLOOR, DEFAULT_AS_OF, STANDARD_RULES, Rules
from labtally.sources.warehouse import Warehouse


def scorecard_history(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return the four card metrics per tab for every calendar day, week, month, quarter and year with data."""
    warehouse = Warehouse(spark, data_dir)
    daily_df = union_source_totals(
        filter_sources(ops_sources(warehouse, rules), rules.reported()), [DAY, L2]
    )
    periods_df = explode_tabs(daily_df, warehouse.tabs).select(
        "*", explode_periods(DAY, RANGES)
    )
    group_keys = [TAB, "range_name", "period_start"]
    return sum_measures(periods_df, group_keys).select(
        *group_keys, *values(CARD_METRICS)
    )


def operations_panel(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return lab-wide daily metrics for the full history, ignoring the date floor.

    Unlike on the scorecard, turnaround time is the unweighted mean over shipment rows.
    """
    rules = replace(rules, date_floor=None)
    sources = filter_sources(
        ops_sources(Warehouse(spark, data_dir), rules),
        rules.reported() & is_not_blank(L2),
    )
    return merge_source_totals(sources, [DAY]).select(
        DAY,
        REVENUE.value(),
        F.zeroifnull("otd_shipped").alias("shipped"),
        F.zeroifnull("otd_on_time").alias("on_time"),
        *values([OTD, QUALITY]),
        ratio("tat_sum", "tat_rows").alias("tat"),
    )


def range_windows(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Return each range's start date and metric end dates, using each shipping day as the as-of date."""
    calendar, as_of = rules.calendar, F.col("as_of")
    ship_dates_df = (
        Warehouse(spark, data_dir)
        .shipments.filter(rules.reported())
        .select(F.col(DAY).alias("as_of"))
        .distinct()
    )
    return ship_dates_df.select(
        as_of, explode_windows(as_of, (*RANGES, PRIOR_MONTH), calendar)
    ).select(
        as_of,
        "range_name",
        calendar.previous_working_day(as_of).alias("last_business_day"),
        "start_date",
        "revenue_end",
        "ratio_end",
        calendar.working_days(F.col("start_date"), F.col("ratio_end")).alias(
            "working_days"
        ),
    )


def month_to_date_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = DATE_FLOOR,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return month-to-date card metrics per tab for each day from ``first`` through ``as_of``.

    All dates are computed in one pass using running sums. Revenue includes the current day, while
    ratios are as of the previous working day in the same month, if there is one.
    """
    daily_df = _dense_daily_tab_totals(
        Warehouse(spark, data_dir), first.replace(day=1), as_of, rules
    )
    month_window = Window.partitionBy(TAB, period_start(DAY, "month")).orderBy(DAY)
    cumulative_df = daily_df.withColumns(
        {
            measure: F.sum(measure).over(month_window)
            for measure in get_measure_columns(daily_df)
        }
    )
    working_day_ratios = F.when(
        rules.calendar.is_working_day(F.col(DAY)), F.struct(*values(RATIO_CARD_METRICS))
    )
    prior_ratios = F.last(working_day_ratios, ignorenulls=True).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cumulative_df.withColumn("ratios", prior_ratios)
        .filter(F.col(DAY) >= first)
        .select(
            TAB,
            F.col(DAY).alias("as_of"),
            rules.calendar.previous_working_day(F.col(DAY)).alias("ratio_end"),
            REVENUE.value(),
            "ratios.*",
        )
    )


def day_prior_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = DATE_FLOOR,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Compare each working day's card metrics with the previous working day's, including days without data.

    The first working day on or after ``first`` is used only as a baseline.
    """
    daily_df = _dense_daily_tab_totals(Warehouse(spark, data_dir), first, as_of, rules)
    cards_df = unpivot_to_cards(
        daily_df.filter(rules.calendar.is_working_day(F.col(DAY))),
        [TAB, DAY],
        CARD_METRICS,
    )
    metric_window = Window.partitionBy(TAB, "metric").orderBy(DAY)
    return (
        cards_df.withColumns(
            {
                "prior_date": F.lag(DAY).over(metric_window),
                "prior": F.lag("card").over(metric_window),
            }
        )
        .filter(F.isnotnull("prior_date"))
        .select(
            TAB,
            DAY,
            "metric",
            "prior_date",
            "metric_value",
            card_value("prior").alias("prior_value"),
            (card_value("card") - card_value("prior")).alias("delta"),
        )
    )


def scorecard_board_with_holidays(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date = DATE_FLOOR + timedelta(days=1),
    last: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the scorecard for each working day from ``first`` through ``last``, using the holiday table.

    Month, Quarter and Year ratios end at ``prior_date``, the previous working day, however far back
    that is; it is also the baseline for the Day range. Activity on non-working days counts towards every
    range that contains it. All dates are computed in one pass using running sums per range.
    """
    warehouse = Warehouse(spark, data_dir)
    calendar = WorkCalendar(warehouse.calendar().holidays | rules.calendar.holidays)
    earliest_date = min(
        earliest_window_start(first), calendar.last_open_day(first - timedelta(days=1))
    )
    daily_df = _dense_daily_tab_totals(warehouse, earliest_date, last, rules).select(
        "*", explode_periods(DAY, RANGES)
    )
    period_window = Window.partitionBy(TAB, "range_name", "period_start").orderBy(DAY)
    cumulative_df = daily_df.withColumns(
        {
            measure: F.sum(measure).over(period_window)
            for measure in get_measure_columns(daily_df)
        }
    )

    as_of = F.col(DAY)
    start_date = F.col("period_start")
    prior_date = F.col("prior_date")
    cards_df = unpivot_to_cards(
        cumulative_df.filter(calendar.is_working_day(as_of)),
        [DAY, TAB, "range_name", "period_start"],
        CARD_METRICS,
    )
    metric_window = Window.partitionBy(TAB, "range_name", "metric").orderBy(DAY)
    ends_on_prior_date = (F.col("metric") != REVENUE.name) & ~F.col("range_name").isin(
        *LIVE_RANGES
    )
    prior_card_in_period = F.col("prior").withField(
        "numerator", F.when(prior_date >= start_date, F.col("prior.numerator"))
    )
    scorecards_df = (
        cards_df.withColumns(
            {
                "prior_date": F.lag(DAY).over(metric_window),
                "prior": F.lag("card").over(metric_window),
            }
        )
        .filter(as_of >= first)
        .withColumn(
            "card",
            F.when(ends_on_prior_date, prior_card_in_period).otherwise(F.col("card")),
        )
    )
    prior_value = F.when(F.col("range_name") == "day", card_value("prior"))
    return with_target_status(scorecards_df, warehouse.targets).select(
        as_of.alias("as_of"),
        *(TAB, "range_name", "metric"),
        start_date.alias("start_date"),
        F.when(ends_on_prior_date, prior_date).otherwise(as_of).alias("end_date"),
        card_value("card").alias("metric_value"),
        *("cut_point", "status", prior_date),
        prior_value.alias("prior_value"),
        (card_value("card") - prior_value).alias("delta"),
    )


def working_day_pace(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return revenue per elapsed working day and the full-month run-rate projection for each tab and month."""
    warehouse = Warehouse(spark, data_dir)
    revenue_df = select_revenue_measure(warehouse.revenue_feed).filter(
        rules.reported() & (F.col(DAY) <= as_of)
    )
    first_day = F.col(MONTH)
    last_day = F.last_day(MONTH)
    monthly_df = aggregate_by_tab([revenue_df], warehouse.tabs, [month_start()]).select(
        TAB,
        MONTH,
        rules.calendar.working_days(first_day, last_day).alias("working_days"),
        rules.calendar.working_days(first_day, F.least(last_day, F.lit(as_of))).alias(
            "elapsed_days"
        ),
        REVENUE.value(),
    )
    return monthly_df.withColumns(
        {
            "revenue_per_day": ratio("revenue", "elapsed_days"),
            "projected_revenue": ratio(
                F.col("revenue") * F.col("working_days"), "elapsed_days"
            ),
        }
    )


def _dense_daily_tab_totals(
    warehouse: Warehouse, first: date, last: date, rules: Rules
) -> DataFrame:
    sources = ops_sources(warehouse.during(first, last), rules)
    date_spine_df = warehouse.tabs.select(
        TAB, explode_date_range(first, last).alias(DAY)
    )
    return aggregate_by_tab(sources, warehouse.tabs, [DAY], date_spine_df)
