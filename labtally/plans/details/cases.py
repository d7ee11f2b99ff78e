"""Case-level reports for drilling down into a metric."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labtally.columns import CASE, CASE_DAY_KEYS, DAY, RECEIVED_DATE, TAB
from labtally.functions.numbers import to_money, to_money_or_zero, sum_if
from labtally.functions.text import is_not_blank
from labtally.operators.case_days import case_count_indicators, is_otd_eligible
from labtally.operators.chains import resolve_roots
from labtally.operators.tabs import with_tab_key
from labtally.operators.totals import union_by_name
from labtally.plans.marts.operations import read_scorecard_shipments
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.scratch import ScratchDir
from labtally.sources.warehouse import Warehouse


def tile_case_drilldown(
    spark: SparkSession, data_dir: str, *, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """List every case-day that counts against the on-time card ("late") or the quality card ("lab_fault").

    Row count, account and turnaround cover only the shipments included in the relevant card. Taking the min
    of a string column forces a sort-based aggregation, so shipments are pre-aggregated with the account in
    the grouping key, then filtered to the case-days that have a late or lab-fault row.
    """
    warehouse = Warehouse(spark, data_dir)
    indicators = case_count_indicators()
    shipments = read_scorecard_shipments(warehouse, rules)
    grouped = shipments.groupBy(
        *CASE_DAY_KEYS,
        F.trim("account_id").alias("account"),
        is_otd_eligible().alias("delivery"),
    )
    partial_aggregates = grouped.agg(
        F.count("*").alias("row_count"),
        F.max("tat_business_days").alias("max_tat"),
        *(
            F.max(indicators[name]).alias(name)
            for name in ("otd_on_time", "lab_faults")
        ),
    )
    case_day_hash = F.xxhash64(*CASE_DAY_KEYS).alias("case_day")
    candidate_keys = (
        shipments.filter(
            (indicators["otd_on_time"] == 0) | (indicators["lab_faults"] == 1)
        )
        .select(case_day_hash)
        .distinct()
    )
    candidates_df = partial_aggregates.select("*", case_day_hash).join(
        candidate_keys.hint("shuffle_hash"), "case_day", "left_semi"
    )

    issue_structs = F.array(
        _issue_struct("late", F.max("otd_on_time") == 0, among=F.col("delivery")),
        _issue_struct("lab_fault", F.max("lab_faults") == 1, among=F.lit(True)),
    )
    case_days_df = candidates_df.groupBy("case_day", *CASE_DAY_KEYS).agg(
        issue_structs.alias("issues")
    )
    issues_df = case_days_df.select(*CASE_DAY_KEYS, F.inline("issues")).filter("found")
    return with_tab_key(issues_df, warehouse.tabs, spread_by=[CASE]).select(
        *CASE_DAY_KEYS, "issue", TAB, "row_count", "account_id", "max_tat"
    )


def case_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each case's lifecycle from booking through shipment to invoice, with its open amount.

    The "shipped" stage means shipped but not yet invoiced. The three fact tables are unioned and aggregated
    in one shuffle; partial aggregation reduces a skewed key, such as a standing case with many lines, to one
    row per input split.
    """
    warehouse = Warehouse(spark, data_dir)
    events = union_by_name(
        warehouse.booking_lines.selectExpr(CASE, "price_net", RECEIVED_DATE),
        warehouse.shipments.filter("is_shipped_case").selectExpr(
            CASE, f"{DAY} AS shipped_on", "true AS shipment"
        ),
        warehouse.invoice_lines.selectExpr(
            CASE, "line_revenue", f"{DAY} AS invoiced_on", "true AS invoice"
        ),
    )
    booked_amount = to_money_or_zero(F.sum("price_net"))
    invoiced_amount = to_money_or_zero(F.sum("line_revenue"))
    stage = (
        F.when(F.bool_or("invoice"), "invoiced")
        .when(F.bool_or("shipment"), "shipped")
        .otherwise("booked")
    )
    return (
        events.filter(is_not_blank(CASE))
        .groupBy(F.trim(CASE).alias(CASE))
        .agg(
            booked_amount.alias("booked"),
            invoiced_amount.alias("invoiced"),
            to_money(booked_amount - invoiced_amount).alias("open_amount"),
            F.min(RECEIVED_DATE).alias("first_received"),
            F.min("shipped_on").alias("first_shipped"),
            F.min("invoiced_on").alias("first_invoiced"),
            stage.alias("stage"),
        )
    )


def open_case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day count and value of booked but unshipped cases for each day with activity.

    A case opens on its first receipt and closes on its first shipment; cancelled cases can't be
    identified and stay open. Open and close events are netted per day, and a running sum over that
    small result avoids joining every case to every day.
    """
    open_date = F.col("first_received")
    close_date = F.greatest("first_shipped", "first_received")
    events = F.array(
        F.struct(open_date.alias(DAY), F.lit(1).alias("sign")),
        F.struct(
            F.when(F.isnotnull("first_shipped"), close_date).alias(DAY),
            F.lit(-1).alias("sign"),
        ),
    )
    sign = F.col("sign")
    cumulative_window = Window.orderBy(DAY)
    return (
        case_ledger(spark, data_dir)
        .filter(open_date.isNotNull())
        .select("booked", F.inline(events))
        .filter(F.isnotnull(DAY))
        .groupBy(DAY)
        .agg(
            F.count_if(sign > 0).alias("received"),
            F.count_if(sign < 0).alias("shipped"),
            F.sum(F.sum(sign)).over(cumulative_window).alias("open_cases"),
            to_money(
                F.sum(F.sum(sign * F.col("booked"))).over(cumulative_window)
            ).alias("open_value"),
        )
    )


def remake_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each remake to its original case and its depth in the remake chain.

    If the case master lists multiple parents, the minimum is used. Chains that run into a cycle and
    never reach an original case are marked ``looped``.
    """
    remakes = Warehouse(spark, data_dir).cases.filter(
        is_not_blank(CASE) & is_not_blank("remake_of")
    )
    edges = remakes.groupBy(F.trim(CASE).alias("node")).agg(
        F.min(F.trim("remake_of")).alias("parent")
    )
    with ScratchDir(spark, "remake-passes") as scratch_dir:
        chains = ScratchDir(spark, "remake-chains").hold(
            resolve_roots(edges, scratch_dir)
        )
    return chains.select(
        F.col("node").alias(CASE),
        F.col("parent").alias("parent_case"),
        F.col("root").alias("original_case"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("looped"),
    )


def _issue_struct(name: str, has_issue: Column, among: Column) -> Column:
    return F.struct(
        F.lit(name).alias("issue"),
        has_issue.alias("found"),
        sum_if(among, "row_count").alias("row_count"),
        F.min(F.when(among, F.col("account"))).alias("account_id"),
        F.max(F.when(among, F.col("max_tat"))).alias("max_tat"),
    )
