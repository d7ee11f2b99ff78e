"""Predict, at the time of receipt, the probability that a case will ship late."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, FLAG, L2, RECEIVED_DATE
from labtally.models.classifier import (
    encode_category,
    publish_scores,
    with_group_effect,
    with_log_odds,
)
from labtally.operators.case_days import is_otd_eligible
from labtally.operators.totals import union_by_name
from labtally.plans.marts.operations import read_scorecard_shipments
from labtally.rules import STANDARD_RULES, Rules
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

FEATURES = ("unit", "second_unit", "flag", "received_weekday", "line_band")


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    train_before: date = date(2026, 3, 1),
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Return the late-delivery probability for each case first shipped on or after ``train_before``.

    A case is late if none of its deliveries is on time. The model is trained on earlier cases, using
    only features known at receipt: units, account, flag, weekday and the number of booking lines,
    binned on a log scale with two bins per doubling.
    """
    with ScratchDir(spark, "late-delivery") as scratch:
        cases = scratch.hold(
            _build_case_features(Warehouse(spark, data_dir), train_before, rules)
        )
        scored_df = with_group_effect(
            with_log_odds(cases, FEATURES, scratch), "account"
        )
        return publish_scores(Store(spark, output), "late_delivery", scored_df).toDF(
            CASE, "is_late", "late_probability"
        )


def _build_case_features(
    warehouse: Warehouse, train_before: date, rules: Rules
) -> DataFrame:
    """Build one feature row per delivered case. The three sources are unioned and aggregated once to avoid joins."""
    deliveries = read_scorecard_shipments(warehouse, rules).filter(is_otd_eligible())
    facts = union_by_name(
        deliveries.select(
            CASE,
            DAY,
            "is_on_time_delivery",
            encode_category(L2).alias("unit"),
            encode_category("account_id").alias("account"),
        ),
        warehouse.cases.select(
            CASE, RECEIVED_DATE, encode_category(FLAG).alias("flag")
        ),
        warehouse.booking_lines.select(CASE, RECEIVED_DATE, F.lit(True).alias("line")),
    )
    return (
        facts.groupBy(CASE)
        .agg(
            (F.min(DAY) < train_before).alias("training"),
            (F.count_if("is_on_time_delivery") == 0).alias("outcome"),
            F.min("account").alias("account"),
            F.min("unit").alias("unit"),
            F.nullif(F.max("unit"), F.min("unit")).alias("second_unit"),
            F.min("flag").alias("flag"),
            F.weekday(F.min(RECEIVED_DATE)).alias("received_weekday"),
            F.floor(2 * F.log2(F.count("line"))).alias("line_band"),
        )
        .filter(F.isnotnull("training"))
    )
