"""Predict whether unlabeled remakes were the lab's fault. The quality card counts none of them as lab faults."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY, FLAG, L2
from labtally.functions.text import mentions_lab, is_not_blank
from labtally.models.classifier import encode_category, publish_scores, with_log_odds
from labtally.operators.case_master import with_case_details
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse

FEATURES = ("unit", "flag")


def remake_fault_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    train_before: date = date(2026, 1, 1)
) -> DataFrame:
    """Return the lab-fault probability for unlabeled remakes and for a holdout set of later labeled ones.

    The model is trained on labeled remakes first shipped before ``train_before``. Its features are the unit
    and the analog/digital flag, since analog impressions have more errors before the case reaches the lab.
    """
    with ScratchDir(spark, "remake-fault") as scratch:
        remakes = scratch.hold(
            _build_remake_features(Warehouse(spark, data_dir), train_before)
        )
        scored_df = with_log_odds(remakes, FEATURES, scratch)
        return publish_scores(Store(spark, output), "remake_fault", scored_df).toDF(
            CASE, "lab_fault", "lab_probability"
        )


def _build_remake_features(warehouse: Warehouse, train_before: date) -> DataFrame:
    remakes = warehouse.shipments.filter(
        F.col("is_remake") & F.isnotnull(DAY) & is_not_blank(CASE)
    )
    lab_fault = F.bool_or(
        F.when(is_not_blank("remake_fault"), mentions_lab("remake_fault"))
    )
    case_features = remakes.groupBy(CASE).agg(
        (lab_fault.isNotNull() & (F.min(DAY) < train_before)).alias("training"),
        lab_fault.alias("outcome"),
        F.min(encode_category(L2)).alias("unit"),
    )
    return with_case_details(
        case_features,
        warehouse.cases.groupBy(CASE).agg(F.min(encode_category(FLAG)).alias("flag")),
    )
