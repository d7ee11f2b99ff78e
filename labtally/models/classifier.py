"""Logistic regression on categorical case features.

Input rows have a ``case_number``, a boolean ``outcome`` label (null if unknown), a boolean ``training``
flag, and feature columns. Only labels from the training set are used to fit the model.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import CASE
from labtally.functions.text import normalize_text, is_not_blank
from labtally.operators.joins import lookup, lookup_large
from labtally.operators.totals import union_by_name
from labtally.sources.schema import Table
from labtally.sources.scratch import ScratchDir
from labtally.sources.store import Store

log = logging.getLogger(__name__)

_SCORE_TYPES = {
    CASE: "string",
    "training": "boolean",
    "outcome": "boolean",
    "probability": "double",
}
_PRIOR_CASES = 50


def encode_category(category: Column | str) -> Column:
    """Hash the normalized category to an integer, which is cheaper to aggregate. Return null if blank."""
    return F.when(is_not_blank(category), F.xxhash64(normalize_text(category)))


def with_log_odds(
    cases: DataFrame, feature_cols: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Fit the model on the training set and add the predicted ``log_odds`` to all cases.

    Cases are grouped by feature combination. The model is fitted on count-weighted groups and scores
    each combination once, so its cost doesn't grow with the number of cases. A pseudo-count of 0.5
    per class keeps the fit well defined for any input.
    """
    cases = cases.withColumn(
        "cell",
        F.xxhash64(*(part for name in feature_cols for part in (F.isnull(name), name))),
    )
    counts = scratch.hold(
        cases.groupBy("cell", *feature_cols, "training", "outcome").count()
    )
    train_df = counts.filter("training").withColumn(
        "label", F.col("outcome").cast("double")
    )
    prior_df = cases.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS count"
    )

    hasher = FeatureHasher(
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
        numFeatures=1 << 14,
    )
    regression = LogisticRegression(
        family="binomial", weightCol="count", regParam=0.002, maxIter=50, tol=1e-5
    )
    model = Pipeline(stages=[hasher, regression]).fit(union_by_name(train_df, prior_df))

    predictions = model.transform(counts.select("cell", *feature_cols).distinct())
    log_odds = predictions.select(
        "cell", vector_to_array(F.col("rawPrediction"))[1].alias("log_odds")
    )
    return lookup(cases, log_odds, "cell", "left", spread_by=[CASE]).drop("cell")


def with_group_effect(cases: DataFrame, group_col: str) -> DataFrame:
    """Adjust ``log_odds`` by each group's observed minus predicted log-odds on the training set.

    Use this for high-cardinality features, such as the account, that can't have a coefficient per value.
    Each group's observed rate is smoothed toward its predicted rate, so small groups get a small
    adjustment and unseen groups get none.
    """
    predicted = F.avg(_probability())
    observed = (F.count_if("outcome") + _PRIOR_CASES * predicted) / (
        F.count("*") + _PRIOR_CASES
    )
    effects = (
        cases.filter("training")
        .groupBy(group_col)
        .agg((_logit(observed) - _logit(predicted)).alias("effect"))
    )
    joined_df = lookup_large(cases, effects, group_col, "left", spread_by=[CASE])
    return joined_df.withColumn(
        "log_odds", F.col("log_odds") + F.zeroifnull("effect")
    ).drop("effect")


def publish_scores(store: Store, model_name: str, cases: DataFrame) -> DataFrame:
    """Write ``<model_name>_scores`` and ``<model_name>_quality``, and return the non-training scores."""
    scores_table = Table(f"{model_name}_scores", _SCORE_TYPES)
    store.write(scores_table, cases.withColumn("probability", _probability()))
    scores = store.read(scores_table)
    quality_df = evaluate_holdout(scores)
    quality_table = Table.like(f"{model_name}_quality", quality_df)
    store.write(quality_table, quality_df)
    log.info(
        "%s on held-out cases: %s",
        model_name,
        store.read(quality_table).first().asDict(),
    )
    return scores.filter("NOT training").drop("training")


def evaluate_holdout(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics. The baseline always predicts the training positive rate (AUC 0.5)."""
    outcome = F.col("outcome").cast("double")
    test_df = scores.filter(~F.col("training") & outcome.isNotNull()).select(
        outcome.alias("label"), "probability"
    )
    base_rate = scores.filter("training").agg(F.avg(outcome)).first()[0]
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", numBins=0
    ).evaluate(test_df)
    return test_df.agg(
        F.count("*").alias("test_cases"),
        F.when(F.min("label") < F.max("label"), auc).alias("auc"),
        F.avg((F.col("label") - F.col("probability")) ** 2).alias("mean_squared_error"),
        F.avg((F.col("label") - F.lit(base_rate)) ** 2).alias(
            "baseline_mean_squared_error"
        ),
    )


def _logit(probability: Column) -> Column:
    return F.log(probability) - F.log1p(-probability)


def _probability() -> Column:
    return 1 / (1 + F.exp(-F.col("log_odds")))
