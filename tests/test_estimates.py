"""Tests comparing sketches with exact results, and models with naive baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from labtally.definitions import build_definition_sql
from labtally.jobs.publish import published_folders
from labtally.jobs.sketches import approx_distinct_cases
from labtally.models.classifier import with_group_effect
from labtally.models.late_delivery import late_delivery_model
from labtally.models.remake_fault import remake_fault_model
from labtally.models.revenue_forecast import FORECAST_QUALITY, revenue_forecast
from labtally.plans.details.spread import approx_case_value_quantiles
from tests.results import collect_by_key, collect_rows, run_sql
from tests.tables import LATE_LOAD_TIME, feed_row, shipment

TRAINING_DATE = date(2025, 6, 2)


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request, sample_root, messy_sources, sources) -> str:
    return {
        "sample": str(sample_root / "sf0.1"),
        "messy": messy_sources,
        "empty": sources(),
    }[request.param]


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    _, exact_rows = run_sql(folder, build_definition_sql("exact_distinct_cases"))

    approx_rows = collect_rows(approx_distinct_cases(spark, folder))

    assert [row[:4] for row in approx_rows] == [row[:4] for row in exact_rows]
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[4:] == pytest.approx(exact_row[4:], rel=0.03, abs=1)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    _, exact_rows = run_sql(folder, build_definition_sql("case_values"))

    approx_rows = collect_rows(approx_case_value_quantiles(spark, folder))

    assert [row[:4] for row in approx_rows] == [
        (tab, start, len(values), values[-1]) for tab, start, values in exact_rows
    ]
    for row, (*_, values) in zip(approx_rows, exact_rows, strict=True):
        tolerance = 0.002 * len(values) + 1
        for estimate, quantile in zip(row[4:], (0.5, 0.9, 0.99), strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize(
    "model, name",
    [(late_delivery_model, "late_delivery"), (remake_fault_model, "remake_fault")],
)
def test_model_beats_constant_baseline_and_reports_correct_metrics(
    spark, sample_root, store, model, name
):
    scores = collect_rows(model(spark, str(sample_root / "sf0.01"), output=store.root))

    test_set = [
        (outcome, probability)
        for _, outcome, probability in scores
        if outcome is not None
    ]
    positives, negatives = (
        [probability for outcome, probability in test_set if outcome is label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))
    mse = sum((outcome - probability) ** 2 for outcome, probability in test_set) / len(
        test_set
    )
    metrics = spark.read.parquet(
        *published_folders(store, table=f"{name}_quality")
    ).first()
    assert metrics.test_cases == len(test_set)
    assert (metrics.auc, metrics.mean_squared_error) == pytest.approx(
        (auc, mse), abs=1e-9
    )
    assert auc > 0.67 and mse < 0.95 * metrics.baseline_mean_squared_error


@pytest.mark.parametrize(
    "model, scored",
    [
        (late_delivery_model, "held_out_deliveries"),
        (remake_fault_model, "held_out_remakes"),
    ],
)
def test_every_held_out_case_gets_a_probability(
    without_broadcasts, messy_sources, model, scored
):
    scores = collect_rows(model(without_broadcasts, messy_sources))

    assert [row[:2] for row in scores] == run_sql(
        messy_sources, build_definition_sql(scored)
    )[1]
    assert scores and all(0 <= probability <= 1 for *_, probability in scores)


@pytest.mark.parametrize("model", [late_delivery_model, remake_fault_model])
def test_model_handles_empty_training_set(spark, sources, model):
    assert collect_rows(model(spark, sources())) == []
    assert collect_rows(model(spark, sources(shipments=[shipment(is_remake=True)])))[0][
        2
    ] == pytest.approx(0.5)


@pytest.mark.parametrize("model", [late_delivery_model, remake_fault_model])
def test_model_has_no_target_leakage(spark, sources, model):
    training_rows = [
        shipment(
            case=f"old{i}",
            day=TRAINING_DATE,
            is_remake=True,
            on_time=i > 2,
            fault=fault,
        )
        for i, fault in enumerate(["Lab Fault", "Doctor Fault"] * 5)
    ]

    def score_case(**outcome) -> tuple:
        (row,) = collect_rows(
            model(
                spark,
                sources(
                    shipments=[*training_rows, shipment(is_remake=True, **outcome)]
                ),
            )
        )
        return row[1:]

    _, probability = score_case(fault="Doctor Fault")

    adverse_outcome = {
        "fault": "Lab Fault",
        "on_time": False,
        "tat": 40,
        "day": date(2026, 6, 5),
        "loaded_at": LATE_LOAD_TIME,
    }
    assert score_case(**adverse_outcome) == (True, pytest.approx(probability))


def test_group_effect_shrinkage_is_stronger_for_small_groups(spark):
    cases_df = spark.range(5010).selectExpr(
        "string(id) AS case_number",
        "if(id < 10, 'small', 'large') AS account",
        "id % 10 < 3 AS outcome",
        "true AS training",
        "ln(0.03 / 0.97) AS log_odds",
    )

    adjusted_df = with_group_effect(cases_df, "account").selectExpr(
        "account", "1 / (1 + exp(-log_odds)) AS probability"
    )

    rates = dict(collect_rows(adjusted_df.distinct()))
    assert rates["large"] == pytest.approx(0.3, abs=0.01)
    assert 0.03 < rates["small"] < 0.1


def test_forecast_beats_flat_baseline(spark, sample_root, store):
    forecast = revenue_forecast(
        spark, str(sample_root / "sf0.01"), output=store.root
    ).collect()

    overall_metrics = collect_by_key(store.read(FORECAST_QUALITY), "tab_key")["all"]
    absolute_error = sum(
        abs(row.forecast - float(row.actual))
        for row in forecast
        if row.tab_key == "all"
    )
    assert len(forecast) == 310 and all(
        0 <= row.forecast < math.inf for row in forecast
    )
    assert overall_metrics.absolute_error == pytest.approx(absolute_error)
    assert absolute_error < 0.7 * overall_metrics.baseline_absolute_error


def test_forecast_extends_weekly_pattern_and_ignores_held_out_actuals(spark, sources):
    start_date = date(2026, 3, 6)
    may_1 = date(2026, 5, 1)
    days = [start_date + timedelta(days=offset) for offset in range(70)]
    feed = [
        feed_row(day=day, revenue=100 if day < may_1 else 9999)
        for day in days
        if day.weekday() < 5
    ]

    forecast = revenue_forecast(
        spark, sources(revenue_feed=feed), first=start_date
    ).collect()

    for row in forecast:
        expects_revenue = (
            row.tab_key in ("all", "implant") and row.report_date.weekday() < 5
        )
        assert row.forecast == pytest.approx(100 if expects_revenue else 0)
        assert row.actual == (
            9999 if expects_revenue and row.report_date <= days[-1] else 0
        )
