"""Incremental updates to stored marts. Only the affected monthly partitions are read and rewritten.

The input ``df`` is evaluated more than once, so materialize it in scratch space first. Inside
:meth:`Store.change`, an update and its progress metadata commit atomically; an interrupted one commits nothing.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labtally.columns import DAY
from labtally.functions.calendar import in_dates, get_month_starts
from labtally.operators.totals import (
    sum_measures,
    get_dimension_columns,
    get_measure_columns,
    union_by_name,
)
from labtally.sources.schema import Mart
from labtally.sources.store import Store, collect_days, collect_months


def overwrite_days(
    store: Store, mart: Mart, df: DataFrame, days: Collection[date] | None
) -> Collection[date]:
    """Overwrite ``days`` in the mart with ``df`` and return those days. Days with no rows in ``df`` are cleared.

    If ``days`` is ``None``, treat ``df`` as a full rebuild and overwrite the days that differ from the mart.
    """
    if not store.has(mart):
        store.write(mart, df)
        return collect_days(df)
    if days is None:
        combined = union_by_name(store.read(mart), df)
        days = collect_days(combined.groupBy(*mart.columns).count().filter("count = 1"))
    if months := get_month_starts(days):
        unchanged = store.read_months(mart, months).filter(~in_dates(DAY, days))
        store.write_partitions(
            mart, union_by_name(unchanged, df.filter(in_dates(DAY, days))), months
        )
    return days


def upsert(store: Store, mart: Mart, df: DataFrame) -> None:
    """Upsert ``df`` into the mart, using its dimension columns as the merge key."""
    if months := collect_months(df):
        existing = store.read_months(mart, months).withColumn("is_new", F.lit(False))
        latest_measures = [
            F.max_by(measure, "is_new").alias(measure)
            for measure in get_measure_columns(df)
        ]
        merged = (
            union_by_name(existing, df.withColumn("is_new", F.lit(True)))
            .groupBy(*get_dimension_columns(df))
            .agg(*latest_measures)
        )
        store.write_partitions(mart, mart.shape(merged))


def upsert_additive(store: Store, mart: Mart, df: DataFrame) -> None:
    """Add the measures in ``df`` to existing rows with matching dimensions, and insert unmatched rows."""
    if months := collect_months(df):
        store.write_partitions(
            mart,
            mart.shape(
                sum_measures(
                    union_by_name(store.read_months(mart, months), df),
                    get_dimension_columns(df),
                )
            ),
        )
