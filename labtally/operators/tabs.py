"""Map business units to scorecard tabs and aggregate by tab.

"all" includes every non-blank L2, and each named tab matches its L2 exactly. "other" is the fallback, so a
new, misspelt or whitespace-padded unit is still counted, and the named tabs and "other" always sum to "all".
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import L2, TAB
from labtally.functions.text import is_not_blank
from labtally.operators.joins import lookup, small
from labtally.operators.totals import (
    Keys,
    sum_measures,
    get_measure_columns,
    union_by_name,
    union_source_totals,
)

ALL = "all"
OTHER = "other"


def with_tab_key(
    df: DataFrame, tabs: DataFrame, spread_by: Sequence[str] = (L2,)
) -> DataFrame:
    """Filter to rows with a non-blank L2 and add the matching ``tab_key``, defaulting to "other"."""
    joined_df = lookup(
        df.filter(is_not_blank(L2)), tabs.select(L2, TAB), L2, "left", spread_by
    )
    return joined_df.withColumn(TAB, F.coalesce(TAB, F.lit(OTHER)))


def explode_tabs(
    df: DataFrame, tabs: DataFrame, spread_by: Sequence[str] = (L2,)
) -> DataFrame:
    """Explode each row with a non-blank L2 into two: one for its own tab and one for "all"."""
    return with_tab_key(df, tabs, spread_by).withColumn(
        TAB, F.explode(F.array(F.lit(ALL), TAB))
    )


def aggregate_by_tab(
    sources: Iterable[DataFrame],
    tabs: DataFrame,
    keys: Keys = (),
    grid: DataFrame | None = None,
) -> DataFrame:
    """Sum the measures of all sources by tab and ``keys``.

    Each source is pre-aggregated by unit, so only that small result is joined to tabs and duplicated
    for "all". ``grid`` lists combinations of tab and keys that get a row even without data.
    """
    unit_totals = union_source_totals(sources, [*keys, L2])
    exploded_df = explode_tabs(unit_totals, tabs)
    return sum_measures(
        exploded_df if grid is None else union_by_name(exploded_df, grid),
        [TAB, *unit_totals.columns[: len(keys)]],
    )


def aggregate_with_tab_details(
    sources: Iterable[DataFrame], tabs: DataFrame
) -> DataFrame:
    """Return the totals, position and label of each of the ten tabs, including tabs without data."""
    totals = aggregate_by_tab(sources, tabs, grid=tabs.select(TAB))
    return totals.join(small(tabs.drop(L2)), TAB).coalesce(1).orderBy("tab_pos")


def fill_missing_tabs(totals: DataFrame, tabs: DataFrame, key: str) -> DataFrame:
    """Densify ``totals`` so that each ``key`` value has a row for all ten tabs, and add the tab positions."""
    tab_keys = [tab_key for (tab_key,) in tabs.select(TAB).collect()]
    masked_measures = {
        measure: F.when(F.col("owner") == F.col(TAB), F.col(measure))
        for measure in get_measure_columns(totals)
    }
    exploded_df = (
        totals.withColumnRenamed(TAB, "owner")
        .withColumn(TAB, F.explode(F.lit(tab_keys)))
        .withColumns(masked_measures)
    )
    return sum_measures(exploded_df, [key, TAB]).join(
        small(tabs.select(TAB, "tab_pos")), TAB
    )


def tab_filter(tabs: DataFrame, tab_key: str) -> Column:
    """Build the filter for one of the ten tabs, using literals to allow Parquet predicate pushdown."""
    unit_by_tab = dict(tabs.select(TAB, L2).collect())
    if tab_key not in unit_by_tab:
        raise ValueError(
            f"unknown tab {tab_key!r}; expected one of {sorted(unit_by_tab)}"
        )
    if tab_key == ALL:
        return is_not_blank(L2)
    if tab_key == OTHER:
        return is_not_blank(L2) & ~F.col(L2).isin(
            [unit for unit in unit_by_tab.values() if unit is not None]
        )
    return F.col(L2) == unit_by_tab[tab_key]
