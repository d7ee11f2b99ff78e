"""Aggregate measures and combine multiple sources by unioning their totals.

Dates, strings and ids are dimensions; all other numeric columns are additive measures. A union followed by
a sum replaces chained full outer joins: only partial sums are shuffled, null keys are grouped together,
and a group missing from a source gets null for that source's measures.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

Keys = Sequence[Column | str]


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_sources(sources: Iterable[DataFrame], condition: Column) -> list[DataFrame]:
    """Apply the same filter condition to each source."""
    return [df.filter(condition) for df in sources]


def get_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in ``df``, excluding ids."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    return [name for name in numeric_columns if not name.endswith("_id")]


def get_dimension_columns(df: DataFrame) -> list[str]:
    """Return the names of the non-measure columns in ``df``."""
    measures = get_measure_columns(df)
    return [name for name in df.columns if name not in measures]


def sum_exprs(measures: Iterable[str]) -> list[Column]:
    """Build a sum expression for each measure, aliased to the measure's name."""
    return [F.expr(f"sum({measure}) AS {measure}") for measure in measures]


def sum_measures(df: DataFrame, keys: Keys) -> DataFrame:
    """Group by ``keys`` and sum every measure. A sum is null if it has no non-null inputs."""
    key_names = {key for key in keys if isinstance(key, str)}
    return df.groupBy(*keys).agg(
        *sum_exprs(name for name in get_measure_columns(df) if name not in key_names)
    )


def union_source_totals(sources: Iterable[DataFrame], keys: Keys) -> DataFrame:
    """Aggregate each source by ``keys`` and union the results. The keys are the leading columns."""
    return union_by_name(*(sum_measures(df, keys) for df in sources))


def merge_source_totals(sources: Iterable[DataFrame], keys: Keys) -> DataFrame:
    """Combine the totals of all sources into one row per ``keys`` combination found in any source."""
    totals = union_source_totals(sources, keys)
    return sum_measures(totals, totals.columns[: len(keys)])
