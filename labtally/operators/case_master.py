"""Lookups against the case master, which is as large as the fact tables and requires a shuffle join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import CASE, FLAG
from labtally.operators.joins import lookup
from labtally.rules import Rules


def with_case_details(case_totals: DataFrame, details: DataFrame) -> DataFrame:
    """Left-join case master columns, using the raw case number as the join key.

    ``case_totals`` must already be aggregated by case, day and unit. That reduces even a standing case
    with a third of all lines to a few rows per day, so the join has no hot key. The merge hint stops
    Spark from broadcasting a master whose files look small only because they compress well.
    """
    return case_totals.join(details.hint("merge"), CASE, "left")


def case_flags(cases: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per case and analog/digital flag it is reported under. Null counts as a flag value."""
    flags_df = (
        deduplicate_flags(cases)
        if rules.one_flag_per_case
        else _count_rows_per_flag(cases)
    )
    return flags_df.select(CASE, FLAG)


def apply_flag_corrections(
    cases: DataFrame, corrections: DataFrame, rules: Rules
) -> DataFrame:
    """Return :func:`case_flags`, replacing each corrected case's flags with its latest correction by ``change_id``."""
    latest_df = (
        corrections.filter(F.isnotnull(CASE))
        .groupBy(CASE)
        .agg(F.max(F.struct("change_id", FLAG)).alias("latest"))
    )
    flag = F.when(F.isnull("latest"), F.col(FLAG)).otherwise(F.col("latest")[FLAG])
    return (
        case_flags(cases, rules)
        .join(latest_df, CASE, "full")
        .select(CASE, flag.alias(FLAG))
        .distinct()
    )


def find_multi_flag_cases(
    cases: DataFrame, row_weight: Column | None = None
) -> DataFrame:
    """Return cases whose multiple flags would fan out a join, with ``flag_count`` and ``case_rows``.

    If ``cases`` is pre-aggregated, ``row_weight`` is the number of master rows each row represents.
    """
    grouped = _count_rows_per_flag(cases, row_weight).groupBy(CASE)
    return grouped.agg(
        F.count("*").alias("flag_count"), F.sum("rows").alias("case_rows")
    ).filter("flag_count > 1")


def deduplicate_flags(cases: DataFrame) -> DataFrame:
    """Deduplicate to one row per case so joins can't duplicate facts. Conflicting flags resolve to null.

    Taking the minimum of a string column would make Spark sort the whole master. Instead, aggregate a hash
    of the flag and then join back the few distinct flag values.
    """
    hashed_df = cases.filter(F.isnotnull(CASE)).withColumn(
        "code", F.when(F.isnotnull(FLAG), F.xxhash64(FLAG))
    )
    flags_match = F.equal_null(F.min("code"), F.max("code"))
    deduped_df = hashed_df.groupBy(CASE).agg(
        F.when(flags_match, F.min("code")).alias("code"),
        (~flags_match).alias("has_conflict"),
        F.count("*").alias("source_rows"),
    )
    decoded_df = lookup(
        deduped_df,
        hashed_df.select("code", FLAG).distinct(),
        "code",
        "left",
        spread_by=[CASE],
    )
    return decoded_df.select(CASE, FLAG, "has_conflict", "source_rows")


def _count_rows_per_flag(
    cases: DataFrame, row_weight: Column | None = None
) -> DataFrame:
    row_count = F.count("*") if row_weight is None else F.sum(row_weight)
    return (
        cases.filter(F.isnotnull(CASE)).groupBy(CASE, FLAG).agg(row_count.alias("rows"))
    )
