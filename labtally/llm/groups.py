"""Attach group aggregates to every row with a salted join, so a skewed group is never shuffled to one task.

Rows are hashed across 64 salts. The totals use partial aggregation and include a bitmask of the salts
that each group uses, and they are replicated only for those salts. A small group thus adds no extra rows,
and a very large one is joined in 64 parts, which adaptive query execution can split further.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.operators.joins import bit_mask

_NUM_SALTS = 64


def add_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``salt`` column: a single-bit mask from the hash of ``salt_by``, which should vary within a group."""
    return df.withColumn("salt", bit_mask(F.xxhash64(salt_by)))


def salt_bitmask() -> Column:
    """Aggregate a group's salts into a bitmask. :func:`join_totals` requires this at every aggregation level."""
    return F.bit_or("salt").alias("salt")


def join_totals(df: DataFrame, totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join rows salted by :func:`add_salt` to their group's ``totals``. Join keys must not be null."""
    salt_index = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    replicated = totals.withColumnRenamed("salt", "salts").withColumn(
        "salt", salt_index
    )
    replicated = replicated.withColumn("salt", bit_mask(F.col("salt")))
    salted_totals = replicated.filter(F.col("salts").bitwiseAND(F.col("salt")) != 0)
    return df.join(salted_totals.hint("merge"), [*keys, "salt"]).drop("salt", "salts")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    *aggregates: Column,
    having: Column | None = None
) -> DataFrame:
    """Add ``aggregates`` as if over a window partitioned by ``keys``, keeping only groups that satisfy ``having``."""
    df = add_salt(df, salt_by)
    group_filter = F.lit(True) if having is None else having
    totals = df.groupBy(*keys).agg(
        *aggregates, salt_bitmask(), group_filter.alias("wanted")
    )
    return join_totals(df, totals.filter("wanted").drop("wanted"), keys)
