"""Look up account market segments and exclude a segment from shipments.

Account numbers are trimmed on both sides and matched case-sensitively. Segments are case-insensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labtally.columns import CASE, DAY
from labtally.functions.text import normalize_text, is_not_blank
from labtally.operators.joins import lookup_large, lookup_rare

ACCOUNT = "account_key"
_SALT_COLUMNS = (CASE, DAY)


def in_segment(segment: str | None) -> Column:
    """Return whether an account master row belongs to ``segment``."""
    return normalize_text("market_segment") == normalize_text(F.lit(segment))


def get_segment_accounts(accounts: DataFrame, segment: str | None) -> DataFrame:
    """Return the trimmed account number of each master row in ``segment``. One matching row qualifies an account."""
    return accounts.filter(in_segment(segment)).select(
        F.trim("account_number").alias(ACCOUNT)
    )


def join_accounts(
    shipments: DataFrame, selected_accounts: DataFrame, how: str
) -> DataFrame:
    """Join shipments to a subset of accounts, such as the result of :func:`get_segment_accounts`."""
    return lookup_rare(
        _with_account_key(shipments), selected_accounts, ACCOUNT, how, _SALT_COLUMNS
    ).drop(ACCOUNT)


def exclude_segment(
    shipments: DataFrame, accounts: DataFrame, segment: str | None
) -> DataFrame:
    """Filter out shipments for accounts in ``segment``, keeping those with null or unknown accounts."""
    if segment is None:
        return shipments
    return join_accounts(
        shipments, get_segment_accounts(accounts, segment), "left_anti"
    )


def with_counted_flag(
    shipments: DataFrame, accounts: DataFrame, segment: str | None
) -> DataFrame:
    """Add a ``counted`` flag to all shipments, true for the rows that :func:`exclude_segment` keeps."""
    excluded_accounts = (
        get_segment_accounts(accounts, segment)
        .distinct()
        .withColumn("counted", F.lit(False))
    )
    return join_accounts(shipments, excluded_accounts, "left").fillna({"counted": True})


def with_segment(
    shipments: DataFrame, accounts: DataFrame, priority_segment: str | None
) -> DataFrame:
    """Add exactly one lowercase ``segment`` to each shipment.

    An account with multiple segments resolves to ``priority_segment`` if that is one of them, consistent
    with the exclusion rule, and to "mixed" otherwise. An account with no segment is "unknown".
    """
    segment = normalize_text("market_segment")
    account_segments = (
        accounts.filter(is_not_blank("market_segment"))
        .groupBy(F.trim("account_number").alias(ACCOUNT))
        .agg(
            F.when(
                F.bool_or(in_segment(priority_segment)),
                normalize_text(F.lit(priority_segment)),
            )
            .when(F.min(segment) == F.max(segment), F.min(segment))
            .otherwise("mixed")
            .alias("segment")
        )
    )
    joined_df = lookup_large(
        _with_account_key(shipments), account_segments, ACCOUNT, "left", _SALT_COLUMNS
    )
    return joined_df.drop(ACCOUNT).fillna({"segment": "unknown"})


def _with_account_key(shipments: DataFrame) -> DataFrame:
    return shipments.withColumn(ACCOUNT, F.trim("account_id"))
