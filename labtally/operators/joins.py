"""Fact-to-dimension joins that handle skewed join keys.

Every explicit broadcast in the library goes through this module. Salts are deterministic hashes of a row's
values and file position, so a retried task partitions its rows the same way. ``how`` is "inner",
"left", "left_semi" or "left_anti".
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

SALT_BUCKETS = 32
ROWS_PER_SALT = 100_000
MOST_SALTED_KEYS = 10_000
SCREEN_WORDS = 1 << 20
ROWS_PER_BUCKET = 1_000_000

_SALT, _SALT_COUNT = "_salt", "_salt_count"
_BYTES_PER_FIELD = 16
_ESTIMATE_MARGIN = 20
_MAX_BUCKETS = 100_000


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within ``spark.sql.autoBroadcastJoinThreshold``.

    Spark's estimate is free, but it ignores filters and goes by compressed file sizes. It settles
    only cases that fit with a wide margin. All others are measured, since one more pass over a
    dimension costs far less than a needless shuffle of the facts or a broadcast that fails.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return threshold >= 0 and (
        _estimate_size_bytes(df) * _ESTIMATE_MARGIN <= threshold
        or _measure_size_bytes(df) <= threshold
    )


def small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the broadcast threshold. Intended for joins without hot keys."""
    return F.broadcast(df) if fits_broadcast(df) else df


def prefilter_by_batch_keys(
    large_df: DataFrame, batch: DataFrame, key: str
) -> DataFrame:
    """Prefilter ``large_df`` for a join with ``batch``, keeping every row whose ``key`` is in the batch.

    If the batch's distinct keys can be broadcast, all other rows are dropped at the scan. Otherwise,
    :func:`split_by_bloom_filter` drops most of them.
    """
    keys = batch.select(key).distinct()
    return (
        large_df.join(F.broadcast(keys), key, "left_semi")
        if fits_broadcast(keys)
        else split_by_bloom_filter(large_df, keys, [key])[0]
    )


def bucket_count(*dfs: DataFrame) -> int:
    """Return a bucket count that gives about :data:`ROWS_PER_BUCKET` rows per task, with at least one bucket per core.

    Sizing uses row counts because a row that takes a few bytes on disk takes over a hundred in each of a task's
    hash tables and sorts. Counting a Parquet table reads no columns.
    """
    num_cores = dfs[0].sparkSession.sparkContext.defaultParallelism
    return min(
        max(num_cores, math.ceil(sum(df.count() for df in dfs) / ROWS_PER_BUCKET)),
        _MAX_BUCKETS,
    )


def group_by_bucketed(
    rows: DataFrame, keys: Sequence[str], num_buckets: int
) -> GroupedData:
    """Repartition and group ``rows`` by high-cardinality ``keys``, so each task aggregates one bucket.

    A plain ``groupBy`` would hold nearly every row of a file split in memory during partial aggregation, and
    then size its tasks by compressed bytes.
    """
    return rows.repartition(num_buckets, *keys).groupBy(*keys)


def lookup(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Join batch or streaming ``facts`` to a much smaller dimension.

    The dimension is broadcast if it fits the threshold. Otherwise, the facts are salted into
    :data:`SALT_BUCKETS` buckets using ``spread_by``, and each dimension row is replicated to every
    bucket. Adaptive query execution splits any bucket that is still too large.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    if how in ("left_semi", "left_anti"):
        dimension = dimension.distinct()
    return _salted_join(facts, dimension, key, how, spread_by, F.lit(SALT_BUCKETS))


def lookup_large(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Like :func:`lookup`, for batch facts and a dimension that is too large to replicate in full.

    Only the most frequent keys are salted, in proportion to their row counts, which requires counting
    the facts by key. All other keys are joined unsalted.
    """
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    return _join_with_skew_salting(facts, dimension, key, how, spread_by)


def lookup_rare(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    """Like :func:`lookup_large`, for a dimension that matches few fact rows.

    Rows ruled out by a Bloom filter bypass the join and its shuffle. Streaming input can't be counted or
    read twice, so it falls back to :func:`lookup`.
    """
    if facts.isStreaming:
        return lookup(facts, dimension, key, how, spread_by)
    if fits_broadcast(dimension):
        return facts.join(F.broadcast(dimension), key, how)
    candidate_df, unmatched_df = split_by_bloom_filter(facts, dimension, [key])
    joined_df = _join_with_skew_salting(candidate_df, dimension, key, how, spread_by)
    return (
        joined_df.unionByName(unmatched_df, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined_df
    )


def among(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join ``rows`` to ``others``, shuffling only the candidates from :func:`split_by_bloom_filter`."""
    candidate_df, _ = split_by_bloom_filter(rows, others, keys)
    return candidate_df.join(others.select(*keys), list(keys), "left_semi")


def not_among(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join wide ``rows`` to ``others``, scanning them twice but shuffling only candidate matches."""
    candidate_df, unmatched_df = split_by_bloom_filter(rows, others, keys)
    return unmatched_df.unionByName(
        candidate_df.join(others.select(*keys), list(keys), "left_anti")
    )


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidate matches for ``others`` and definite non-matches, without shuffling them.

    The Bloom filter uses at most :data:`SCREEN_WORDS` 64-bit words, regardless of the number of keys.
    Its false positive rate climbs beyond about ten million keys, but it has no false negatives. The key
    columns must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(key_hash, F.lit(SCREEN_WORDS))
    mask = reduce(
        Column.bitwiseOR,
        (bit_mask(F.shiftright(key_hash, shift)) for shift in (40, 46, 52)),
    )
    bloom_df = F.broadcast(
        others.groupBy(word_index.alias("_screen_word")).agg(
            F.bit_or(mask).alias("_screen_bits")
        )
    )
    might_match = (word_index == bloom_df["_screen_word"]) & (
        bloom_df["_screen_bits"].bitwiseAND(mask) == mask
    )
    return rows.join(bloom_df, might_match, "left_semi"), rows.join(
        bloom_df, might_match, "left_anti"
    )


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` modulo 64 set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(position, F.lit(64)).cast("int")
    )


def _join_with_skew_salting(
    facts: DataFrame, dimension: DataFrame, key: str, how: str, spread_by: Sequence[str]
) -> DataFrame:
    frequent_keys = facts.groupBy(key).count().filter(F.col("count") > ROWS_PER_SALT)
    hot_keys = frequent_keys.orderBy(F.desc("count"), key).limit(MOST_SALTED_KEYS)
    salt_counts = hot_keys.select(
        F.col(key).alias("_hot_key"),
        F.ceil(F.col("count") / ROWS_PER_SALT).alias(_SALT_COUNT),
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(salt_counts), F.equal_null(key, "_hot_key"), "left"
        ).drop("_hot_key")

    num_salts = F.coalesce(_SALT_COUNT, F.lit(1))
    return _salted_join(
        with_salt_count(facts),
        with_salt_count(dimension),
        key,
        how,
        spread_by,
        num_salts,
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    num_salts: Column,
) -> DataFrame:
    salted_facts = facts.withColumn(
        _SALT, F.pmod(F.xxhash64(*spread_by, _file_row_position(facts)), num_salts)
    )
    replicated_dimension = dimension.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0).cast("long"), num_salts - 1))
    )
    return salted_facts.join(
        replicated_dimension.hint("merge"), [key, _SALT], how
    ).drop(_SALT, _SALT_COUNT)


def _file_row_position(rows: DataFrame) -> Column:
    """Return the file row index, which distinguishes exact duplicates, or 0 if not read directly from files."""
    try:
        return rows.metadataColumn("_metadata")["row_index"]
    except AnalysisException:
        return F.lit(0)


def _estimate_size_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _measure_size_bytes(rows: DataFrame) -> int:
    string_sizes = [
        F.zeroifnull(F.octet_length(column))
        for column, dtype in rows.dtypes
        if dtype == "string"
    ]
    row_bytes = sum(string_sizes, F.lit(_BYTES_PER_FIELD * len(rows.columns)))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0
