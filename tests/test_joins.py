"""Tests that salted joins match plain joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from labtally.operators import joins
from tests.results import get_physical_plan, collect_rows

ROWS = 6000


@pytest.fixture
def skewed(without_broadcasts, monkeypatch):
    """Return skewed facts (one third on a hot key, one third with null keys) and a dimension with duplicate keys."""
    session = without_broadcasts
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    fact_df = session.range(ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'k0' WHEN 1 THEN 'k' || id % 500 END AS key"
    )
    dim_df = session.range(450).selectExpr(
        "'k' || if(id < 400, id, id - 100) AS key", "id AS detail"
    )
    return fact_df, dim_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [joins.lookup, joins.lookup_large, joins.lookup_rare])
def test_salted_join_matches_plain_join(skewed, join, how):
    fact_df, dim_df = skewed

    assert collect_rows(join(fact_df, dim_df, "key", how, ["id"])) == collect_rows(
        fact_df.join(dim_df, "key", how)
    )


@pytest.mark.parametrize("join", [joins.lookup, joins.lookup_large, joins.lookup_rare])
def test_hot_key_is_distributed_across_partitions(skewed, join):
    fact_df, dim_df = skewed

    partition_sizes_df = (
        join(fact_df, dim_df, "key", "left", ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )

    assert partition_sizes_df.agg(F.max("count")).first()[0] < ROWS / 6


def test_duplicate_rows_are_distributed_across_partitions(skewed, tmp_path):
    fact_df, dim_df = skewed
    fact_df.selectExpr("1 AS id", "'k0' AS key").write.parquet(str(tmp_path / "copies"))
    duplicates_df = (
        fact_df.sparkSession.read.parquet(str(tmp_path / "copies"))
        .filter("id > 0")
        .select("key", "id")
    )

    partition_sizes_df = (
        joins.lookup(duplicates_df, dim_df, "key", "inner", ["id"])
        .groupBy(F.spark_partition_id())
        .count()
    )

    assert partition_sizes_df.agg(F.max("count")).first()[0] < ROWS / 4


def test_keys_beyond_salted_key_limit_still_join(skewed, monkeypatch):
    fact_df, dim_df = skewed
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(joins, "MOST_SALTED_KEYS", 5)

    joined_df = joins.lookup_large(fact_df, dim_df, "key", "inner", ["id"])

    assert collect_rows(joined_df) == collect_rows(fact_df.join(dim_df, "key"))


def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path):
    session = spark.newSession()
    path = str(tmp_path / "compressible")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    session.range(50_000, numPartitions=1).selectExpr(
        "string(id % 1000) AS key"
    ).write.parquet(path)

    assert sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 100_000
    assert not joins.fits_broadcast(session.read.parquet(path))


def test_broadcasts_only_when_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    large_df = session.range(100_000).selectExpr("string(id) AS key")
    small_df = large_df.filter("key LIKE '%000'")

    assert "Broadcast" in get_physical_plan(
        joins.lookup(large_df, small_df, "key", "left_anti", ["key"])
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup(large_df, large_df, "key", "left_anti", ["key"])
    )
    assert joins.prefilter_by_batch_keys(large_df, small_df, "key").count() == 99
    assert (
        10_000
        <= joins.prefilter_by_batch_keys(
            large_df, large_df.filter("key LIKE '%0'"), "key"
        ).count()
        < 10_100
    )


@pytest.mark.parametrize(
    "words", [1, 1 << 20], ids=["saturated screen", "roomy screen"]
)
def test_bloom_filtered_join_matches_plain_join(skewed, monkeypatch, words):
    fact_df, dim_df = skewed
    monkeypatch.setattr(joins, "SCREEN_WORDS", words)

    for join, how in [(joins.among, "left_semi"), (joins.not_among, "left_anti")]:
        assert collect_rows(join(fact_df, dim_df, ["key"]), "id") == collect_rows(
            fact_df.join(dim_df, "key", how), "id"
        )


def test_bloom_filter_prunes_non_matching_rows(skewed):
    fact_df, dim_df = skewed

    candidates_df, _ = joins.split_by_bloom_filter(
        fact_df, dim_df.filter("key = 'k1'"), ["key"]
    )

    assert collect_rows(candidates_df) == collect_rows(fact_df.filter("key = 'k1'"))
