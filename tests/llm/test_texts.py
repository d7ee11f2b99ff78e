"""Tests for shared operator helpers: tokenization, batching, group totals, URL parsing and prefix sums."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from labtally.llm.addresses import extract_domain, extract_host, extract_tld
from labtally.llm.expressions import prefix_sums
from labtally.llm.groups import with_group_totals
from labtally.llm.texts import tokenize_lowercase, map_batches, slice_by_bytes
from tests.llm.corpus import split_on_whitespace
from tests.results import collect_rows


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÄ\0\x08\x0e \t\r\x0b\xa0", max_size=40), min_size=1
    )
)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    expected = [
        word.encode().lower() for text in texts for word in split_on_whitespace(text)
    ]

    words = tokenize_lowercase(pa.array(["skipped", *texts])[1:])

    assert np.diff(words.bounds).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    assert (
        len(set(zip(expected, words.hashes, strict=True)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["abc", None, "x" * 50, "", "de", "fgh", "ijklm"])

    assert slice_by_bytes(texts, 10) == [slice(0, 2), slice(2, 6), slice(6, 7)]
    assert slice_by_bytes(texts[:0]) == []


def test_map_batches_limits_batch_size_for_long_texts(spark):
    texts_df = (
        spark.newSession()
        .range(30, numPartitions=1)
        .selectExpr("repeat(string(id % 10), 1000000) AS text")
    )

    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n long",
    )

    assert collect_rows(sizes_df.selectExpr("sum(n)", "max(n) < 10")) == [(30, True)]


def test_group_totals_match_window_sum_without_partition_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    df = session.range(6000, numPartitions=2).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 700)")
    )

    totals_df = with_group_totals(df, ["key"], "id", F.sum("id").alias("total"))

    assert collect_rows(totals_df, "id", "total") == collect_rows(
        df.select("id", F.sum("id").over(Window.partitionBy("key")))
    )
    assert (
        totals_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_extracts_host_domain_and_tld_from_urls(spark):
    expected = {
        "HTTPS://user:pw@WWW.Shop.Example.co.uk.:8080/a@b?c": (
            "shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "//blog.example.de#top": ("blog.example.de", "example.de", "de"),
        " example.org/path ": ("example.org", "example.org", "org"),
        "http://[::1]:80/": ("[::1]", "[::1]", None),
        "books": ("books", "books", None),
        "": (None, None, None),
        None: (None, None, None),
    }
    host = extract_host(F.col("address"))

    parsed_df = spark.createDataFrame(zip(expected), "address string").select(
        "*", host, extract_domain(host), extract_tld(host)
    )

    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_prefix_sums_handle_all_block_boundaries(spark):
    arrays_df = spark.createDataFrame(
        [(list(range(3, 3 + size)),) for size in range(40)], "values array<int>"
    )

    for values, totals in arrays_df.select(
        "values", prefix_sums(F.col("values"))
    ).collect():
        assert totals == [0, *accumulate(values)]
