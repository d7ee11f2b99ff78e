"""Tests for document quality metrics, rule thresholds and host filtering with a fitted beta prior."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from labtally.definitions import build_definition_sql
from labtally.llm.quality import fit_beta_prior, evaluate_quality, compute_text_metrics
from labtally.llm.queries import quality_verdicts
from tests.llm.corpus import edge_case_rows, prose, split_on_whitespace
from tests.results import assert_same_rows, get_physical_plan, collect_rows, run_sql

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_measures(text: str | None) -> tuple[int, ...]:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_without_python_udfs_or_shuffle(table):
    rng, fragments = Random(3), [
        "a ",
        "b ",
        "ab",
        "#",
        "\N{TOOTH}",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
    ]
    texts = [
        "a a a a",
        "a b c\na b c",
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]

    metrics = compute_text_metrics(table(texts).select("doc_id", "text"))

    assert metrics.orderBy("doc_id").select(*MEASURES).collect() == [
        reference_quality_measures(text) for text in texts
    ]
    assert not any(
        node in get_physical_plan(metrics) for node in ("Python", "Arrow", "Exchange")
    )


def test_word_count_and_repetition_thresholds_are_inclusive(table):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        prose(0, 49),
        prose(0, 50),
        half_repeated,
        f"{prose(1, 25)} {prose(2, 49)} {prose(1, 25)}",
    ]

    results = sorted(
        evaluate_quality(table(texts))
        .select("doc_id", "failed_rules", "base_failed", "kept")
        .collect()
    )

    assert results == [
        (0, ["too_short"], True, False),
        (1, [], False, True),
        (2, [], False, True),
        (3, ["repetitive"], True, False),
    ]


def test_rejects_all_pages_of_large_low_quality_host_but_keeps_small_host(table):
    def make_pages(source: str | None, num_good: int, num_bad: int) -> list[dict]:
        return [
            {"source": source, "text": text}
            for text in [prose(0)] * num_good + [prose(0).replace(" ", "# ")] * num_bad
        ]

    baseline_pages = [
        page for i in range(20) for page in make_pages(f"site{i}.example.org", 18, 2)
    ]
    spam_pages = make_pages("http://www.spam.example.org/x", 1, 19)
    docs = table(
        [
            *baseline_pages,
            *spam_pages,
            *make_pages("new.example", 1, 2),
            *make_pages(None, 0, 9),
        ]
    )

    results = evaluate_quality(docs)

    kept_by_host = dict(results.select("host", "kept").distinct().collect())
    assert [host for host, is_kept in kept_by_host.items() if not is_kept] == [
        "spam.example.org"
    ]
    assert results.filter("NOT kept").count() == 20
    assert evaluate_quality(docs, pool_subdomains=True).filter("NOT kept").isEmpty()


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = np.random.default_rng(0)
    page_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(page_counts, rng.beta(4, 16, len(page_counts)))
    hosts = spark.createDataFrame(
        zip(page_counts.tolist(), failure_counts.tolist(), strict=True),
        "n int, failed int",
    )

    prior = fit_beta_prior(hosts)

    assert prior == pytest.approx((0.2, 20), rel=0.1)


def test_sample_matches_sql_definition(without_broadcasts, sample):
    results = quality_verdicts(without_broadcasts, sample)

    assert_same_rows(
        collect_rows(results),
        run_sql(sample, build_definition_sql("quality_verdicts"))[1],
    )
    assert results.dtypes[1:6] == [(name, "bigint") for name in MEASURES]


def test_evaluate_quality_handles_edge_case_rows(odd_documents, table):
    results = evaluate_quality(odd_documents)

    assert Counter(collect_rows(results, *MEASURES)) == Counter(
        reference_quality_measures(row["text"]) for row in edge_case_rows()
    )
    assert collect_rows(
        results.filter("host IS NULL"), "host_failure_rate", "kept"
    ) == [(None, True)]
    assert evaluate_quality(table([])).collect() == []
