"""Tests that histogram thresholds match sort-based sampling and that source targets follow the weights."""

from collections import Counter, defaultdict
from random import Random

import pytest

from labtally.llm.mixing import Corpus, assign_round_robin_weights, plan_mix
from labtally.llm.queries import mix_allotments, read_table, plan_standard_mix
from tests.llm.corpus import documents, edge_case_rows, split_on_whitespace
from tests.results import get_physical_plan, plans_written, collect_rows

WEIGHTS = {"hot": 1, "small": 8, "middle": 3, None: 2, "unwanted": 0}
BUDGETS = [0.1, 0.5, 1.2, 9.0]


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    targets, active = dict.fromkeys(sizes, 0.0), {
        source for source in sizes if weights.get(source)
    }
    remaining = budget * sum(sizes.values())
    while active:
        total_weight = sum(weights[source] for source in active)
        targets |= {
            source: min(remaining * weights[source] / total_weight, 2 * sizes[source])
            for source in active
        }
        capped = {source for source in active if targets[source] == 2 * sizes[source]}
        remaining, active = remaining - sum(targets[source] for source in capped), (
            active - capped if capped else set()
        )
    return targets


def group_by_source(rows) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


@pytest.fixture(scope="module")
def mix(spark, table):
    rng = Random(4)
    sources = rng.choices([*WEIGHTS, "unlisted"], [12, 1, 5, 2, 1, 1], k=900)
    docs = table(
        [{"source": source, "text": "word " * rng.randrange(40)} for source in sources]
    )
    weights = spark.createDataFrame(
        [*WEIGHTS.items(), ("absent", 50)], "source string, weight int"
    )
    return plan_mix(Corpus(docs), weights, BUDGETS, bucket_bits=4)


@pytest.mark.parametrize("budget", range(len(BUDGETS)))
def test_per_source_sampling_matches_sort_based_reference(mix, budget):
    draws = dict(mix.sizes.select("id", "draw").collect())

    rows_by_source = group_by_source(mix.allotments(budget).collect())

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in reference_budget_allocation(
        sizes, WEIGHTS, BUDGETS[budget]
    ).items():
        full_passes, remaining = divmod(target, sizes[source])
        for row in sorted(rows_by_source[source], key=lambda row: draws[row.doc_id]):
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.taken == row.size * (full_passes + (2 * remaining >= row.size))
            remaining -= row.size


def test_larger_budget_yields_superset_of_smaller_budget(mix):
    mixes = [
        Counter(row.doc_id for row in mix.documents(budget).collect())
        for budget in range(len(BUDGETS))
    ]

    assert mixes[0] < mixes[1] < mixes[2] < mixes[3]
    assert mixes[2] == Counter(
        dict(mix.allotments(2).select("doc_id", "copies").collect())
    )


def test_mix_preserves_schema_without_sort_or_shuffle(mix):
    mixed = mix.documents()

    assert mixed.dtypes == mix.corpus.docs.dtypes
    assert "Sort" not in get_physical_plan(
        mixed
    ) and "hashpartitioning" not in get_physical_plan(mixed)


def test_weights_cycle_in_code_point_order_with_null_last(table):
    docs = table(
        [{"source": source, "text": ""} for source in (None, "é", "b", "B", "", "b")]
    )

    assert dict(assign_round_robin_weights(docs, (5, 2, 1)).collect()) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_allocation_across_many_skewed_sources_avoids_single_partition(
    without_broadcasts,
):
    without_broadcasts.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    without_broadcasts.conf.set("spark.sql.shuffle.partitions", "7")
    sizes = {f"host{i}": 5000 // i for i in range(1, 500)} | {None: 70}
    weights = {
        name: (5, 2, 1)[i % 3]
        for i, name in enumerate([*sorted(filter(None, sizes)), None])
    }
    docs = documents(
        without_broadcasts,
        [{"source": name, "text": "word " * size} for name, size in sizes.items()],
    )

    with plans_written() as plans:
        allocations = plan_standard_mix(docs).allotments()

    assert dict(allocations.select("source", "target").collect()) == pytest.approx(
        reference_budget_allocation(sizes, weights, 1.5)
    )
    assert not any(
        "SinglePartition" in plan for plan in [*plans, get_physical_plan(allocations)]
    )


def test_sample_meets_targets_regardless_of_partitioning(
    spark, without_broadcasts, sample
):
    allocations = mix_allotments(spark, sample)
    docs = read_table(without_broadcasts, sample, "documents")

    rows_by_source = group_by_source(allocations.collect())

    sizes = {
        name: sum(len(split_on_whitespace(row.text)) for row in rows)
        for name, rows in group_by_source(docs.collect()).items()
    }
    targets = reference_budget_allocation(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}, 1.5
    )
    for name, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(targets[name])
        assert (
            abs(sum(row.taken for row in rows) - targets[name])
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in rows)
    assert collect_rows(
        plan_standard_mix(docs.repartition(3)).allotments()
    ) == collect_rows(allocations)


def test_allocation_covers_edge_case_rows_and_treats_duplicates_identically(
    odd_documents, table
):
    docs = odd_documents.union(
        table([{"doc_id": 500, "source": "wordless", "text": None}])
    )

    rows = plan_standard_mix(docs).allotments().collect()

    assert Counter(row.size for row in rows) == Counter(
        [0, *(len(split_on_whitespace(row["text"])) for row in edge_case_rows())]
    )
    assert len({row for row in rows if row.doc_id == 100}) == 1
    assert (500, 0, 0, 0, 0, 0, "wordless") in rows


def test_supports_custom_size_column(table):
    docs = table([{"text": "a", "n_chars": size} for size in (None, -5, 30)])

    mix = plan_mix(
        Corpus(docs, size_column="n_chars"),
        assign_round_robin_weights(docs, [1]),
        [1.0],
    )

    assert collect_rows(mix.allotments(), "doc_id", "taken") == [
        (0, 0),
        (1, 0),
        (2, 30),
    ]


def test_empty_input_returns_empty_mix(table):
    mix = plan_standard_mix(table([]))

    assert mix.allotments().collect() == mix.documents().collect() == []
