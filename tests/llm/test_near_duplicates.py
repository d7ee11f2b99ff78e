"""Tests for near-duplicate detection against a brute-force pairwise reference."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from labtally.definitions import build_definition_sql
from labtally.llm.components import connected_components
from labtally.llm.minhash import MINHASH_DTYPE, MinHash
from labtally.llm.near_duplicates import (
    _build_unresolved_tiles,
    _find_unresolved_members,
    _prune_by_similarity_bound,
    drop_near_duplicates,
    near_duplicates,
)
from labtally.llm.queries import duplicate_groups
from labtally.sources.scratch import ScratchDir
from tests.llm.corpus import edge_case_rows, prose, split_on_whitespace
from tests.results import collect_rows, run_sql

TRIGRAM_MINHASH = MinHash(shingle_words=3, threshold=0.85)


def reference_shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_on_whitespace(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_templated_text(word_prefix: object, num_extra_words: int) -> str:
    """Build a text with 200 shared five-word shingles and ``num_extra_words`` additional shingles."""
    return " ".join(
        [
            *(f"common{i}" for i in range(204)),
            *(f"{word_prefix}-{i}" for i in range(num_extra_words)),
        ]
    )


@pytest.mark.parametrize(
    "block_shingles", [3000, 1 << 19], ids=["many tiles", "one tile"]
)
def test_groups_match_brute_force_near_similarity_threshold(table, block_shingles):
    rng, base_text = Random(1), prose(1, 150)
    variants = [
        apply_random_edits(base_text, rng.randint(2, 7), rng) for _ in range(60)
    ]
    texts = [
        *variants,
        *(apply_random_edits(text, 3, rng) for text in variants[:20]),
        *map(prose, range(2, 12)),
    ]
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t")]
    rng.shuffle(texts)
    shingles = [reference_shingles(text, 3) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])
    ]
    expected = reference_connected_components(range(len(texts)), edges)

    groups = near_duplicates(
        table(texts), TRIGRAM_MINHASH, block_shingles=block_shingles
    )

    assert sorted(groups.collect()) == [
        (i, len(shingles[i]), min_id, i == min_id) for i, min_id in expected.items()
    ]
    assert sum(size > 1 for size in Counter(expected.values()).values()) > 5


def test_pruning_preserves_matches_among_templated_documents(table):
    templated_texts = [make_templated_text(i, 31) for i in range(60)]
    at_threshold = [make_templated_text("short", 20), make_templated_text("long", 30)]
    near_duplicate = make_templated_text(7, 32)
    below_threshold = make_templated_text("longer", 31)

    groups = near_duplicates(
        table([*templated_texts, *at_threshold, near_duplicate, below_threshold]),
        block_shingles=3000,
    )

    assert groups.count() == 64
    assert collect_rows(groups.filter("NOT kept"), "doc_id", "component_id") == [
        (61, 60),
        (62, 7),
    ]


def test_pruning_keeps_only_candidates_that_could_match_another_component(spark):
    texts = [
        *(make_templated_text(i, 26) for i in range(40)),
        make_templated_text(7, 27),
        make_templated_text(8, 27),
    ]
    existing_components = {41: 8}
    rows = [
        (5, doc_id, existing_components.get(doc_id, doc_id), 1)
        for doc_id in range(len(texts))
    ]
    members = spark.createDataFrame(
        rows, "bucket long, id long, component long, weight long"
    ).coalesce(2)
    candidates = spark.createDataFrame(
        list(enumerate(texts)), "id long, text string"
    ).coalesce(2)

    with ScratchDir(spark, "test") as scratch:
        remaining = _prune_by_similarity_bound(
            members, candidates, MinHash(), scratch
        ).collect()

    assert sorted(row.id for row in remaining) == [7, 40]


def test_matches_pairs_at_threshold_but_not_below(table):
    first, second = ([f"{letter}{i}" for i in range(104)] for letter in "ab")
    texts = [
        first,
        first[:84],
        second,
        second[:83],
        ["too", "short"],
        ["TOO", "short"],
        ["too"],
        ["É"],
        ["é"],
    ]

    groups = near_duplicates(table([" ".join(words) for words in texts]))

    assert [row.component_id for row in sorted(groups.collect())] == [
        0,
        0,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
    ]


def test_sample_matches_sql_definition(spark, sample):
    groups = duplicate_groups(spark, sample)

    assert (groups.dtypes, collect_rows(groups)) == run_sql(
        sample, build_definition_sql("duplicate_groups")
    )


def test_edge_case_rows_have_no_matches(odd_documents):
    groups = near_duplicates(
        odd_documents.union(odd_documents.filter("doc_id IS NULL"))
    )

    expected = [
        (row.get("doc_id", i), len(reference_shingles(row["text"], 5)))
        for i, row in enumerate(edge_case_rows())
    ]
    assert Counter(groups.collect()) == Counter(
        (doc_id, size, doc_id, True) for doc_id, size in [*expected, (None, 76)]
    )


def test_deduplication_keeps_one_row_per_group_with_duplicate_ids(table):
    rows = [{"doc_id": 7, "text": prose(1)}] * 2 + [
        {"doc_id": doc_id, "text": prose(1)} for doc_id in (8, None)
    ]
    docs = table([*rows, {"doc_id": 9, "text": None}, {"doc_id": 10, "text": None}])

    deduplicated = drop_near_duplicates(docs)

    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [7, None, 9, 10]
    )


def test_empty_input_returns_no_groups(table):
    assert near_duplicates(table([])).collect() == []


def test_tiles_cover_each_unresolved_pair_once_and_skip_pairs_within_largest_component(
    spark,
):
    components = {node: 50 if node >= 10 else node // 2 for node in range(200)}
    rows = [(node, component, 1, 5) for node, component in components.items()]
    members = spark.createDataFrame(
        rows, "id long, component long, bucket long, weight long"
    )
    tiles = defaultdict(list)
    for entry in _build_unresolved_tiles(
        _find_unresolved_members(members, block_shingles=25), TRIGRAM_MINHASH
    ).collect():
        tiles[entry.row_block, entry.column_block].append(entry)

    pair_counts = Counter(
        pair
        for entries in tiles.values()
        for pair in {
            frozenset([a.id, b.id])
            for a in entries
            for b in entries
            if a.is_row and b.is_column and a != b
        }
    )

    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(components, 2) if min(pair) < 10
    )
    assert max(map(len, tiles.values())) < 25


def test_connected_components_handles_long_path_star_and_degenerate_edges(spark):
    path = Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(500, 600)),
        (700, 701),
        (701, 700),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    with ScratchDir(spark, "test") as scratch:
        edges_df = spark.createDataFrame(
            [*edges, (800, 800), (801, None)], "a long, b long"
        ).coalesce(2)
        actual = connected_components(edges_df, scratch).collect()

    assert sorted(actual) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )


def test_signature_agreement_approximates_jaccard_similarity():
    words = [f"w{i}" for i in range(9000)]
    texts = [
        " ".join(words[start + shift : start + shift + 150])
        for start in range(0, 8000, 200)
        for shift in (0, 50)
    ]

    serialized = MinHash(shingle_words=1).sketch(pa.array(texts))[-1].to_pylist()

    signatures = np.frombuffer(b"".join(serialized), MINHASH_DTYPE).reshape(
        len(texts), -1
    )
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_meets_false_negative_bound(threshold):
    minhash = MinHash(threshold=threshold)

    assert minhash.bands * minhash.band_width <= minhash.hashes
    assert (1 - threshold**minhash.band_width) ** minhash.bands <= minhash.miss_chance
