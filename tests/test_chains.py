"""Tests for remake chains against a reference traversal of parent links."""

from random import Random

from labtally.plans.details.cases import remake_chains
from tests.results import collect_by_key
from tests.tables import master_case


def walk_to_root(parents: dict[str, str], case: str) -> tuple:
    node, depth = case, 0
    while node in parents and depth <= len(parents):
        node, depth = parents[node], depth + 1
    return (
        (case, parents[case], None, None, True)
        if node in parents
        else (case, parents[case], node, depth, False)
    )


def test_handles_long_chains_cycles_and_high_fan_out(without_broadcasts, sources):
    rng = Random(3)
    parents = {
        **{f"chain{i}": f"chain{i - 1}" for i in range(1, 130)},
        **{f"ring{i}": f"ring{(i + 1) % 7}" for i in range(7)},
        **{f"tail{i}": f"tail{i + 1}" for i in range(20)},
        **{f"star{i}": "chain64" for i in range(150)},
        **{f"tangle{i}": f"tangle{rng.randrange(110)}" for i in range(100)},
        "tail20": "ring0",
        "self": "self",
    }
    data_dir = sources(
        cases=[
            master_case(case=f" {case}", remake_of=f"{parent} ")
            for case, parent in parents.items()
        ]
    )

    chains = collect_by_key(remake_chains(without_broadcasts, data_dir), "case_number")

    assert chains == {case: walk_to_root(parents, case) for case in parents}
