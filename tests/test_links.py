"""Test hierarchies, entity resolution, fuzzy name matching and basket analysis against brute-force results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from martwright.errors import DataQualityError
from martwright.operators import identity
from martwright.operators.baskets import pair_affinity
from martwright.operators.hierarchy import build_hierarchy_bridge, trace_roots
from martwright.plans.ownership.hierarchy import ownership_bridge
from martwright.storage.warehouse import Warehouse
from tests.comparison import query_duckdb, assert_same_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def test_trace_roots_distinguishes_cycle_from_long_tail_of_ascending_ids(table):
    tail = list(range(150))
    cycle = list(range(1000, 1016))
    edges = table("child int, parent int", list(pairwise([*tail, *cycle, cycle[0]])))
    expected = [
        (node, "on_cycle" if node in cycle else "under_cycle", 1000, None)
        for node in tail + cycle
    ]
    assert_same_rows(trace_roots(edges, "child", "parent"), expected)


def test_ownership_bridge_reports_excluded_accounts(spark, awkward_sources, tmp_path):
    included = (
        ownership_bridge(spark, awkward_sources, str(tmp_path))
        .select("descendant_id")
        .distinct()
    )
    excluded = (
        Warehouse(spark, str(tmp_path)).read("cyclic_ownership").select("account_id")
    )
    assert not excluded.isEmpty()
    assert_same_rows(
        included.union(excluded),
        query_duckdb(awkward_sources, "SELECT account_id FROM account_owners"),
    )


def test_hierarchy_bridge_raises_when_max_depth_is_exceeded(table):
    edges = table("child int, parent int", [(1, None), (2, 1), (3, 2)])
    with pytest.raises(DataQualityError, match="2 levels deep"):
        build_hierarchy_bridge(edges, "child", "parent", max_depth=1)


def test_connected_components_converges_on_long_chains(table):
    node_ids = random.Random(0).sample(range(300), 300)
    chains = [node_ids[:200], node_ids[200:], list(range(500, 600)), [700, 701]]
    edges = table(
        "a int, b int",
        [edge for chain in chains for edge in pairwise(chain)] + [(900, 900)],
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(identity.connected_components(edges, "a", "b"), expected)


@pytest.mark.parametrize(
    "crowded", [2, 1000], ids=["refining crowded signatures", "in one pass"]
)
def test_fuzzy_name_pairs_match_brute_force(table, monkeypatch, crowded):
    monkeypatch.setattr(identity, "_CROWDED", crowded)
    monkeypatch.setattr(identity, "_CHUNK", 2)
    rng = random.Random(0)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos]
                + rng.choice(["", "a", "b", "\U0001f600"])
                + name[pos + rng.randrange(2) :]
            )
        return name

    # These business names are synthetic test data.
    base_names = ["a", "abab", "bobstools", "annsboatsandbaits", "abbeyboatsandbaits"]
    records = [
        (n, rng.choice(["x", "x", "y", None]), add_typos(rng.choice(base_names)))
        for n in range(250)
    ]
    expected = [
        (record_id, other_id, distance)
        for (record_id, city, name), (other_id, other_city, other_name) in combinations(
            records, 2
        )
        if city
        and city == other_city
        and name
        and other_name
        and (distance := edit_distance(name, other_name)) <= 2
    ]
    pairs = identity.find_pairs_within_two_edits(
        table("id int, city string, name string", records), "id", "city", "name"
    )
    assert_same_rows(pairs, expected)


@pytest.mark.parametrize(("min_baskets", "large_basket"), [(3, 4), (3, 1000), (1, 4)])
def test_basket_pair_counts_match_brute_force(table, min_baskets, large_basket):
    rng = random.Random(0)
    baskets = [
        rng.sample(range(30), size)
        for size in (30, 25, 25, 12, 9, 5, *[4, 3, 2, 1] * 8)
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    basket_items = table(
        "basket int, item int",
        [(n, item) for n, items in enumerate(baskets) for item in items * 2],
    )
    pairs = pair_affinity(basket_items, "basket", "item", min_baskets, large_basket)
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_same_rows(pairs.select("item", "other_item", "pair_baskets"), expected)
