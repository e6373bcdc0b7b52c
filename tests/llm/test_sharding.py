import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from martwright.llm.flow import FlowNetwork
from martwright.llm.sharding import Shards, plan_transfers
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, random_text
from tests.support import collect_sorted


def test_min_cost_flow_finds_optimal_assignment():
    rng = random.Random(0)
    for _ in range(40):
        costs = [[rng.randrange(9) for _ in range(5)] for _ in range(5)]
        network, edges = FlowNetwork(), []
        for i in range(5):
            network.connect("source", i, 1)
            network.connect(~i, "sink", 1)
            edges += [network.connect(i, ~j, 1, costs[i][j]) for j in range(5)]
        network.send("source", "sink")
        min_cost = min(
            sum(costs[i][j] for i, j in enumerate(p)) for p in permutations(range(5))
        )
        assert (sum(e.flow for e in edges), sum(e.flow * e.cost for e in edges)) == (
            5,
            min_cost,
        )


def test_transfer_plan_minimises_total_and_cross_zone_bytes():
    rng = random.Random(1)
    for _ in range(100):
        old, new = (
            Counter(rng.choices(range(rng.randint(1, 9)), k=200)) for _ in range(2)
        )
        sizes, capacities = (
            [counts[s] for s in range(max(counts) + 1)] for counts in (old, new)
        )
        plan = plan_transfers(sizes, capacities, lambda shard: shard % 3)
        transfers = [
            (src, dst, n) for src, routes in plan.items() for dst, n in routes.items()
        ]
        assert {shard: routes.total() for shard, routes in plan.items()} == old
        assert sum(plan.values(), Counter()) == new
        assert sum(n for src, dst, n in transfers if src != dst) == (old - new).total()
        old_zones, new_zones = (
            Counter(s % 3 for s in counts.elements()) for counts in (old, new)
        )
        assert (
            sum(n for src, dst, n in transfers if (src - dst) % 3)
            == (old_zones - new_zones).total()
        )


def test_transfer_plan_scales_to_thousands_of_shards():
    plan = plan_transfers([6] * 5000, [5] * 6000)
    assert sum(routes[shard] for shard, routes in plan.items()) == 25_000
    with pytest.raises(ValueError):
        plan_transfers([6], [5])


def test_resharding_balances_skewed_data_and_preserves_rows(spark, tmp_path):
    texts = [random_text(n % 700, 30) for n in range(1400)] + [
        (7, random_text("hot", 30))
    ] * 700
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS[:-1], (None, "no id")])
    old = Shards.write(docs, 3, f"{tmp_path}/old")
    new = old.reshard(5, f"{tmp_path}/new one")
    sizes = new.sizes()
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)

    df = Shards.open(spark, f"{tmp_path}/new one").read()
    assert collect_sorted(df.drop("shard", "slot")) == collect_sorted(docs)
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for shard, slot, text in collect_sorted(df, "shard", "slot", "text"):
        slots_by_shard[shard].append(slot)
        shards_by_text[text].add(shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        random_text("hot", 30)
    ]

    old_shard_by_text = dict(collect_sorted(old.read(), "text", "shard"))
    moved_bytes = sum(
        len(t or "") + 1
        for t, s in collect_sorted(df, "text", "shard")
        if old_shard_by_text[t] != s
    )
    assert moved_bytes <= 1.02 * sum(
        max(size - sum(sizes) / 5, 0) for size in old.sizes()
    )


def test_receive_only_shards_reuse_existing_files(spark, tmp_path):
    old = Shards.write(
        documents(spark, [random_text(n, 20) for n in range(600)]), 4, f"{tmp_path}/old"
    )
    new = old.reshard([2, 1], f"{tmp_path}/new")
    assert all(set(before) < set(after) for before, after in zip(old.files, new.files))
    assert new.sizes() == pytest.approx(
        [sum(old.sizes()) * n / 3 for n in (2, 1)], rel=0.01
    )


@pytest.mark.parametrize("texts", [[], [LONG_TEXT, None]])
def test_handles_empty_input_and_rows_exceeding_shard_size(spark, tmp_path, texts):
    docs = documents(spark, texts).withColumnsRenamed({"part": "shard", "key": "slot"})
    new = Shards.write(docs, 2, f"{tmp_path}/old").reshard(4, f"{tmp_path}/new")
    assert collect_sorted(new.read(), "doc_id", "text") == list(enumerate(texts))
