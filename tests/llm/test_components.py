"""Connected components against a plain search, on chains, hubs and random links."""
import random

import pytest

from kestrel.llm.components import connected_components


def reachable_minimum(links):
    lowest = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


DRAW = random.Random(5)
SHAPES = {
    "none": [],
    "pair repeated both ways": [(4, 2), (2, 4), (4, 2)],
    "chain": [(i, i + 1) for i in range(60)],
    "shuffled chain": list(zip(*[iter([n for i in DRAW.sample(range(59), 59) for n in (i * 7 % 61, (i + 1) * 7 % 61)])] * 2)),
    "hub that is the largest": [(1000, i) for i in range(100)],
    "two stars with a bridge": [(i, 0) for i in range(2, 30)] + [(i, 1) for i in range(30, 60)] + [(29, 59)],
    "random": [(DRAW.randrange(-100, 100), DRAW.randrange(100, 300)) for _ in range(120)],
}


@pytest.mark.parametrize("shape", SHAPES)
def test_component_is_the_smallest_reachable_node(spark, shape):
    links = SHAPES[shape]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == reachable_minimum(links)
