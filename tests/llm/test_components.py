"""Connected components against a plain search, on graphs with chains, hubs, loops and repeats."""

from __future__ import annotations

import random

from rebuy.llm.components import connected_components

SCHEMA = "a long, b long"


def smallest_reachable(edges: list[tuple[int, int]]) -> dict[int, int]:
    component = {n: n for a, b in edges if a != b for n in (a, b)}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(component.get(a, a), component.get(b, b))
            for n in (a, b):
                if n in component and component[n] != low:
                    component[n], changed = low, True
    return component


def test_components_equal_a_plain_search(spark):
    pick = random.Random(5)
    chain = [(i, i + 1) for i in range(-20, 20)]
    hub = [(500, i) for i in range(400, 600)]
    loose = [(pick.randrange(1000, 1200), pick.randrange(1000, 1200)) for _ in range(90)]
    edges = [*chain, *hub, *loose, *hub[:5], (7, 7), (9000, 9000)]
    pick.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, SCHEMA)).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == smallest_reachable(edges)


def test_known_components_stay_and_no_edges_give_none(spark):
    stars = [(1, 1), (2, 1), (3, 1), (8, 7)]
    found = connected_components(spark.createDataFrame(stars, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)}
    assert connected_components(spark.createDataFrame([], SCHEMA)).count() == 0
