"""Connected components against a plain union of sets."""

import random

import pytest

from cellwise.operators.clusters import connected_components


def smallest_reachable(nodes, edges):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def shuffled_path(n):
    order = list(range(n))
    random.Random(5).shuffle(order)
    return list(zip(order, order[1:]))


CASES = {
    "path": (range(60), shuffled_path(60)),
    "random": (range(-50, 150), [(random.Random(i).randrange(-50, 150), random.Random(-i - 1).randrange(-50, 150)) for i in range(120)]),
    "hub": (range(80), [(79, i) for i in range(40, 79)] + [(3, 79), (3, 3), (5, 4), (4, 5)]),
    "no edges": (range(3), []),
}


@pytest.mark.parametrize("case", CASES)
def test_components_are_named_by_their_smallest_node(spark, case):
    nodes, edges = CASES[case]
    ids = spark.createDataFrame([(n,) for n in nodes], "id long")
    links = spark.createDataFrame([*edges, *edges[:5], (None, 1)], "src long, dst long")
    got = connected_components(ids, links).collect()
    assert len(got) == len(nodes)
    assert {r.id: r.component for r in got} == smallest_reachable(nodes, edges)
