"""Connected components against a walk over random links."""

import random

import pytest

from rollframe.operators.components import connected_components


def _roots(links):
    near = {}
    for one, other in links:
        near.setdefault(one, set()).add(other)
        near.setdefault(other, set()).add(one)
    roots = {}
    for start in sorted(near):
        waiting = [] if start in roots else [start]
        while waiting:
            node = waiting.pop()
            if node not in roots:
                roots[node] = start
                waiting.extend(near[node])
    return {node: root for node, root in roots.items() if node != root}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_links(spark, seed):
    chance = random.Random(seed)
    links = [(chance.randint(0, 300), chance.randint(0, 300)) for _ in range(220)]
    found = connected_components(spark.createDataFrame(links, "one long, other long")).collect()
    assert len(found) == len({row.id for row in found})
    assert {row.id: row.root for row in found} == _roots(links)


def test_long_chains_and_text_nodes(spark):
    names = [f"{number:04}" for number in range(200)]
    random.Random(3).shuffle(names)
    links = [*zip(names, names[1:]), ("x", "y"), ("y", "x"), ("z", "z"), (None, "x"), ("y", None)]
    found = connected_components(spark.createDataFrame(links, "driver string, cab string")).collect()
    assert {row.id: row.root for row in found} == {**{name: "0000" for name in names if name != "0000"}, "y": "x"}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "one long, other long")).count() == 0
