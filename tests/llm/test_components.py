"""Connected components against a plain search."""

import random

import pytest

from auditlens.llm.components import connected_components


@pytest.mark.parametrize("seed", range(2))
def test_equals_plain_search(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(80), draw.randrange(80)) for _ in range(45)] + [(k, k + 1) for k in range(100, 130)]
    links += [(200, k) for k in range(201, 230)] + [(300, 300), (5, 6), (5, 6)]
    reach = {node: {node} for pair in links for node in pair}
    for _ in links:
        for a, b in links:
            if reach[a] is not reach[b]:
                reach[a] |= reach[b]
                for node in reach[a]:
                    reach[node] = reach[a]
    table = spark.createDataFrame(links + [(None, 1), (2, None)], "a long, b long")
    found = {row.node: row.component for row in connected_components(table).collect()}
    expected = {node: min(group) for node, group in reach.items() if len(group) > 1}
    assert {**found, **{root: root for root in found.values()}} == expected


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
