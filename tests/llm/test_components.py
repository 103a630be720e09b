"""Connected components of made-up links, with and without nodes that hold most of them."""

import random

import pytest

from tapline.llm import near_dedup


def plain_components(links):
    lowest = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    return lowest


@pytest.mark.parametrize("busy", [1, 4, 1000])
def test_components_equal_plain_search(spark, monkeypatch, busy):
    monkeypatch.setattr(near_dedup, "BUSY", busy)
    rng = random.Random(busy)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(150)] + [(500, k) for k in range(501, 700)] + [(k, 999) for k in range(650, 720)]
    links = [(a, b) for a, b in links if a != b]
    found = near_dedup.connected_components(spark.createDataFrame(links + links[:20], "a bigint, b bigint")).collect()
    assert len(found) == len({r.node for r in found}) and {r.node: r.component for r in found} == plain_components(links)


def test_no_links(spark):
    assert near_dedup.connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
