"""Links between close fingerprints: crowded groups, odd limits, and the choice of bit blocks."""

import random
from itertools import combinations

import pytest

from roomair.llm import simhash
from roomair.llm.components import connected_components


def crowd_of_fingerprints() -> list[int]:
    """Made-up fingerprints: variants around a few centres, chains between them, and strangers."""
    draw = random.Random(5)
    found = {0, -1}
    for _ in range(4):
        centre = draw.getrandbits(64)
        for _ in range(90):
            found.add(simhash._signed(centre ^ sum(1 << i for i in draw.sample(range(64), draw.randrange(7)))))
    found |= {simhash._signed(draw.getrandbits(64)) for _ in range(60)}
    return sorted(found)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def components(values: list[int], most_bits: int) -> dict[int, int]:
    group = {v: v for v in values}
    links = [(a, b) for a, b in combinations(values, 2) if distance(a, b) <= most_bits]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != group[b]
            group[a] = group[b] = least
    return group


@pytest.mark.parametrize("most_bits", [3, 4])
def test_crowded_keys_connect_the_same_fingerprints(spark, most_bits):
    values = crowd_of_fingerprints()
    classes = spark.createDataFrame([(v,) for v in values], "bits long")
    expected = components(values, most_bits)
    assert len(set(expected.values())) > 60
    for crowd in (1, simhash.CROWD):
        links = [tuple(r) for r in simhash.close_links(classes, most_bits, crowd=crowd).collect()]
        assert links and all(0 < distance(a, b) <= most_bits for a, b in links)
        linked = {r.node: r.component for r in connected_components(
            spark.createDataFrame(links, "a long, b long")).collect()}
        assert {v: linked.get(v, v) for v in values} == expected
    pairs = {(a, b) for a, b in combinations(values, 2) if distance(a, b) <= most_bits}
    assert set(links) == pairs  # without a crowd, every pair is linked


def test_every_number_of_blocks_brings_close_fingerprints_together():
    draw = random.Random(6)
    for blocks in range(6, 11):
        masks = simhash.agreeing_blocks(blocks)
        for _ in range(200):
            difference = sum(1 << i for i in draw.sample(range(64), 4))
            assert any(mask % 2**64 & difference == 0 for mask in masks)


def test_strangers_per_fingerprint_stay_few_as_the_table_grows():
    for rows in (10**3, 10**5, 10**7, 10**9, 10**11):
        masks = simhash.agreeing_blocks(simhash.blocks_for(rows))
        strangers = sum(rows / 2 ** (mask % 2**64).bit_count() for mask in masks)
        assert strangers < 10 * len(masks) * 2
