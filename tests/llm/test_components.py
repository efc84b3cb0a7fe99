"""Connected components against a plain search, on random links, a chain and a large star."""

import random

from perilstack.llm.components import connected_components


def least_reachable(links):
    least = {n: n for pair in links for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(180)]
    links += [(1000 + i, 1001 + i) for i in range(40)]  # a chain
    links += [(2500, 2000 + i) for i in range(900)] + [(-7, 2899), (2899, -7)]  # a star, with a smaller node at its rim
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    want = least_reachable([pair for pair in links if pair[0] != pair[1]])
    rows = found.collect()
    assert len(rows) == len(want) and {r["node"]: r["component"] for r in rows} == want


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
