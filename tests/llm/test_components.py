"""Connected components against a plain search, with pieces far smaller than the graph."""

import random

from tallyhall.llm import components as module


def expected(links):
    around = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(around):
        todo = [] if start in out else [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo += around[node]
    return {(n, c) for n, c in out.items() if n != c}


def test_chains_stars_and_random_links(spark):
    r = random.Random(5)
    chain = r.sample(range(1000), 400)
    links = list(zip(chain, chain[1:], strict=False)) + [(2000, 2000 + i) for i in range(1, 300)]
    links += [(r.randrange(3000, 3400), r.randrange(3000, 3400)) for _ in range(180)] + [(7, None), (None, 8), (5000, 5000), (2000, 2001)]
    found = module.components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()
    assert {tuple(x) for x in found} == expected(links) and len(found) == len(expected(links))


def test_links_of_one_piece_become_stars():
    import pyarrow as pa

    links = [(5, 4), (4, 3), (9, 8), (3, 1), (9, 2)]
    table = pa.table({"node": [a for a, _ in links], "component": [b for _, b in links]})
    (batch,) = module._stars(table)
    assert {(x["node"], x["component"]) for x in batch.to_pylist()} == {(5, 1), (4, 1), (3, 1), (9, 2), (8, 2)}


def test_no_links(spark):
    assert module.components(spark.createDataFrame([], "a long, b long")).count() == 0
