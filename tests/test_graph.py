import random

from boxstar.operators.graph import components, connected_components


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_a_long_chain_a_star_and_random_links_match_union_find(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(1000, 1300)]
    edges += [(2000, i) for i in range(2001, 2200)]
    edges += [(rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)]
    edges = [(a, b) for a, b in edges if a != b]
    odd = [(7, 7), (None, 5), (6, None), edges[0]]
    df = spark.createDataFrame(edges + odd, "x long, y long")
    got = {r["id"]: r["component_id"] for r in connected_components(df).collect()}
    assert got == _expected(edges)


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).collect() == []


def test_nodes_meet_through_a_chain_of_hubs(spark):
    links = [(n, h) for h in range(120) for n in (h, h + 1)]
    nodes = spark.createDataFrame([(n,) for n in [*range(121), 500]], "node long")
    rows = components(nodes, spark.createDataFrame(links, "node long, hub long"), "node", "hub").collect()
    assert {(r["component_id"], r["size"]) for r in rows} == {(0, 121), (500, 1)}
