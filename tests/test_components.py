import random

from wardhouse.operators.components import connected_components, linked_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_link = {}
    for n, k in edges:
        find(n)
        if k in by_link:
            a, b = find(n), find(by_link[k])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_link[k] = n
    return {n: min(m for m in parent if find(m) == find(n)) for n in parent}


def test_long_chain_and_random_graph(spark):
    chain = [(f"n{i:03d}", f"k{i}") for i in range(30)] + [(f"n{i + 1:03d}", f"k{i}") for i in range(30)]
    rnd = random.Random(1)
    extra = [(f"m{rnd.randrange(60):02d}", f"z{rnd.randrange(40)}") for _ in range(80)]
    edges = chain + extra
    df = spark.createDataFrame(edges, "node string, link string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_chain_of_a_thousand_ids_is_one_cluster(spark):
    links = [(i, i + 1) for i in range(1000)] + [(5000, 5001), (7, 7), (None, 3)]
    found = {r.node: r.component for r in linked_components(
        spark.createDataFrame(links, "src long, dst long")).collect()}
    assert found == {**{i: 0 for i in range(1001)}, 5000: 5000, 5001: 5000}


def test_no_links_give_no_components(spark):
    assert linked_components(spark.createDataFrame([], "src long, dst long")).count() == 0
