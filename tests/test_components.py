from __future__ import annotations

from listing_analytics.functions.components import connected_components


def test_long_chain_star_and_loops(spark):
    chain = [(i, i + 1) for i in range(100)]
    star = [(200, 200 + i) for i in range(1, 50)]
    edges = spark.createDataFrame(chain + star + [(300, 300), (400, None)], "a long, b long")
    labels = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert labels == {i: 0 for i in range(101)} | {200 + i: 200 for i in range(50)}
