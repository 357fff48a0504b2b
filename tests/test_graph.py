from marketflow.operators.graph import connected_components


def test_long_chain_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 600)]
    rows = [*chain, (3, 2), (2, 3), (7, 7), (None, 1), (9, None)]
    edges = spark.createDataFrame(rows, "a long, b long")
    got = {r.node: (r.component, r["size"]) for r in connected_components(edges, "a", "b").collect()}
    assert got == {i: (100, 501) for i in range(100, 601)} | {2: (2, 2), 3: (2, 2), 7: (7, 1)}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_no_table_is_gathered_for_a_broadcast(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    groups = connected_components(edges, "a", "b")
    groups.collect()
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
