"""Feature synthesis over the caller's own entities."""

import datetime as dt

import pytest

from whalewatch.operators.entity_graph import EntityGraph, Relationship, synthesize_features
from whalewatch.operators.synthesis import Entity
from whalewatch.queries.graphs import customer_order_features, customer_order_matrix

DAY = dt.datetime(2020, 1, 4)  # a Saturday


def family(spark, visits, pets=((1, 7.0), (2, float("nan")))):
    owners = spark.createDataFrame([(1, "x"), (2, "x"), (3, "y")], "owner long, town string")
    towns = spark.createDataFrame([("x", 5.0), ("y", 6.0)], "town string, area double")
    pets = spark.createDataFrame([(i, *p) for i, p in enumerate(pets)], "pet long, owner long, weight double")
    visits = spark.createDataFrame(visits, "visit long, owner long, at timestamp_ntz, fee double")
    return EntityGraph(
        [Entity("towns", towns, "town"), Entity("owners", owners, "owner"), Entity("pets", pets, "pet"), Entity("visits", visits, "visit")],
        [Relationship("owners", "town", "towns"), Relationship("pets", "owner", "owners"), Relationship("visits", "owner", "owners")],
    )


ONLY = {
    "n": "COUNT(visits)", "fee": "SUM(visits.fee)", "pets": "COUNT(pets)", "weight": "MEAN(pets.weight)",
    "weekend": "PERCENT_TRUE(visits.WEEKEND(at))", "town_visits": "towns.COUNT(owners.visits)", "town_fee": "towns.MEAN(owners.visits.fee)",
    "area": "towns.area",
}


def test_siblings_do_not_multiply_each_other(spark):
    visits = [(1, 1, DAY, 2.0), (2, 1, DAY + dt.timedelta(days=3), 4.0), (3, 2, None, None), (4, 99, DAY, 1.0)]
    matrix, definitions = synthesize_features(family(spark, visits), "owners", 2, only=ONLY)
    assert [f.name for f in definitions] == list(ONLY.values())
    rows = {r["owner"]: tuple(r)[1:] for r in matrix.collect()}
    assert rows == {
        1: (2, 6.0, 1, 7.0, 0.5, 3, 3.0, 5.0),
        2: (1, 0.0, 1, None, 0.0, 3, 3.0, 5.0),
        3: (0, 0.0, 0, None, None, 0, None, 6.0),
    }
    more = family(spark, visits, pets=[(1, 7.0)] * 5 + [(2, None)])
    again = {r["owner"]: r for r in synthesize_features(more, "owners", 2, only=ONLY)[0].collect()}
    assert again[1]["pets"] == 5 and [again[1][c] for c in ("n", "fee", "weekend")] == [2, 6.0, 0.5]


def test_all_features_of_a_depth_and_unknown_ones(spark):
    graph = family(spark, [(1, 1, DAY, 2.0)])
    matrix, definitions = synthesize_features(graph, "owners", 2, ("COUNT", "MAX"), ())
    names = {f.name for f in definitions}
    assert {"COUNT(pets)", "MAX(visits.fee)", "towns.area", "towns.COUNT(owners)", "towns.MAX(owners.pets.weight)"} <= names
    assert not any("towns.owners" in n or "MEAN" in n or "(owners.towns" in n for n in names)
    assert len(matrix.columns) == len(names) + 1 and matrix.count() == 3
    with pytest.raises(ValueError):
        synthesize_features(graph, "owners", 1, only={"a": "towns.COUNT(owners)"})


def test_lines_are_orders_times_lines_per_order(spark, sf01):
    for r in customer_order_features(spark, sf01).collect():
        assert r["n_lines"] == pytest.approx(r["n_orders"] * r["mean_lines"])


def test_repeated_and_orphaned_order_lines(spark):
    customer = spark.createDataFrame([(1,), (2,)], "c_custkey long")
    orders = spark.createDataFrame(
        [(10, 1, 5.0, DAY, "A"), (11, 1, float("nan"), None, "a"), (12, 9, 1.0, DAY, "B")],
        "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string")
    lines = spark.createDataFrame([(10, 3.0, DAY)] * 2 + [(10, None, None), (77, 9.0, DAY)], "l_orderkey long, l_quantity double, l_shipdate timestamp_ntz")
    rows = {r["c_custkey"]: tuple(r)[1:] for r in customer_order_matrix(customer, orders, lines)[0].collect()}
    assert rows == {1: (2, 5.0, 5.0, 2, 0.5, 3, 1.5, 6.0, pytest.approx(2 / 3)), 2: (0, 0.0, 0.0, 0, 0.0, 0, 0.0, 0.0, 0.0)}
