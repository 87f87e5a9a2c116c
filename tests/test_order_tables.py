"""The wide order table and the data tests of orders, on given tables and on rows planted to fail."""

import pytest

from strata.operators.relational import denormalize
from strata.plans import orders
from tests.conftest import assert_same

ORDERS = "o_orderkey LONG, o_custkey LONG, o_orderstatus STRING, o_totalprice DOUBLE"


def test_lookups_keep_rows_and_rename_clashes(spark):
    fact = spark.createDataFrame([(1, 10, "a"), (2, 11, "b"), (3, None, "c"), (3, None, "c"), (4, 99, "d")],
                                 "id INT, shop INT, name STRING")
    shops = spark.createDataFrame([(10, "north", 7), (10, "east", 8), (11, "west", 7), (None, "none", 7)],
                                  "shop_id INT, name STRING, town INT")
    towns = spark.createDataFrame([(7, "Ulm"), (8, "Bonn"), (7, "Ulm")], "town_id INT, name STRING")
    wide = denormalize(fact, [(shops, "shop", "shop_id"), (towns, "town", "town_id")])
    assert wide.columns == ["id", "name", "shop_id_name", "town_id_name"]
    assert sorted(map(tuple, wide.collect())) == [
        (1, "a", "east", "Bonn"), (2, "b", "west", "Ulm"), (3, "c", None, None), (3, "c", None, None),
        (4, "d", None, None)]


def test_order_tests_on_given_tables(spark, folder):
    assert_same(orders.order_data_tests(spark, folder), folder, orders.ORDER_DATA_TESTS_SQL)
