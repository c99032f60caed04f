"""Supplier lists derived from the curated tables."""

from procurelens import queries
from procurelens.plans.scorecard import lists_from_curated
from tests.conftest import tables_dir

DIMS = "Practice string, Category string, Subcategory string, Region string, Country string"


def test_lists_keep_each_combination_once_and_unchanged(spark):
    place = ("P", "C", "S", "R", None)
    spend = spark.createDataFrame([("Acme", *place), ("Acme", *place), (None, *place)],
                                  f"Supplier_Name_Normalized string, {DIMS}")
    orders = spark.createDataFrame([("acme ltd", "Acme", *place), ("", "", *place)],
                                   f"Supplier_Name_Original string, Supplier_Name_Normalized string, {DIMS}")
    sourcing = spark.createDataFrame([("Acme", *place)], f"Supplier_Name string, {DIMS}".replace(
        "Subcategory", "Sub_Category"))
    lists = lists_from_curated(spend, sourcing, orders, orders.limit(0))
    assert lists.columns[:2] == ["list_name", "Supplier_Name"]
    found = [tuple(row) for row in lists.collect()]
    assert len(found) == 5
    assert set(found) == {("Spend", "Acme", *place), ("Spend", None, *place), ("P2PPO", "acme ltd", *place),
                          ("P2PPO", "", *place), ("S2C", "Acme", *place)}


def test_written_lists_hold_one_copy_after_a_rerun(spark):
    root = tables_dir("sf0.001")
    first = queries.build_supplier_lists(spark, root).count()
    again = queries.build_supplier_lists(spark, root)
    assert again.count() == first == again.distinct().count() > 0
