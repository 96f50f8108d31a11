import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lectern.operators.ranking import last_per_group, ordered_scan, top_k
from tests.comparing import collect_sorted_rows


@pytest.fixture
def rows(spark, as_on_a_cluster):
    rng = random.Random(3)
    groups = ["hot"] * 6 + [None] * 3 + ["a", "b", ""]
    values = [
        (rng.choice(groups), n, rng.choice([None, -2, 0, 7])) for n in range(1500)
    ]
    rng.shuffle(values)
    return spark.createDataFrame(values, "group string, place int, value int")


@pytest.mark.parametrize("keys", [["group"], []])
def test_ordered_scan_matches_window_functions(rows, keys):
    window = Window.partitionBy(*keys).orderBy("place")
    expected = rows.select(
        "*",
        F.row_number().over(window),
        F.sum(F.coalesce("value", F.lit(0))).over(window),
        F.lag("value").over(window),
    )
    running_sums = {"number": F.lit(1), "total": F.col("value")}
    actual = ordered_scan(
        rows, keys, ["place"], running_sums, previous={"before": F.col("value")}
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_for_small_and_large_k(rows, k):
    ranked = top_k(rows.withColumn("all", F.lit(1)), ["all"], [F.desc("place")], k)
    assert collect_sorted_rows(ranked.select("position", "place")) == [
        (n + 1, 1499 - n) for n in range(k)
    ]


def test_top_k_applies_partial_group_limit_before_shuffle(rows, capsys):
    top_k(rows, ["group"], ["place"], 3).explain()
    assert "row_number(), 3, Partial" in capsys.readouterr().out


def test_last_per_group_orders_nulls_first(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", ""), ("b", None)], "key string, value string"
    )
    assert collect_sorted_rows(last_per_group(df, ["key"], ["value"])) == [
        ("a", ""),
        ("b", None),
    ]
