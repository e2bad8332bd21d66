import pytest
from pyspark.sql import functions as F

from moodtick.operators import incremental, quality


def test_null_counts_fail_on_one_null(spark):
    df = spark.createDataFrame([(1, "a", []), (2, None, None)], "k int, s string, xs array<int>")
    got = {r["column_name"]: (r["nulls"], r["failed"]) for r in quality.null_counts(df, "t").collect()}
    assert got == {"k": (0, False), "s": (1, True), "xs": (1, True)}


def test_row_count_gate_raises_on_empty(spark):
    empty = spark.createDataFrame([], "k int")
    report = quality.check_row_counts({"empty": empty, "full": spark.range(3)})
    with pytest.raises(quality.QualityError):
        quality.require(report)


def test_contract_counts_length_rule_in_code_points(spark):
    df = spark.createDataFrame([("MATIC",), ("BTC",), (None,), ("ÄÖÜÉ",)], "symbol string")
    got = {r["rule"]: r["violations"]
           for r in quality.check_contract(df, "market", ["symbol"], {"symbol": 4}).collect()}
    assert got == {"not_null:symbol": 1, "max_length_4:symbol": 1}


def test_key_difference_keeps_batch_repeats(spark):
    final = spark.createDataFrame([("1",), (None,)], "id string")
    staged = spark.createDataFrame([("1",), ("2",), ("2",)], "id string")
    assert sorted(r["id"] for r in incremental.new_rows(staged, final, "id").collect()) == ["2", "2"]


def test_duplicates_and_orphans(spark):
    child = spark.createDataFrame([("a",), ("a",), ("z",)], "k string")
    parent = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    assert quality.duplicate_keys(parent, ["k"]).first()["duplicates"] == 1
    assert quality.orphan_keys(child, parent, "k").first()["orphans"] == 1
    assert quality.orphan_keys(child.union(child), parent, "k", distinct=True).first()["orphans"] == 1


def test_violated_rules_per_row(spark):
    df = spark.createDataFrame([(None, "x"), ("a", None), ("a", "b")], "a string, b string")
    got = [r[0] for r in df.select(quality.violated_rules(["a", "b"])).collect()]
    assert got == [["not_null:a"], ["not_null:b"], []]
