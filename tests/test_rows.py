"""Row operators on small rows with null keys, repeats and ties."""

from cohortkit.operators.rows import first_per_key, last_value, upsert
from support import bag


def test_first_per_key_treats_null_keys_as_equal(spark):
    df = spark.createDataFrame([
        (None, "b.maf", 3, "x"), (None, "a.maf", 9, "y"), ("k", "a.maf", 5, "z"), ("k", "a.maf", 4, "w"),
    ], "key string, path string, line_no long, v string")
    got = bag(first_per_key(df, ["key"], ["path", "line_no"]).collect())
    assert got == bag([(None, "a.maf", 9, "y"), ("k", "a.maf", 4, "w")])


def test_last_value_keeps_a_null_last_value(spark):
    df = spark.createDataFrame([("G", "S", "a", 2, 1.0), ("G", "S", "a", 3, None), ("G", "T", "a", 2, 5.0)],
                               "gene string, sample string, path string, line_no long, value double")
    got = bag(last_value(df, ["gene", "sample"], "value", ["path", "line_no"]).collect())
    assert got == bag([("G", "S", None), ("G", "T", 5.0)])


def test_upsert_replaces_whole_rows_and_keeps_null_keys(spark):
    new = spark.createDataFrame([("S1", "new")], "sample_id string, v string")
    old = spark.createDataFrame([("S1", "old"), ("S1", "old"), ("S2", "old"), (None, "old")],
                                "sample_id string, v string")
    got = bag(upsert(new, old, "sample_id").collect())
    assert got == bag([("S1", "new"), ("S2", "old"), (None, "old")])
    again = bag(upsert(new, upsert(new, old, "sample_id"), "sample_id").collect())
    assert again == got


def test_upsert_of_rows_dealt_out_in_parts(spark):
    new = spark.createDataFrame([("S1", "new"), (None, "new")], "sample_id string, v string")
    old = spark.createDataFrame([("S1", "old", 0), ("S1", "old", 2), ("S2", "old", 1), (None, "old", 2), (None, "old", 2)],
                                "sample_id string, v string, part int")
    got = upsert(new, old, "sample_id", parts=3)
    assert got.columns == new.columns
    assert bag(got.collect()) == bag(upsert(new, old.drop("part"), "sample_id").collect())
