"""Counts of repeated rows."""

from cohortkit.plans import quality


def test_rows_are_dealt_out_before_they_are_grouped(spark):
    rows = [("a", 0.0, [1]), ("a", -0.0, [1]), ("a", None, [1]), ("a", None, [1]), (None, 1.0, None), (None, 1.0, None),
            ("a", 0.0, [2])]
    table = spark.createDataFrame(rows, "name string, level double, numbers array<int>")
    report = quality.duplicate_rows({"t": table, "levels": table.select("level")})
    assert sorted(map(tuple, report.collect())) == [("levels", 7, 3, 4), ("t", 7, 4, 3)]
    plan = quality.duplicate_rows({"t": table})._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("Exchange") > plan.rindex("Aggregate")


def test_rows_that_read_alike_are_distinct(spark):
    rows = [("ab", "c", 1, 2), ("a", "bc", 1, 2), ("abc", "", 1, 2), ("abc", None, 1, 2), (None, "abc", 1, 2), ("", "abc", 1, 2),
            ("1,1", ";", 1, 2), ("1", ",1;", 1, 2), ("-", None, None, 12), (None, "-", 12, None), (None, None, None, None)]
    table = spark.createDataFrame(rows + rows[3:5] + rows[-1:], "a string, b string, m int, n bigint")
    assert [tuple(r) for r in quality.duplicate_rows({"t": table}).collect()] == [("t", 14, 11, 3)]


def test_equal_numbers_and_other_types(spark):
    table = spark.sql("""SELECT * FROM VALUES
        (double('NaN'), float(0), timestamp'2020-01-01 00:00:00.000001', array('a', null), true, 1.0BD),
        (double('NaN'), float(-0.0D), timestamp'2020-01-01 00:00:00.000001', array('a', null), true, 1.0BD),
        (double('NaN'), float(0), timestamp'2020-01-01 00:00:00.000002', array('a', null), true, 1.0BD),
        (null, float(0), timestamp'2020-01-01 00:00:00.000001', array('a', null), true, 1.0BD),
        (1e300D, float(0), timestamp'2020-01-01 00:00:00.000001', array(null, 'a'), true, 1.0BD),
        (1e300D, float(0), timestamp'2020-01-01 00:00:00.000001', array('a', null), true, 1.0BD)
        AS t(level, small, at, names, sure, price)""")
    tables = {"t": table, "none": table.where("false"), "names": table.select("names")}
    assert sorted(map(tuple, quality.duplicate_rows(tables).collect())) == [
        ("names", 6, 2, 4), ("none", 0, 0, 0), ("t", 6, 5, 1)]


def test_a_wide_row_is_shuffled_as_a_digest(spark):
    table = spark.createDataFrame([("a", "b", 1, 0.5)], "effects string, path string, line_no bigint, level double")
    plan = quality.duplicate_rows({"t": table})._jdf.queryExecution().optimizedPlan().toString()
    dealt = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert dealt.count(" AS ") == 1 and "__digest" in dealt
