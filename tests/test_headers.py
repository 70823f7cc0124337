"""Header checks and the header census on a made-up file inventory."""

from pyspark.sql import functions as F

from cohortkit.sources.lab_files import header_census, header_checked


def _files(spark):
    # Made-up inventory: b.csv is header-only, c.csv has reordered names, and lab Y
    # has files but none with rows.
    return spark.createDataFrame([
        ("/x/a.csv", "X", "structural", ["g1", "g2"]),
        ("/x/b.csv", "X", "structural", ["g1", "g2"]),
        ("/x/c.csv", "X", "structural", ["g2", "g1"]),
        ("/y/d.csv", "Y", "structural", ["g1"]),
        ("/z/e.csv", "Z", "structural", None),
    ], "path string, lab string, kind string, header array<string>")


def test_header_checked_per_lab(spark):
    rows = spark.createDataFrame([("/x/c.csv",), ("/x/a.csv",), ("/z/e.csv",)], "path string")
    got = {r.path: (r.accepted, r.rejected)
           for r in header_checked(_files(spark), rows, ["lab"]).collect()}
    assert got == {"/x/a.csv": (True, False), "/x/b.csv": (True, False),
                   "/x/c.csv": (False, True), "/y/d.csv": (False, False),
                   "/z/e.csv": (False, False)}


def test_header_census_orders_by_first_appearance(spark):
    files = _files(spark).union(spark.createDataFrame(
        [("/w/f.csv", "W", "maf", ["A", "B", "A"])], "path string, lab string, kind string, header array<string>"))
    got = sorted((r.kind, r.position, r.column_name, r.files) for r in header_census(files).collect())
    assert got == [("maf", 1, "A", 1), ("maf", 2, "B", 1),
                   ("structural", 1, "g1", 4), ("structural", 2, "g2", 3)]
    assert header_census(files.where(F.col("header").isNull())).count() == 0
