"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from cohortkit.sources.tables import STUDY_TABLES


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*STUDY_TABLES, "text_lines", "vcf_records", "lift_blocks"]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def bag(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _match_within_tolerance(only_got: Counter, only_expected: Counter) -> bool:
    """Pairs rows that differ only in floating-point rounding."""
    left = list(only_expected.elements())
    for row in only_got.elements():
        for i, other in enumerate(left):
            if _close(row, other):
                del left[i]
                break
        else:
            return False
    return not left


def assert_same_rows(spark_df, tables_dir: str, sql: str):
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = spark_df.collect()
    g, e = bag(got), bag(expected)
    if g != e and _match_within_tolerance(g - e, e - g):
        return
    if g != e:
        missing = list((e - g).items())[:5]
        extra = list((g - e).items())[:5]
        raise AssertionError(
            f"rows differ: spark={len(got)} duckdb={len(expected)}\n"
            f"only in duckdb: {missing}\nonly in spark: {extra}")
