"""Delimited text output built as lines on the executors.

Spark's CSV writer quotes, trims and writes doubles as ``1.0E-4``; study files
need bare fields and a chosen null token. So every row is formatted into one
line with native expressions and written with the text writer. Header lines
and body lines are one DataFrame ordered by (section, header position, order
key): the global sort is a parallel range partitioning, and the part files, read
in name order, form the file. ``single_file`` funnels the sorted rows through one
writer task when a consumer needs exactly one file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def field_text(df: DataFrame, name: str, trim_text: bool = False) -> Column:
    """Text of one field: numbers without a trailing ``.0``, arrays comma-joined.

    With ``trim_text`` white space (tabs included) at the ends of text fields is removed.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if trim_text and isinstance(dtype, T.StringType):
        return F.regexp_replace(c, r"^\s+|\s+$", "")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.regexp_replace(c.cast("string"), r"\.0$", "")
    if isinstance(dtype, T.ArrayType):
        return F.array_join(c.cast("array<string>"), ",")
    return c.cast("string")


def row_lines(df: DataFrame, columns: Sequence[str], sep: str = "\t", null: str = "") -> Column:
    """One delimited line per row; a field holding the separator or a newline fails the job."""
    fields = [field_text(df, c) for c in columns]
    bad = F.lit(False)
    for f in fields:
        bad = bad | F.coalesce(f.contains(sep) | f.contains("\n") | f.contains("\r"), F.lit(False))
    line = F.concat_ws(sep, *[F.coalesce(f, F.lit(null)) for f in fields])
    return F.when(bad, F.raise_error(F.lit("a field contains the separator or a line break"))) \
        .otherwise(line)


def header_frame(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    """Constant header lines as (position, value) rows."""
    return spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "pos int, value string")


def write_lines(header: DataFrame | None, body: DataFrame, path: str,
                single_file: bool = False, line: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Writes header rows, then body rows ordered by ``ord``, as text under ``path``.

    Returns the number of lines, counted while they are written.
    ``header`` has (pos, value); ``body`` has ``value`` and an orderable ``ord``. With ``line``,
    ``body`` has other columns instead of ``value``, from which ``line`` adds it after sorting.
    Without ``ord`` the rows keep the order in which they come.
    """
    line = line or (lambda rows: rows)
    ordered = "ord" in body.columns
    if header is None:
        out = line(body.orderBy("ord") if ordered else body).select("value")
    else:
        head = header.select(F.lit(0).alias("section"), "pos", F.col("value").alias("head"))
        rest = body.select(F.lit(1).alias("section"), "*")
        rows = head.unionByName(rest, allowMissingColumns=True)
        out = line(rows.orderBy("section", "pos", "ord") if ordered else rows).select(
            F.when(F.col("section") == 0, F.col("head")).otherwise(F.col("value")).alias("value"))
    if single_file:
        out = out.coalesce(1)
    written = Observation()
    out.observe(written, F.count(F.lit(1)).alias("lines")).write.text(path)
    return written.get["lines"]


def write_delimited(df: DataFrame, path: str, columns: Sequence[str] | None = None,
                    header: Sequence[str] | None = None, sep: str = "\t", null: str = "",
                    order: Sequence[str] | None = None, single_file: bool = False,
                    trim_text: bool = False) -> int:
    """Writes ``df`` as delimited lines, after optional header lines, sorted by ``order``.

    By default rows are sorted by all columns; an empty ``order`` leaves them as they come,
    without a shuffle. Returns the number of lines.
    A separator or line break inside a field fails the job; ``trim_text`` first
    removes white space at the ends of text fields (padded lab names, for example).
    """
    columns = list(columns or df.columns)
    order = list(columns if order is None else order)
    names = [f"__t{i}" for i in range(len(columns))]
    place = {c: f"ord.__o{i}" for i, c in enumerate(order)}
    others = [c for c in columns if c not in place]
    place |= {c: f"__c{i}" for i, c in enumerate(others)}
    # Each field is sorted and shuffled once, as it is; lines are made from sorted rows.
    key = [F.struct(*[F.col(c).alias(place[c][4:]) for c in order]).alias("ord")] if order else []
    body = df.select(*key, *[F.col(c).alias(place[c]) for c in others])

    def line(rows: DataFrame) -> DataFrame:
        kept = [c for c in ("section", "head") if c in rows.columns]
        fields = rows.select(*kept, *[F.col(place[c]).alias(name) for c, name in zip(columns, names)])
        # Field texts are made once in their own projection; the line and the check
        # for separators inside fields then read them instead of rebuilding them.
        texts = fields.select(*kept, *[field_text(fields, name, trim_text).alias(name) for name in names])
        return texts.select(*kept, row_lines(texts, names, sep, null).alias("value"))

    head = header_frame(df.sparkSession, header) if header else None
    return write_lines(head, body, path, single_file, line)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Writes a short constant text (a descriptor) as one file through the Hadoop file system."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.create(hpath, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
