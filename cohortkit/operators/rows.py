"""Row-level operators: first/last row per key, upsert, unions by header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key (nulls equal to nulls): the row with the least ``order`` tuple.

    Returns ``columns``, by default all; others are not shuffled unless they give the order.

    Written as a grouped ``min_by`` rather than a ranking window so that Spark
    combines rows map-side before the shuffle; a hot key (one sample holding a
    large share of all rows) is reduced in every task instead of landing whole
    in one sort.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct().select(*columns)
    picked = F.min_by(F.struct(*[F.col(c) for c in rest]),
                      F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(picked.alias("__row")).select(*keys, "__row.*").select(*columns)


def ranked(df: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Adds each row's place within its group by ``order``, from 1, however large a group is.

    Rows are dealt out by ranges of (group, order) and sorted there, so a group may span many
    tasks. A row's place is its place within its task plus the group's rows in earlier ranges.
    The ranges are written to the checkpoint folder, since both steps need the same ones.
    """
    place = F.monotonically_increasing_id()
    dealt = (df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
             .select("*", F.spark_partition_id().alias("__range"), place.alias("__place")).checkpoint())
    counts = dealt.groupBy(group, "__range").agg(F.min("__place").alias("__first"), F.count("*").alias("__rows"))
    # One row per group and range.
    before = Window.partitionBy(group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "__range", (F.coalesce(F.sum("__rows").over(before), F.lit(0))
                                              - F.col("__first") + 1).alias("__start"))
    return (dealt.join(starts, [group, "__range"])
            .select(*df.columns, (F.col("__start") + F.col("__place")).cast("int").alias(name)))


def last_value(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str],
               alias: str | None = None) -> DataFrame:
    """The ``value`` of the last row per key by ``order``, even when that value is null."""
    v = F.max_by(F.col(value), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(v.alias(alias or value))


def upsert(new: DataFrame, old: DataFrame, key: str, parts: int | None = None) -> DataFrame:
    """All ``new`` rows plus the ``old`` rows whose key equals no key of ``new``.

    Whole rows are replaced; old rows with a null key are kept since null never
    equals a key.

    With ``parts``, ``old`` has a further column ``part`` of whole numbers from 0 to below it, and
    is already dealt out by key and part. Its rows then stay where they are: the keys, which are
    far narrower, are repeated for each part and brought to them.
    """
    new_keys = new.select(F.col(key).alias("__k")).where(F.col("__k").isNotNull()).distinct()
    same = F.col(key) == F.col("__k")
    if parts:
        new_keys = new_keys.select("__k", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("__p"))
        same = same & (F.col("part") == F.col("__p"))
    survivors = old.join(new_keys, same, "left_anti")
    return new.unionByName(survivors.select(*new.columns))


def union_fill(dfs: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; columns missing from an input are null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def any_null(cols: Sequence[str]) -> Column:
    """True when any of the columns is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def union_strict(dfs: Sequence[DataFrame]) -> tuple[DataFrame | None, list[int]]:
    """Bag union of inputs whose column names equal the first input's, in the same order.

    Returns the union and the indexes of the inputs skipped for a different header.
    Only schemas are compared, so nothing is read to decide.
    """
    if not dfs:
        return None, []
    reference = dfs[0].columns
    kept, rejected = dfs[0], []
    for i, df in enumerate(dfs[1:], start=1):
        if df.columns == reference:
            kept = kept.unionByName(df)
        else:
            rejected.append(i)
    return kept, rejected


def union_positional(a: DataFrame, b: DataFrame) -> DataFrame:
    """Bag union by position; ``b``'s columns take ``a``'s names."""
    return a.union(b.toDF(*a.columns))


def slice_rows(df: DataFrame, order: Sequence[str], offset: int = 0,
               limit: int | None = None) -> DataFrame:
    """Rows ``offset`` to ``offset + limit`` in ``order`` (for example skipping leading rows)."""
    out = df.orderBy(*order)
    if offset:
        out = out.offset(offset)
    if limit is not None:
        out = out.limit(limit)
    return out


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Casts columns, giving null where a value does not convert."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})
