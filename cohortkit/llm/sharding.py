"""Assignment of documents to shards of nearly equal size, copies kept together."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.session import new_work_dir

SHARDS = 16

# Texts are ordered by hash and grouped into this many ranges of it. Equal texts share a
# range, ranges are never cut, and the list of their sizes has this length for any input.
RANGES = 1 << 16


def capacity_cuts(sizes: list[int], shards: int) -> list[int]:
    """Cuts an ordered list of group sizes into contiguous shards, the largest one minimal.

    A binary search finds the smallest capacity with which filling shards one after another
    uses no more than ``shards`` of them. Within that capacity each cut is then made where
    the shard comes nearest to an even share of what is left. Returns the first group of
    every shard but the first.
    """
    total = [0, *accumulate(sizes)]

    def end(start: int, capacity: int) -> int:
        return bisect_right(total, total[start] + capacity) - 1

    def fits(start: int, capacity: int, left: int) -> bool:
        while left and start < len(sizes):
            start, left = end(start, capacity), left - 1
        return start >= len(sizes)

    low, high = max(sizes, default=0), total[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(0, middle, shards) else (middle + 1, high)
    cuts, start = [], 0
    for left in range(shards - 1, 0, -1):
        share = total[start] + (total[-1] - total[start]) / (left + 1)
        last = end(start, low)
        near = min(max(bisect_right(total, share) - 1, start), last)
        if near < last and total[near + 1] - share < share - total[near]:
            near += 1
        while not fits(near, low, left):
            near += 1
        cuts.append(near)
        start = near
    return cuts


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Puts every document into a shard so that shards hold nearly equal numbers of bytes.

    A document's size is that of its text in UTF-8 plus one; a null text counts as empty.
    Documents with equal texts always share a shard, so one that holds a large group of
    copies may exceed the others by that group. Sizes are summed per hash range, and only
    those sums (at most ``RANGES``) reach the driver, where ``capacity_cuts`` finds the
    borders. ``slot`` numbers a shard's rows from 0 without gaps: rows are numbered within
    small cells, over which a large group of copies is spread, and each cell starts where
    the one before ends. Returns ``doc_id, size, text_crc32, shard, slot``, one row per
    document row, repeated rows included.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    narrow_table = new_work_dir(docs.sparkSession, "shard-sizes")
    (docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"),
                 F.crc32(text.cast("binary")).alias("text_crc32"),
                 F.pmod(F.xxhash64(text), F.lit(RANGES)).cast("int").alias("range"))
     .write.parquet(narrow_table))
    rows = docs.sparkSession.read.parquet(narrow_table)

    sizes, counts = [0] * RANGES, [0] * RANGES
    for found in rows.groupBy("range").agg(F.sum("size"), F.count("*")).collect():
        sizes[found[0]], counts[found[0]] = found[1], found[2]
    shard = F.lit(0)
    for cut in capacity_cuts(sizes, shards):
        shard = shard + (F.col("range") >= cut).cast("int")

    # A range with far more rows than usual is spread over cells of the usual number.
    usual = max(1024, 4 * sum(counts) // RANGES)
    cells = [(k, 1 + count // usual) for k, count in enumerate(counts) if count >= usual]
    rows = rows.withColumns({"shard": shard, "cell": _cell(cells)})
    before = Window.partitionBy("shard").orderBy("range", "cell").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "range", "cell").agg(F.count("*").alias("rows"))
              .select("range", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first")))
    within = Window.partitionBy("range", "cell").orderBy("doc_id", "size", "text_crc32")
    # There are at most RANGES cells and a quarter more, so their starts fit any executor.
    return (rows.withColumn("place", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["range", "cell"])
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("first") + F.col("place")).cast("long").alias("slot")))


def _cell(cells: list[tuple[int, int]]) -> Column:
    if not cells:
        return F.lit(0)
    ranges = F.split(F.lit(",".join(str(k) for k, _ in cells)), ",").cast("array<int>")
    numbers = F.split(F.lit(",".join(str(n) for _, n in cells)), ",").cast("array<int>")
    place = F.array_position(ranges, F.col("range")).cast("int")
    spread = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.get(numbers, place - 1)).cast("int")
    return F.when(place > 0, spread).otherwise(0)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 16 shards of nearly equal size in bytes."""
    return (shard_documents(spark.read.parquet(f"{tables}/documents.parquet"))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
