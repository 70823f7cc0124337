"""Moving positions between genome builds through aligned blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Width of the position bins that turn the range condition into an equi-join.
BIN_SIZE = 1_000_000


def lift_positions(variants: DataFrame, blocks: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """Adds the place of (chromosome, start_position, end_position) in the target build.

    A block covers ``block_start <= position < block_end``. A row maps when its start and end
    lie in one block; with several such blocks the one that starts first is used. On a ``-``
    block positions count backwards from the block's end, and start and end swap. Rows that
    do not map, those without a position among them, get nulls. Blocks are gathered per
    chromosome and bin, so each row meets one array of blocks in one join and comes out once.
    Adds ``lifted_chromosome, lifted_start, lifted_end, lifted_strand``.
    """
    bins = F.sequence(F.floor(F.col("block_start") / bin_size),
                      F.floor((F.col("block_end") - 1) / bin_size))
    block = F.struct("block_start", "block_end", "target_chromosome", "target_start", "strand")
    gathered = (blocks.where("block_start < block_end")
                .select(F.col("chromosome").alias("__chromosome"), F.explode(bins).alias("__bin"),
                        block.alias("__block"))
                .groupBy("__chromosome", "__bin")
                .agg(F.array_sort(F.collect_set("__block")).alias("__blocks")))
    start, end = F.col("start_position"), F.col("end_position")
    joined = variants.join(gathered, (F.col("chromosome") == F.col("__chromosome"))
                           & (F.floor(start / bin_size) == F.col("__bin")), "left")
    hit = F.get(F.filter("__blocks", lambda b: (b["block_start"] <= F.least(start, end))
                         & (F.greatest(start, end) < b["block_end"])
                         & end.isNotNull()), F.lit(0))

    def moved(position: Column) -> Column:
        return F.col("__hit.target_start") + F.when(
            F.col("__hit.strand") == "-", F.col("__hit.block_end") - 1 - position).otherwise(
            position - F.col("__hit.block_start"))

    return joined.withColumn("__hit", hit).select(
        *variants.columns, F.col("__hit.target_chromosome").alias("lifted_chromosome"),
        F.least(moved(start), moved(end)).alias("lifted_start"),
        F.greatest(moved(start), moved(end)).alias("lifted_end"),
        F.col("__hit.strand").alias("lifted_strand"))


def _in_blocks(places: DataFrame, blocks: DataFrame, chromosome: str, position: str, first: str,
               bin_size: int) -> DataFrame:
    """Each place with every block of its ``chromosome`` whose range from column ``first`` holds it."""
    bins = F.sequence(F.floor(F.col(first) / bin_size),
                      F.floor((F.col(first) + F.col("length") - 1) / bin_size))
    offset = F.col(position) - F.col(first)
    return (places.withColumn("bin", F.floor(F.col(position) / bin_size))
            .join(blocks.withColumn("bin", F.explode(bins)), [chromosome, "bin"])
            .where((offset >= 0) & (offset < F.col("length"))).drop("bin", "length"))


def round_trip_errors(positions: DataFrame, blocks: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """Positions that do not return when lifted to the target build and back.

    Every block that covers a distinct (chromosome, position) lifts it, and every block whose
    target range holds the lifted position takes it back. Each way back that ends elsewhere
    gives one row, which names both blocks, so blocks that disagree show up. Positions without
    a block, or null, give none. Returns ``chromosome, position, block_start,
    lifted_chromosome, lifted_position, back_chromosome, back_block_start, back_position``.
    """
    length = F.col("block_end") - F.col("block_start")
    blocks = blocks.where("block_start < block_end").distinct()
    there = blocks.select("chromosome", "block_start", length.alias("length"), "target_chromosome",
                          "target_start", "strand", (F.col("block_end") - 1).alias("last"))
    back = blocks.select(
        F.col("target_chromosome").alias("lifted_chromosome"), F.col("target_start").alias("back_target"),
        length.alias("length"), F.col("chromosome").alias("back_chromosome"),
        F.col("block_start").alias("back_block_start"), F.col("block_end").alias("back_end"),
        F.col("strand").alias("back_strand"))
    lifted = _in_blocks(positions.distinct(), there, "chromosome", "position", "block_start", bin_size).select(
        "chromosome", "position", "block_start", F.col("target_chromosome").alias("lifted_chromosome"),
        (F.col("target_start") + F.when(F.col("strand") == "-", F.col("last") - F.col("position"))
         .otherwise(F.col("position") - F.col("block_start"))).alias("lifted_position"))
    moved = F.col("lifted_position") - F.col("back_target")
    end = F.when(F.col("back_strand") == "-", F.col("back_end") - 1 - moved).otherwise(
        F.col("back_block_start") + moved)
    return (_in_blocks(lifted, back, "lifted_chromosome", "lifted_position", "back_target", bin_size)
            .select("chromosome", "position", "block_start", "lifted_chromosome", "lifted_position",
                    "back_chromosome", "back_block_start", end.alias("back_position"))
            .where("back_chromosome <> chromosome or back_position <> position"))


ROUND_TRIP_ERRORS_SQL = """
WITH positions AS (
  SELECT regexp_replace(chromosome, '^chr', '') AS chromosome, start_position AS position
  FROM maf_rows WHERE ncbi_build = 'GRCh37'
  UNION SELECT regexp_replace(chrom, '^chr', ''), pos FROM vcf_records),
blocks AS (SELECT DISTINCT *, target_start + block_end - block_start AS target_end FROM lift_blocks),
lifted AS (
  SELECT p.*, block_start, target_chromosome AS lifted_chromosome, target_start
    + CASE WHEN strand = '-' THEN block_end - 1 - position ELSE position - block_start END AS lifted_position
  FROM positions p JOIN blocks b ON p.chromosome = b.chromosome
    AND position >= block_start AND position < block_end),
back AS (
  SELECT l.chromosome, l.position, l.block_start, lifted_chromosome, lifted_position,
    b.chromosome AS back_chromosome, b.block_start AS back_block_start,
    CASE WHEN strand = '-' THEN block_end - 1 - (lifted_position - target_start)
         ELSE b.block_start + lifted_position - target_start END AS back_position
  FROM lifted l JOIN blocks b ON lifted_chromosome = target_chromosome
    AND lifted_position >= target_start AND lifted_position < target_end)
SELECT * FROM back WHERE back_chromosome <> chromosome OR back_position <> position
"""
