"""Germline variants of the cohort's normals: mixed-up files, and how common each variant is."""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import strip_chr
from cohortkit.plans.manifests import CONTRAST_MANIFEST_SQL, VCF_PAIRED_MANIFEST_SQL
from cohortkit.plans.variants import shared_bases

# Files with at least this percentage of their variants in common belong to one person.
SAME_PERSON = 80


def germline_files(paired: DataFrame, contrasts: DataFrame) -> DataFrame:
    """Germline VCFs with the normal sample that the manifests name: distinct ``path, normal``."""
    return (paired.where("vcftype = 'germline'").select(F.col("filename").alias("path"), "normal")
            .unionAll(contrasts.select("germline", "normal_id")).dropna().distinct())


def likeness_keys(sets: DataFrame, percent: int) -> DataFrame:
    """Keys of which any two alike sets have one in common: ``set, key``.

    ``sets`` holds ``set, variants``, variants as 64-bit hashes. Alike sets differ in a limited
    number of variants. Dealt into enough groups by their hashes, some group has two differences
    at most, and of its eight parts the other six are equal. So a key names a group and six of
    its parts with all that they hold. Strangers seldom agree in that many variants, however
    common each of them is, and a set has keys in proportion to its size.
    """
    share = percent / 100
    # Sizes of alike sets are at most one level apart; they meet on the higher level.
    step = max(-math.log(share), 0.01) * (1 + 1e-9)
    levels = F.floor(F.log(F.size("variants")) / step)
    differences = F.exp((F.col("level") + 1) * step) * (2.000001 * (1 - share) / (1 + share))
    # A zero in each group, so that groups without variants have keys too.
    dealt = F.concat(F.transform("variants", lambda v: F.struct(F.pmod(v, "groups").alias("group"), v.alias("variant"))),
                     F.transform(F.sequence(F.lit(0), F.col("groups") - 1),
                                 lambda g: F.struct(g.alias("group"), F.lit(0).cast("bigint").alias("variant"))))
    part = F.shiftrightunsigned("variant", 61)
    parts = [F.col(f"part{i}") for i in range(8)]
    groups = (sets.select("set", "variants", F.explode(F.array(levels, levels + 1)).alias("level"))
              .withColumn("groups", F.floor(differences / 3) + 1)
              .select("set", "level", F.inline(dealt))
              .groupBy("set", "level", "group")
              .agg(*[F.coalesce(F.bit_xor(F.when(part == i, F.col("variant"))), F.lit(0)).alias(f"part{i}")
                     for i in range(8)])
              .withColumn("whole", reduce(Column.bitwiseXOR, parts)))
    keys = [F.xxhash64("level", "group", F.lit(8 * i + j), F.col("whole").bitwiseXOR(parts[i]).bitwiseXOR(parts[j]))
            for i, j in combinations(range(8), 2)]
    return groups.select("set", F.explode(F.array(*keys)).alias("key"))


def identity_conflicts(records: DataFrame, files: DataFrame, percent: int = SAME_PERSON) -> DataFrame:
    """Pairs of germline files whose variants contradict their normals' names.

    Files of two normals with at least ``percent`` of their variants in common are reported
    as ``same_person``, files of one normal with fewer as ``different_person``. Files with equal
    variants are compared as one set, and only sets that share one of their ``likeness_keys`` or
    a normal are compared. Variants and sets go by 64-bit hashes.
    Returns ``path_a, path_b, normal_a, normal_b, conflict, shared, similarity``.
    """
    fields = [strip_chr("chrom"), *map(F.col, ("pos", "ref", "alt"))]
    variant = F.xxhash64(*[c for field in fields for c in (field, field.isNull())])
    own = (records.join(files.select("path").distinct(), "path", "left_semi")
           .groupBy("path").agg(F.sort_array(F.collect_set(variant)).alias("variants")))
    held = files.join(own, "path").select(
        "path", "normal", F.xxhash64("variants").alias("set"), F.size("variants").alias("size"), "variants").checkpoint()
    sets = held.groupBy("set").agg(F.first("variants").alias("variants"))

    def pairs(rows: DataFrame, key: str) -> DataFrame:
        return (rows.alias("a").join(rows.alias("b"), key).where("a.set < b.set")
                .select(F.col("a.set").alias("set_a"), F.col("b.set").alias("set_b")))

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"{c}_{name}") for c in rows.columns])

    candidates = pairs(likeness_keys(sets, percent), "key").unionAll(
        pairs(held.select("normal", "set").distinct(), "normal")).distinct()
    compared = candidates.join(side(sets, "a"), "set_a").join(side(sets, "b"), "set_b").select(
        "set_a", "set_b", F.size(F.array_intersect("variants_a", "variants_b")).cast("bigint").alias("shared"),
        (F.size("variants_a") + F.size("variants_b")).alias("sizes"))
    either = F.col("sizes") - F.col("shared")
    alike = F.col("shared") * 100 >= either * percent
    # Each pair of sets both ways, as its files may stand in either order.
    turned = F.inline(F.array(F.struct("set_a", "set_b"), F.struct(F.col("set_b").alias("set_a"), F.col("set_a").alias("set_b"))))
    both = compared.select(turned, "shared", (F.col("shared") / either).alias("similarity"), alike.alias("alike"))
    equal = held.select(F.col("set").alias("set_a"), F.col("set").alias("set_b"), F.col("size").cast("bigint").alias("shared"),
                        F.lit(1.0).alias("similarity"), F.lit(True).alias("alike")).distinct()
    names = held.select("path", "normal", "set")
    first = both.unionAll(equal).join(side(names, "a"), "set_a")
    found = (first.where("alike").join(side(names, "b"), "set_b").where("normal_a <> normal_b").unionByName(
        first.where("not alike").join(side(names, "b").withColumn("normal_a", F.col("normal_b")), ["set_b", "normal_a"])))
    return found.where("path_a < path_b").select(
        "path_a", "path_b", "normal_a", "normal_b",
        F.when(F.col("alike"), "same_person").otherwise("different_person").alias("conflict"), "shared", "similarity")


def variant_frequencies(records: DataFrame, files: DataFrame) -> DataFrame:
    """How many of the cohort's normals carry each germline variant.

    A normal carries an alternate allele if the genotype of any sample column in any of its
    files has the allele's number: inherited variants show in tumor columns too. Alleles lose
    the bases they share, first at the start, then at the end; ``-`` stands for none left.
    Alternates that are no bases, or equal the reference, don't count. Returns ``chromosome,
    position, reference_allele, alternate_allele, carriers, frequency``.
    """
    rows = records.select("path", "chrom", "pos", "ref", "alt", "format", "samples").join(files, "path")
    place = F.array_position(F.split("format", ":"), F.lit("GT")).cast("int")
    calls = F.transform("samples", lambda s: F.split(F.get(F.split(s, ":"), F.col("gt") - 1), r"[/|]"))
    alleles = (rows.withColumn("gt", place).where("gt > 0")
               .select("normal", strip_chr("chrom").alias("chromosome"), "pos", F.upper("ref").alias("ref"),
                       F.flatten(F.array_compact(calls)).alias("numbers"),
                       F.posexplode(F.split(F.upper("alt"), ",")).alias("allele", "alt"))
               .where(F.array_contains("numbers", (F.col("allele") + 1).cast("string"))
                      & F.col("alt").rlike("^[ACGT]+$") & (F.col("alt") != F.col("ref")))
               .select("normal", "chromosome", "pos", "ref", "alt").distinct())
    ref, alt = F.col("ref"), F.col("alt")
    cut = alleles.withColumn("start", shared_bases(ref, alt, F.left)).withColumns(
        {name: F.expr(f"substring({name}, start + 1)") for name in ("ref", "alt")})
    cut = cut.withColumn("end", shared_bases(ref, alt, F.right)).withColumns(
        {name: F.expr(f"left({name}, length({name}) - end)") for name in ("ref", "alt")})
    normals = (files.join(records.select("path").distinct(), "path", "left_semi")
               .select(F.count_distinct("normal")).scalar())
    return (cut.select("normal", "chromosome",
                       (F.col("pos") + F.col("start") - (ref == "").cast("int")).alias("position"),
                       F.when(ref == "", "-").otherwise(ref).alias("reference_allele"),
                       F.when(alt == "", "-").otherwise(alt).alias("alternate_allele")).distinct()
            .groupBy("chromosome", "position", "reference_allele", "alternate_allele")
            .agg(F.count("*").alias("carriers")).withColumn("frequency", F.col("carriers") / normals))


# DuckDB statement of the conflicts: every pair of files, compared in full.
GERMLINE_IDENTITY_CONFLICTS_SQL = f"""
WITH files AS (
  SELECT filename AS path, normal FROM ({VCF_PAIRED_MANIFEST_SQL}) WHERE vcftype = 'germline' AND normal IS NOT NULL
  UNION SELECT germline, normal_id FROM ({CONTRAST_MANIFEST_SQL}) WHERE germline IS NOT NULL AND normal_id IS NOT NULL),
sets AS (
  SELECT path, list(DISTINCT [regexp_replace(chrom, '^chr', ''), pos::VARCHAR, ref, alt]) AS v
  FROM vcf_records WHERE path IN (SELECT path FROM files) GROUP BY path),
pairs AS (
  SELECT a.path AS path_a, b.path AS path_b, len(list_intersect(a.v, b.v)) AS shared, len(a.v) + len(b.v) AS sizes
  FROM sets a JOIN sets b ON a.path < b.path),
found AS (
  SELECT path_a, path_b, a.normal AS normal_a, b.normal AS normal_b, shared, shared / (sizes - shared) AS similarity
  FROM pairs JOIN files a ON a.path = path_a JOIN files b ON b.path = path_b)
SELECT path_a, path_b, normal_a, normal_b,
       CASE WHEN normal_a = normal_b THEN 'different_person' ELSE 'same_person' END AS conflict, shared, similarity
FROM found WHERE (normal_a = normal_b) <> (similarity >= 0.8)
"""
