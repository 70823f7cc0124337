"""Statistics over the cohort's genes: survival, joint mutation, and copy number against expression.

Genes are handled all at once, never in a loop. Each measure is split into sums that Spark can
build per gene from narrow rows, so no gene meets the whole cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.plans.mutations import NONSYNONYMOUS_CLASSES, SOMATIC_SUFFIX, checked_merge_sql

# A gene is frequently mutated if at least one sample in this many has a mutation in it.
FREQUENT_IN = 10

# A variance below this share of its first term is a rounding error of zero.
LEAST_VARIANCE = 1e-9


def altered_genes(merged: DataFrame) -> DataFrame:
    """Distinct known genes with a non-synonymous mutation, per sample: ``hugo_symbol, sample_id``."""
    gene = F.col("hugo_symbol")
    return (merged.where(F.col("variant_classification").isin(NONSYNONYMOUS_CLASSES)
                         & gene.isNotNull() & (gene != "Unknown"))
            .select(gene, F.col("tumor_sample_barcode").alias("sample_id")).distinct())


def gene_survival(merged: DataFrame, samples: DataFrame, exports: DataFrame) -> DataFrame:
    """Log-rank test of each gene's altered patients against all others.

    At every time of a death, the altered share of the patients at risk gives the deaths to be
    expected among them. Summed over the times up to a patient's own, these terms become
    running totals of the whole cohort, so an altered patient adds one number, read at the
    patient's time, instead of taking part at every death. The variance has a term in the
    square of the altered patients at risk; that one comes from their running count per gene.

    Times and vital status are each patient's greatest ``os_months`` and whether any export says
    ``DECEASED``. ``chi_square`` is null if nothing can vary. Returns ``hugo_symbol, altered,
    deaths, expected, chi_square``.
    """
    registry = samples.select("sample_id", "patient_id").dropna().distinct()
    months = F.when(~F.isnan("os_months"), F.col("os_months"))
    status = exports.groupBy("patient_id").agg(
        F.max(months).alias("time"), F.coalesce(F.bool_or(F.col("os_status") == "DECEASED"), F.lit(False))
        .cast("int").alias("died")).where("time is not null")
    sequenced = merged.select(F.col("tumor_sample_barcode").alias("sample_id")).distinct()
    patients = status.join(registry.join(sequenced, "sample_id", "left_semi"), "patient_id", "left_semi")

    # One row per distinct survival time, so these windows stay short for any number of patients.
    later = Window.orderBy(F.desc("time"))
    until = Window.orderBy("time")
    at_risk, deaths = F.col("at_risk"), F.col("deaths")
    spread = F.when(at_risk > 1, deaths * (at_risk - deaths) / (at_risk - 1)).otherwise(0.0)
    curve = (patients.groupBy("time").agg(F.count("*").alias("own"), F.sum("died").alias("deaths"))
             .withColumn("at_risk", F.sum("own").over(later).cast("double"))
             .select("time", F.sum(deaths / at_risk).over(until).alias("hazard"),
                     F.sum(spread / at_risk).over(until).alias("linear"),
                     F.sum(spread / at_risk / at_risk).over(until).alias("square")))

    altered = (altered_genes(merged).join(registry, "sample_id").select("hugo_symbol", "patient_id").distinct()
               .join(patients, "patient_id")
               .groupBy("hugo_symbol", "time").agg(F.count("*").alias("own"), F.sum("died").alias("died"))
               .join(curve, "time")
               .withColumn("risk", F.sum("own").over(Window.partitionBy("hugo_symbol").orderBy(F.desc("time")))))
    own, risk = F.col("own"), F.col("risk").cast("double")
    sums = altered.groupBy("hugo_symbol").agg(
        F.sum("own").alias("altered"), F.sum("died").alias("deaths"), F.sum(own * F.col("hazard")).alias("expected"),
        F.sum(own * F.col("linear")).alias("linear"),
        F.sum(F.col("square") * own * (2 * risk - own)).alias("square"))
    variance = F.col("linear") - F.col("square")
    return sums.select("hugo_symbol", "altered", "deaths", "expected", F.when(
        variance > LEAST_VARIANCE * F.col("linear"),
        F.round((deaths - F.col("expected")) ** 2 / variance, 6)).alias("chi_square"))


def mutation_cooccurrence(merged: DataFrame) -> DataFrame:
    """How many samples have both, one or none of each pair of frequently mutated genes.

    Samples get a place in blocks of 64, and each gene one 64-bit number per block that tells
    its samples. Two genes' common samples are the bits that both numbers have, so a block is
    compared at once. The pairs come from the list of frequent genes, which is shorter than
    ``FREQUENT_IN`` times the mean number of altered genes of a sample. Returns ``gene_a,
    gene_b, both, only_a, only_b, neither, odds_ratio``.
    """
    samples = merged.select(F.col("tumor_sample_barcode").alias("sample_id")).distinct()
    total = samples.select(F.count("*")).scalar()
    # Samples are numbered within groups of some thousands, all groups at once.
    group = F.pmod(F.xxhash64("sample_id"), F.ceil(total / 4096)).alias("group")
    place = F.row_number().over(Window.partitionBy("group").orderBy("sample_id")) - 1
    places = samples.select("sample_id", group).withColumn("place", place)

    genes = altered_genes(merged)
    frequent = (genes.groupBy("hugo_symbol").agg(F.count("*").alias("samples"))
                .where(F.col("samples") * FREQUENT_IN >= total))
    bits = (genes.join(frequent.select("hugo_symbol"), "hugo_symbol", "left_semi").join(places, "sample_id")
            .groupBy("hugo_symbol", "group", F.expr("place div 64").alias("block"))
            .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("bits")))
    other = bits.select(F.col("hugo_symbol").alias("gene_b"), "group", "block", F.col("bits").alias("bits_b"))
    common = (bits.withColumnRenamed("hugo_symbol", "gene_a").join(other, ["group", "block"])
              .where("gene_a < gene_b").groupBy("gene_a", "gene_b")
              .agg(F.sum(F.bit_count(F.col("bits").bitwiseAND(F.col("bits_b")))).alias("common")))

    listed = frequent.agg(F.array_sort(F.collect_list(F.struct("hugo_symbol", "samples"))).alias("genes"))
    pairs = (listed.select("genes", F.posexplode("genes").alias("k", "a"))
             .select("a", F.explode(F.slice("genes", F.col("k") + 2, F.size("genes"))).alias("b"))
             .select(F.col("a.hugo_symbol").alias("gene_a"), F.col("b.hugo_symbol").alias("gene_b"),
                     F.col("a.samples").alias("in_a"), F.col("b.samples").alias("in_b")))
    both = F.coalesce("common", F.lit(0)).cast("bigint")
    counted = pairs.join(common, ["gene_a", "gene_b"], "left").select(
        "gene_a", "gene_b", both.alias("both"), (F.col("in_a") - both).alias("only_a"),
        (F.col("in_b") - both).alias("only_b"), (total - F.col("in_a") - F.col("in_b") + both).alias("neither"))
    apart = F.nullif(F.col("only_a") * F.col("only_b"), F.lit(0))
    return counted.withColumn("odds_ratio", F.col("both") * F.col("neither") / apart)


def _mean_rank(value: str) -> Column:
    """A value's rank within its gene, equal values sharing the mean of their ranks."""
    order = Window.partitionBy("gene_name").orderBy(value)
    return (F.rank().over(order) + F.count("*").over(order)) / 2


def rank_correlation(left: DataFrame, right: DataFrame) -> DataFrame:
    """Per gene, the rank correlation of two tables of (gene_name, sample_id, value) cells.

    Only samples with both values count, null and NaN being none. The correlation is null with
    fewer than two samples or if all values on one side are equal. Returns ``gene_name,
    samples, spearman``.
    """
    def present(cells: DataFrame, name: str) -> DataFrame:
        return cells.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
            "gene_name", "sample_id", F.col("value").alias(name))

    pairs = present(left, "x").join(present(right, "y"), ["gene_name", "sample_id"])
    ranks = pairs.select("gene_name", _mean_rank("x").alias("x"), _mean_rank("y").alias("y"))
    spread = F.nullif(F.stddev_pop("x") * F.stddev_pop("y"), F.lit(0.0))
    return ranks.groupBy("gene_name").agg(
        F.count("*").alias("samples"), F.round(F.covar_pop("x", "y") / spread, 6).alias("spearman"))


_ALTERED = f"""
altered AS (
  SELECT DISTINCT hugo_symbol, tumor_sample_barcode AS sample_id FROM deduped
  WHERE variant_classification IN ({', '.join(f"'{c}'" for c in NONSYNONYMOUS_CLASSES)})
    AND hugo_symbol <> 'Unknown')"""

# DuckDB statements of what each job returns, straight from the definitions.
GENE_SURVIVAL_SQL = f"""
WITH {checked_merge_sql(SOMATIC_SUFFIX)}, {_ALTERED},
patients AS (
  SELECT patient_id, max(os_months) FILTER (WHERE NOT isnan(os_months)) AS t,
         coalesce(bool_or(os_status = 'DECEASED'), false) AS died
  FROM patient_exports WHERE patient_id IN (
    SELECT patient_id FROM sample_exports WHERE sample_id IN (SELECT tumor_sample_barcode FROM deduped))
  GROUP BY patient_id HAVING t IS NOT NULL),
genes AS (
  SELECT DISTINCT hugo_symbol, p.* FROM altered JOIN sample_exports USING (sample_id) JOIN patients p USING (patient_id)),
times AS (
  SELECT d.t, count(*) FILTER (WHERE p.t = d.t AND p.died) AS d, count(*) AS n
  FROM (SELECT DISTINCT t FROM patients WHERE died) d JOIN patients p ON p.t >= d.t GROUP BY d.t),
terms AS (
  SELECT hugo_symbol, times.t, any_value(d) AS d, any_value(n) AS n, count(*) AS k
  FROM genes JOIN times ON genes.t >= times.t GROUP BY hugo_symbol, times.t),
sums AS (
  SELECT hugo_symbol, sum(d * k / n) AS expected,
         sum(CASE WHEN n > 1 AND k < n THEN d * (k / n) * (1 - k / n) * (n - d) / (n - 1) ELSE 0 END) AS variance
  FROM terms GROUP BY hugo_symbol)
SELECT hugo_symbol, count(*) AS altered, count(*) FILTER (WHERE died) AS deaths,
       coalesce(any_value(expected), 0) AS expected,
       CASE WHEN any_value(variance) > 0
            THEN round((count(*) FILTER (WHERE died) - any_value(expected)) ** 2 / any_value(variance), 6) END AS chi_square
FROM genes LEFT JOIN sums USING (hugo_symbol) GROUP BY hugo_symbol
"""

MUTATION_COOCCURRENCE_SQL = f"""
WITH {checked_merge_sql(SOMATIC_SUFFIX)}, {_ALTERED},
n AS (SELECT count(DISTINCT tumor_sample_barcode) AS n FROM deduped),
frequent AS (
  SELECT hugo_symbol AS gene, count(*) AS c, list(sample_id) AS ids FROM altered GROUP BY ALL
  HAVING c * {FREQUENT_IN} >= (SELECT n FROM n)),
pairs AS (
  SELECT a.gene AS gene_a, b.gene AS gene_b, len(list_intersect(a.ids, b.ids)) AS both_, a.c AS ca, b.c AS cb
  FROM frequent a JOIN frequent b ON a.gene < b.gene)
SELECT gene_a, gene_b, both_ AS "both", ca - both_ AS only_a, cb - both_ AS only_b, n - ca - cb + both_ AS neither,
       both_ * (n - ca - cb + both_) / nullif((ca - both_) * (cb - both_), 0) AS odds_ratio
FROM pairs, n
"""
