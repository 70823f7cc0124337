"""Variant conversion: VCF records to MAF rows with genes, classes and barcodes.

The manifests say whose sample each VCF holds. Every alternate allele becomes one row, in
MAF coordinates and without the bases it shares with the reference. Genes and classes come
from a table of precomputed effects, from which the best one per variant is chosen before
the join. Alleles that cannot be converted are returned too, with the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.text import strip_chr
from cohortkit.operators.joins import join_file_rows
from cohortkit.operators.ranges import lift_positions
from cohortkit.plans.manifests import contrast_manifest, paired_vcf_manifest, tumor_only_manifest


def conversion_manifest(lab_files: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Every VCF that can be converted, once: ``path, tumor, normal, vcftype``.

    Paired files come first, then the tumor-only lab's, then the contrasts'. A file listed
    with several normals takes the first by name.
    """
    contrasts = contrast_manifest(crosswalk, lab_files)

    def listed(order: int, files: DataFrame, path: str, tumor: str, normal: Column, kind: Column) -> DataFrame:
        return files.where(F.col(path).isNotNull()).select(
            F.col(path).alias("path"), F.struct(
                F.lit(order).alias("order"), normal.isNull().alias("alone"), normal.alias("normal"),
                F.col(tumor).alias("tumor"), kind.alias("vcftype")).alias("file"))

    normal = F.col("normal_id")
    files = (listed(0, paired_vcf_manifest(lab_files), "filename", "tumor", F.col("normal"), F.col("vcftype"))
             .unionAll(listed(1, tumor_only_manifest(lab_files), "filename", "sample_id",
                              F.lit(None).cast("string"), F.col("vcftype")))
             .unionAll(listed(2, contrasts, "somatic", "tumor_id", normal, F.lit("somatic")))
             .unionAll(listed(2, contrasts, "germline", "tumor_id", normal, F.lit("germline"))))
    return (files.groupBy("path").agg(F.min("file").alias("file"))
            .select("path", "file.tumor", "file.normal", "file.vcftype"))


def pending_inputs(manifest: DataFrame, done_files: DataFrame) -> DataFrame:
    """Manifest rows whose output ``<tumor>.<vcftype>.maf`` does not exist yet."""
    target = F.concat_ws(".", "tumor", "vcftype", F.lit("maf"))
    done = done_files.select(F.col("file_name").alias("__out")).distinct()
    return manifest.join(done, target == F.col("__out"), "left_anti")


def shared_bases(a: Column, b: Column, part) -> Column:
    """How many characters two texts share at the end that ``part`` (left or right) cuts."""
    lengths = F.sequence(F.lit(0), F.least(F.length(a), F.length(b)))
    return F.size(F.filter(lengths, lambda n: part(a, n) == part(b, n))) - 1


def variants_to_maf(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """MAF rows of the manifest's files, one per record and alternate allele.

    The last sample column is the one whose variants the file holds. Alleles lose the bases
    they share at the start, then those at the end; an empty one is written ``-``. An
    insertion spans the bases on both sides of it. ``problem`` is null for good rows, else
    ``no position``, ``no sequence`` (such as ``.``, ``*`` and ``<DEL>``), ``reference``
    (equal to it) or ``not called`` (the genotype names other alleles only).
    """
    narrow = join_file_rows(
        records.select("path", "line_no", "chrom", "pos", "ref", "alt", "format",
                       F.try_element_at("samples", F.lit(-1)).alias("sample")).distinct(), manifest)
    keys, values = F.split("format", ":"), F.split("sample", ":")

    def value(key: str) -> Column:
        place = F.array_position(keys, F.lit(key)).cast("int")
        return F.when(place > 0, F.get(values, place - 1))

    rows = narrow.select(
        "path", "line_no", "tumor", "normal", "vcftype", strip_chr("chrom").alias("chromosome"),
        F.col("pos").cast("bigint").alias("pos"), F.upper("ref").alias("ref"), value("GT").alias("gt"),
        F.split(value("AD"), ",").cast("array<bigint>").alias("ad"),
        value("DP").try_cast("bigint").alias("dp"),
        F.posexplode(F.split(F.upper("alt"), ",")).alias("allele", "alt"))
    ref, alt, allele = F.col("ref"), F.col("alt"), F.col("allele") + 1
    bases = r"^[ACGTN]+$"
    called = F.regexp_extract_all("gt", F.lit(r"(\d+)"))
    rows = (rows
            .withColumn("called", called)
            .withColumn("problem", F.when(F.col("pos").isNull(), "no position")
                        .when(~F.coalesce(ref.rlike(bases) & alt.rlike(bases), F.lit(False)), "no sequence")
                        .when(ref == alt, "reference")
                        .when((F.size("called") > 0)
                              & ~F.array_contains("called", allele.cast("string")), "not called"))
            .withColumn("good", F.col("problem").isNull())
            .withColumn("start", F.when(F.col("good"), shared_bases(ref, alt, F.left)).otherwise(0)))
    rows = rows.withColumns({"ref": F.expr("substring(ref, start + 1)"), "alt": F.expr("substring(alt, start + 1)")})
    rows = rows.withColumn("end", F.when(F.col("good"), shared_bases(ref, alt, F.right)).otherwise(0))
    rows = rows.withColumns({name: F.expr(f"left({name}, length({name}) - end)") for name in ("ref", "alt")})
    inserted, size = F.length(ref) == 0, F.length(ref)
    first = F.col("pos") + F.col("start") - inserted.cast("int")
    same = F.length(ref) == F.length(alt)
    kind = (F.when(same, F.get(F.array(*map(F.lit, ("SNP", "DNP", "TNP"))), size - 1))
            .when(F.length(ref) < F.length(alt), "INS").otherwise("DEL"))
    written = {name: F.when(F.col(name) == "", "-").otherwise(F.col(name)) for name in ("ref", "alt")}
    homozygous = (F.size(F.array_distinct("called")) == 1) & (F.size("called") > 1)
    return rows.select(
        "path", "line_no", "chromosome", first.alias("start_position"),
        (first + F.when(inserted, 1).otherwise(size - 1)).alias("end_position"),
        F.when(F.col("good"), F.coalesce(kind, F.lit("ONP"))).alias("variant_type"),
        written["ref"].alias("reference_allele"),
        F.when(F.coalesce(homozygous, F.lit(False)), written["alt"]).otherwise(written["ref"])
        .alias("tumor_seq_allele1"),
        written["alt"].alias("tumor_seq_allele2"), F.col("tumor").alias("tumor_sample_barcode"),
        F.col("normal").alias("matched_norm_sample_barcode"), F.initcap("vcftype").alias("mutation_status"),
        F.coalesce("dp", F.aggregate("ad", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("t_depth"),
        F.get("ad", allele).alias("t_alt_count"), "problem")


def annotate(maf: DataFrame, effects: DataFrame, preferred: Sequence[str] = ()) -> DataFrame:
    """Adds ``hugo_symbol, variant_classification, transcript`` of each variant's best effect.

    Preferred transcripts come first, then canonical ones, then the most severe effect (the
    least ``severity``), then the transcript's name. The choice is made once per variant, so
    the rows themselves are only joined. Variants without an effect get nulls.
    """
    rank = F.struct(~F.col("transcript").isin(list(preferred)), ~F.col("canonical"), "severity",
                    "transcript", "hugo_symbol", "variant_class")
    best = effects.groupBy(
        "chromosome", "start_position", "reference_allele",
        F.col("alternate_allele").alias("tumor_seq_allele2")).agg(
        F.min_by(F.struct("hugo_symbol", "variant_class", "transcript"), rank).alias("__effect"))
    key = ["chromosome", "start_position", "reference_allele", "tumor_seq_allele2"]
    return maf.join(best, key, "left").select(
        *maf.columns, "__effect.hugo_symbol",
        F.col("__effect.variant_class").alias("variant_classification"), "__effect.transcript")


def convert(records: DataFrame, manifest: DataFrame, effects: DataFrame, blocks: DataFrame | None = None,
            done_files: DataFrame | None = None, preferred: Sequence[str] = ()) -> DataFrame:
    """Converts the VCF records of a manifest's files to annotated MAF rows.

    With ``done_files`` (MAF files already written) finished files are skipped; without it
    every file is converted again, to replace earlier output. With ``blocks`` each row also
    gets its place in the target build; alleles there read as on its forward strand if
    ``lifted_strand`` is ``+``, else they are to be complemented.
    """
    todo = manifest if done_files is None else pending_inputs(manifest, done_files)
    rows = annotate(variants_to_maf(records, todo), effects, preferred)
    return rows if blocks is None else lift_positions(rows, blocks)
