"""Study folder output: clinical files, wide matrices, MAFs, case lists and descriptors.

Tables stay long until they are written. Each gene row of a wide matrix is assembled
on the executors from that gene's cells, so no matrix is ever materialised in one place.
Lines are counted while they are written; a written folder is never read back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortkit.operators.rows import ranked
from cohortkit.sinks.batches import write_per_sample
from cohortkit.sinks.text import field_text, header_frame, write_delimited, write_lines, write_small_text


@dataclass(frozen=True)
class Attribute:
    """One clinical attribute: its column ID and the four header rows that describe it."""

    column: str
    display_name: str
    description: str
    datatype: str = "STRING"
    priority: int = 1


@dataclass(frozen=True)
class Profile:
    """Descriptor fields of one data file of the study."""

    genetic_alteration_type: str
    datatype: str
    stable_id: str | None = None
    show_profile_in_analysis_tab: str | None = None
    profile_name: str | None = None
    profile_description: str | None = None


# Descriptor fields of each kind of study file.
PROFILES = {
    "patient": Profile("CLINICAL", "PATIENT_ATTRIBUTES"),
    "sample": Profile("CLINICAL", "SAMPLE_ATTRIBUTES"),
    "timeline": Profile("CLINICAL", "TIMELINE"),
    "mutations": Profile("MUTATION_EXTENDED", "MAF", "mutations", "true", "Mutations",
                         "Mutation data from whole exome sequencing."),
    "fusions": Profile("FUSION", "FUSION", "FUSION", "true", "Fusions", "Fusion data."),
    "cna": Profile("COPY_NUMBER_ALTERATION", "CONTINUOUS", "linear_CNA", "false",
                   "Copy-number values", "Continuous copy-number values per gene."),
    "expression": Profile("MRNA_EXPRESSION", "CONTINUOUS", "rna_seq_mrna", "false",
                          "mRNA expression", "Expression values per gene."),
}

# Names and descriptions of the study's case lists.
CASE_LIST_TEXT = {
    "sequenced": ("Sequenced tumors", "Samples with mutation data."),
    "cna": ("Samples with copy-number data", "Samples with copy-number data."),
    "rna_seq_mrna": ("Samples with mRNA data", "Samples with mRNA expression data."),
    "sv": ("Samples with fusion data", "Samples with structural variant data."),
    "somatic": ("Somatic samples", "Tumor samples of somatic variant calls."),
    "germline": ("Germline samples", "Matched normal samples of germline variant calls."),
}

# Categories that a case list's file names.
CASE_LIST_CATEGORIES = {"cna": "all_cases_with_cna_data"}


def default_attributes(df: DataFrame) -> list[Attribute]:
    """Attributes named after the columns; numbers are NUMBER, everything else STRING."""
    out = []
    for f in df.schema.fields:
        numeric = isinstance(f.dataType, T.NumericType)
        label = f.name.replace("_", " ").title()
        out.append(Attribute(f.name.upper(), label, label, "NUMBER" if numeric else "STRING"))
    return out


def clinical_header(attributes: Sequence[Attribute]) -> list[str]:
    """The five header rows: names, descriptions, datatypes and priorities commented, then IDs."""
    return [
        "#" + "\t".join(a.display_name for a in attributes),
        "#" + "\t".join(a.description for a in attributes),
        "#" + "\t".join(a.datatype for a in attributes),
        "#" + "\t".join(str(a.priority) for a in attributes),
        "\t".join(a.column for a in attributes),
    ]


class StudyFolder:
    """Writes the files of one study folder and keeps the number of lines of each."""

    def __init__(self, spark: SparkSession, folder: str, study_id: str):
        self.spark, self.folder, self.study_id = spark, folder, study_id
        self.lines: dict[str, int] = {}

    def text(self, name: str, text: str) -> None:
        """A short constant text, such as a descriptor."""
        write_small_text(self.spark, f"{self.folder}/{name}", text)
        self.lines[name] = text.count("\n")

    def study(self, description: str) -> None:
        """The descriptor of the study itself."""
        self.text("meta_study.txt", f"type_of_cancer: mixed\ncancer_study_identifier: {self.study_id}\n"
                                    f"name: {self.study_id}\ndescription: {description}\n")

    def descriptor(self, kind: str, data: str) -> None:
        """The descriptor of one data file."""
        self.text(f"meta_{data.removeprefix('data_')}", descriptor_text(self.study_id, PROFILES[kind], data))

    def table(self, df: DataFrame, name: str, kind: str | None = None, **options) -> None:
        """A table with one header line (``write_table``), with the descriptor of its ``kind``."""
        self.lines[name] = write_table(df, f"{self.folder}/{name}", **options)
        if kind:
            self.descriptor(kind, name)

    def clinical(self, df: DataFrame, name: str, kind: str | None = None, **options) -> None:
        """A clinical file (``write_clinical``), with the descriptor of its ``kind``."""
        self.lines[name] = write_clinical(df, f"{self.folder}/{name}", **options)
        if kind:
            self.descriptor(kind, name)

    def matrix(self, cells: DataFrame, name: str, kind: str, id_cols: Sequence[str], id_names: Sequence[str],
               row_key: Sequence[str]) -> None:
        """A wide matrix (``write_matrix``) with the descriptor of its ``kind``."""
        self.lines[name] = write_matrix(cells, f"{self.folder}/{name}", id_cols, id_names, row_key=row_key)
        self.descriptor(kind, name)

    def case_lists(self, members: DataFrame, normals: DataFrame | None = None) -> None:
        """All case lists (``write_case_lists``)."""
        self.lines |= write_case_lists(members, self.study_id, self.folder, normals)

    def manifest(self) -> DataFrame:
        """Every file written, with its number of lines: ``file, rows``."""
        return self.spark.createDataFrame(sorted(self.lines.items()), "file string, rows long")


def write_clinical(df: DataFrame, path: str, attributes: Sequence[Attribute] | None = None,
                   null: str = "NA", order: Sequence[str] | None = None,
                   trim_text: bool = False) -> int:
    """A clinical file: the five-row attribute header, then one line per row."""
    attributes = list(attributes or default_attributes(df))
    return write_delimited(df, path, header=clinical_header(attributes), null=null, order=order,
                           trim_text=trim_text)


def write_table(df: DataFrame, path: str, header_names: Sequence[str] | None = None,
                null: str = "", sep: str = "\t", order: Sequence[str] | None = None,
                trim_text: bool = False) -> int:
    """A delimited table with a single header line (MAF, fusions, timelines, manifests)."""
    names = list(header_names or df.columns)
    return write_delimited(df, path, header=[sep.join(names)], sep=sep, null=null, order=order,
                           trim_text=trim_text)


def write_matrix(cells: DataFrame, path: str, id_cols: Sequence[str], id_names: Sequence[str],
                 null: str = "NA", row_key: Sequence[str] | None = None) -> int:
    """A wide gene-by-sample matrix from long cells (``row_key``, sample_id, value).

    ``row_key`` (default ``id_cols``) identifies a matrix row; ``id_cols`` are the leading
    columns written. The header lists ``id_names`` and the samples in sorted order. A sample
    that some row names several times gets as many columns, so all its values are kept, in
    the order of their texts. A line is joined from the row's own cells in column order, each
    led by a filler for the absent columns before it, so its cost grows with its width. The
    sample names stay on the executors. Returns the number of lines.
    """
    row_key = list(row_key or id_cols)
    text = F.coalesce(field_text(cells, "value"), F.lit(null))
    per_cell = (cells.where(F.col("sample_id").isNotNull())
                .groupBy(*row_key, "sample_id").agg(F.array_sort(F.collect_list(text)).alias("__texts")))
    # One row with every column of the matrix, since a header is one line.
    columns = (per_cell.groupBy("sample_id").agg(F.max(F.size("__texts")).alias("copies"))
               .agg(F.array_sort(F.collect_list(F.struct("sample_id", "copies"))).alias("samples"))
               .select(F.flatten(F.transform("samples", lambda s: F.array_repeat(s["sample_id"], s["copies"])))
                       .alias("names"))).checkpoint()
    places = (columns.select(F.posexplode("names").alias("place", "sample_id"))
              .groupBy("sample_id").agg(F.min("place").alias("place"), F.count("*").cast("int").alias("copies")))
    filled = F.concat("__texts", F.array_repeat(F.lit(null), F.col("copies") - F.size("__texts")))
    cell = F.struct("place", (F.col("place") + F.col("copies")).alias("after"),
                    F.array_join(filled, "\t").alias("text"))
    rows = (per_cell.join(places, "sample_id").groupBy(*row_key)
            .agg(F.array_sort(F.collect_list(cell)).alias("__cells")))
    before = F.concat(F.array(F.lit(0)), F.col("__cells.after"))
    filler = f"{null}\t"
    parts = F.zip_with("__cells", F.slice(before, 1, F.size("__cells")), lambda c, free: F.concat(
        F.repeat(F.lit(filler), c["place"] - free), c["text"]))
    width = columns.select(F.size("names")).scalar()
    rest = F.repeat(F.lit(f"\t{null}"), width - F.element_at("__cells", -1)["after"])
    ids = [F.coalesce(field_text(rows, c), F.lit(null)) for c in id_cols]
    body = rows.select(F.concat(F.concat_ws("\t", *ids, F.array_join(parts, "\t")), rest).alias("value"),
                       F.struct(*[F.col(c) for c in [*id_cols, *row_key]]).alias("ord"))
    header = columns.select(F.lit(0).alias("pos"), F.array_join(
        F.concat(F.array(*map(F.lit, id_names)), "names"), "\t").alias("value"))
    return write_lines(header, body, path)


def write_case_lists(members: DataFrame, study_id: str, folder: str,
                     normals: DataFrame | None = None) -> dict[str, int]:
    """One ``cases_<kind>.txt`` per list, with its IDs in position order on one line.

    The copy-number list names its category. ``normals`` (``sample_id``) go on a second ID
    line of the sequenced list. Returns the number of lines of each file.
    """
    spark = members.sparkSession
    lists = members.select("list_kind", F.lit("case_list_ids").alias("field"), "position", "sample_id")
    if normals is not None:
        lists = lists.unionByName(
            normals.where("sample_id is not null").distinct()
            .select(F.lit("sequenced").alias("list_kind"), F.lit("germline_case_list_ids").alias("field"),
                    F.lit(0).alias("position"), "sample_id"))
    # One row per line of IDs.
    lines = lists.groupBy("list_kind", "field").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "sample_id"))), lambda s: s["sample_id"]), "\t")
        .alias("ids")).checkpoint()
    written = {}
    for kind, in lines.where("field = 'case_list_ids'").select("list_kind").collect():
        name, description = CASE_LIST_TEXT.get(kind, (kind, kind))
        head = [f"cancer_study_identifier: {study_id}", f"stable_id: {study_id}_{kind}",
                f"case_list_name: {name}", f"case_list_description: {description}"]
        head += [f"case_list_category: {CASE_LIST_CATEGORIES[kind]}"] if kind in CASE_LIST_CATEGORIES else []
        ids = lines.where(F.col("list_kind") == kind).select(
            F.concat("field", F.lit(": "), "ids").alias("value"), F.col("field").alias("ord"))
        file = f"case_lists/cases_{kind}.txt"
        written[file] = write_lines(header_frame(spark, head), ids, f"{folder}/{file}", single_file=True)
    return written


def descriptor_text(study_id: str, profile: Profile, data_filename: str) -> str:
    lines = [f"cancer_study_identifier: {study_id}",
             f"genetic_alteration_type: {profile.genetic_alteration_type}",
             f"datatype: {profile.datatype}"]
    if profile.stable_id:
        lines.append(f"stable_id: {profile.stable_id}")
    if profile.show_profile_in_analysis_tab:
        lines.append(f"show_profile_in_analysis_tab: {profile.show_profile_in_analysis_tab}")
    if profile.profile_name:
        lines.append(f"profile_name: {profile.profile_name}")
    if profile.profile_description:
        lines.append(f"profile_description: {profile.profile_description}")
    lines.append(f"data_filename: {data_filename}")
    return "\n".join(lines) + "\n"


def export_study(spark: SparkSession, folder: str, study_id: str,
                 tables: Mapping[str, DataFrame]) -> DataFrame:
    """Writes every profile with its descriptor and case list; returns (file, rows)."""
    out = StudyFolder(spark, folder, study_id)
    out.study("Assembled cohort study.")
    for kind, data in (("patient", "data_clinical_patient.txt"), ("sample", "data_clinical_sample.txt")):
        if f"{kind}s" in tables:
            out.clinical(tables[f"{kind}s"], data, kind)
    for kind in ("lab_timeline", "treatment_timeline"):
        if kind in tables:
            out.table(tables[kind], f"data_{kind}.txt", "timeline",
                      header_names=[c.upper() for c in tables[kind].columns])
    if "mutations" in tables:
        out.table(tables["mutations"], "data_mutations.txt", "mutations",
                  order=["tumor_sample_barcode", "chromosome", "start_position"])
    if "maf_failures" in tables:
        out.table(tables["maf_failures"], "data_mutations_failures.txt")
    if "fusions" in tables:
        out.table(tables["fusions"], "data_fusions.txt", "fusions", null="NA",
                  header_names=["Hugo_Symbol", "Entrez_Gene_Id", "Center", "Tumor_Sample_Barcode",
                                "Fusion", "DNA_support", "RNA_support", "Method", "Frame", "Fusion_Status"])
    for kind in ("cna", "expression"):
        if kind in tables:
            out.matrix(tables[kind], f"data_{kind}.txt", kind, ["entrez_gene_id"], ["Entrez_Gene_Id"],
                       row_key=["hugo_symbol", "entrez_gene_id"])
    if "case_lists" in tables:
        out.case_lists(tables["case_lists"], tables.get("normals"))
    return out.manifest()


def _matrix_members(cells: DataFrame) -> DataFrame:
    """The case list of a matrix: its samples by the first line that has them."""
    first = cells.where(F.col("sample_id").isNotNull()).groupBy("sample_id").agg(
        F.min("line_no").alias("__first")).withColumn("list_kind", F.lit("rna_seq_mrna"))
    return ranked(first, "list_kind", ["__first", "sample_id"], "position")


def export_compendium(spark: SparkSession, folder: str, study_id: str, patients: DataFrame,
                      samples: DataFrame, cells: DataFrame) -> DataFrame:
    """The public compendium as a study: patients, samples, and the annotated matrix
    with Hugo_Symbol and Entrez_Gene_Id first and its case list."""
    return _export_matrix_study(StudyFolder(spark, folder, study_id), "Public expression compendium.",
                                patients, samples, cells, ["hugo_symbol", "entrez_gene_id"],
                                ["Hugo_Symbol", "Entrez_Gene_Id"])


def export_crosswalk_study(spark: SparkSession, folder: str, study_id: str, patients: DataFrame,
                           samples: DataFrame, cells: DataFrame) -> DataFrame:
    """A contrast-keyed study: crosswalk patients and samples, and the registered matrix
    keyed by Entrez ID with the case list of its kept samples."""
    return _export_matrix_study(StudyFolder(spark, folder, study_id), "Contrast-keyed expression study.",
                                patients, samples, cells, ["entrez_gene_id"], ["Entrez_Gene_Id"])


def _export_matrix_study(out: StudyFolder, description: str, patients: DataFrame, samples: DataFrame,
                         cells: DataFrame, id_cols: Sequence[str], id_names: Sequence[str]) -> DataFrame:
    out.study(description)
    out.clinical(patients, "data_clinical_patient.txt", "patient")
    out.clinical(samples, "data_clinical_sample.txt", "sample")
    out.matrix(cells, "data_expression.txt", "expression", id_cols, id_names,
               row_key=["line_no", "hugo_symbol", "entrez_gene_id"])
    out.case_lists(_matrix_members(cells))
    return out.manifest()


def export_merged_clinical(spark: SparkSession, folder: str, study_id: str, patients: DataFrame,
                           samples: DataFrame, timeline: DataFrame) -> DataFrame:
    """The labs' stacked clinical files: patients and samples with the full five-row
    header, and one timeline file per event type, each with its descriptor.

    Exported text is trimmed at the ends, since lab exports pad some fields with
    tabs that a tab-separated file cannot hold.
    """
    out = StudyFolder(spark, folder, study_id)
    out.clinical(patients, "data_clinical_patient.txt", "patient", trim_text=True)
    out.clinical(samples, "data_clinical_sample.txt", "sample", trim_text=True)
    kinds = [r.event_type for r in timeline.select("event_type").distinct().collect()
             if r.event_type is not None]
    for kind in kinds:
        rows = timeline.where(F.col("event_type") == kind)
        out.table(rows, f"data_timeline_{kind.lower()}.txt", "timeline",
                  header_names=[c.upper() for c in rows.columns], trim_text=True)
    return out.manifest()


def case_list_members(df: DataFrame, kind: str, sample_col: str) -> DataFrame:
    """(list_kind, sample_id, position) of the distinct non-null samples of a column."""
    names = (df.select(F.lit(kind).alias("list_kind"), F.col(sample_col).alias("sample_id"))
             .where(F.col("sample_id").isNotNull()).distinct())
    return ranked(names, "list_kind", ["sample_id"], "position")


def export_merged_studies(spark: SparkSession, folder: str, study_id: str, values: DataFrame,
                          timelines: Mapping[str, DataFrame], members: DataFrame) -> DataFrame:
    """One study from several: data files, timelines, case lists and ``study_conflicts.txt``.

    ``values`` holds ``kind, id, attribute, value, versions``; it is written out once and read
    for each file. Conflicts are the rows with more than one version.
    """
    out = StudyFolder(spark, folder, study_id)
    out.study("Merged studies.")
    values = values.checkpoint()
    for kind, id_name in (("patient", "PATIENT_ID"), ("sample", "SAMPLE_ID")):
        own = values.where(F.col("kind") == kind)
        names = [r.attribute for r in own.select("attribute").distinct().orderBy("attribute").collect()]
        if names:
            wide = own.groupBy(F.col("id").alias(id_name)).pivot("attribute", names).agg(F.first("value"))
            out.clinical(wide, f"data_clinical_{kind}.txt", kind)
    for file, rows in timelines.items():
        out.table(rows, file, "timeline", null="NA")
    for kind, file, profile in (("expression", "data_expression.txt", "expression"),
                                ("copy_number", "data_copynumber.txt", "cna")):
        out.matrix(values.where(F.col("kind") == kind).withColumnRenamed("attribute", "sample_id"),
                   file, profile, ["id"], ["Entrez_Gene_Id"], row_key=["id"])
    out.case_lists(members)
    out.table(values.where("versions > 1"), "study_conflicts.txt", order=["kind", "id", "attribute"])
    return out.manifest()


def export_working_files(spark: SparkSession, folder: str, study_id: str,
                         tables: Mapping[str, DataFrame]) -> DataFrame:
    """Writes the assembly's working files beside the study and returns (file, rows).

    Manifests as comma-separated text with a header; every somatic MAF row stacked
    (empty for null); the validated non-synonymous MAF (``NA`` for null) with case
    lists of its tumor and matched normal samples; the validated germline MAF with
    its case list; MAF validation failures; header-rejected structural files; the
    refreshed and reconciled registries with the clinical header; and one copy of
    the RSEM rows per contrast. Mutations are stacked, not sorted. ``nonsynonymous_samples`` and ``germline_samples`` may
    give the case lists' samples without the other columns.
    """
    out = StudyFolder(spark, folder, study_id)
    files = {
        "paired_manifest": ("manifests/paired_manifest.csv", {"sep": ","}),
        "contrast_manifest": ("manifests/contrast_manifest.csv", {"sep": ","}),
        "somatic_rows": ("data_mutations_all_somatic.txt", {"order": []}),
        "nonsynonymous": ("data_mutations_nonsynonymous.txt", {"null": "NA", "order": []}),
        "germline": ("data_mutations_germline.txt", {"order": []}),
        "maf_failures": ("maf_validation_failures.txt", {}),
        "rejected_files": ("rejected_structural_files.txt", {}),
    }
    for name, (file, options) in files.items():
        if name in tables:
            out.table(tables[name], file, **options)
    for name in ("refreshed", "reconciled"):
        if f"{name}_registry" in tables:
            out.clinical(tables[f"{name}_registry"], f"registry/data_clinical_sample_{name}.txt", trim_text=True)
    lists = []
    if "nonsynonymous" in tables:
        samples = tables.get("nonsynonymous_samples", tables["nonsynonymous"]).select(
            "tumor_sample_barcode", "matched_norm_sample_barcode").distinct().checkpoint()
        lists += [case_list_members(samples, "nonsynonymous_tumor", "tumor_sample_barcode"),
                  case_list_members(samples, "nonsynonymous_normal", "matched_norm_sample_barcode")]
    if "germline" in tables:
        lists.append(case_list_members(tables.get("germline_samples", tables["germline"]), "germline",
                                       "tumor_sample_barcode"))
    if lists:
        members = lists[0]
        for more in lists[1:]:
            members = members.unionByName(more)
        out.case_lists(members)
    if "rsem_rows" in tables:
        write_per_sample(tables["rsem_rows"], f"{folder}/rsem_per_sample")
        copies = tables["rsem_rows"].groupBy("sample_id").agg(F.count(F.lit(1)) + 1)
        return out.manifest().unionAll(copies.select(
            F.concat(F.lit("rsem_per_sample/sample_id="), "sample_id"), copies.columns[1]))
    return out.manifest()
