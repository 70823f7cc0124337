"""Clinical tables: sample registry upserts, patient curation, timelines, compendium tables.

Lab exports arrive as raw text: null tokens are turned into SQL nulls first, then
rows are deduplicated, joined and stacked. Patient-level facts (never-smoker
status, cause of death) come from lab-test events by grouped aggregation. The
one cohort-wide condition (whether every Deceased event agrees with the patient
table) is a scalar subquery, evaluated once and shipped to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.ids import contrast_prefix, derive_patient_id, strip_numeric_x
from cohortkit.functions.text import clean_tokens, dose, is_never_answer, null_if_token, title_case
from cohortkit.operators.rows import any_null, upsert

REGISTRY_COLUMNS = ["patient_id", "sample_id", "sample_type", "tissue_site", "somatic_status", "lab"]
PATIENT_COLUMNS = ["patient_id", "lab", "os_status", "os_months", "gender", "age"]
LAB_EVENT_COLUMNS = ["patient_id", "lab", "start_date", "stop_date", "test", "result"]
TREATMENT_COLUMNS = ["patient_id", "lab", "start_date", "stop_date", "agent", "dosage"]
TIMELINE_COLUMNS = ["patient_id", "start_date", "stop_date", "event_type", "test", "result",
                    "agent", "dosage", "lab"]

SMOKING_TEST = "Tobacco: Smoking History"
CAUSE_OF_DEATH_TEST = "Cause of Death"
DECEASED_TEST = "Deceased"
NEVER_SMOKED = "Never Smoked"
# Sample IDs of this length or longer are rejected by the portal.
MAX_SAMPLE_ID_LENGTH = 50


def refresh_registry(exports: DataFrame, max_id_length: int = MAX_SAMPLE_ID_LENGTH) -> DataFrame:
    """Upserts the new export into the old registry by sample ID.

    New rows are deduplicated and limited to non-null IDs shorter than
    ``max_id_length``; every old row whose ID is not among them survives as is.
    """
    clean = clean_tokens(exports)
    new = (clean.where(F.col("batch") == "new").select(*REGISTRY_COLUMNS).distinct()
           .where(F.col("sample_id").isNotNull() & (F.length("sample_id") < max_id_length)))
    old = clean.where(F.col("batch") == "old").select(*REGISTRY_COLUMNS)
    return upsert(new, old, "sample_id")


def patients(exports: DataFrame) -> DataFrame:
    """Distinct patient rows with null tokens cleaned."""
    return clean_tokens(exports).select(*PATIENT_COLUMNS).distinct()


def lab_events(timeline: DataFrame) -> DataFrame:
    """Distinct lab-test events with null tokens cleaned."""
    return (clean_tokens(timeline).where(F.col("event_type") == "LAB_TEST")
            .select(*LAB_EVENT_COLUMNS).distinct())


def never_smokers(events: DataFrame) -> DataFrame:
    """Patients with at least one smoking-history event whose answers are all "never"."""
    smoking = events.where(F.col("test") == SMOKING_TEST)
    return (smoking.groupBy("patient_id").agg(F.bool_and(is_never_answer("result")).alias("never"))
            .where("never").select("patient_id"))


def curate_patients(exports: DataFrame, timeline: DataFrame) -> DataFrame:
    """Patient rows with ``tobacco_smoking`` and ``cause_of_death`` taken from lab tests.

    A patient row is repeated once per Cause of Death event of that patient.
    """
    events = lab_events(timeline)
    never = never_smokers(events).withColumn("tobacco_smoking", F.lit(NEVER_SMOKED))
    deaths = (events.where(F.col("test") == CAUSE_OF_DEATH_TEST)
              .select("patient_id", F.col("result").alias("cause_of_death")))
    return (patients(exports).join(never, "patient_id", "left")
            .join(deaths, "patient_id", "left")
            .select(*PATIENT_COLUMNS, "tobacco_smoking", "cause_of_death"))


def death_status_conflicts(exports: DataFrame, timeline: DataFrame) -> DataFrame:
    """Distinct (patient, status) of Deceased events whose patient is not recorded DECEASED."""
    deceased = (clean_tokens(timeline)
                .where((F.col("event_type") == "LAB_TEST") & (F.col("test") == DECEASED_TEST))
                .select("patient_id"))
    status = clean_tokens(exports, ["os_status"]).select("patient_id", "os_status")
    joined = deceased.join(status, "patient_id", "left")
    return (joined.where(~F.coalesce(F.col("os_status") == "DECEASED", F.lit(False)))
            .select("patient_id", "os_status").distinct())


def curate_lab_timeline(exports: DataFrame, timeline: DataFrame) -> DataFrame:
    """Lab-test events left after smoking, cause-of-death and death facts move to patients.

    Deceased events are dropped only when no Deceased event conflicts with the
    patient table; a single conflict keeps them all.
    """
    events = lab_events(timeline)
    never = never_smokers(events).withColumn("__never", F.lit(True))
    conflicts = death_status_conflicts(exports, timeline).select(F.count(F.lit(1))).scalar()
    test = F.col("test")
    drop = (((test == SMOKING_TEST) & F.col("__never").isNotNull())
            | (test == CAUSE_OF_DEATH_TEST)
            | ((test == DECEASED_TEST) & (conflicts == 0)))
    return (events.join(never, "patient_id", "left")
            .where(~F.coalesce(drop, F.lit(False)))
            .select(*LAB_EVENT_COLUMNS))


def treatment_timeline(timeline: DataFrame) -> DataFrame:
    """Distinct treatment events with the dose split from the dosage text."""
    rows = (clean_tokens(timeline).where(F.col("event_type") == "TREATMENT")
            .select(*TREATMENT_COLUMNS).distinct())
    return rows.withColumn("dose", dose("dosage"))


def compendium_patient_id(df: DataFrame) -> DataFrame:
    return df.withColumn("patient_id", derive_patient_id(
        null_if_token("site_donor_id"), null_if_token("site_id"), "th_sampleid"))


def compendium_patients(samples: DataFrame) -> DataFrame:
    """Distinct compendium patients with derived, sanitized IDs."""
    clean = clean_tokens(samples)
    pedaya = F.when(F.col("pedaya") == "Yes, age < 30 years", F.lit("Yes")).otherwise(F.col("pedaya"))
    return (compendium_patient_id(clean)
            .select("patient_id", "site_donor_id", F.col("age_at_dx").alias("age"), "gender",
                    "site_id", pedaya.alias("pedaya"))
            .distinct())


def compendium_sample_table(samples: DataFrame, cancer_types: DataFrame) -> DataFrame:
    """One row per compendium sample with cancer type and site from the mapping document."""
    types = cancer_types.select(
        F.col("cancer_subtypes").alias("__subtype"), "cancer_type", "tumor_site")
    rows = compendium_patient_id(samples).join(types, F.col("disease") == F.col("__subtype"), "left")
    accession = null_if_token("dataset_accession", ("unavailable", ""))
    return rows.select(
        "patient_id", F.col("th_sampleid").alias("sample_id"),
        F.col("th_sampleid").alias("th_sample_id"),
        title_case("cancer_type").alias("cancer_type"),
        title_case("disease").alias("cancer_type_detailed"),
        title_case("tumor_site").alias("metastatic_site"),
        F.col("site_sampleid").alias("site_sample_id"),
        accession.alias("dataset_accession"))


def crosswalk_patients(crosswalk: DataFrame, exports: DataFrame) -> DataFrame:
    """Crosswalk patients enriched with exported survival, gender and age."""
    cw = clean_tokens(crosswalk)
    ex = clean_tokens(exports).select(F.col("patient_id").alias("__pid"), "os_status",
                                      "os_months", "gender", "age")
    joined = cw.join(ex, F.col("portal_patient_id") == F.col("__pid"), "left")
    return joined.select(F.col("portal_patient_id").alias("patient_id"), "os_status", "os_months",
                         "gender", "age", "lab_patient_uuid", "clinic_patient_uuid",
                         "clinic_subject_id").distinct()


def matrix_header_samples(lab_files: DataFrame, lab: str | None = None) -> DataFrame:
    """Sample names of wide matrix headers (every name after the first), with position."""
    files = lab_files.where(F.col("kind") == "matrix")
    if lab is not None:
        files = files.where(F.col("lab") == lab)
    return (files.select("path", F.posexplode("header").alias("pos", "name"))
            .where(F.col("pos") >= 1))


def crosswalk_samples(lab_files: DataFrame, crosswalk: DataFrame, lab: str = "VEGA") -> DataFrame:
    """Matrix sample columns mapped to patients through the crosswalk's contrast prefixes."""
    samples = matrix_header_samples(lab_files, lab).select(strip_numeric_x("name").alias("sample_id"))
    cw = crosswalk.select(contrast_prefix("contrast_id").alias("__prefix"),
                          F.col("portal_patient_id").alias("patient_id"),
                          F.col("lab_barcode").alias("barcode"), "contrast_id").distinct()
    out = samples.join(cw, F.col("sample_id") == F.col("__prefix"), "left").select(
        "patient_id", "sample_id", "barcode", "contrast_id")
    return out.where(~any_null(out.columns))


def merge_clinical_patients(exports: DataFrame) -> DataFrame:
    """Every lab's patient rows stacked, repeats kept."""
    return clean_tokens(exports).select("patient_id", "os_status", "os_months", "gender", "age", "lab")


def merge_clinical_samples(exports: DataFrame) -> DataFrame:
    """Every lab's sample rows stacked, keeping rows complete in every column."""
    rows = clean_tokens(exports).select(*REGISTRY_COLUMNS)
    return rows.where(~any_null(REGISTRY_COLUMNS))


def merge_timelines(timeline: DataFrame) -> DataFrame:
    """Every lab's timeline events stacked, repeats kept."""
    return clean_tokens(timeline).select(*TIMELINE_COLUMNS)


def _number_text(c: str):
    return F.regexp_replace(F.col(c).cast("string"), r"\.0$", "")


def cross_lab_patient_conflicts(exports: DataFrame) -> DataFrame:
    """Patients whose rows disagree on an attribute, with the values and the labs."""
    clean = clean_tokens(exports)
    attrs = F.array(*[
        F.struct(F.lit(name).alias("attribute"), text.alias("value"))
        for name, text in (("os_status", F.col("os_status")), ("os_months", _number_text("os_months")),
                           ("gender", F.col("gender")), ("age", _number_text("age")))])
    values = (clean.select("patient_id", F.inline(attrs)).where(F.col("value").isNotNull())
              .groupBy("patient_id", "attribute")
              .agg(F.sort_array(F.collect_set("value")).alias("values"))
              .where(F.size("values") >= 2))
    labs = clean.groupBy("patient_id").agg(F.sort_array(F.collect_set("lab")).alias("labs"))
    return values.join(labs, "patient_id").select("patient_id", "attribute", "values", "labs")


def patient_sample_orphans(exports: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples whose patient has no export row, and exported patients with no sample."""
    ex = clean_tokens(exports, ["patient_id"]).select("patient_id").where(
        F.col("patient_id").isNotNull()).distinct()
    sm = clean_tokens(samples, ["patient_id", "sample_id"]).select("patient_id", "sample_id")
    with_id = sm.where(F.col("sample_id").isNotNull())
    linked = with_id.join(ex, "patient_id", "left_semi").select("sample_id").distinct()
    lonely_samples = (with_id.select("sample_id").distinct().join(linked, "sample_id", "left_anti")
                      .select(F.lit("sample_without_patient").alias("kind"), F.col("sample_id").alias("id")))
    sampled = with_id.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    lonely_patients = (ex.join(sampled, "patient_id", "left_anti")
                       .select(F.lit("patient_without_sample").alias("kind"), F.col("patient_id").alias("id")))
    return lonely_samples.unionByName(lonely_patients)


def treatment_lab_changes(events: DataFrame) -> DataFrame:
    """Per treatment and lab test, the last result up to its start and the first one after.

    Only results that are plain decimal numbers count; several of one day give their mean.
    """
    events = clean_tokens(events.select("patient_id", "event_type", "start_date", "agent", "test", "result"))
    treatments = (events.where("event_type = 'TREATMENT' AND agent IS NOT NULL AND patient_id IS NOT NULL")
                  .select("patient_id", "agent", F.col("start_date").alias("begun")).distinct())
    results = (events.where((F.col("event_type") == "LAB_TEST") & F.col("test").isNotNull()
                            & F.col("result").rlike(r"^-?[0-9]+(\.[0-9]+)?$"))
               .select("patient_id", "test", "start_date", "result").distinct()
               .groupBy("patient_id", "test", "start_date").agg(F.avg(F.col("result").cast("double")).alias("mean")))
    earlier = F.col("start_date") <= F.col("begun")
    day = F.struct(F.col("start_date").alias("day"), F.col("mean"))
    return (treatments.join(results, "patient_id")
            .groupBy("patient_id", "agent", F.col("begun").alias("start_date"), "test")
            .agg(F.max(F.when(earlier, day)).alias("last"), F.min(F.when(~earlier, day)).alias("next"))
            .where("last IS NOT NULL AND next IS NOT NULL")
            .select("patient_id", "agent", "start_date", "test", F.col("last.day").alias("before_date"),
                    F.col("last.mean").alias("before"), F.col("next.day").alias("after_date"),
                    F.col("next.mean").alias("after")))


def timeline_orphan_events(timeline: DataFrame, exports: DataFrame) -> DataFrame:
    """Per lab and event type, events whose patient has no exported row."""
    known = exports.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    orphans = timeline.join(known, "patient_id", "left_anti")
    return orphans.groupBy("lab", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("patient_id").alias("patients"))


def registry_id_audit(samples: DataFrame) -> DataFrame:
    """Null, over-long, repeated and conflicting sample IDs of the exported registry."""
    per_id = samples.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("patient_id").alias("patients"))
    repeated = (samples.groupBy(*samples.columns).count().where(F.col("count") > 1)
                .select(F.col("sample_id").alias("__sid")).distinct()
                .withColumn("__repeated", F.lit(True)))
    marked = per_id.join(repeated, F.col("sample_id").eqNullSafe(F.col("__sid")), "left")
    issues = F.array_compact(F.array(
        F.when(F.col("sample_id").isNull(), F.lit("null_id")),
        F.when(F.length("sample_id") >= MAX_SAMPLE_ID_LENGTH, F.lit("too_long")),
        F.when(F.col("patients") > 1, F.lit("two_patients")),
        F.when(F.col("__repeated"), F.lit("repeated_row"))))
    return marked.select(F.explode(issues).alias("issue"), "sample_id",
                         F.col("rows").cast("bigint").alias("rows"))


_TOKENS = "('N/A', '', 'unavailable')"


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


# DuckDB oracles over the raw tables, stating what each job returns.
_SAMPLES_CLEAN = f"""
samples_clean AS (
  SELECT {_clean('batch')} AS batch, {_clean('patient_id')} AS patient_id,
         {_clean('sample_id')} AS sample_id, {_clean('sample_type')} AS sample_type,
         {_clean('tissue_site')} AS tissue_site, {_clean('somatic_status')} AS somatic_status,
         {_clean('lab')} AS lab
  FROM sample_exports)"""

_PATIENTS_CLEAN = f"""
patients_clean AS (
  SELECT {_clean('patient_id')} AS patient_id, {_clean('lab')} AS lab,
         {_clean('os_status')} AS os_status, os_months, {_clean('gender')} AS gender, age
  FROM patient_exports)"""

_EVENTS_CLEAN = f"""
events_clean AS (
  SELECT {_clean('patient_id')} AS patient_id, {_clean('lab')} AS lab,
         {_clean('event_type')} AS event_type, start_date, stop_date,
         {_clean('test')} AS test, {_clean('result')} AS result, {_clean('agent')} AS agent,
         {_clean('dosage')} AS dosage
  FROM timeline_events),
lab_events AS (
  SELECT DISTINCT patient_id, lab, start_date, stop_date, test, result
  FROM events_clean WHERE event_type = 'LAB_TEST'),
never AS (
  SELECT patient_id FROM lab_events WHERE test = 'Tobacco: Smoking History'
  GROUP BY patient_id
  HAVING bool_and(coalesce(result IN ('Never (less than 100 in lifetime)', 'Never Smoker',
                                      'Never Smoked'), false)))"""

REFRESH_SAMPLE_REGISTRY_SQL = "WITH " + _SAMPLES_CLEAN + """,
new AS (
  SELECT DISTINCT patient_id, sample_id, sample_type, tissue_site, somatic_status, lab
  FROM samples_clean WHERE batch = 'new' AND sample_id IS NOT NULL AND length(sample_id) < 50)
SELECT * FROM new
UNION ALL
SELECT patient_id, sample_id, sample_type, tissue_site, somatic_status, lab
FROM samples_clean o WHERE batch = 'old'
  AND NOT EXISTS (SELECT 1 FROM new n WHERE n.sample_id = o.sample_id)
"""

CURATE_PATIENTS_SQL = "WITH " + _PATIENTS_CLEAN + "," + _EVENTS_CLEAN + """,
patients AS (SELECT DISTINCT * FROM patients_clean),
deaths AS (SELECT patient_id, result FROM lab_events WHERE test = 'Cause of Death')
SELECT p.patient_id, p.lab, p.os_status, p.os_months, p.gender, p.age,
       CASE WHEN n.patient_id IS NOT NULL THEN 'Never Smoked' END AS tobacco_smoking,
       d.result AS cause_of_death
FROM patients p LEFT JOIN never n ON n.patient_id = p.patient_id
LEFT JOIN deaths d ON d.patient_id = p.patient_id
"""

DEATH_STATUS_CONFLICTS_SQL = "WITH " + _PATIENTS_CLEAN + "," + _EVENTS_CLEAN + """
SELECT DISTINCT e.patient_id, p.os_status
FROM events_clean e LEFT JOIN patients_clean p ON p.patient_id = e.patient_id
WHERE e.event_type = 'LAB_TEST' AND e.test = 'Deceased'
  AND (p.os_status IS NULL OR p.os_status <> 'DECEASED')
"""

CURATE_LAB_TIMELINE_SQL = "WITH " + _PATIENTS_CLEAN + "," + _EVENTS_CLEAN + """,
conflicts AS (
  SELECT e.patient_id FROM events_clean e LEFT JOIN patients_clean p ON p.patient_id = e.patient_id
  WHERE e.event_type = 'LAB_TEST' AND e.test = 'Deceased'
    AND (p.os_status IS NULL OR p.os_status <> 'DECEASED'))
SELECT e.* FROM lab_events e
WHERE e.test IS NULL
   OR NOT ((e.test = 'Tobacco: Smoking History' AND e.patient_id IN (SELECT patient_id FROM never))
           OR e.test = 'Cause of Death'
           OR (e.test = 'Deceased' AND NOT EXISTS (SELECT 1 FROM conflicts)))
"""

TREATMENT_TIMELINE_SQL = "WITH " + _EVENTS_CLEAN + """
SELECT DISTINCT patient_id, lab, start_date, stop_date, agent, dosage,
       CASE WHEN contains(dosage, ', ') THEN split_part(dosage, ', ', 1) END AS dose
FROM events_clean WHERE event_type = 'TREATMENT'
"""

_COMPENDIUM_ID = f"""
compendium_ids AS (
  SELECT *,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(
      coalesce({_clean('site_donor_id')},
        CASE WHEN starts_with({_clean('site_id')}, 'TH')
               THEN regexp_extract(th_sampleid, '^(.*)_[^_]*$', 1)
             WHEN lower({_clean('site_id')}) = 'target' THEN substr(th_sampleid, 1, 16)
             WHEN lower({_clean('site_id')}) = 'tcga' THEN substr(th_sampleid, 1, 12) END),
      '[ /]', '_', 'g'), '^icgc__', ''), '[()]', '', 'g'),
      '_withJunctionsOnGenome_dupsFlagged', '', 'g'), '_RNA-seq_PAIRED_ICGC', '', 'g'),
      '_RNA-Seq_paired-end_ICGC', '', 'g'), 'RNA-Seq_paired-end_MB-', '', 'g'),
      '_RNA_tumor_ICGC', '', 'g') AS derived_patient_id
  FROM compendium_samples)"""

COMPENDIUM_PATIENTS_SQL = "WITH " + _COMPENDIUM_ID + f"""
SELECT DISTINCT derived_patient_id AS patient_id, {_clean('site_donor_id')} AS site_donor_id,
       age_at_dx AS age, {_clean('gender')} AS gender, {_clean('site_id')} AS site_id,
       CASE WHEN pedaya = 'Yes, age < 30 years' THEN 'Yes' ELSE {_clean('pedaya')} END AS pedaya
FROM compendium_ids
"""


def _title_sql(col: str) -> str:
    low = f"lower({col})"
    return (f"CASE WHEN {col} IS NOT NULL THEN array_to_string(list_transform(range(length({low})), "
            f"lambda i: CASE WHEN i = 0 OR NOT regexp_matches(substr({low}, i, 1), '^\\p{{L}}$') "
            f"THEN upper(substr({low}, i + 1, 1)) ELSE substr({low}, i + 1, 1) END), '') END")


COMPENDIUM_SAMPLE_TABLE_SQL = "WITH " + _COMPENDIUM_ID + f"""
SELECT c.derived_patient_id AS patient_id, c.th_sampleid AS sample_id, c.th_sampleid AS th_sample_id,
       {_title_sql('t.cancer_type')} AS cancer_type,
       {_title_sql('c.disease')} AS cancer_type_detailed,
       {_title_sql('t.tumor_site')} AS metastatic_site,
       c.site_sampleid AS site_sample_id,
       CASE WHEN c.dataset_accession IN ('unavailable', '') THEN NULL ELSE c.dataset_accession END
         AS dataset_accession
FROM compendium_ids c LEFT JOIN cancer_types t ON c.disease = t.cancer_subtypes
"""

CROSSWALK_PATIENTS_SQL = "WITH " + _PATIENTS_CLEAN + f"""
SELECT DISTINCT {_clean('c.portal_patient_id')} AS patient_id, p.os_status, p.os_months, p.gender,
       p.age, {_clean('c.lab_patient_uuid')} AS lab_patient_uuid,
       {_clean('c.clinic_patient_uuid')} AS clinic_patient_uuid,
       {_clean('c.clinic_subject_id')} AS clinic_subject_id
FROM patient_crosswalk c LEFT JOIN patients_clean p ON p.patient_id = {_clean('c.portal_patient_id')}
"""

CROSSWALK_SAMPLES_SQL = """
WITH names AS (
  SELECT unnest(header[2:]) AS name FROM lab_files WHERE kind = 'matrix' AND lab = 'VEGA'),
samples AS (
  SELECT CASE WHEN regexp_matches(name, '^X[0-9]') THEN substr(name, 2) ELSE name END AS sample_id
  FROM names),
cw AS (SELECT DISTINCT substr(contrast_id, 1, 8) AS prefix, portal_patient_id, lab_barcode, contrast_id
       FROM patient_crosswalk)
SELECT cw.portal_patient_id AS patient_id, s.sample_id, cw.lab_barcode AS barcode, cw.contrast_id
FROM samples s LEFT JOIN cw ON s.sample_id = cw.prefix
WHERE cw.portal_patient_id IS NOT NULL AND s.sample_id IS NOT NULL AND cw.lab_barcode IS NOT NULL
  AND cw.contrast_id IS NOT NULL
"""

MERGE_CLINICAL_PATIENTS_SQL = "WITH " + _PATIENTS_CLEAN + """
SELECT patient_id, os_status, os_months, gender, age, lab FROM patients_clean
"""

MERGE_CLINICAL_SAMPLES_SQL = "WITH " + _SAMPLES_CLEAN + """
SELECT patient_id, sample_id, sample_type, tissue_site, somatic_status, lab FROM samples_clean
WHERE patient_id IS NOT NULL AND sample_id IS NOT NULL AND sample_type IS NOT NULL
  AND tissue_site IS NOT NULL AND somatic_status IS NOT NULL AND lab IS NOT NULL
"""

MERGE_TIMELINES_SQL = "WITH " + _EVENTS_CLEAN + """
SELECT patient_id, start_date, stop_date, event_type, test, result, agent, dosage, lab
FROM events_clean
"""

CROSS_LAB_PATIENT_CONFLICTS_SQL = "WITH " + _PATIENTS_CLEAN + """,
attrs AS (
  SELECT patient_id, 'os_status' AS attribute, os_status AS value FROM patients_clean
  UNION ALL SELECT patient_id, 'os_months', regexp_replace(CAST(os_months AS VARCHAR), '\\.0$', '')
  FROM patients_clean
  UNION ALL SELECT patient_id, 'gender', gender FROM patients_clean
  UNION ALL SELECT patient_id, 'age', regexp_replace(CAST(age AS VARCHAR), '\\.0$', '')
  FROM patients_clean),
vals AS (
  SELECT patient_id, attribute, list_sort(list(DISTINCT value)) AS values
  FROM attrs WHERE value IS NOT NULL GROUP BY patient_id, attribute
  HAVING count(DISTINCT value) >= 2),
labs AS (SELECT patient_id, list_sort(list(DISTINCT lab) FILTER (WHERE lab IS NOT NULL)) AS labs
         FROM patients_clean GROUP BY patient_id)
SELECT v.patient_id, v.attribute, v.values, l.labs FROM vals v JOIN labs l USING (patient_id)
"""

PATIENT_SAMPLE_ORPHANS_SQL = "WITH " + _PATIENTS_CLEAN + "," + _SAMPLES_CLEAN + """,
known AS (SELECT DISTINCT patient_id FROM patients_clean WHERE patient_id IS NOT NULL),
with_id AS (SELECT * FROM samples_clean WHERE sample_id IS NOT NULL)
SELECT DISTINCT 'sample_without_patient' AS kind, sample_id AS id FROM with_id s
WHERE NOT EXISTS (SELECT 1 FROM with_id s2 JOIN known k ON k.patient_id = s2.patient_id
                  WHERE s2.sample_id = s.sample_id)
UNION ALL
SELECT DISTINCT 'patient_without_sample', patient_id FROM known k
WHERE NOT EXISTS (SELECT 1 FROM with_id s WHERE s.patient_id = k.patient_id)
"""

TIMELINE_ORPHAN_EVENTS_SQL = """
SELECT lab, event_type, count(*) AS events, count(DISTINCT patient_id) AS patients
FROM timeline_events t
WHERE NOT EXISTS (SELECT 1 FROM patient_exports p WHERE p.patient_id = t.patient_id)
GROUP BY lab, event_type
"""

REGISTRY_ID_AUDIT_SQL = """
WITH per_id AS (
  SELECT sample_id, count(*) AS rows, count(DISTINCT patient_id) AS patients
  FROM sample_exports GROUP BY sample_id),
rep_ids AS (
  SELECT DISTINCT e.sample_id FROM sample_exports e
  GROUP BY e.batch, e.exported_at, e.patient_id, e.sample_id, e.sample_type, e.tissue_site,
           e.somatic_status, e.lab
  HAVING count(*) > 1)
SELECT 'null_id' AS issue, sample_id, rows FROM per_id WHERE sample_id IS NULL
UNION ALL SELECT 'too_long', sample_id, rows FROM per_id WHERE length(sample_id) >= 50
UNION ALL SELECT 'two_patients', sample_id, rows FROM per_id WHERE patients > 1
UNION ALL SELECT 'repeated_row', p.sample_id, p.rows FROM per_id p
  WHERE EXISTS (SELECT 1 FROM rep_ids r WHERE r.sample_id IS NOT DISTINCT FROM p.sample_id)
"""

TREATMENT_LAB_CHANGES_SQL = """
WITH t AS (
  SELECT DISTINCT patient_id, agent, start_date AS begun FROM timeline_events
  WHERE event_type = 'TREATMENT' AND agent NOT IN ('N/A', '', 'unavailable')),
r AS (
  SELECT patient_id, test, start_date AS day, avg(CAST(result AS DOUBLE)) AS mean
  FROM (SELECT DISTINCT patient_id, test, start_date, result FROM timeline_events
        WHERE event_type = 'LAB_TEST' AND test NOT IN ('N/A', '', 'unavailable')
          AND regexp_full_match(result, '-?[0-9]+([.][0-9]+)?'))
  GROUP BY ALL)
SELECT patient_id, agent, begun AS start_date, test,
       max(day) FILTER (WHERE day <= begun) AS before_date,
       arg_max(mean, day) FILTER (WHERE day <= begun) AS before,
       min(day) FILTER (WHERE day > begun) AS after_date,
       arg_min(mean, day) FILTER (WHERE day > begun) AS after
FROM t JOIN r USING (patient_id) GROUP BY patient_id, agent, begun, test
HAVING before_date IS NOT NULL AND after_date IS NOT NULL
"""
