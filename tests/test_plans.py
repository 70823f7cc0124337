"""Plan properties and invariants of the jobs."""

import pytest
from pyspark.sql import functions as F

from cohortkit import jobs
from cohortkit.__main__ import job_names
from cohortkit.plans import clinical, fusions
from cohortkit.sources.lab_files import header_checked
from support import bag

# Jobs that start streams, fit models or write folders when called.
SIDE_EFFECTS = {"export_study", "expression_sample_clusters", "disease_from_expression",
                "patient_identity_clusters"}
BATCH_JOBS = sorted(
    name for name in job_names() if not name.startswith("streaming_") and name not in SIDE_EFFECTS)

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_or_pairwise_joins(spark, sf001, name):
    plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_refresh_registry_is_idempotent(spark, sf001):
    exports = spark.read.parquet(f"{sf001}/sample_exports.parquet")
    first = clinical.refresh_registry(exports)
    new = exports.where("batch = 'new'")
    again_input = new.unionByName(
        first.withColumns({"batch": F.lit("old"), "exported_at": F.lit(None).cast("timestamp")}),
        allowMissingColumns=True)
    again = clinical.refresh_registry(again_input)
    assert bag(again.collect()) == bag(first.collect())


def test_registered_and_unregistered_fusion_samples_partition_the_calls(spark, sf001):
    calls = spark.read.parquet(f"{sf001}/structural_calls.parquet")
    lab = spark.read.parquet(f"{sf001}/lab_files.parquet")
    registry = spark.read.parquet(f"{sf001}/sample_exports.parquet")
    every = {r.sample_id for r in fusions.fusion_calls(calls, lab).select("sample_id").distinct().collect()}
    registered = {r.tumor_sample_barcode for r in fusions.registered_fusion_calls(calls, lab, registry)
                  .select("tumor_sample_barcode").distinct().collect()}
    missing = {r.tumor_sample_barcode for r in
               fusions.unregistered_fusion_samples(calls, lab, registry).collect()}
    assert registered | missing == every and not registered & missing


def test_accepted_and_rejected_files_add_up(spark, sf001):
    lab = spark.read.parquet(f"{sf001}/lab_files.parquet").where("kind = 'structural'")
    calls = spark.read.parquet(f"{sf001}/structural_calls.parquet")
    checked = header_checked(lab, calls, ["lab"])
    counts = checked.agg(F.count_if("accepted"), F.count_if("rejected"), F.count(F.lit(1))).first()
    assert counts[0] + counts[1] == counts[2]


@pytest.mark.parametrize("name", ["merge_mutations_checked", "expression_profile", "cohort_case_lists",
                                  "curate_lab_timeline", "fusion_profile"])
def test_partition_count_changes_nothing(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(bag(getattr(jobs, name)(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
