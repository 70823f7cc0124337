"""Streaming jobs: final results equal batch answers, also across stops, restarts and replays."""

import os

import duckdb
import pytest

from cohortkit import jobs
from cohortkit.streaming import jobs as streams
from support import assert_same_rows, bag


def _split(source_dir, table, out_dir, parts):
    """Writes the table as ``parts`` files in ``out_dir``; returns their paths in arrival order."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW t AS SELECT *, row_number() OVER () AS __i "
                f"FROM read_parquet('{source_dir}/{table}.parquet')")
    paths = []
    for k in range(parts):
        path = os.path.join(out_dir, f"part-{k}.parquet")
        con.execute(f"COPY (SELECT * EXCLUDE (__i) FROM t WHERE __i % {parts} = {k}) TO '{path}'")
        paths.append(path)
    return paths


CASES = [
    ("sample_exports", streams.run_sample_registry, streams.STREAMING_SAMPLE_REGISTRY_SQL),
    ("timeline_events", streams.run_smoking_status, streams.STREAMING_SMOKING_STATUS_SQL),
    ("timeline_events", streams.run_daily_event_loads, streams.STREAMING_DAILY_EVENT_LOADS_SQL),
]


@pytest.mark.parametrize("table,run,sql", CASES, ids=["registry", "smoking", "daily_loads"])
def test_stream_restarts_and_replays(spark, sf001, scratch, table, run, sql):
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staged)
    os.makedirs(incoming)
    parts = _split(sf001, table, staged, 3)
    folders = streams.StreamFolders(os.path.join(scratch, "stream"))
    for i, part in enumerate(parts):
        os.link(part, os.path.join(incoming, os.path.basename(part)))
        result = run(spark, incoming, folders)
    assert_same_rows(result, sf001, sql)
    # Replaying every row again under new file names must not change the result
    # for the jobs whose result counts distinct facts only.
    if run is not streams.run_daily_event_loads:
        for part in parts:
            os.link(part, os.path.join(incoming, "again-" + os.path.basename(part)))
        assert_same_rows(run(spark, incoming, folders), sf001, sql)


def test_mutation_stream_restarts_and_ignores_reingested_rows(spark, sf001, scratch):
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staged)
    os.makedirs(incoming)
    parts = _split(sf001, "maf_rows", staged, 3)
    lab_files = spark.read.parquet(f"{sf001}/lab_files.parquet")
    folders = streams.StreamFolders(os.path.join(scratch, "stream"))
    for part in parts:
        os.link(part, os.path.join(incoming, os.path.basename(part)))
        result = streams.run_mutation_ingest(spark, incoming, lab_files, folders)
    assert_same_rows(result, sf001, streams.STREAMING_MUTATION_INGEST_SQL)
    os.link(parts[0], os.path.join(incoming, "again.parquet"))
    result = streams.run_mutation_ingest(spark, incoming, lab_files, folders)
    assert_same_rows(result, sf001, streams.STREAMING_MUTATION_INGEST_SQL)
    assert streams.quarantined_rows(spark, folders).count() == 0


def test_mutation_stream_quarantines_rows_of_failing_files(spark, sf001, scratch):
    from pyspark.sql import functions as F
    from cohortkit.plans import mutations

    rows = spark.read.parquet(f"{sf001}/maf_rows.parquet")
    target = (spark.read.parquet(f"{sf001}/lab_files.parquet")
              .where(F.col("file_name").endswith(".somatic.maf")).agg(F.min("path")).first()[0])
    # Made up for the test: drop one required column from one file's header.
    lab_files = spark.read.parquet(f"{sf001}/lab_files.parquet").withColumn(
        "header", F.when(F.col("path") == target, F.array_remove("header", "Variant_Type"))
        .otherwise(F.col("header")))
    folders = streams.StreamFolders(os.path.join(scratch, "stream"))
    got = streams.run_mutation_ingest(spark, f"{sf001}/maf_rows.parquet", lab_files, folders)
    expected = mutations.merge_mutations_checked(lab_files, rows, keep_source=True).select(
        *streams.MUTATION_STREAM_COLUMNS)
    assert bag(got.collect()) == bag(expected.collect())
    quarantined = streams.quarantined_rows(spark, folders)
    assert quarantined.count() == rows.where(F.col("path") == target).count() > 0


@pytest.mark.parametrize("job,sql", [
    (jobs.streaming_sample_registry, streams.STREAMING_SAMPLE_REGISTRY_SQL),
    (jobs.streaming_smoking_status, streams.STREAMING_SMOKING_STATUS_SQL),
    (jobs.streaming_daily_event_loads, streams.STREAMING_DAILY_EVENT_LOADS_SQL),
    (jobs.streaming_mutation_ingest, streams.STREAMING_MUTATION_INGEST_SQL),
], ids=["registry", "smoking", "daily_loads", "mutations"])
@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_stream_jobs_match_sql(spark, request, dataset, job, sql):
    tables_dir = request.getfixturevalue(dataset)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_compacted_changelog_reads_the_same(spark, sf001, scratch):
    from cohortkit.streaming.common import compact_changelog, newest_snapshot
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staged)
    os.makedirs(incoming)
    parts = _split(sf001, "sample_exports", staged, 3)
    folders = streams.StreamFolders(os.path.join(scratch, "stream"))
    os.link(parts[0], os.path.join(incoming, "a.parquet"))
    streams.run_sample_registry(spark, incoming, folders)
    upto = compact_changelog(spark, folders.table, ["sample_id"], streams.REGISTRY_STREAM_COLUMNS)
    assert newest_snapshot(spark, folders.table)[0] == upto
    for i, part in enumerate(parts[1:]):
        os.link(part, os.path.join(incoming, f"b{i}.parquet"))
    result = streams.run_sample_registry(spark, incoming, folders)
    assert_same_rows(result, sf001, streams.STREAMING_SAMPLE_REGISTRY_SQL)
    compact_changelog(spark, folders.table, ["sample_id"], streams.REGISTRY_STREAM_COLUMNS)
    from cohortkit.streaming.common import latest_rows
    again = latest_rows(spark, folders.table, ["sample_id"], streams.REGISTRY_STREAM_COLUMNS)
    assert_same_rows(again, sf001, streams.STREAMING_SAMPLE_REGISTRY_SQL)


def test_a_replayed_batch_is_read_once(spark, sf001, scratch):
    from cohortkit.streaming.common import BATCH_COLUMN, committed_log
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    _split(sf001, "timeline_events", incoming, 1)
    folders = streams.StreamFolders(os.path.join(scratch, "stream"))
    first = streams.run_daily_event_loads(spark, incoming, folders)
    before = bag(first.collect())
    # A second attempt of batch 0, as left by a failure after the first attempt's write.
    log = committed_log(spark, folders.table).where(f"{BATCH_COLUMN} = 0").drop(BATCH_COLUMN, "_attempt")
    log.write.parquet(os.path.join(folders.table, f"{BATCH_COLUMN}=0", "_attempt=zzzz"))
    from cohortkit.streaming.common import latest_rows
    again = latest_rows(spark, folders.table, ["lab", "event_type", "load_day"],
                        ["lab", "event_type", "load_day", "events", "patients"])
    assert bag(again.collect()) == before
    assert committed_log(spark, folders.table).count() == log.count()


@pytest.mark.parametrize("table,run,sql", CASES, ids=["registry", "smoking", "daily_loads"])
def test_one_file_per_micro_batch(spark, sf001, scratch, table, run, sql):
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    _split(sf001, table, incoming, 4)
    folders = streams.StreamFolders(os.path.join(scratch, "stream"))
    result = run(spark, incoming, folders, files_per_trigger=1)
    assert_same_rows(result, sf001, sql)
    batches = {r[0] for r in spark.read.parquet(folders.table).select("_batch").distinct().collect()}
    assert len(batches) == 4


def test_snapshot_is_taken_when_due(spark, sf001, scratch):
    from cohortkit.streaming.common import compact_when_due, newest_snapshot
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    _split(sf001, "sample_exports", incoming, 3)
    folders = streams.StreamFolders(os.path.join(scratch, "stream"))
    streams.run_sample_registry(spark, incoming, folders, files_per_trigger=1)
    assert newest_snapshot(spark, folders.table) is None
    compact_when_due(spark, folders.table, ["sample_id"], streams.REGISTRY_STREAM_COLUMNS, every=3)
    assert newest_snapshot(spark, folders.table)[0] == 2
    again = streams.run_sample_registry(spark, incoming, folders)
    assert_same_rows(again, sf001, streams.STREAMING_SAMPLE_REGISTRY_SQL)


def test_new_log_is_readable_and_state_lies_on_disk(spark, sf001, scratch):
    from pathlib import Path
    from cohortkit.streaming.common import STATE_STORE, committed_log, create_log
    create_log(spark.range(3), f"{scratch}/log")
    assert committed_log(spark, f"{scratch}/log").select("id").collect() == []
    before, folders = spark.conf.get(STATE_STORE), streams.StreamFolders(f"{scratch}/registry")
    streams.run_sample_registry(spark, f"{sf001}/sample_exports.parquet", folders)
    assert list(Path(folders.checkpoint, "state").rglob("*.zip")) or list(Path(folders.checkpoint, "state").rglob("*.changelog"))
    assert spark.conf.get(STATE_STORE) == before
