"""Every job runs on tables that have their schemas but no rows."""

import duckdb
import pytest

from cohortkit import jobs
from cohortkit.__main__ import job_names
from cohortkit.sources.tables import STUDY_TABLES


@pytest.fixture(scope="module")
def empty_tables(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    con = duckdb.connect()
    for name in [*STUDY_TABLES, "text_lines", "vcf_records", "variant_effects", "lift_blocks"]:
        con.execute(f"COPY (SELECT * FROM '{sf001}/{name}.parquet' LIMIT 0) "
                    f"TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder


@pytest.mark.parametrize("name", job_names())
def test_job_runs_without_rows(spark, empty_tables, name):
    df = getattr(jobs, name)(spark, empty_tables)
    rows = df.collect()
    if name == "duplicate_rows_report":
        assert len(rows) == len(STUDY_TABLES) and all(r.rows == 0 for r in rows)
    elif not name.startswith("export_"):
        assert rows == []
