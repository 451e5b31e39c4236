"""Every job runs on tables that have their columns but no rows."""

import os
import tempfile

import pytest

from tidewatch.__main__ import job_names
from tidewatch.plans import jobs
from tidewatch.sources.tables import TABLES

SLOW = {"bloom_label_classifier", "next_day_bloom_forecast"}  # models need rows to fit


@pytest.fixture(scope="module")
def empty_dir(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in TABLES:
        spark.read.parquet(os.path.join(small, f"{t}.parquet")).where("false") \
            .write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


@pytest.mark.parametrize("name", [n for n in job_names() if n not in SLOW])
def test_job_on_empty_tables(spark, empty_dir, name):
    rows = getattr(jobs, name)(spark, empty_dir).collect()
    if name == "risk_distribution":
        assert [r["n"] for r in rows] == [0, 0, 0, 0]
    elif name == "dataset_summary":
        assert rows[0]["record_count"] == 0
    elif name == "fuzzy_location_match":
        assert [(r["site_name"], r["matched_location"], r["incident_count"]) for r in rows] == \
            [("Open Water", None, 0)]
    elif name == "summary_report":
        assert len(rows) == 8
    else:
        assert rows == []
