"""The command-line runner writes each job's output in its natural format."""

import json
import os
import tempfile

from tidewatch.__main__ import job_names, main
from tidewatch.sources.published import current_folder, read_published


def test_cli_writes_json_and_parquet(spark, small):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert "build_measurements" in job_names() and "risk_context" in job_names()
    assert main(["run", "site_coverage", "--data", small, "--out", f"{out}/cov"]) == 0
    folder = current_folder(spark, f"{out}/cov")
    rows = [json.loads(x) for f in os.listdir(folder) if f.endswith(".json") for x in open(f"{folder}/{f}")]
    assert rows and set(rows[0]) == {"site", "start_date", "end_date", "site_rank"}
    assert main(["run", "build_measurements", "--data", small, "--out", f"{out}/m"]) == 0
    m = read_published(spark, f"{out}/m")
    assert m.count() == m.select("obs_seq").distinct().count() > 0
