"""Run a named job over a data folder and write its result.

    python -m tidewatch list
    python -m tidewatch run JOB --data DIR --out PATH [--format parquet|json|csv] [--cluster]

The result replaces the table at PATH as a whole: it is a new folder there,
whose name is printed (the measurement table keeps obs_seq so file order
survives); ``json`` writes JSON Lines with NULL
fields kept; ``csv`` writes a header CSV with text kept exactly.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tidewatch.plans import jobs
from tidewatch.session import build_session
from tidewatch.sources.measurements import write_measurements_csv
from tidewatch.sources.published import current_folder, publish
from tidewatch.sources.sinks import write_json_records

# Jobs whose natural output is JSON records (the site listing and the
# per-request measurement rows are served as JSON).
JSON_JOBS = {"site_coverage", "request_measurements"}
SORT_KEYS = {"build_measurements": ["obs_seq"], "load_measurements": ["obs_seq"],
             "load_incidents": ["incident_id"], "measurement_rule_audit": ["obs_seq"],
             "answer_report": ["request_id"]}


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="tidewatch")
    sub = ap.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=job_names())
    run.add_argument("--data", required=True, help="folder holding the input Parquet tables")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=["parquet", "json", "csv"], default=None)
    run.add_argument("--master", default=None)
    run.add_argument("--cluster", action="store_true",
                     help="apply the large-cluster sizing profile (see tidewatch.session.CLUSTER_CONF)")
    args = ap.parse_args(argv)
    if args.cmd == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    spark = build_session(args.master, cluster=args.cluster)
    df = getattr(jobs, args.job)(spark, args.data)
    fmt = args.format or ("json" if args.job in JSON_JOBS else "parquet")
    if fmt == "json":
        write_json_records(df, args.out)
    elif fmt == "csv":
        write_measurements_csv(df, args.out)
    else:
        publish(df, args.out, sort_within=SORT_KEYS.get(args.job))
    print(current_folder(spark, args.out))
    return 0


if __name__ == "__main__":
    sys.exit(main())
