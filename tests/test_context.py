"""risk_context against a plain-Python reading of its definition."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tests.test_fuzzy import best, parse_iso, parse_report
from tidewatch.plans import jobs


def rows(d, name):
    return pq.read_table(os.path.join(d, f"{name}.parquet")).to_pylist()


def nn(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_risk_context_brute_force(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    meas = rows(d, "bloom_measurements")
    inc = rows(d, "hab_incidents")
    locs = sorted({r["locationText"] for r in inc if r["locationText"] is not None})
    got = {r["request_id"]: r for r in jobs.risk_context(spark, d).collect()}
    reqs = rows(d, "risk_requests")
    assert set(got) == {r["request_id"] for r in reqs}
    for q in reqs:
        g = got[q["request_id"]]
        fields = [q["site"], q["start_date"], q["end_date"], q["user_question"]]
        s, e = parse_iso(q["start_date"]), parse_iso(q["end_date"])
        if any(f is None or f == "" for f in fields):
            status = "missing_fields"
        elif s is None or e is None:
            status = "invalid_date"
        else:
            match = [m for m in meas if m["site_name"] == q["site"]
                     and (t := parse_iso(m["timestamp"])) is not None and s <= t <= e]
            status = "ok" if match else "no_measurements"
        assert g["status"] == status, q
        assert g["site"] == q["site"] and g["user_question"] == q["user_question"]
        if status != "ok":
            assert [g[c] for c in ("chl_a", "sst", "turbidity", "probability", "event_count",
                                   "matched_location", "score")] == [None] * 7
            continue
        last = max(match, key=lambda m: m["obs_seq"])
        assert g["chl_a"] == nn(last["chlorophyll_a"]) and g["sst"] == nn(last["sst"])
        assert g["turbidity"] == nn(last["turbidity"]) and g["probability"] == nn(last["bloom_probability"])
        b = best(q["site"], locs)
        assert g["matched_location"] == (b[1] if b else None)
        n = 0 if b is None else sum(1 for i in inc if i["locationText"] == b[1]
                                    and (p := parse_report(i["initialDate"])) is not None and s <= p <= e)
        assert g["event_count"] == n
