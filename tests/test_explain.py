"""Prompts, request bodies and the model call with a made-up client."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from tidewatch.operators.context import CONTEXT_COLUMNS
from tidewatch.operators.explain import (answer_requests, model_request_payloads, render_prompts,
                                         stub_reply)

SCHEMA = ("request_id long, site string, chl_a double, sst double, turbidity double, "
          "probability double, event_count long, user_question string, matched_location string, "
          "score double, status string")


def contexts(spark):
    # made-up contexts; one ok row with a missing reading and Unicode text
    rows = [(1, "Galway Bay", 12.345, 14.0, 3.0, 0.49, 2, "Is it safe? ¿Es seguro?", "Galway Bay", 1.0, "ok"),
            (2, "Bantry Bay", None, 13.5, 2.25, 0.05, 0, "Why?", None, None, "ok"),
            (3, None, None, None, None, None, None, "x", None, None, "missing_fields")]
    return spark.createDataFrame(rows, SCHEMA).select(*CONTEXT_COLUMNS)


def test_prompts_and_payloads(spark):
    p = {r[0]: r[1] for r in render_prompts(contexts(spark)).collect()}
    assert set(p) == {1, 2}
    assert "Galway Bay" in p[1] and "¿Es seguro?" in p[1] and "12.35" in p[1] or "12.34" in p[1]
    assert "n/a" in p[2] and " 0 " in p[2]
    body = {r[0]: json.loads(r[1]) for r in
            model_request_payloads(render_prompts(contexts(spark)), "m1").collect()}
    assert body[1]["messages"][0]["content"] == p[1]
    assert body[1]["max_tokens"] == 1000 and body[1]["temperature"] == 0.5
    assert set(body[1]) == {"model", "max_tokens", "temperature", "messages"}


class FlakyClient:
    """Made-up model: fails for the second request, answers the first."""

    def send(self, payload, timeout):
        prompt = json.loads(payload)["messages"][0]["content"]
        if "Bantry" in prompt:
            raise TimeoutError("made-up timeout")
        return stub_reply("answer for " + prompt[:10])


def test_answer_requests_once(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "answers")
    out = {r[0]: r for r in answer_requests(contexts(spark), FlakyClient, "m1", path).collect()}
    assert out[1]["status"] == "ok" and out[1]["answer"].startswith("answer for")
    assert out[2]["status"] == "model_error" and out[2]["answer"] is None
    assert out[3]["status"] == "missing_fields" and out[3]["prompt"] is None

    class Exploding:
        def send(self, payload, timeout):
            raise AssertionError("answered requests must not be called again")
    again = {r[0]: r for r in answer_requests(contexts(spark), Exploding, "m1", path).collect()}
    assert again == out

    class Working:
        def send(self, payload, timeout):
            assert "Galway" not in payload
            return stub_reply("late answer")
    final = {r[0]: r for r in answer_requests(contexts(spark), Working, "m1", path, save_every=1).collect()}
    assert final[1] == out[1] and final[2]["answer"] == "late answer"
    assert spark.read.parquet(path).groupBy("request_id").count().where(F.col("count") > 1).count() == 0


def test_each_group_of_calls_reads_its_own_prompts(spark):
    # made-up contexts; every request is asked once, whatever the size of the groups
    rows = [(k, "Bay", 1.0, 2.0, 3.0, 0.1, 0, f"q{k}", None, None, "ok") for k in range(40)]
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "answers")

    class Echo:
        def send(self, payload, timeout):
            return stub_reply(json.loads(payload)["messages"][0]["content"])
    table = spark.createDataFrame(rows, SCHEMA).select(*CONTEXT_COLUMNS)
    out = answer_requests(table, Echo, "m1", path, save_every=15).collect()
    assert len(out) == 40 and all(r["answer"] == r["prompt"] for r in out)
    assert spark.read.parquet(path).count() == 40
