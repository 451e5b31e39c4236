"""Explaining risk with a language model the caller supplies.

Prompts and request bodies are built as columns.  The model is called from
executors with ``mapInPandas``: one client per partition, one call per ok
request, no retry inside a run, and failures recorded as a status.  Answers
are written once to a table keyed by request_id; a rerun skips requests that
already have an answer there, so task retries or a restart never call the
model twice for an answered request.  A client is any object with a method
``send(payload, timeout)``; it is built on the executor, so credentials that it
reads there never enter a column.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.text import fixed, whole
from tidewatch.session import checkpoint_root, scratch_path, ship_package
from tidewatch.sources.published import path_exists
from tidewatch.operators.replies import reply_text

MAX_TOKENS = 1000
TEMPERATURE = 0.5
TIMEOUT_SECONDS = 30.0

# Default prompt; the seven slots are filled per request.  Any template with
# the same named slots can be passed instead.
DEFAULT_TEMPLATE = (
    "Latest monitoring reading at {site}: chlorophyll-a {chl_a} mg/m3, "
    "sea surface temperature {sst} degrees C, turbidity {turbidity} NTU, "
    "bloom probability {probability}. "
    "{event_count} harmful algal bloom incidents were reported for this site in the "
    "selected period.\n\n"
    "Question: {user_question}\n\n"
    "Explain why a harmful algal bloom is predicted here and suggest two mitigation steps.")

SLOTS = ["site", "chl_a", "sst", "turbidity", "probability", "event_count", "user_question"]


def _java_format(template: str) -> str:
    """Named ``{slot}`` template to a positional Java format string."""
    out = template.replace("%", "%%")
    for i, slot in enumerate(SLOTS, start=1):
        out = out.replace("{" + slot + "}", f"%{i}$s")
    left = re.findall(r"\{[a-z_]+\}", out)
    if left:
        raise ValueError(f"unknown template slots: {left}")
    return out


def render_prompts(contexts: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """The prompt of every ok context; readings at two decimals, a NULL
    reading printed as a placeholder, the count as a whole number."""
    values = [F.col("site"), fixed("chl_a"), fixed("sst"), fixed("turbidity"),
              fixed("probability"), whole("event_count"), F.col("user_question")]
    return (contexts.where(F.col("status") == "ok")
            .select("request_id", F.format_string(_java_format(template), *values).alias("prompt")))


def payload_column(model: str, prompt: str = "prompt", max_tokens: int = MAX_TOKENS,
                   temperature: float = TEMPERATURE):
    msg = F.struct(F.lit("user").alias("role"), F.col(prompt).alias("content"))
    return F.to_json(F.struct(F.lit(model).alias("model"), F.lit(max_tokens).alias("max_tokens"),
                              F.lit(temperature).alias("temperature"),
                              F.array(msg).alias("messages")))


def model_request_payloads(prompts: DataFrame, model: str) -> DataFrame:
    """JSON request body per prompt: model, max_tokens, temperature and one
    user message holding the prompt."""
    return prompts.select("request_id", payload_column(model).alias("payload"))


def _caller(client_factory: Callable[[], object], timeout: float):
    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for b in batches:
            bodies, errors = [], []
            for payload in b["payload"]:
                try:
                    bodies.append(client.send(payload, timeout))
                    errors.append(None)
                except Exception as exc:  # a failed call becomes a status
                    bodies.append(None)
                    errors.append(type(exc).__name__)
            yield pd.DataFrame({"request_id": b["request_id"], "body": bodies, "error": errors})
    return call


def call_model(payloads: DataFrame, client_factory: Callable[[], object],
               timeout: float = TIMEOUT_SECONDS, concurrency: int | None = None) -> DataFrame:
    """One call per payload row; adds the raw response body and an error
    name.  Concurrent calls equal the number of partitions; ``concurrency``
    sets it (a round-robin repartition) to respect a rate limit."""
    ship_package(payloads.sparkSession)
    if concurrency:
        payloads = payloads.repartition(concurrency)
    return payloads.mapInPandas(_caller(client_factory, timeout),
                                "request_id bigint, body string, error string")


def answer_requests(contexts: DataFrame, client_factory: Callable[[], object], model: str,
                    answers_path: str, template: str = DEFAULT_TEMPLATE,
                    timeout: float = TIMEOUT_SECONDS, concurrency: int | None = None,
                    save_every: int = 1000) -> DataFrame:
    """Answer every ok context once and report every request.

    Calls are made only for ok requests without an answer at ``answers_path``.
    Answers are appended there, one row per request, in groups of about
    ``save_every`` requests, so a stopped run loses one group at most; a task
    that Spark repeats makes its calls of that group again.  Failed calls leave
    no row and are made again by the next run.  The report is read back: request_id,
    context_status, status, prompt, answer."""
    spark = contexts.sparkSession
    checkpoint_root(spark)
    # contexts feed the calls, the prompts and the report: computed once
    contexts = contexts.checkpoint()
    prompts = render_prompts(contexts, template)
    saved = spark.read.schema("request_id bigint, answer string")
    todo = prompts
    if path_exists(spark, answers_path):
        todo = prompts.join(saved.parquet(answers_path), "request_id", "left_anti")
    # open prompts are written once, a folder for each group, which then reads its own only
    groups = -(-todo.count() // save_every) or 1
    folder = scratch_path(spark, "open-prompts")
    (todo.withColumn("call_group", F.pmod(F.xxhash64("request_id"), F.lit(groups)))
     .repartition("call_group").write.partitionBy("call_group").parquet(folder))
    open_prompts = spark.read.schema("request_id bigint, prompt string, call_group bigint").parquet(folder)
    for group in range(groups):
        part = open_prompts.where(F.col("call_group") == group)
        results = call_model(model_request_payloads(part, model), client_factory, timeout, concurrency)
        answers = results.where(F.col("error").isNull()).select("request_id", reply_text("body").alias("answer"))
        answers.where(F.col("answer").isNotNull()).write.mode("append").parquet(answers_path)
    done = saved.parquet(answers_path)
    return (contexts.select("request_id", F.col("status").alias("context_status"))
            .join(prompts, "request_id", "left").join(done, "request_id", "left")
            .select("request_id", "context_status",
                    F.when((F.col("context_status") == "ok") & F.col("answer").isNull(),
                           F.lit("model_error")).otherwise(F.col("context_status")).alias("status"),
                    "prompt", "answer"))


def stub_reply(text: str) -> str:
    """A reply body in the messages format holding ``text``."""
    return json.dumps({"content": [{"type": "text", "text": text}]})
