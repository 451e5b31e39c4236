"""The operators of this package over the tables of a data folder, each with
its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (compression_score, decontaminate, line_dedup, mixing, near_duplicates, quality_rules, repeat_removal, token_files,
                           url_filter, whitening)
from tidewatch.llm import personal_data as personal_data_model
from tidewatch.session import scratch_path
from tidewatch.sources.tables import read_table

#: Sources weigh 5, 2 and 1 in turn; the mix holds half as many words again as all sources.
MIX_WEIGHTS, MIX_SHARE = (5, 2, 1), 1.5

#: Which parts of the web are wanted; the longest rule that fits a page decides.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))


def quality_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    rows = quality_rules.ledger(read_table(spark, sf_dir, "documents"))
    return rows.withColumns({
        "base_failed": ~quality_rules.kept(F.col("failures"), "length_and_repetition"),
        "kept": quality_rules.kept(F.col("failures"), "standard")})


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return mixing.mix_report(read_table(spark, sf_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document."""
    found = decontaminate.find_items(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def tokenizer_spec(name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file in the folder TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, read back
    from the files that hold the whole corpus."""
    return tokens_of(spark, read_table(spark, sf_dir, "documents"))


def tokens_of(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """As ``token_ids``, for any documents."""
    folder = scratch_path(spark, "tokens")
    return token_files.read_token_files(token_files.write_token_files(docs, folder, tokenizer_spec(), end_id=1), folder)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near-duplicate documents that every document is in."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document as the labels would mark it.  A fifth of the
    documents, by a checksum of the key, is never learned from."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = compression_score.fit_on_table(docs, labels, ~held_out)
    return compression_score.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data found in every document."""
    field = personal_data_model.ChainField().fit(personal_data_model.labelled_examples())
    return personal_data_model.find_personal_data(read_table(spark, sf_dir, "documents"), field)


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier line, exactly or nearly."""
    found = line_dedup.repeated_lines(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages that occurred before."""
    found = repeat_removal.remove_repeats(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight uncorrelated components of every embedding."""
    return whitening.whiten(read_table(spark, sf_dir, "embeddings"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or as learned from the rules."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
