"""Summaries as JSON, samples as CSV, prompts, model calls, failures and reports."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import subprocess
import sys
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.operators.summaries import SECTIONS
from caskflow.plans import daily, narrative
from caskflow.schema import clean_schema
from tests.compare import normalise


class HttpError(Exception):
    def __init__(self, status):
        super().__init__(f"HTTP {status}")
        self.status_code = status


class ScriptedClient:
    """A stand-in chat model for the tests: the prompt text says how to fail."""

    def __call__(self, messages):
        text = messages[-1]["content"]
        if "http" in text:
            raise HttpError(503)
        if "json" in text:
            raise json.JSONDecodeError("Expecting value", "{", 1)
        if "boom" in text:
            raise RuntimeError("read timeout")
        return "answer to " + text


class NeverCalled:
    def __call__(self, messages):
        raise AssertionError("the model was called again")


def scripted_factory():
    return ScriptedClient()


def never_factory():
    return NeverCalled()


def test_summary_json_equals_bundle(spark, sf001):
    doc = json.loads(jobs.summary_as_json(spark, sf001).collect()[0]["summary_json"], parse_float=Decimal)
    bundle = jobs.summary_bundle(spark, sf001).collect()
    assert set(doc) == set(SECTIONS)
    for r in bundle:
        section, key, measure, value = r["section"], r["key"], r["measure"], r["value"]
        if section == "monthly_sales_trend":
            y, m = (int(x) for x in key.split("-"))
            hit = [e for e in doc[section] if (e["year"], e["month"]) == (y, m)]
            assert len(hit) == 1 and float(hit[0]["retail_sales"]) == value
        elif section in ("warehouse_vs_retail_sales", "supplier_performance"):
            assert float(doc[section][measure][key]) == value
        elif section == "seasonal_trends":
            assert float(doc[section][key]) == pytest.approx(value)
        else:
            assert float(doc[section][key]) == value
    months = [(e["year"], e["month"]) for e in doc["monthly_sales_trend"]]
    assert months == sorted(months)
    assert list(doc["top_5_items_by_sales"]) == [r["key"] for r in sorted(
        (r for r in bundle if r["section"] == "top_5_items_by_sales"), key=lambda r: r["rank"])]


def test_sample_csv_parses_back_to_head_sample(spark, odd):
    text = jobs.sample_as_csv(spark, odd).collect()[0]["sample_csv"]
    assert text.endswith("\n")
    parsed = list(csv.reader(io.StringIO(text, newline="")))
    assert parsed[0] == jobs.sales(spark, odd).columns
    head = jobs.head_sample(spark, odd).collect()
    assert len(parsed) - 1 == len(head)
    for rec, row in zip(parsed[1:], head):
        for field, value in zip(rec, row):
            want = "" if value is None else str(value)
            assert field == want


def test_prompt_holds_questions_in_order_and_hash(spark, sf0001):
    row = jobs.build_prompts(spark, sf0001).collect()[0]
    prompt = row["prompt"]
    assert row["segment"] == "all"
    assert row["prompt_id"] == hashlib.sha256(prompt.encode("utf-8")).hexdigest()
    questions = [r["question"] for r in spark.read.parquet(f"{sf0001}/question_bank.parquet").orderBy("question_id").collect()]
    positions = [prompt.index(q) for q in questions]
    assert positions == sorted(positions)
    assert all(prompt.count(q) == 1 for q in questions)
    for name in SECTIONS:
        assert f"## {name}\n" in prompt
    assert jobs.build_prompts(spark, sf0001).collect()[0]["prompt_id"] == row["prompt_id"]


def test_answers_record_failures_and_are_sent_once(spark, scratch_dir):
    prompts = spark.createDataFrame(
        [(f"p{i}", "all", t) for i, t in enumerate(["fine", "http", "json", "boom"])],
        "prompt_id string, segment string, prompt string",
    )
    path = f"{scratch_dir}/answers"
    result = narrative.answer_prompts(spark, prompts, scripted_factory, path)
    got = {r["prompt_id"]: r for r in result.collect()}
    assert got["p0"]["answer"] == "answer to fine" and got["p0"]["error_kind"] is None
    assert (got["p1"]["error_kind"], got["p2"]["error_kind"], got["p3"]["error_kind"]) == ("http_status", "json_decode", "other")
    assert got["p1"]["error_message"] == "HTTP 503" and got["p1"]["answer"] is None
    # Reading the result again calls nothing: it is read from the stored answers.
    assert {r["prompt_id"]: r for r in result.collect()} == got
    assert spark.read.parquet(path).count() == 4
    log = narrative.answers_as_call_log(spark.read.parquet(path))
    failed = narrative.answer_failures(log).collect()
    assert sorted(r["last_status"] for r in failed) == ["error", "http_error", "json_error"]
    # A later run re-sends only the failed prompts, as their second attempt.
    again = {r["prompt_id"]: r for r in narrative.answer_prompts(spark, prompts, never_factory, path).collect()}
    assert again["p0"]["answer"] == "answer to fine"
    log = narrative.answers_as_call_log(spark.read.parquet(path))
    failed = narrative.answer_failures(log).collect()
    assert sorted(r["prompt_id"] for r in failed) == ["p1", "p2", "p3"]
    assert all(r["attempts"] == 2 for r in failed)


def test_failures_follow_the_latest_attempt(spark):
    rows = [
        (1, "a", "all", 1, "2020-01-01 00:00:00", "http_error", 500, None, "HTTP 500"),
        (2, "a", "all", 2, "2020-01-02 00:00:00", "ok", 200, "fine", None),
        (3, "b", "year=2019", 1, "2020-01-01 00:00:00", "ok", 200, "early", None),
        (4, "b", "year=2019", 2, "2020-01-03 00:00:00", "error", None, None, "timeout"),
        (4, "b", "year=2019", 2, "2020-01-03 00:00:00", "error", None, None, "timeout"),
    ]
    log = spark.createDataFrame(
        rows,
        "call_id bigint, prompt_id string, segment string, attempt int, requested_at string, status string, "
        "http_status int, answer string, error_message string",
    ).withColumn("requested_at", F.to_timestamp_ntz("requested_at"))
    failed = narrative.answer_failures(log).collect()
    assert [(r["prompt_id"], r["attempts"], r["last_status"]) for r in failed] == [("b", 2, "error")]


def test_reports_keep_text_exactly_and_are_replaced(spark, scratch_dir):
    rows = [
        (1, "p", "all", 1, "2020-01-01 00:00:00", "ok", 200, "old", None),
        (2, "p", "all", 2, "2020-01-02 00:00:00", "ok", 200, "line one\n\nline two\n", None),
        (3, "q", "supplier=a & b", 1, "2020-01-01 00:00:00", "ok", 200, "", None),
        (4, "r", "year=2019", 1, "2020-01-01 00:00:00", "error", None, None, "x"),
    ]
    schema = ("call_id bigint, prompt_id string, segment string, attempt int, requested_at string, status string, "
              "http_status int, answer string, error_message string")
    log = spark.createDataFrame(rows, schema).withColumn("requested_at", F.to_timestamp_ntz("requested_at"))
    path = f"{scratch_dir}/reports"
    got = {r["segment"]: r["report"] for r in narrative.report_text_sink(spark, log, path).collect()}
    assert got == {"all": "line one\n\nline two\n", "supplier=a & b": ""}
    newer = log.union(spark.createDataFrame([(5, "p", "all", 3, "2020-02-01 00:00:00", "ok", 200, "new", None)], schema)
                      .withColumn("requested_at", F.to_timestamp_ntz("requested_at")))
    got = {r["segment"]: r["report"] for r in narrative.report_text_sink(spark, newer, path).collect()}
    assert got == {"all": "new", "supplier=a & b": ""}


def test_failed_prompt_is_sent_again_on_the_next_run(spark, scratch_dir):
    prompts = spark.createDataFrame([("p", "all", "http")], "prompt_id string, segment string, prompt string")
    path = f"{scratch_dir}/answers"
    first = narrative.answer_prompts(spark, prompts, scripted_factory, path).collect()
    assert first[0]["error_kind"] == "http_status"
    fixed = prompts.withColumn("prompt", F.lit("fine now"))
    second = narrative.answer_prompts(spark, fixed, scripted_factory, path).collect()
    assert second[0]["answer"] == "answer to fine now"
    assert narrative.answer_prompts(spark, fixed, never_factory, path).collect()[0]["answer"] == "answer to fine now"
    log = narrative.answers_as_call_log(spark.read.parquet(path))
    assert sorted(r["attempt"] for r in log.collect()) == [1, 2]
    assert narrative.answer_failures(log).count() == 0


def test_daily_run_is_idempotent(spark, sf0001, scratch_dir):
    sleeps = []
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    questions = spark.read.parquet(f"{sf0001}/question_bank.parquet")
    paths = [f"{scratch_dir}/{n}" for n in ("table", "reports", "answers")]
    table = normalise(daily.daily_sales_run(spark, feed, questions, *paths, scripted_factory, sleep=sleeps.append).collect())
    reports = narrative.read_reports(spark, paths[1]).collect()
    assert [r["segment"] for r in reports] == ["all"] and reports[0]["report"].startswith("answer to # Role")
    again = daily.daily_sales_run(spark, feed, questions, *paths, never_factory, sleep=sleeps.append)
    assert normalise(again.collect()) == table
    assert narrative.read_reports(spark, paths[1]).collect() == reports
    assert sleeps == []


def test_daily_run_stops_and_raises_after_its_retry(spark, sf0001, scratch_dir):
    sleeps = []
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    bad_questions = spark.createDataFrame([(1, "t")], "question_id bigint, topic string")
    paths = [f"{scratch_dir}/{n}" for n in ("table", "reports", "answers")]
    with pytest.raises(Exception):
        daily.daily_sales_run(spark, feed, bad_questions, *paths, scripted_factory, sleep=sleeps.append)
    assert sleeps == [daily.RETRY_DELAY_SECONDS]
    import os

    assert not os.path.exists(paths[1]) and not os.path.exists(paths[2])


def test_one_prompt_per_supplier_with_its_own_summaries(spark, sf0001):
    rows = jobs.supplier_prompts(spark, sf0001).collect()
    suppliers = [r["supplier"] for r in jobs.retail_sales_by_supplier(spark, sf0001).collect()]
    assert sorted(r["segment"] for r in rows) == sorted(f"supplier={s}" for s in suppliers)
    for r in rows:
        assert r["prompt_id"] == hashlib.sha256(r["prompt"].encode("utf-8")).hexdigest()


def test_segment_summaries_equal_those_of_the_segment_alone(spark, sf0001):
    sales = jobs.sales(spark, sf0001).cache()
    for column, value in (("supplier", "valderosso beverage co"), ("year", 2019), ("item_type", "wine")):
        rows = narrative.summary_as_json(sales, by=(column,)).filter(F.col("segment") == f"{column}={value}").collect()
        alone = narrative.summary_as_json(sales.filter(F.col(column) == value)).collect()
        own = json.loads(rows[0]["summary_json"])
        assert own == json.loads(alone[0]["summary_json"]) and all(own.values())


def test_summary_json_per_segment_and_capped(spark, sf0001):
    sales = jobs.sales(spark, sf0001)
    per_year = {r["segment"]: json.loads(r["summary_json"]) for r in narrative.summary_as_json(sales, by=("year",)).collect()}
    years = sorted(r["year"] for r in jobs.total_retail_sales_by_year(spark, sf0001).collect())
    assert sorted(per_year) == sorted(f"year={y}" for y in years)
    for segment, doc in per_year.items():
        assert list(doc["total_retail_sales_by_year"]) == [segment.split("=")[1]]
    capped = json.loads(narrative.summary_as_json(sales, max_entries=2).collect()[0]["summary_json"])
    best = sorted(jobs.retail_sales_by_supplier(spark, sf0001).collect(), key=lambda r: (-r["total_retail_sales"], r["supplier"]))
    assert list(capped["retail_sales_by_supplier"]) == sorted(r["supplier"] for r in best[:2])
    assert all(len(v) <= 2 for v in capped["supplier_performance"].values())
    months = sorted((r["year"], r["month"]) for r in jobs.monthly_sales_trend(spark, sf0001).collect())
    assert [(m["year"], m["month"]) for m in capped["monthly_sales_trend"]] == months[-2:]


def test_signed_and_short_years_stay_in_date_order(spark):
    one = Decimal(1)
    rows = [(y, m, "a", "1", "d", "wine", one, one, one, None) for y, m in ((2019, 1), (219, 5), (-2019, 3), (2019, -1))]
    doc = json.loads(narrative.summary_as_json(spark.createDataFrame(rows, clean_schema())).first()["summary_json"])
    assert [(r["year"], r["month"]) for r in doc["monthly_sales_trend"]] == [(-2019, 3), (219, 5), (2019, -1), (2019, 1)]


def test_stored_answers_are_used_instead_of_calls(spark, scratch_dir):
    def failing_client():
        def call(messages):
            raise RuntimeError("called")

        return call

    prompts = spark.createDataFrame([("p1", "all", "a"), ("p2", "all", "b")], "prompt_id string, segment string, prompt string")
    rows = narrative.answer_prompts(
        spark, prompts, failing_client, f"{scratch_dir}/answers", store_factory=lambda: {"p1": "kept"}
    ).orderBy("prompt_id").collect()
    assert [(r["answer"], r["error_kind"]) for r in rows] == [("kept", None), (None, "other")]


def test_a_day_without_an_answer_is_retried_once_and_fails(spark, sf0001, scratch_dir):
    def dead_client():
        def call(messages):
            raise RuntimeError("no connection")

        return call

    waits = []
    with pytest.raises(RuntimeError, match="no answer"):
        daily.daily_sales_run(
            spark, jobs.feed(spark, sf0001), spark.read.parquet(f"{sf0001}/question_bank.parquet"),
            f"{scratch_dir}/t", f"{scratch_dir}/r", f"{scratch_dir}/a", dead_client, sleep=waits.append,
        )
    assert waits == [daily.RETRY_DELAY_SECONDS]


RETRIED_TASK = """
import os, sys
from pyspark.sql import SparkSession
from caskflow.plans import narrative

folder = sys.argv[1]

def make_client():
    def call(messages):
        text = messages[-1]["content"]
        with open(f"{folder}/calls", "a") as file:
            file.write(text + "\\n")
        if text == "third" and not os.path.exists(f"{folder}/lost"):
            open(f"{folder}/lost", "w").close()
            os._exit(1)  # the worker is lost during its third call
        if text == "second":
            raise ValueError("no answer")
        return text.upper()
    return call

spark = SparkSession.builder.master("local[1,4]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", folder).getOrCreate()
prompts = spark.createDataFrame([(f"p{i}", "all", text) for i, text in enumerate(["first", "second", "third"])], "prompt_id string, segment string, prompt string")
rows = narrative.answer_prompts(spark, prompts.coalesce(1).sortWithinPartitions("prompt_id"), make_client, f"{folder}/answers", concurrency=1).orderBy("prompt_id").collect()
assert [(r.answer, r.error_message) for r in rows] == [("FIRST", None), (None, "no answer"), ("THIRD", None)], rows
"""


def test_a_retried_task_does_not_send_its_prompts_again(scratch_dir):
    # Made-up prompts; a session of its own, as only this one retries tasks.
    subprocess.run([sys.executable, "-c", RETRIED_TASK, scratch_dir], check=True, timeout=300)
    with open(f"{scratch_dir}/calls") as file:
        calls = file.read().split()
    assert sorted(calls) == ["first", "second", "third", "third"]
