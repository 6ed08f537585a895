"""Every job runs on tables with no rows and returns sensible empty results."""

from __future__ import annotations

import json

import pytest

from caskflow.__main__ import available_jobs

TABLES = ("sales_feed", "csv_uploads", "reply_log", "model_reports", "question_bank")


@pytest.fixture(scope="module")
def empty_tables(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_runs_on_empty_tables(spark, empty_tables, name):
    rows = available_jobs()[name](spark, empty_tables).collect()
    one_row = {"table_profile", "supplier_concentration", "summary_as_json", "sample_as_csv", "build_prompts"}
    assert len(rows) == (1 if name in one_row else 0)
    if name == "summary_as_json":
        doc = json.loads(rows[0]["summary_json"])
        assert doc["monthly_sales_trend"] == [] and doc["retail_sales_by_supplier"] == {}
