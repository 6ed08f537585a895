"""Physical-plan checks: pruning, pushdown, no Python in analytics, one scan for the bundle."""

from __future__ import annotations

import pytest

from caskflow import jobs
from caskflow.plans import batch
from caskflow.sources import csv_io

ANALYTIC = [
    "clean_sales", "summary_bundle", "top_items_per_year", "supplier_comparison", "warehouse_retail_lag_correlation",
    "item_growth_rates", "peak_month_for_most_items", "sales_distribution", "sales_distribution_approx",
    "supplier_abc_tiers", "missing_months", "feed_quality_audit", "duplicate_feed_records", "summary_as_json",
    "sample_as_csv", "build_prompts",
]


def _final_plan(df) -> str:
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ANALYTIC)
def test_analytics_stay_in_the_jvm(spark, sf0001, name):
    plan = _final_plan(getattr(jobs, name)(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_cleaning_reads_only_the_nine_raw_columns(spark, sf0001):
    plan = _final_plan(jobs.clean_sales(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "file_name" not in scan and "delivered_at" not in scan and "line_no" not in scan
    assert "raw_warehouse_sales" in scan


def test_bundle_scans_the_feed_once(spark, sf0001):
    plan = _final_plan(jobs.summary_bundle(spark, sf0001))
    # The grouping sets are stored once; the result reads them, not the feed.
    assert plan.count("FileScan parquet") == 0 and plan.count("Scan ExistingRDD") == 2


def test_year_filter_prunes_partitions_of_the_stored_table(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    table = f"{scratch_dir}/table"
    batch.refresh_snapshot(spark, feed, table)
    df = csv_io.table_scan(spark, table).filter("year = 2019 AND supplier = 'default'")
    plan = _final_plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert "PushedFilters: [IsNotNull(supplier), EqualTo(supplier,default)]" in plan


def test_top_k_does_not_sort_everything_in_one_task(spark, sf0001):
    plan = _final_plan(jobs.top_5_items_by_sales(spark, sf0001))
    assert "TakeOrderedAndProject" in plan


def test_repeated_records_are_found_without_moving_the_others(spark, sf0001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as if there were very many repeated records
    try:
        plan = _final_plan(jobs.duplicate_feed_records(spark, sf0001))
    finally:
        spark.conf.set(limit, before)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan and "BroadcastHashJoin" in plan


def test_forecasts_bring_each_history_together_once(spark, sf0001):
    # Histories are stored; neither past nor coming months are forecast with another shuffle.
    assert "Exchange" not in _final_plan(jobs.forecast_item_sales(spark, sf0001))


# Jobs that read the feed more than once by design: the repeat finder hashes
# first and then groups only candidates; exact quartiles combine per-group
# statistics with per-value counts; prompts join summaries with raw samples;
# dropped records are looked up in a catalog of the others.
MULTI_PASS = {"duplicate_feed_records", "sales_distribution", "build_prompts", "supplier_prompts", "recover_dropped_records"}
WRITING = {
    "csv_scan_quoted", "preprocess_raw_feed", "load_processed_to_table", "load_skip_bad_rows", "csv_sink_quoted",
    "csv_sink_compacted", "csv_scan_glob", "csv_sink_gzip", "bulk_load_csv", "refresh_snapshot", "table_scan",
    "ingest_new_files", "sales_table_changes", "current_summaries", "report_text_sink", "answer_business_questions",
}


def _analytic_jobs():
    from caskflow.__main__ import available_jobs

    return sorted(set(available_jobs()) - MULTI_PASS - WRITING)


# Scans of the feed in the final plan, where it is not one: jobs that store
# grouped rows first read only these in the end, and jobs over the latest
# deliveries read the files' names and times once more to find them.
SCANS = {
    "supplier_comparison": 0, "supplier_abc_tiers": 0, "summary_bundle": 0, "summary_as_json": 0, "forecast_item_sales": 0,
    "renumbered_items": 0, "check_report_figures": 0, "sales_level_shifts": 2,
    **dict.fromkeys((
        "item_fragmentation", "item_type_frequency", "item_type_sales_share", "low_volume_suppliers", "missing_months",
        "peak_and_trough_months", "peak_month_for_most_items", "steady_transfer_low_retail", "supplier_concentration",
        "supplier_sales_share",
    ), 0),
    "current_sales": 2, "item_catalog": 2, "sales_restatements": 2,
}


@pytest.mark.parametrize("name", _analytic_jobs())
def test_analytic_job_scans_the_feed_once(spark, sf0001, name):
    plan = _final_plan(getattr(jobs, name)(spark, sf0001))
    assert plan.count("FileScan parquet") == SCANS.get(name, 1)
