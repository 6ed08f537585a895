"""Command-line runner, and invariants that hold across operators."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.__main__ import available_jobs, main
from caskflow.schema import UPLOAD_SCHEMA
from caskflow.sources import csv_io
from caskflow.sources.uploads import stage_uploads


def test_cli_lists_and_writes(spark, sf0001, scratch_dir, capsys):
    assert main(["--list"]) == 0
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert "top_items_per_year" in listed and listed == sorted(available_jobs())
    out = f"{scratch_dir}/out"
    assert main(["yearly_totals", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == jobs.yearly_totals(spark, sf0001).count()


def _total(df, col):
    return float(df.agg(F.sum(col)).collect()[0][0] or 0)


def test_summary_totals_agree(spark, sf001):
    sales = jobs.sales(spark, sf001)
    dated = sales.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
    by_type = _total(jobs.total_retail_sales_by_item_type(spark, sf001), "total_retail_sales")
    by_supplier = _total(jobs.retail_sales_by_supplier(spark, sf001), "total_retail_sales")
    assert by_type == pytest.approx(by_supplier)
    by_year = _total(jobs.total_retail_sales_by_year(spark, sf001), "total_retail_sales")
    assert by_year == pytest.approx(_total(sales.filter(F.col("year").isNotNull()), "retail_sales"))
    by_month = _total(jobs.monthly_sales_trend(spark, sf001), "total_retail_sales")
    assert by_month == pytest.approx(_total(dated, "retail_sales"))


@pytest.mark.parametrize("name,col,whole", [
    ("supplier_sales_share", "share_pct", 100.0),
    ("item_type_sales_share", "share_pct", 100.0),
    ("item_type_frequency", "row_share", 1.0),
])
def test_shares_add_up(spark, sf001, name, col, whole):
    assert _total(getattr(jobs, name)(spark, sf001), col) == pytest.approx(whole)


def test_item_profiles_add_up_to_one(spark, sf001):
    per_item = jobs.item_seasonal_profile(spark, sf001).groupBy("item_code").agg(F.sum("share_of_item").alias("s"))
    sums = [r["s"] for r in per_item.collect() if r["s"] is not None]
    assert sums and all(s == pytest.approx(1.0) for s in sums)


def test_accepted_plus_rejected_equals_records(spark, sf001, scratch_dir):
    raw = stage_uploads(spark.read.parquet(f"{sf001}/csv_uploads.parquet"), f"{scratch_dir}/raw")
    loaded = csv_io.load_skip_bad_rows(spark, raw, UPLOAD_SCHEMA)
    accepted = loaded.filter(F.col("bad_record").isNull()).count()
    rejected = loaded.filter(F.col("bad_record").isNotNull()).count()
    assert accepted + rejected == csv_io.csv_scan_quoted(spark, raw).count()
    assert rejected > 0


def test_seasonal_indexes_average_one(spark, sf001):
    idx = jobs.seasonal_index_by_type(spark, sf001).groupBy("item_type").agg(F.avg("seasonal_index").alias("m"))
    means = [r["m"] for r in idx.collect() if r["m"] is not None]
    assert means and all(m == pytest.approx(1.0) for m in means)


def test_rollup_subtotals_equal_their_months(spark, sf001):
    rows = jobs.volume_by_month_and_year(spark, sf001).collect()
    months = [r for r in rows if r["level"] == 0]
    years = {r["year"]: r for r in rows if r["level"] == 1}
    total = [r for r in rows if r["level"] == 3]
    assert len(total) == 1
    for y, sub in years.items():
        assert sub["retail_sales"] == sum(r["retail_sales"] for r in months if r["year"] == y)
        assert sub["warehouse_sales"] == sum(r["warehouse_sales"] for r in months if r["year"] == y)
    assert total[0]["retail_sales"] == sum(r["retail_sales"] for r in months)
