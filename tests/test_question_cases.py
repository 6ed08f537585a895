"""Every question's answer over one small made-up sales table, worked out by hand."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caskflow.operators import audits, cleaning, insights, questions
from caskflow.session import materialize
from tests.test_analytic_cases import _sales
from tests.test_cleaning_cases import RAW_DDL, _raw

# Year, month, supplier, item code, description, item type, retail sales, retail transfers, warehouse sales.
SALES = [
    (2019, 1, "ann", "1", "ale", "beer", 10, 4, 0),
    (2019, 1, "bob", "1", "ale", "beer", 5, 0, 20),
    (2019, 2, "ann", "2", "ale", "beer", -3, 2, 1),
    (2020, 1, "bob", "3", "red", "wine", 12, 0, 0),
    (2020, 1, "cat", "3", "red", "wine", None, 6, 100),
    (2020, None, "cat", "4", "red", "wine", 7, None, -2),
    (None, 3, "cat", "4", "gin", "spirits", 1, 1, 0),
]

ANSWERS = {
    questions.avg_sales_by_description: ({}, [("ale", 4), ("gin", 1), ("red", 9.5)]),
    questions.avg_transfer_by_supplier_type: (
        {}, [("ann", "beer", 3), ("bob", "beer", 0), ("bob", "wine", 0), ("cat", "spirits", 1), ("cat", "wine", 6)]
    ),
    questions.channel_sales_over_time: ({}, [("beer", 2019, 1, 15, 20, -5), ("beer", 2019, 2, -3, 1, -4), ("wine", 2020, 1, 12, 100, -88)]),
    questions.sales_by_type_and_year: ({}, [("beer", 2019, 12), ("wine", 2020, 19)]),
    questions.seasonal_trend_by_type: ({}, [("beer", 1, 15, 1, 15), ("beer", 2, -3, 1, -3), ("wine", 1, 12, 1, 12)]),
    questions.item_channel_discrepancy: ({"k": 3}, [(1, "3", 12, 100, -88), (2, "4", 8, -2, 10), (3, "1", 15, 20, -5)]),
    questions.top_item_code: ({}, [(1, "1", 15, 2)]),
    questions.top_items_by_transfers: ({}, [(1, "ale", 6), (2, "red", 6), (3, "gin", 1)]),
    questions.top_supplier: ({}, [(1, "bob", 17)]),
    questions.supplier_comparison: ({}, [("ann", 7, 3, 10, 7 - 32 / 3), ("bob", 17, 1, 0, 17 - 32 / 3), ("cat", 8, 2, 9, 8 - 32 / 3)]),
    insights.item_fragmentation: ({"k": 1}, [("beer", 2, 12, 1.25), ("spirits", 1, 1, 1), ("wine", 2, 19, 12 / 19)]),
    insights.item_supplier_shares: ({}, [("1", "ann", 10, 2 / 3, 2), ("1", "bob", 5, 1 / 3, 2), ("3", "bob", 12, 1, 2), ("3", "cat", 0, 0, 2)]),
    insights.peak_and_trough_months: (
        {}, [("peak", 1, 2019, 1, 15), ("peak", 2, 2020, 1, 12), ("trough", 1, 2019, 2, -3), ("trough", 2, 2020, 1, 12)]
    ),
    insights.supplier_concentration: ({"k": 2}, [(2, 25, 32, 25 / 32)]),
    insights.top_suppliers_by_channel: ({"k": 2}, [("retail", 1, "bob", 17), ("retail", 2, "cat", 8), ("warehouse", 1, "cat", 98), ("warehouse", 2, "bob", 20)]),
    insights.warehouse_heavy_suppliers: ({}, [("cat", 8, 98, 12.25)]),
    insights.year_coverage: ({}, [(2019, 12, 1, 2, False, 6), (2020, 12, 1, 1, False, 12)]),
}


def _rows(df):
    """The result in order, decimals as floats."""
    return sorted(tuple(float(v) if isinstance(v, Decimal) else v for v in row) for row in df.collect())


@pytest.fixture(scope="module")
def sales(spark):
    return materialize(_sales(spark, SALES))


@pytest.mark.parametrize("question", ANSWERS, ids=lambda f: f.__name__)
def test_answers_over_the_small_table(sales, question):
    arguments, want = ANSWERS[question]
    got = _rows(question(sales, **arguments))
    assert len(got) == len(want)
    for row, expected in zip(got, want, strict=True):
        assert row == tuple(pytest.approx(v) if isinstance(v, (int, float)) else v for v in expected)


def test_seasonal_trend_pools_the_years_observed(spark):
    rows = [(y, 1, "s", "1", "d", "wine", v, 0, 0) for y, v in ((2018, 4), (2018, 5), (2020, 0))]
    assert _rows(questions.seasonal_trend_by_type(_sales(spark, rows))) == [("wine", 1, 9, 2, 4.5)]


def test_a_complete_year_has_all_twelve_months(spark):
    rows = [(2019, m, "s", "1", "d", "wine", 2, 0, 0) for m in range(1, 13)] + [(2020, 1, "s", "1", "d", "wine", 30, 0, 0)]
    assert _rows(insights.year_coverage(_sales(spark, rows))) == [(2019, 24, 2, 12, True, 2), (2020, 30, 1, 1, False, 30)]


def test_warehouse_heavy_limit_and_signs(spark):
    totals = {"edge": (0.1, 1), "none": (0, 5), "back": (-2, 4), "near": (0.1, 0.99), "idle": (0, 0), "sent": (-9, -1)}
    rows = [(2019, 1, s, "1", "d", "wine", r, 0, w) for s, (r, w) in totals.items()]
    assert _rows(insights.warehouse_heavy_suppliers(_sales(spark, rows))) == [("back", -2, 4, -2), ("edge", 0.1, 1, 10), ("none", 0, 5, None)]


def test_steady_transfers_exactly_at_both_limits(spark):
    def months(supplier, transfers, retail):
        return [(2019, m, supplier, "1", "d", "wine", retail if m == 1 else 0, t, 0) for m, t in enumerate(transfers, 1)]

    rows = months("edge", (0.1, 0.1, 0.2, 0), 0.1) + months("rare", (0.2, 0.2, 0, 0), 0) + months("sold", (0.1, 0.1, 0.2, 0), 0.11)
    rows += months("back", (1, 1, 1, -3), 0)
    assert _rows(questions.steady_transfer_low_retail(_sales(spark, rows))) == [("edge", 3, 0.75, 0.4, 0.1, 0.25)]


@pytest.mark.parametrize("unit", [1, 0.01, 0.07, 1234.56])
def test_spikes_exactly_at_the_limit(spark, unit):
    """Nine months at 1, but one at 2 and one at 0: a deviation of 1 is twice the standard deviation."""
    totals = [1, 1, 2, 1, 1, 1, 0, 1, 1]
    rows = [(2019, m, "s", "1", "d", t, v * unit, 0, 0) for t in ("wine", "flat") for m, v in enumerate(totals if t == "wine" else [1] * 9, 1)]
    got = _rows(insights.monthly_spikes(_sales(spark, rows)))
    assert [(r[0], r[2]) for r in got] == [("wine", 3), ("wine", 7)]
    assert [r[-1] for r in got] == pytest.approx([2, -2]) and got[0][4:6] == pytest.approx((unit, unit / 2))


def test_placeholder_suppliers_are_found_after_cleaning(spark):
    wine, beer = ("1", "d", "wine", "2.5", "0", "0"), ("1", "d", "beer", "x", "0", "0")
    rows = [("2019", "1", s, *rest) for s, rest in (("DEFAULT ", wine), ("default", wine), ("Default", beer), ("default\t", wine), ("de fault", wine))]
    assert _rows(insights.placeholder_supplier_sales(cleaning.clean_sales(_raw(spark, rows)))) == [("default", "beer", 1, 0), ("default", "wine", 2, 5)]


def _delivered(spark, records):
    """Feed rows of (file name, day of delivery, nine fields)."""
    rows = [(name, datetime.datetime(2020, 1, day), line, *fields) for line, (name, day, fields) in enumerate(records, 1)]
    return spark.createDataFrame(rows, f"file_name string, delivered_at timestamp_ntz, line_no bigint, {RAW_DDL}")


GOOD = ("2019", "1", "ann", "1", "ale", "beer", "1", "1", "1")


def _changed(**fields):
    names = ("year", "month", "supplier", "code", "description", "type", "retail", "transfers", "warehouse")
    return tuple(fields.get(name, value) for name, value in zip(names, GOOD, strict=True))


def test_quality_audit_counts_each_fault_per_delivery(spark):
    records = [("a.csv", 1, r) for r in (GOOD, _changed(supplier=None, year="x"), _changed(month="13"), _changed(year="x", retail="n/a"), _changed(supplier="  "))]
    records += [("a.csv", 2, GOOD), ("b.csv", 2, _changed(warehouse="1,5", supplier="\t"))]
    got = [(r[0], r[1].day, *r[2:]) for r in audits.feed_quality_audit(_delivered(spark, records)).orderBy("file_name", "delivered_at").collect()]
    assert got == [("a.csv", 1, 5, 1, 2, 1, 1), ("a.csv", 2, 1, 0, 0, 0, 0), ("b.csv", 2, 1, 0, 0, 1, 0)]


def test_repeated_records_compare_as_stored(spark):
    records = [("a.csv", 1, GOOD), ("a.csv", 1, GOOD), ("a.csv", 2, GOOD), ("b.csv", 2, _changed(supplier="Ann")), ("b.csv", 2, _changed(retail="1 "))]
    records += [("c.csv", 3, _changed(code=None)), ("d.csv", 3, _changed(code=None)), ("d.csv", 3, _changed(code=""))]
    got = {(r["raw_supplier"], r["raw_item_code"]): (r["n_copies"], r["n_files"]) for r in audits.duplicate_feed_records(_delivered(spark, records)).collect()}
    assert got == {("ann", "1"): (3, 2), ("ann", None): (2, 2)}


def test_quartiles_of_large_groups_are_exact(spark):
    # Made-up sales: each group has more distinct values than a quantile sketch keeps.
    value = (F.pow(F.abs(F.hash("id")) % 100_003, F.lit(1.3)) / 100).cast("decimal(18,2)")
    rows = spark.range(0, 400_000, 1, 16).select(
        F.lit("wine").alias("item_type"), F.concat(F.lit("s"), F.col("id") % 4).alias("supplier"), value.alias("retail_sales")
    )
    got = {r.supplier: [r.q1, r.median, r.q3] for r in questions.sales_distribution(rows).collect()}
    exact = F.percentile(F.col("retail_sales").cast("double"), [0.25, 0.5, 0.75]).alias("q")
    want = {r.supplier: r.q for r in rows.groupBy("supplier").agg(exact).collect()}
    assert got.keys() == want.keys()
    for supplier, quartiles in want.items():
        assert got[supplier] == pytest.approx(quartiles, abs=1e-6)


def test_ranges_of_a_distribution_are_fixed_before_values_are_placed(spark):
    # Bounds from a sketch inside the plan could differ between its uses, and would move the quartiles.
    rows = spark.range(100).selectExpr("'wine' item_type", "'s' supplier", "cast(id as decimal(18,2)) retail_sales")
    plan = questions.sales_distribution(rows)._jdf.queryExecution().toString()
    assert "percentile_approx" not in plan and "approx_percentile" not in plan
