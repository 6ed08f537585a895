"""Analytic operators on small hand-made tables: ties, gaps, flat series, zeros."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from caskflow.operators import insights, questions, summaries
from caskflow.schema import CLEAN_SCHEMA


def _sales(spark, rows):
    """Rows of (year, month, supplier, item_code, description, type, R, T, W)."""
    full = []
    for y, m, s, code, desc, typ, r, t, w in rows:
        date = datetime.date(y, m, 1) if y is not None and m is not None and 1 <= m <= 12 else None
        dec = [None if v is None else Decimal(str(v)).quantize(Decimal("0.01")) for v in (r, t, w)]
        full.append((y, m, s, code, desc, typ, *dec, date))
    return spark.createDataFrame(full, CLEAN_SCHEMA)


def test_seasonal_trends_is_a_row_mean(spark):
    df = _sales(spark, [(2019, 1, "s", "1", "d", "wine", 10, 0, 0), (2019, 1, "s", "1", "d", "wine", 20, 0, 0),
                        (2020, 1, "s", "1", "d", "wine", 60, 0, 0), (2020, 2, "s", "1", "d", "wine", None, 0, 0)])
    got = {r["month"]: r["avg_retail_sales"] for r in summaries.seasonal_trends(df).collect()}
    assert got == {1: 30.0, 2: None}


def test_top_five_ties_break_by_description(spark):
    df = _sales(spark, [(2019, 1, "s", str(i), d, "wine", 5, 0, 0) for i, d in enumerate("fedcba")])
    got = [r["item_description"] for r in summaries.top_5_items_by_sales(df).orderBy("rank").collect()]
    assert got == ["a", "b", "c", "d", "e"]


def test_top_supplier_per_month_keeps_ties(spark):
    df = _sales(spark, [(2019, 1, "x", "1", "d", "wine", 5, 0, 0), (2019, 1, "y", "2", "d", "wine", 5, 0, 0),
                        (2019, 1, "z", "3", "d", "wine", 4, 0, 0)])
    got = sorted(r["supplier"] for r in questions.top_supplier_per_month(df).collect())
    assert got == ["x", "y"]
    assert questions.top_supplier_per_month(df, year=2019, month=2).count() == 0


def test_lag_correlation_finds_one_month_lead(spark):
    w = [3, 9, 1, 7, 4, 8]
    rows = []
    for i, v in enumerate(w):
        rows.append((2019, i + 1, "s", "1", "d", "beer", 0, 0, v))
        rows.append((2019, i + 2, "s", "1", "d", "beer", v, 0, 0))
    got = {r["lag"]: (r["n_pairs"], r["correlation"]) for r in questions.warehouse_retail_lag_correlation(_sales(spark, rows)).collect()}
    assert sorted(got) == [-3, -2, -1, 0, 1, 2, 3]
    assert got[1][0] == 6
    assert got[1][1] == pytest.approx(1.0)


def test_growth_uses_exact_prior_month(spark):
    rows = [(2019, 1, "s", "a", "d", "wine", 10, 0, 0), (2019, 2, "s", "a", "d", "wine", 15, 0, 0),
            (2019, 4, "s", "a", "d", "wine", 30, 0, 0), (2020, 1, "s", "a", "d", "wine", 20, 0, 0)]
    got = {(r["year"], r["month"]): (r["mom_growth"], r["yoy_growth"]) for r in questions.item_growth_rates(_sales(spark, rows)).collect()}
    assert got == {(2019, 1): (None, None), (2019, 2): (0.5, None), (2019, 4): (None, None), (2020, 1): (None, 1.0)}


def test_flat_series_correlation_is_null(spark):
    rows = [(2019, m, "s", "a", "d", "wine", 0, 0, m) for m in (1, 2, 3)]
    got = questions.item_transfer_warehouse_correlation(_sales(spark, rows)).collect()
    assert [(r["n_months"], r["correlation"]) for r in got] == [(3, None)]


def test_uplift_after_threshold(spark):
    retail = [1, 1, 1, 80, 1, 1, 1]
    wh = [10, 10, 10, 99, 15, 15, 15]
    rows = [(2019, i + 1, "s", "a", "d", "wine", r, 0, w) for i, (r, w) in enumerate(zip(retail, wh))]
    got = questions.warehouse_uplift_after_threshold(_sales(spark, rows)).collect()
    assert len(got) == 1
    assert got[0]["uplift"] == pytest.approx(0.5)
    assert (got[0]["threshold_year"], got[0]["threshold_month"]) == (2019, 4)


def test_missing_months(spark):
    rows = [(2019, m, "s", "a", "d", "wine", 1, 0, 0) for m in (1, 2, 4)]
    got = [str(r["date"]) for r in insights.missing_months(_sales(spark, rows)).collect()]
    assert got == ["2019-03-01"]


def test_abc_tiers(spark):
    rows = [(2019, 1, s, "a", "d", "wine", v, 0, 0) for s, v in zip("wxyz", (70, 15, 10, 5))]
    got = {r["supplier"]: r["tier"] for r in insights.supplier_abc_tiers(_sales(spark, rows)).collect()}
    assert got == {"w": "A", "x": "A", "y": "B", "z": "C"}


def test_zero_totals_give_null_shares(spark):
    rows = [(2019, 1, "s", "a", "d", "kegs", 0, 0, 5), (2019, 1, "t", "b", "d", "kegs", 0, 0, 0)]
    df = _sales(spark, rows)
    assert [r["share_pct"] for r in questions.supplier_sales_share(df).collect()] == [None, None]
    mix = insights.channel_mix(df).collect()[0]
    assert mix["channel"] == "no-retail" and mix["retail_share"] == 0.0
    assert insights.low_volume_suppliers(df).count() == 0


def test_trend_of_single_and_flat_series(spark):
    rows = [(2019, 1, "one", "a", "d", "wine", 5, 0, 0)] + [(2019, m, "flat", "a", "d", "wine", 7, 0, 0) for m in (1, 2, 5)]
    got = {r["supplier"]: (r["slope"], r["r_squared"]) for r in questions.supplier_monthly_trend(_sales(spark, rows)).collect()}
    assert got == {"one": (None, None), "flat": (0.0, 1.0)}


def test_exact_quartiles_match_linear_interpolation(spark):
    import numpy as np

    values = [1, 2, 2, 3, 10, 11, 11, 11, 40]
    rows = [(2019, 1, "s", str(i), "d", "wine", v, 0, 0) for i, v in enumerate(values)]
    rows.append((2019, 1, "s", "z", "d", "wine", None, 0, 0))
    got = questions.sales_distribution(_sales(spark, rows)).collect()[0]
    q = np.percentile(values, [25, 50, 75])
    assert (got["q1"], got["median"], got["q3"]) == pytest.approx(tuple(q))
    assert got["n"] == len(values) and got["stddev"] == pytest.approx(float(np.std(values, ddof=1)))


def test_approx_quartiles_stay_within_rank_error(spark):
    values = list(range(1, 2001))
    rows = [(2019, 1, "s", str(i), "d", "wine", v, 0, 0) for i, v in enumerate(values)]
    got = questions.sales_distribution_approx(_sales(spark, rows)).collect()[0]
    n = len(values)
    for q, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
        rank = values.index(int(got[name])) + 1
        assert abs(rank - q * n) <= 0.01 * n
    assert got["min"] <= got["q1"] <= got["median"] <= got["q3"] <= got["max"]


def test_bundle_equals_its_parts(spark, sf001):
    from caskflow import jobs

    bundle = {(r["section"], r["key"], r["measure"]): r["value"] for r in jobs.summary_bundle(spark, sf001).collect()}
    by_type = jobs.total_retail_sales_by_item_type(spark, sf001).collect()
    for r in by_type:
        assert bundle[("total_retail_sales_by_item_type", r["item_type"], "retail_sales")] == float(r["total_retail_sales"])
    years = jobs.total_retail_sales_by_year(spark, sf001).collect()
    assert sum(float(r["total_retail_sales"]) for r in years) == pytest.approx(sum(float(r["total_retail_sales"]) for r in by_type))


@pytest.mark.parametrize("buckets", [2, 3, 7, 128])
def test_bucketed_exact_quartiles_on_a_hot_group(spark, buckets):
    """Every group is cut into ranges; their number does not change the quartiles."""
    import random

    import numpy as np

    rnd = random.Random(buckets)
    hot = [rnd.choice([1, 2, 2, 3, 5, 8, 8, 8, 13, 21]) + rnd.randint(0, 3) for _ in range(700)]
    small = [4, 4, 9]
    rows = [(2019, 1, "hot", str(i), "d", "wine", v, 0, 0) for i, v in enumerate(hot)]
    rows += [(2019, 1, "small", str(i), "d", "wine", v, 0, 0) for i, v in enumerate(small)]
    got = {r["supplier"]: r for r in questions.sales_distribution(_sales(spark, rows), buckets=buckets).collect()}
    for name, values in (("hot", hot), ("small", small)):
        want = np.percentile(values, [25, 50, 75])
        assert (got[name]["q1"], got[name]["median"], got[name]["q3"]) == pytest.approx(tuple(want))
        assert got[name]["n"] == len(values)


@pytest.mark.parametrize("ranges", [2, 3, 64])
def test_global_positions_match_a_single_sort(spark, ranges):
    import random

    from caskflow.operators._common import global_positions

    rnd = random.Random(ranges)
    rows = [(f"s{i:03d}", Decimal(rnd.choice([-5, 0, 0, 3, 3, 3, 7, 10, 10, 250])).quantize(Decimal("0.01")))
            for i in range(120)]
    df = spark.createDataFrame(rows, "supplier string, total decimal(28,2)")
    got = {r["supplier"]: (r["_rank"], r["_before"]) for r in global_positions(df, "total", "supplier", ranges).collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    before = Decimal(0)
    for supplier, total in ordered:
        rank = 1 + sum(1 for _, t in rows if t > total)
        assert got[supplier] == (rank, before)
        before += total


def test_supplier_yearly_growth_skips_missing_years(spark):
    rows = [(2017, 1, "s", "a", "d", "wine", 10, 0, 0), (2018, 5, "s", "a", "d", "wine", 15, 0, 0),
            (2020, 2, "s", "a", "d", "wine", 30, 0, 0), (2019, 3, "z", "a", "d", "wine", 0, 0, 0),
            (2020, 3, "z", "a", "d", "wine", 4, 0, 0)]
    got = {(r["supplier"], r["year"]): r["yoy_growth"] for r in questions.supplier_yearly_growth(_sales(spark, rows)).collect()}
    assert got == {("s", 2017): None, ("s", 2018): 0.5, ("s", 2020): None, ("z", 2019): None, ("z", 2020): None}


def test_trailing_mean_does_not_reach_past_a_gap(spark):
    rows = [(2019, 1, "s", "a", "d", "wine", 10, 0, 0), (2019, 2, "s", "a", "d", "wine", 20, 0, 0),
            (2019, 4, "s", "a", "d", "wine", 30, 0, 0), (2020, 1, "s", "a", "d", "wine", 5, 0, 0)]
    got = {(r["year"], r["month"]): (float(r["ytd_retail_sales"]), r["trailing_avg"])
           for r in questions.retail_trend(_sales(spark, rows)).collect()}
    assert got == {(2019, 1): (10.0, 10.0), (2019, 2): (30.0, 15.0), (2019, 4): (60.0, 25.0), (2020, 1): (5.0, 5.0)}


def _monthly(code, months, year=2019):
    """One row for each month: (retail, warehouse) of the item ``code``."""
    return [(year, m, "s", code, "d", "wine", r, 0, w) for m, (r, w) in enumerate(months, 1)]


def test_uplift_exactly_at_the_limit_is_kept(spark):
    rows = _monthly("1", [(0, 10)] * 3 + [(75, 0)] + [(0, 12)] * 3) + _monthly("2", [(0, 10)] * 3 + [(75, 0)] + [(0, 11.99)] * 3)
    got = questions.warehouse_uplift_after_threshold(_sales(spark, rows)).collect()
    assert [(r["item_code"], r["threshold_month"], r["months_before"]) for r in got] == [("1", 4, 3)]


def test_equal_peak_scores_go_to_the_smaller_month(spark):
    rows = [(2018, 1, "s", "1", "d", "wine", 0.10, 0, 0)] + [(y, 2, "s", "1", "d", "wine", 0.10, 0, 0) for y in (2017, 2018, 2019)]
    assert [tuple(r) for r in questions.peak_month_for_most_items(_sales(spark, rows)).collect()] == [(1, 1)]


def test_seasonal_index_is_null_when_the_mean_is_exactly_zero(spark):
    rows = [(2019, m, "s", "1", "d", t, v, 0, 0) for t in ("wine", "beer") for m, v in ((1, 0.1), (2, 0.2), (3, -0.3 if t == "wine" else 0.3))]
    got = {(r["item_type"], r["month"]): r["seasonal_index"] for r in questions.seasonal_index_by_type(_sales(spark, rows)).collect()}
    assert [got["wine", m] for m in (1, 2, 3)] == [None] * 3
    assert [got["beer", m] for m in (1, 2, 3)] == pytest.approx([0.5, 1.0, 1.5])


def test_channel_limits_are_exact_in_both_signs(spark):
    cases = {"a": (0.01, 0.02), "b": (0.02, 0.01), "c": (1, 1), "d": (1, -1), "e": (1, -3), "f": (0, 5), "g": (3, -1)}
    rows = [(2019, 1, "s", "1", "d", t, r, 0, w) for t, (r, w) in cases.items()]
    got = {r["item_type"]: r["channel"] for r in insights.channel_mix(_sales(spark, rows)).collect()}
    assert got == {"a": "warehouse-led", "b": "retail-led", "c": "balanced", "d": "balanced", "e": "warehouse-led", "f": "no-retail", "g": "retail-led"}


@pytest.mark.parametrize(("sign", "want"), [(1, {"tiny", "back"}), (-1, {"tiny", "back"})])
def test_low_volume_limit_is_exact_in_both_signs(spark, sign, want):
    totals = {"edge": 1.13, "tiny": 1.12, "back": -5, "big": 1132.75}
    rows = [(2019, 1, s, "1", "d", "wine", sign * v, 0, 0) for s, v in totals.items()]
    assert {r["supplier"] for r in insights.low_volume_suppliers(_sales(spark, rows)).collect()} == want


def test_abc_tiers_at_the_exact_cut(spark):
    for totals, want in (((0.08, 0.01, 0.01), "ABB"), ((70, 15, 10, 5), "AABC"), ((5, -5, 0), [None] * 3)):
        rows = [(2019, 1, f"s{i}", "1", "d", "wine", v, 0, 0) for i, v in enumerate(totals)]
        got = {r["supplier"]: r["tier"] for r in insights.supplier_abc_tiers(_sales(spark, rows)).collect()}
        assert [got[f"s{i}"] for i in range(len(totals))] == list(want)


def test_suppliers_with_equal_totals_share_a_rank(spark):
    rows = [(2019, 1, f"s{i:03d}", "1", "d", "wine", 10 if i < 2 else 0, 0, 1) for i in range(200)]
    got = {r["supplier"]: r for r in questions.supplier_comparison(_sales(spark, rows)).collect()}
    assert len(got) == 200 and [got[s]["sales_rank"] for s in ("s000", "s001", "s002", "s199")] == [1, 1, 3, 3]
    assert float(got["s002"]["gap_to_leader"]) == 10 and got["s000"]["gap_to_mean"] == pytest.approx(9.9)


def test_a_spike_exactly_at_the_limit_is_kept_for_large_totals(spark):
    # Of nine months, two lie as far above and below the mean as two deviations.
    sales = [90_000_000.01 + x for x in (1_234_567.89, -1_234_567.89, 0, 0, 0, 0, 0, 0, 0)]
    rows = [(2019, m, "s", "1", "d", "wine", round(v, 2), 0, 0) for m, v in enumerate(sales, 1)]
    assert {r["month"] for r in insights.monthly_spikes(_sales(spark, rows)).collect()} == {1, 2}
    assert insights.monthly_spikes(_sales(spark, rows), z=2.01).collect() == []


def test_a_mean_of_exactly_zero_over_many_years(spark):
    # 25 years of January against one of February: 0.07 / 25 - 0.07 / 25, written as other sums.
    rows = [(1990 + y, 1, "s", "1", "d", "wine", 0.01 if y < 25 else 0, 0, 0) for y in range(25)]
    rows += [(1990, 2, "s", "1", "d", "wine", -0.01, 0, 0)]
    got = [r["seasonal_index"] for r in questions.seasonal_index_by_type(_sales(spark, rows)).collect()]
    assert got == [None, None]


def test_runs_of_equal_totals_over_several_ranges_share_their_first_place(spark):
    from caskflow.operators._common import global_positions

    totals = [9] * 3 + [5] * 150 + [4] + [0] * 200 + [-1] * 40
    df = spark.createDataFrame([(f"s{i:03d}", v) for i, v in enumerate(totals)], "supplier string, total bigint")
    got = {r["supplier"]: (r["_rank"], r["_before"]) for r in global_positions(df, "total", "supplier", 16).collect()}
    assert got == {f"s{i:03d}": (totals.index(v) + 1, sum(totals[:i])) for i, v in enumerate(totals)}
