"""Item tables, forecasts, corrections of the feed and stored answers, on rows made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from caskflow import jobs
from caskflow.operators import items
from caskflow.plans import answers, corrections
from caskflow.schema import CLEAN_SCHEMA, FEED_SCHEMA


def sale(year, month, code, retail, supplier="s", text="t", kind="wine"):
    date = datetime.date(year, month, 1) if month else None
    retail = None if retail is None else Decimal(retail)
    return year, month, supplier, code, text, kind, retail, Decimal(0), Decimal(0), date


def table(spark, *rows):
    return spark.createDataFrame(list(rows), CLEAN_SCHEMA)


def feed(spark, *records):
    """Feed records from (file, day of delivery, line, fields from year to retail sales)."""
    rows = [(name, datetime.datetime(2020, 1, day), line, *fields, "0", "0") for name, day, line, *fields in records]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_catalog_takes_the_commonest_text_and_the_smallest_of_ties(spark):
    rows = [
        sale(2019, 3, "07", "1", "b", "pale ale", ""),
        sale(2019, 1, "07", "1", "a", "pale ale", ""),
        sale(2020, 2, "07", "1", "", "stout", ""),
        sale(2018, None, "7", "1", "", "x"),
    ]
    got = {r.item_code: tuple(r)[1:] for r in items.item_catalog(table(spark, *rows)).collect()}
    assert got["07"] == ("pale ale", None, "a", 2, 2, datetime.date(2019, 1, 1), datetime.date(2020, 2, 1))
    assert got["7"] == ("x", "wine", None, 1, 0, None, None)


def test_yearly_change_compares_only_months_of_both_years(spark):
    rows = [
        sale(2018, 1, "a", "10"), sale(2018, 1, "b", "4"), sale(2018, 2, "a", "99"),
        sale(2019, 1, "a", "7"), sale(2019, 1, "c", None), sale(2019, 5, "d", "50"), sale(2021, 1, "a", "1"),
    ]
    got = {(r.year, r.driver): tuple(r)[3:] for r in items.yearly_change_drivers(table(spark, *rows)).collect()}
    assert got == {
        (2019, "continuing"): (1, Decimal(10), Decimal(7), Decimal(-3)),
        (2019, "lost"): (1, Decimal(4), Decimal(0), Decimal(-4)),
        (2019, "new"): (1, Decimal(0), Decimal(0), Decimal(0)),
    }


def test_restatements_follow_resends_and_leave_out_unchanged_ones(spark):
    one, two = ("2019", "1", "s", "a", "t", "wine", "1.00"), ("2019", "1", "s", "b", "t", "wine", "2.50")
    records = [("f", 1, 2, *one), ("f", 2, 2, *one), ("g", 3, 2, *two), ("f", 4, 2, *two), ("f", 4, 3, *one)]
    # The last resend of g holds no readable month, so it takes g's row away.
    records.append(("g", 5, 2, "2019", "x", *two[2:]))
    got = sorted((r.delivered_at.day, r.n_rows, float(r.retail_sales), float(r.change)) for r in corrections.sales_restatements(feed(spark, *records)).collect())
    assert got == [(1, 1, 1.0, 1.0), (3, 2, 3.5, 2.5), (4, 3, 6.0, 2.5), (5, 2, 3.5, -2.5)]


def test_dropped_records_are_completed_or_set_aside(spark, scratch_dir):
    whole = ("2019", "1", "Acme", "A1", "Ale", "Beer", "1")
    records = feed(
        spark,
        ("f", 1, 2, *whole),
        ("f", 1, 3, "2019", "2", None, " a1 ", "Other", None, "bad"),
        ("f", 1, 4, "2019", "2", None, "unknown", "x", "y", "1"),
        ("f", 1, 5, "2019", None, None, "a1", "x", "y", "1"),
        ("f", 1, 6, "2019", "2", "  ", "a1", None, "y", "1"),
    )
    got = {r.line_no: r for r in corrections.recover_dropped_records(records, f"{scratch_dir}/aside").collect()}
    assert {n: r.filled for n, r in got.items()} == {3: "supplier,item_type", 6: "item_description"}
    assert (got[3].supplier, got[3].item_description, got[3].item_type, got[3].retail_sales) == ("acme", "other", "beer", None)
    assert (got[6].supplier, got[6].item_description) == ("", "ale")
    aside = spark.read.parquet(f"{scratch_dir}/aside")
    assert sorted((r.line_no, r.raw_item_code) for r in aside.collect()) == [(4, "unknown"), (5, "a1")]


def test_recovered_and_set_aside_records_are_all_that_were_dropped(spark, odd, scratch_dir):
    records = jobs.feed(spark, odd)
    recovered = corrections.recover_dropped_records(records, f"{scratch_dir}/aside").count()
    snapshot = corrections.latest_deliveries(records)
    dropped = snapshot.count() - snapshot.dropna(subset=corrections.RAW_FIELDS).count()
    assert recovered + spark.read.parquet(f"{scratch_dir}/aside").count() == dropped


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forecasts_beat_repeating_the_latest_sales(spark, data_root, scale):
    sales = jobs.current_sales(spark, f"{data_root}/{scale}")
    rows = items.forecast_item_sales(sales).collect()
    assert len({(r.item_code, r.year, r.month) for r in rows}) == len(rows)
    dated = sales.where("date is not null").toPandas()
    dated["p"] = dated["year"] * 12 + dated["month"] - 1
    monthly = dated.groupby(["item_code", "p"])["retail_sales"].apply(lambda s: float(sum(v for v in s if v is not None))).reset_index()
    held = sorted(monthly["p"].unique())[-3:]
    latest = monthly[monthly["p"] < held[0]].sort_values("p").groupby("item_code")["retail_sales"].last()
    actual = monthly[monthly["p"].isin(held) & monthly["item_code"].isin(latest.index)]
    tested = {(r.item_code, r.year * 12 + r.month - 1): r for r in rows if r.kind == "backtest"}
    assert set(tested) == set(zip(actual["item_code"], actual["p"], strict=True))
    error = sum(abs(r.forecast - float(r.actual)) for r in tested.values())
    assert error <= sum(abs(latest[code] - value) for code, value in zip(actual["item_code"], actual["retail_sales"], strict=True))
    ahead = [r for r in rows if r.kind == "forecast"]
    assert len(ahead) == 3 * monthly["item_code"].nunique() and {r.year * 12 + r.month - 1 - held[-1] for r in ahead} == {1, 2, 3}


def test_forecasts_of_short_histories(spark):
    assert items.forecast_item_sales(table(spark)).collect() == []
    rows = items.forecast_item_sales(table(spark, sale(2019, 12, "a", "4"), sale(2019, 12, "b", None))).collect()
    assert sorted((r.item_code, r.year, r.month, r.kind, r.forecast) for r in rows) == [
        (code, 2020, month, "forecast", value) for code, value in (("a", 4.0), ("b", 0.0)) for month in (1, 2, 3)
    ]


def test_answers_are_stored_and_replaced(spark, sf0001, scratch_dir):
    sales = jobs.sales(spark, sf0001)
    bank = spark.createDataFrame([(1, "by type?"), (26, "by year?"), (99, "why?")], "question_id bigint, question string")
    for _ in range(2):
        got = {r.question_id: (r.answer_query, r.n_rows) for r in answers.answer_business_questions(sales, bank, scratch_dir).collect()}
    assert got[99] == (None, None) and got[26][0] == "yearly_totals"
    expected = answers.questions.yearly_totals(sales).collect()
    assert got[26][1] == len(expected)
    assert sorted(map(str, spark.read.parquet(f"{scratch_dir}/yearly_totals").collect())) == sorted(map(str, expected))
