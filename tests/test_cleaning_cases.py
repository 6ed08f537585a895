"""Cleaning rules on small hand-made feed records, odd values included."""

from __future__ import annotations

from decimal import Decimal

from caskflow.functions import casts
from caskflow.operators import cleaning
from caskflow.schema import RAW_FIELDS

RAW_DDL = ", ".join(f"{c} string" for c in RAW_FIELDS)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_DDL)


def test_clean_sales_rules(spark):
    rows = [
        ("2019", "1", " ACME Wines ", "00101", "HOUSE RED - 750ML", "WINE", "10.50", "8", "2"),
        ("2019", "1", " ACME Wines ", "00101", "HOUSE RED - 750ML", "WINE", "10.50", "8", "2"),
        ("2019", "3", "Hops, Inc", "B7", 'LAGER "XL"\nCASE', "BEER", "4", "0", "120"),
        ("2019", "3", None, "102", "NO SUPPLIER", "WINE", "1", "1", "1"),
        ("2019", "3", "  ", "104", "BLANK SUPPLIER", "WINE", "1", "1", "1"),
        ("2020", "1", "Default", "105", "TOTE", "STR_SUPPLIES", "abc", "0", "0"),
        ("2020", "13", "ACME Wines", "106", "BAD MONTH", "WINE", "2", "0", "0"),
        ("2020.0", "1.0", "Hops, Inc", "107", "EMPTY KEG", "DUNNAGE", "0", "-1", "-12"),
        (" 2020", "03", "N/A", "108", "GIN - 1.75L", "LIQUOR\t", " 0.3333 ", "1,204.50", "12.005"),
        ("2020\t", "x", "ROSÉ", "109", "Rosé", "WINE", "99..9", "-0.335", "1e5"),
    ]
    out = {r["item_code"]: r for r in cleaning.clean_sales(_raw(spark, rows)).collect()}
    assert len(cleaning.clean_sales(_raw(spark, rows)).collect()) == 9
    assert out["00101"]["supplier"] == "acme wines"
    assert str(out["00101"]["date"]) == "2019-01-01"
    assert out["b7"]["item_description"] == 'lager "xl"\ncase'
    assert "102" not in out
    assert out["104"]["supplier"] == ""
    assert out["105"]["retail_sales"] is None and out["105"]["supplier"] == "default"
    assert out["106"]["month"] == 13 and out["106"]["date"] is None
    assert out["107"]["year"] == 2020 and out["107"]["month"] == 1
    assert out["107"]["warehouse_sales"] == Decimal("-12.00")
    assert out["108"]["year"] == 2020 and out["108"]["month"] == 3
    assert out["108"]["item_type"] == "liquor\t"
    assert out["108"]["retail_sales"] == Decimal("0.33")
    assert out["108"]["retail_transfers"] is None
    assert out["108"]["warehouse_sales"] == Decimal("12.01")
    assert out["109"]["year"] is None and out["109"]["month"] is None
    assert out["109"]["supplier"] == "rosé" and out["109"]["item_description"] == "rosé"
    assert out["109"]["retail_sales"] is None
    assert out["109"]["retail_transfers"] == Decimal("-0.34")
    assert out["109"]["warehouse_sales"] is None


def test_drop_null_rows_keeps_blank_text(spark):
    rows = [("2019", "1", "  ", "1", "d", "wine", "1", "1", "1"), ("2019", "1", None, "1", "d", "wine", "1", "1", "1")]
    assert cleaning.drop_null_rows(_raw(spark, rows)).count() == 1


def test_period_steps(spark):
    df = spark.createDataFrame([(2019, 3), (2019, 13), (None, 3), (2019, None), (10000, 1)], "year int, month int")
    rows = cleaning.month_start_date(cleaning.period_string(cleaning.zero_pad_month(df))).collect()
    got = [(r["month_text"], r["period"], None if r["date"] is None else str(r["date"])) for r in rows]
    assert got == [
        ("03", "2019-03-01", "2019-03-01"),
        ("13", "2019-13-01", None),
        ("03", None, None),
        (None, None, None),
        ("01", "10000-01-01", None),
    ]


def test_cast_period_integer_part(spark):
    rows = [("2019.0", " 7"), (" 2019", "3.0"), ("99999999999", "-2"), ("20x9", "\t3")]
    df = spark.createDataFrame(rows, "raw_year string, raw_month string")
    got = [(r["year"], r["month"]) for r in cleaning.cast_period(df).collect()]
    assert got == [(2019, 7), (2019, 3), (None, -2), (None, None)]


def test_double_measures_for_parity(spark):
    df = spark.createDataFrame(
        [("12.345", "1", "2"), ("x", "1", "2")],
        "raw_retail_sales string, raw_retail_transfers string, raw_warehouse_sales string",
    )
    got = [r["retail_sales"] for r in cleaning.cast_measures(df, "double").collect()]
    assert got == [12.345, None]


def test_operators_accept_double_measures(spark, sf0001):
    from caskflow.operators import insights, questions, summaries
    from caskflow.sources.feed import raw_records

    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    df = cleaning.clean_sales(raw_records(feed), "double")
    assert dict(df.dtypes)["retail_sales"] == "double"
    for op in (summaries.summary_bundle, questions.sales_distribution, questions.warehouse_retail_lag_correlation,
               insights.supplier_abc_tiers, insights.negative_value_audit):
        assert op(df).count() > 0


def _python_int_part(s):
    """Brute-force reading of the year/month rule."""
    import re

    if s is None:
        return None
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", s.strip(" "))
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _python_measure(s):
    """Brute-force reading of the measure rule: decimal numeral, half-up to cents."""
    import re
    from decimal import ROUND_HALF_UP

    if s is None:
        return None
    t = s.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    v = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** 16 else None


def test_casts_match_a_brute_force_reading(spark):
    import random

    from caskflow.functions.casts import int_part, measure_value

    rnd = random.Random(7)
    alphabet = "0123456789" * 3 + "+-.. \t,ae"
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(3000)]
    texts += ["2019.0", " 2019", "2019\t", "13", "0.335", "-0.335", "99999999999999999.99", "1,204.50", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", int_part("t").alias("i"), measure_value("t").alias("m")).collect()
    for r in got:
        assert r["i"] == _python_int_part(r["t"]), r["t"]
        assert r["m"] == _python_measure(r["t"]), r["t"]


def test_a_trailing_line_break_is_not_part_of_a_period(spark):
    row = spark.sql("select '2019\n' as a, '2019.0\n' as b, '2019.0' as c").select(*[casts.int_part(c).alias(c) for c in "abc"]).first()
    assert tuple(row) == (None, None, 2019)
