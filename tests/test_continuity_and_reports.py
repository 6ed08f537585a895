"""Renumbered items, level shifts and figures in reports, on rows made up for the tests."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import combinations, product
from math import log
from random import Random

import pytest

from caskflow import jobs
from caskflow.operators import continuity, report_figures
from tests.test_items_and_corrections import feed, sale, table


def test_an_item_goes_on_under_the_most_similar_later_code(spark):
    ale, stout = "harbour pale ale 330ml", "harbour pale ales 330ml"
    rows = [
        sale(2018, 1, "a", "1", "s", ale), sale(2018, 2, "a", "1", "s", ale),
        sale(2018, 2, "early", "1", "s", ale),  # begins in the last month of a
        sale(2018, 4, "near", "1", "s", stout), sale(2018, 9, "same2", "1", "s", ale), sale(2018, 9, "same1", "1", "s", ale),
        sale(2018, 5, "size", "1", "s", "harbour pale ale 500ml"), sale(2018, 5, "other", "1", "t", ale), sale(2018, 5, "kind", "1", "s", ale, "beer"),
        sale(2017, 1, "x", "1", "s", "ab"), sale(2017, 2, "y", "1", "s", "ab"), sale(2017, 2, "z", "1", "s", "abc"),
    ]
    got = {r.old_code: (r.new_code, round(r.similarity, 3)) for r in continuity.renumbered_items(table(spark, *rows)).collect()}
    assert got == {"a": ("same1", 1.0), "early": ("same1", 1.0), "near": ("same1", 0.81), "x": ("y", 1.0)}


def test_similar_descriptions_equal_those_of_comparing_all(spark):
    rng = Random(3)
    # Made-up descriptions of all lengths, most of them close to another one.
    texts = {"".join(rng.choice("ab c") for _ in range(rng.randint(1, 60))) for _ in range(60)}
    for text in [*texts, *texts]:
        at = rng.randrange(len(text) + 1)
        texts.add(text[:at] + rng.choice(["", "x", "yz"]) + text[at + rng.randint(0, 1) :] or "x")
    rows = [(rng.choice("st"), text, date(2018, rng.randint(1, 3), 1), date(2018, rng.randint(4, 6) if rng.random() < 0.5 else 3, 1)) for text in sorted(texts)]
    described = spark.createDataFrame(rows, "supplier string, item_description string, last_month date, first_month date")

    def pieces(text):
        return {text[i : i + 3] for i in range(max(1, len(text) - 2))}

    wanted = set()
    for (group, a, a_ended, a_begun), (other, b, b_ended, b_begun) in product(rows, rows):
        both, either = len(pieces(a) & pieces(b)), len(pieces(a) | pieces(b))
        if group == other and 5 * both >= 4 * either and (b_begun > a_ended or a_begun > b_ended):
            wanted.add((group, a, b, both / either))
    got = [tuple(r) for r in continuity._similar_descriptions(described, ["supplier"]).select("supplier", "old", "new", "similarity").collect()]
    assert set(got) == wanted and len(got) == len(wanted) > len(texts)
    assert len(wanted) < sum(g == h and 5 * len(pieces(a) & pieces(b)) >= 4 * len(pieces(a) | pieces(b)) for (g, a, *_), (h, b, *_) in product(rows, rows))


def cuts_by_trying_all(series):
    n = len(series)
    price = log(n) * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (n - 1)
    options = []
    for k in range(n // 3):
        for cuts in combinations(range(3, n - 2), k):
            bounds = [0, *cuts, n]
            if min(b - a for a, b in zip(bounds, bounds[1:])) >= 3:
                runs = [series[a:b] for a, b in zip(bounds, bounds[1:])]
                cost = sum(sum((x - sum(run) / len(run)) ** 2 for x in run) for run in runs) + k * price
                options.append((round(cost, 6), k, cuts))
    return list(min(options)[2])


def test_cuts_equal_those_of_trying_all():
    rng = Random(6)
    for _ in range(400):
        n = rng.randint(6, 13)
        series = [rng.choice([0, 5, 10]) if n % 2 else rng.randint(0, 9) + 30 * (i > n // 2) for i in range(n)]
        assert continuity.find_cuts(series) == cuts_by_trying_all(series), series
        assert continuity.find_cuts([7 * x for x in series]) == continuity.find_cuts(series)
    assert continuity.find_cuts([4] * 30) == continuity.find_cuts([1, 9, 9, 9, 9]) == []
    # A month halfway between two levels could belong to either; the earlier cut counts.
    assert continuity.find_cuts([0, 0, 0, 0, 5, 10, 10, 10, 10]) == [4]


def test_level_shifts_skip_months_without_rows(spark):
    months = [(2018, m) for m in range(1, 8)] + [(2019, m) for m in range(3, 9)]
    rows = [sale(y, m, "a", "10.01" if y == 2018 else "40") for y, m in months] + [sale(2019, 1, "b", "5"), sale(2019, None, "a", "900")]
    assert [tuple(r) for r in continuity.sales_level_shifts(table(spark, *rows)).collect()] == [("a", 2019, 3, pytest.approx(10.01), 40.0)]


def test_wrong_figures_are_listed_with_the_right_ones(spark):
    records = feed(
        spark,
        ("north/a.csv", 1, 2, "2019", "3", "Acme", "1", "d", "WINE", "1200.50"),
        ("south/a.csv", 1, 2, "2019", "3", "acme ", "1", "d", "WINE", "34.00"),
        ("south/a.csv", 1, 3, "2018", "13", "Acme", "2", "d", "BEER", "-5"),
    )
    # A made-up report.
    lines = {
        "# Retail sales of supplier **Acme**": None,
        "- Retail sales of supplier **ACME** in 2019-03: $1,234.50": None,
        "- Retail sales of supplier **Acme** in 2019: $1.2K": None,
        "- Retail sales of supplier **Acme** in all years: 1230": None,  # 1229.50 rounds to it
        "- Retail sales of item code **2** in all years: -$5.00": None,
        "- Retail sales of item type **wine** in 2019: $1,200.50": (Decimal("1234.50"), "one district", "north"),
        "- Retail sales of item type **wine** in 2019: $1.3K": (Decimal("1234.50"), "wrong value", None),
        "- Retail sales of item code **1** in 2018: 0": (None, "no sales then", None),
        "- Warehouse sales of supplier **Nobody** in 2019: $0.0M": (None, "unknown name", None),
        "- Warehouse sales of supplier **Acme** in 2019: $0.0M": None,
    }
    text = "\n".join(lines)
    reports = spark.createDataFrame([(1, text), (2, ""), (3, "no figure")], "report_id bigint, report string")
    got = {(r.report_id, r.line_no): (r.actual_value, r.finding, r.district) for r in report_figures.wrong_figures(reports, records).collect()}
    assert got == {(1, i): wanted for i, wanted in enumerate(lines.values(), 1) if wanted}


def test_most_given_reports_are_right(spark, sf001):
    stated = report_figures.stated_figures(spark.read.parquet(f"{sf001}/model_reports.parquet")).count()
    wrong = jobs.check_report_figures(spark, sf001)
    assert 0 < wrong.count() < 0.25 * stated and wrong.groupBy("report_id", "line_no").count().where("count > 1").isEmpty()
