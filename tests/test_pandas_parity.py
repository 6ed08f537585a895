"""The nine standard summaries agree with pandas group-bys on small random frames.

pandas drops NULL group keys, sorts by key, sums an all-NULL group to 0 and
keeps the first key in sort order among tied ``nlargest`` values; the
operators follow the same rules.  Frames include NULL keys, NULL measures,
negative values and ties.
"""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

import pandas as pd
import pytest

from caskflow.operators import summaries
from caskflow.schema import CLEAN_SCHEMA


def _frame(seed: int):
    rnd = random.Random(seed)
    rows = []
    for _ in range(rnd.randint(1, 60)):
        year = rnd.choice([2019, 2020, None])
        month = rnd.choice([1, 2, 3, 12, 13, None])
        date = datetime.date(year, month, 1) if year and month and month <= 12 else None
        money = [None if rnd.random() < 0.15 else Decimal(rnd.choice([-3, 0, 1, 2, 5])) / 2 for _ in range(3)]
        rows.append((year, month, rnd.choice(["a", "b", "", "default"]), str(rnd.randint(1, 5)),
                     rnd.choice(["d1", "d2", "d3", "d4", "d5", "d6", "d7"]), rnd.choice(["wine", "beer", "kegs"]),
                     *[None if m is None else m.quantize(Decimal("0.01")) for m in money], date))
    return rows


def _pandas(rows):
    pdf = pd.DataFrame(rows, columns=CLEAN_SCHEMA.fieldNames())
    for c in ("retail_sales", "retail_transfers", "warehouse_sales"):
        pdf[c] = pdf[c].astype(float)
    for c in ("year", "month"):
        pdf[c] = pdf[c].astype("Int64")
    return pdf


def _as_dict(df, key, value):
    out = {}
    for r in df.collect():
        k = tuple(r[c] for c in key) if isinstance(key, list) else r[key]
        out[k] = None if r[value] is None else float(r[value])
    return out


@pytest.mark.parametrize("seed", range(6))
def test_summaries_match_pandas(spark, seed):
    rows = _frame(seed)
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    pdf = _pandas(rows)

    def check(got, series):
        want = {(tuple(int(x) for x in k) if isinstance(k, tuple) else (int(k) if not isinstance(k, str) else k)): v
                for k, v in series.to_dict().items()}
        assert set(got) == set(want)
        for k, v in want.items():
            if pd.isna(v):
                assert got[k] is None
            else:
                assert got[k] == pytest.approx(v)

    check(_as_dict(summaries.total_retail_sales_by_item_type(df), "item_type", "total_retail_sales"),
          pdf.groupby("item_type")["retail_sales"].sum())
    check(_as_dict(summaries.total_retail_sales_by_year(df), "year", "total_retail_sales"),
          pdf.groupby("year")["retail_sales"].sum())
    check(_as_dict(summaries.monthly_sales_trend(df), ["year", "month"], "total_retail_sales"),
          pdf.groupby(["year", "month"])["retail_sales"].sum())
    check(_as_dict(summaries.retail_sales_by_supplier(df), "supplier", "total_retail_sales"),
          pdf.groupby("supplier")["retail_sales"].sum())
    check(_as_dict(summaries.retail_transfers_by_item_type(df), "item_type", "total_retail_transfers"),
          pdf.groupby("item_type")["retail_transfers"].sum())
    wv = summaries.warehouse_vs_retail_sales(df)
    check(_as_dict(wv, "item_type", "total_warehouse_sales"), pdf.groupby("item_type")["warehouse_sales"].sum())
    check(_as_dict(wv, "item_type", "total_retail_sales"), pdf.groupby("item_type")["retail_sales"].sum())
    check(_as_dict(summaries.seasonal_trends(df), "month", "avg_retail_sales"),
          pdf.groupby("month")["retail_sales"].mean())
    sp = summaries.supplier_performance(df)
    check(_as_dict(sp, "supplier", "total_warehouse_sales"), pdf.groupby("supplier")["warehouse_sales"].sum())
    top = summaries.top_5_items_by_sales(df).orderBy("rank").collect()
    want = pdf.groupby("item_description")["retail_sales"].sum().nlargest(5)
    assert [r["item_description"] for r in top] == list(want.index)
    assert [float(r["total_retail_sales"]) for r in top] == pytest.approx(list(want.values))
