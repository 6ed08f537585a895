"""CSV scans, sinks and loads: quoting, line breaks, rejects, file counts."""

from __future__ import annotations

import csv
import datetime
import glob
import gzip
import io
import os
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskflow.operators import cleaning
from caskflow.plans import batch
from caskflow.schema import CLEAN_SCHEMA, RAW_FIELDS, UPLOAD_SCHEMA
from caskflow.sources import csv_io
from caskflow.sources.uploads import latest_uploads, stage_uploads
from tests.compare import normalise

# Made-up feed file with dirty values, written for the test.
DIRTY_CSV = (
    "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES\n"
    "2019,1, ACME Wines ,00101,HOUSE RED - 750ML,WINE,10.50,8,2\n"
    "2019,1, ACME Wines ,00101,HOUSE RED - 750ML,WINE,10.50,8,2\n"
    '2019,3,"Hops, Inc",B7,"LAGER ""XL""\nCASE",BEER,4,0,120\n'
    "2019,3,,102,NO SUPPLIER,WINE,1,1,1\n"
    '2019,3,"",103,QUOTED EMPTY,WINE,1,1,1\n'
    '2019,3,"  ",104,BLANK SUPPLIER,WINE,1,1,1\n'
    "2020,1,Default,105,TOTE,STR_SUPPLIES,abc,0,0\n"
    "2020,13,ACME Wines,106,BAD MONTH,WINE,2,0,0\n"
    '2020.0,1,"Hops, Inc",107,EMPTY KEG,DUNNAGE,0,-1,-12\n'
    "2020,1,N/A,108,GIN - 1.75L,LIQUOR,21,20,0\n"
    "2020,1,SHORT ROW,109\n"
)

# Made-up load file with three bad records (short, long, non-numeric).
BAD_ROWS_CSV = 'k,v,n\n1,,1\n2,"",2\n3,"  ",3\n4,"a ""b"", c\nd",4\n5,short\n6,long,6,extra\n7,bad,x\n'


def _write(path: str, text: str, newline: str = "") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline=newline) as fh:
        fh.write(text)
    return path


def test_scan_and_clean_dirty_file(spark, scratch_dir):
    _write(f"{scratch_dir}/raw/a.csv", DIRTY_CSV)
    raw = csv_io.csv_scan_quoted(spark, f"{scratch_dir}/raw")
    assert raw.count() == 11
    clean = cleaning.clean_sales(raw)
    rows = clean.collect()
    assert len(rows) == 8
    by_code = {r["item_code"]: r for r in rows}
    assert by_code["b7"]["item_description"] == 'lager "xl"\ncase'
    assert by_code["104"]["supplier"] == ""
    types = {r["item_type"]: r["s"] for r in
             cleaning.clean_sales(raw).groupBy("item_type").agg(F.sum("retail_sales").alias("s")).collect()}
    assert types["wine"] == Decimal("24.00") and types["liquor"] == Decimal("21.00")
    assert types["beer"] == Decimal("4.00") and types["dunnage"] == Decimal("0.00")
    assert types["str_supplies"] is None


def test_scan_handles_bom_crlf_blank_lines_and_ragged_records(spark, scratch_dir):
    text = "﻿year,Month,a,b,c,d,e,f,g\r\n1,2,x ,y,z,w,1,2,3\r\n\r\n1,3,short\r\n1,4,a,b,c,d,e,f,g,extra\r\n1,5,\"q\r\nr\",b,c,d,e,f,g"
    _write(f"{scratch_dir}/raw/u.csv", text)
    rows = {r["raw_month"]: r for r in csv_io.csv_scan_quoted(spark, f"{scratch_dir}/raw").collect()}
    assert sorted(rows) == ["2", "3", "4", "5"]
    assert rows["2"]["raw_supplier"] == "x " and rows["2"]["raw_warehouse_sales"] == "3"
    assert rows["3"]["raw_item_code"] is None
    assert rows["4"]["raw_warehouse_sales"] == "g"
    # In a CRLF file the reader gives a quoted line break back as LF.
    assert rows["5"]["raw_supplier"].replace("\r\n", "\n") == "q\nr"


def _python_records(body: str) -> list[tuple]:
    """Brute-force reading of one uploaded file with Python's csv module."""
    body = body.lstrip("﻿")
    records = list(csv.reader(io.StringIO(body, newline="")))[1:]
    out = []
    for rec in records:
        if not rec:
            continue
        fields = [f if f != "" else None for f in rec[:9]]
        out.append(tuple(fields + [None] * (9 - len(fields))))
    return out


def test_scan_of_uploads_equals_python_csv(spark, sf001, scratch_dir):
    uploads = spark.read.parquet(f"{sf001}/csv_uploads.parquet")
    raw_dir = stage_uploads(uploads, f"{scratch_dir}/raw")
    got = normalise(csv_io.csv_scan_quoted(spark, raw_dir).collect())
    want = []
    for row in latest_uploads(uploads).collect():
        want += _python_records(row["body"])
    assert len(got) == len(want)
    assert got == normalise(want)


def test_latest_upload_wins(spark):
    rows = [(1, "f.csv", "2020-01-01 00:00:00", "old"), (2, "f.csv", "2020-02-01 00:00:00", "new"),
            (3, "g.csv", "2020-01-01 00:00:00", "g1"), (4, "g.csv", "2020-01-01 00:00:00", "g2")]
    df = spark.createDataFrame(rows, "upload_id bigint, file_name string, uploaded_at string, body string").withColumn(
        "uploaded_at", F.to_timestamp_ntz("uploaded_at"))
    got = {r["file_name"]: r["body"] for r in latest_uploads(df).collect()}
    assert got == {"f.csv": "new", "g.csv": "g2"}


def test_load_skip_bad_rows(spark, scratch_dir):
    _write(f"{scratch_dir}/load/x.csv", BAD_ROWS_CSV)
    schema = "k INT, v STRING, n INT"
    from pyspark.sql.types import _parse_datatype_string

    rows = csv_io.load_skip_bad_rows(spark, f"{scratch_dir}/load", _parse_datatype_string(schema)).collect()
    accepted = sorted((r["k"], r["v"], r["n"]) for r in rows if r["bad_record"] is None)
    rejected = sorted(r["bad_record"] for r in rows if r["bad_record"] is not None)
    assert accepted == [(1, None, 1), (2, None, 2), (3, "  ", 3), (4, 'a "b", c\nd', 4)]
    assert rejected == ["5,short", "6,long,6,extra", "7,bad,x"]
    assert all(r["k"] is None for r in rows if r["bad_record"] is not None)


def test_load_skip_bad_rows_on_uploads_accounts_for_every_record(spark, sf001, scratch_dir):
    uploads = spark.read.parquet(f"{sf001}/csv_uploads.parquet")
    raw_dir = stage_uploads(uploads, f"{scratch_dir}/raw")
    loaded = csv_io.load_skip_bad_rows(spark, raw_dir, UPLOAD_SCHEMA)
    assert loaded.count() == csv_io.csv_scan_quoted(spark, raw_dir).count()
    bad = loaded.filter(F.col("bad_record").isNotNull())
    assert bad.filter(F.col("year").isNotNull() | F.col("supplier").isNotNull()).count() == 0


def _odd_rows(spark):
    rows = [
        (2019, 3, "  lead", "00101", 'has "quotes", commas\nand lines', "wine\t", Decimal("1.50"), Decimal("-2.00"), None, None),
        (2019, 12, "", "b7", "plain", "beer", None, Decimal("0.00"), Decimal("3.25"), None),
        (None, 13, "trail  ", "x", "rosé", "", Decimal("7.00"), None, Decimal("1.00"), None),
    ]
    df = spark.createDataFrame(rows, CLEAN_SCHEMA)
    return df.withColumn("date", F.when(F.col("month").between(1, 12), F.make_date("year", "month", F.lit(1))))


def _expected_after_round_trip(df):
    return normalise([tuple(None if v == "" else v for v in r) for r in df.collect()])


def test_quoted_sink_round_trip(spark, scratch_dir):
    df = _odd_rows(spark)
    out = f"{scratch_dir}/quoted"
    csv_io.csv_sink_quoted(df, out)
    text = "".join(open(f).read() for f in glob.glob(f"{out}/*.csv"))
    assert text.startswith('"year","month","supplier"')
    assert '"2019","03","  lead","00101"' in text
    back = csv_io.csv_scan_glob(spark, f"{out}/*.csv").collect()
    assert normalise(back) == _expected_after_round_trip(df)
    csv_io.csv_sink_quoted(df.limit(1), out)
    assert csv_io.csv_scan_glob(spark, f"{out}/*.csv").count() == 1


def test_one_task_divides_many_records_into_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv_io, "RECORDS_PER_FILE", 2)
    df = spark.range(5).select(F.format_string("line\n%d", "id").alias("x")).coalesce(1)
    for sink, files in ((csv_io.csv_sink_quoted, 3), (csv_io.csv_sink_gzip, 3), (csv_io.csv_sink_compacted, 1)):
        out = f"{scratch_dir}/{sink.__name__}"
        sink(df, out)
        assert len(glob.glob(f"{out}/*.csv*")) == files
        back = csv_io.csv_scan_glob(spark, f"{out}/*.csv*", T.StructType([T.StructField("x", T.StringType())]))
        assert sorted(r["x"] for r in back.collect()) == [f"line\n{i}" for i in range(5)]


def test_compacted_sink_writes_exact_file_count(spark, sf001, scratch_dir):
    from caskflow import jobs

    for n in (1, 3):
        out = f"{scratch_dir}/compacted{n}"
        csv_io.csv_sink_compacted(jobs.sales(spark, sf001), out, num_files=n)
        assert len(glob.glob(f"{out}/*.csv")) == n


def test_gzip_sink_and_bulk_load_appends(spark, scratch_dir):
    df = _odd_rows(spark)
    staged = f"{scratch_dir}/gz"
    csv_io.csv_sink_gzip(df, staged)
    files = glob.glob(f"{staged}/*.csv.gz")
    assert files
    text = "".join(gzip.open(f, "rt", encoding="utf-8").read() for f in files)
    assert text.splitlines()[0] == "year,month,supplier,item_code,item_description,item_type,retail_sales,retail_transfers,warehouse_sales,date"
    assert '"has ""quotes"", commas\nand lines"' in text
    assert ",plain," in text
    table = f"{scratch_dir}/table"
    first = csv_io.bulk_load_csv(spark, staged, table).collect()
    assert normalise(first) == _expected_after_round_trip(df)
    assert csv_io.bulk_load_csv(spark, staged, table).count() == 2 * len(first)


def test_preprocess_and_staged_load(spark, scratch_dir):
    _write(f"{scratch_dir}/raw/a.csv", DIRTY_CSV)
    processed = batch.preprocess_raw_feed(spark, f"{scratch_dir}/raw", f"{scratch_dir}/processed")
    assert len(glob.glob(f"{scratch_dir}/processed/*.csv")) == 1
    want = normalise(processed.collect())
    assert len(want) == 8
    table = f"{scratch_dir}/table"
    loaded = batch.load_processed_to_table(spark, f"{scratch_dir}/processed", f"{scratch_dir}/staged", table)
    assert normalise(loaded.collect()) == want
    again = batch.load_staged(spark, f"{scratch_dir}/staged", table)
    assert again.count() == len(want)
    assert batch.rejected_rows(spark, table).count() == 0


def test_staged_load_keeps_rejected_lines(spark, scratch_dir):
    header = "year,month,supplier,item_code,item_description,item_type,retail_sales,retail_transfers,warehouse_sales,date\n"
    # Made-up staged file: one good line, one with a bad month, one short line.
    text = header + "2019,03,a,1,d,wine,1.00,2.00,3.00,2019-03-01\n2019,x3,a,1,d,wine,1,2,3,\n2019,3,a\n"
    _write(f"{scratch_dir}/staged/part.csv", text)
    table = f"{scratch_dir}/table"
    ok = batch.load_staged(spark, f"{scratch_dir}/staged", table).collect()
    assert len(ok) == 1 and ok[0]["month"] == 3
    bad = sorted(r["bad_record"] for r in batch.rejected_rows(spark, table).collect())
    assert bad == ["2019,3,a", "2019,x3,a,1,d,wine,1,2,3,"]


def test_load_handles_very_long_quoted_fields(spark, scratch_dir):
    long_text = ('word ""quoted"", ' * 12000) + "\nend"
    _write(f"{scratch_dir}/long/x.csv", f'k,v,n\n1,"{long_text}",2\n3,"short",x\n')
    from pyspark.sql.types import _parse_datatype_string

    rows = csv_io.load_skip_bad_rows(spark, f"{scratch_dir}/long", _parse_datatype_string("k INT, v STRING, n INT")).collect()
    good = [r for r in rows if r["bad_record"] is None]
    assert len(good) == 1 and good[0]["v"] == long_text.replace('""', '"')
    assert [r["bad_record"] for r in rows if r["bad_record"] is not None] == ['3,"short",x']


def test_lone_empty_quoted_record_is_rejected_with_its_text(spark, scratch_dir):
    _write(f"{scratch_dir}/load/x.csv", 'k,v,n\n1,a,1\n""\n\n2,"",\n')
    from pyspark.sql.types import _parse_datatype_string

    rows = csv_io.load_skip_bad_rows(spark, f"{scratch_dir}/load", _parse_datatype_string("k INT, v STRING, n INT")).collect()
    assert sorted((r["k"], r["v"], r["n"], r["bad_record"]) for r in rows if r["bad_record"] is None) == [
        (1, "a", 1, None), (2, None, None, None)]
    assert [r["bad_record"] for r in rows if r["bad_record"] is not None] == ['""']


def test_compacted_sink_fills_every_file_from_small_partitions(spark, scratch_dir):
    df = spark.range(0, 5, 1, 5).select(F.col("id").cast("string").alias("x"))
    for n, want in ((4, 4), (5, 5), (9, 5)):
        out = f"{scratch_dir}/c{n}"
        csv_io.csv_sink_compacted(df, out, num_files=n, pad_month=False)
        assert len(glob.glob(f"{out}/*.csv")) == want
        assert sorted(r["x"] for r in spark.read.option("header", True).csv(out).collect()) == ["0", "1", "2", "3", "4"]


def test_quotes_inside_a_field_do_not_hide_its_commas(spark, scratch_dir):
    line = '2019,1,acme 12" co,1,pipe 9" x,wine,1,2,3'
    _write(f"{scratch_dir}/inches/x.csv", f"a,b,c,d,e,f,g,h,i\n{line}\n")
    schema = T._parse_datatype_string("a INT, b INT, c STRING, d STRING, e STRING, f STRING, g INT, h INT, i INT")
    row = csv_io.load_skip_bad_rows(spark, f"{scratch_dir}/inches", schema).first()
    assert row["bad_record"] is None and (row["c"], row["e"], row["i"]) == ('acme 12" co', 'pipe 9" x', 3)


def test_gzip_sink_writes_blank_text_as_nothing(spark, scratch_dir):
    rows = spark.createDataFrame([("a", "", None, " b")], "w string, x string, y string, z string").coalesce(1)
    csv_io.csv_sink_gzip(rows, f"{scratch_dir}/blank")
    text = gzip.open(glob.glob(f"{scratch_dir}/blank/*.csv.gz")[0], "rt").read()
    assert text == "w,x,y,z\na,,, b\n"


def test_repeated_load_of_the_same_records_adds_nothing(spark, scratch_dir):
    _write(f"{scratch_dir}/raw2/a.csv", DIRTY_CSV)
    batch.preprocess_raw_feed(spark, f"{scratch_dir}/raw2", f"{scratch_dir}/done")
    paths = (f"{scratch_dir}/done", f"{scratch_dir}/stage2", f"{scratch_dir}/table2")
    first = normalise(batch.load_processed_to_table(spark, *paths).collect())
    assert normalise(batch.load_processed_to_table(spark, *paths).collect()) == first != []


def test_staged_uploads_keep_line_breaks_inside_quotes(spark, scratch_dir):
    lines = ["\ufeff" + ",".join(f'"{c}"' for c in RAW_FIELDS), '2019,1,"two\r\nlines",1,"a ""b"",\r\n\r\n",wine,1,2,3', '2019,1,12" co,2,pipe,"x\ny",1,2,"3"', ",,,,,,,,4"]
    for name, end in (("crlf", "\r\n"), ("lf", "\n")):
        when = datetime.datetime(2020, 1, 1)
        uploads = spark.createDataFrame([(1, f"{name}.csv", when, end.join(lines) + end)], "upload_id bigint, file_name string, uploaded_at timestamp_ntz, body string")
        rows = csv_io.csv_scan_quoted(spark, stage_uploads(uploads, f"{scratch_dir}/{name}")).collect()
        assert sorted(tuple(r) for r in rows if r[0]) == [
            ("2019", "1", '12" co', "2", "pipe", "x\ny", "1", "2", "3"),
            ("2019", "1", "two\r\nlines", "1", 'a "b",\r\n\r\n', "wine", "1", "2", "3"),
        ]
        assert [tuple(r) for r in rows if not r[0]] == [(None,) * 8 + ("4",)]
