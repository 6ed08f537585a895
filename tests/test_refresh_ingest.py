"""Snapshot refresh and incremental ingestion: idempotence, resends, stop and resume."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from caskflow.operators.cleaning import clean_sales
from caskflow.plans import batch
from caskflow.sources.feed import first_deliveries, latest_deliveries, raw_records
from caskflow.sources.csv_io import table_scan
from caskflow.sources.versions import unused_folders
from caskflow.streaming import ingest
from tests.compare import normalise


def test_refresh_is_idempotent_and_partitioned(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/sales_feed.parquet")
    table = f"{scratch_dir}/table"
    first = normalise(batch.refresh_snapshot(spark, feed, table).collect())
    second = normalise(batch.refresh_snapshot(spark, feed, table).collect())
    assert first == second
    assert first == normalise(clean_sales(raw_records(latest_deliveries(feed))).collect())
    assert len(glob.glob(f"{table}/version-*/year=2019")) == 2


def test_resend_replaces_its_file_in_a_snapshot(spark):
    rows = [
        ("a.csv", "2020-01-01 00:00:00", 2, "2019", "1", "s", "1", "d", "wine", "1", "1", "1"),
        ("a.csv", "2020-02-01 00:00:00", 2, "2019", "1", "s", "1", "d", "wine", "5", "1", "1"),
        ("b.csv", "2020-01-01 00:00:00", 2, "2019", "2", "s", "1", "d", "wine", "2", "1", "1"),
    ]
    cols = "file_name string, delivered_at string, line_no int, raw_year string, raw_month string, raw_supplier string, " \
           "raw_item_code string, raw_item_description string, raw_item_type string, raw_retail_sales string, " \
           "raw_retail_transfers string, raw_warehouse_sales string"
    feed = spark.createDataFrame(rows, cols).withColumn("delivered_at", F.to_timestamp_ntz("delivered_at"))
    latest = sorted(r["raw_retail_sales"] for r in latest_deliveries(feed).collect())
    first = sorted(r["raw_retail_sales"] for r in first_deliveries(feed).collect())
    assert latest == ["2", "5"] and first == ["1", "2"]


def _write_feed_parts(feed, folder, cut_points):
    """Write the feed as Parquet parts, one per delivery window, in arrival order."""
    bounds = [None, *cut_points, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = feed
        if lo is not None:
            part = part.filter(F.col("delivered_at") >= lo)
        if hi is not None:
            part = part.filter(F.col("delivered_at") < hi)
        yield part, f"{folder}/part{i}"


def test_ingest_stops_and_resumes_without_loss_or_repeats(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/sales_feed.parquet")
    times = sorted(r[0] for r in feed.select("delivered_at").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    landing = f"{scratch_dir}/landing"
    table, checkpoint = f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
    counts = []
    for part, path in _write_feed_parts(feed, landing, cuts):
        part.coalesce(1).write.parquet(path)
        stream = ingest.feed_record_stream(spark, f"{landing}/*")
        counts.append(ingest.ingest_new_files(spark, stream, table, checkpoint).count())
    again = ingest.ingest_new_files(spark, ingest.feed_record_stream(spark, f"{landing}/*"), table, checkpoint)
    want = normalise(clean_sales(raw_records(first_deliveries(feed))).collect())
    assert normalise(again.collect()) == want
    assert counts[0] < counts[1] < counts[2] == len(want)


def test_ingest_skips_a_resend_under_a_known_name(spark, scratch_dir):
    cols = "file_name string, delivered_at string, line_no int, raw_year string, raw_month string, raw_supplier string, " \
           "raw_item_code string, raw_item_description string, raw_item_type string, raw_retail_sales string, " \
           "raw_retail_transfers string, raw_warehouse_sales string"
    day1 = [("a.csv", "2020-01-01 00:00:00", 2, "2019", "1", "s", "1", "d", "wine", "1", "1", "1")]
    day2 = [("a.csv", "2020-02-01 00:00:00", 2, "2019", "1", "s", "1", "d", "wine", "9", "1", "1"),
            ("b.csv", "2020-02-01 00:00:00", 2, "2019", "2", "s", "1", "d", "wine", "2", "1", "1")]
    landing, table, ck = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    for i, rows in enumerate((day1, day2)):
        spark.createDataFrame(rows, cols).withColumn("delivered_at", F.to_timestamp_ntz("delivered_at")) \
            .write.parquet(f"{landing}/day{i}")
        out = ingest.ingest_new_files(spark, ingest.feed_record_stream(spark, f"{landing}/*"), table, ck)
    assert sorted(str(r["retail_sales"]) for r in out.collect()) == ["1.00", "2.00"]


def test_ingest_raw_csv_files_as_they_land(spark, scratch_dir):
    header = "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES\n"
    landing, table, ck = f"{scratch_dir}/landing", f"{scratch_dir}/table", f"{scratch_dir}/ck"
    import os

    os.makedirs(landing)
    # Made-up feed files for the test.
    with open(f"{landing}/retail_sales_2019_01.csv", "w") as fh:
        fh.write(header + '2019,1,Acme,1,"RED, DRY",WINE,1.5,1,1\n2019,1,Acme,1,"RED, DRY",WINE,1.5,1,1\n')
    first = ingest.ingest_new_files(spark, ingest.raw_csv_stream(spark, landing), table, ck)
    assert first.count() == 2
    with open(f"{landing}/retail_sales_2019_02.csv", "w") as fh:
        fh.write(header + "2019,2,Acme,2,BEER,BEER,3,0,0\n,2,NoYear,3,X,WINE,1,1,1\n")
    second = ingest.ingest_new_files(spark, ingest.raw_csv_stream(spark, landing), table, ck).collect()
    assert sorted((r["month"], r["item_code"], str(r["retail_sales"])) for r in second) == [
        (1, "1", "1.50"), (1, "1", "1.50"), (2, "2", "3.00")]
    assert ingest.ingest_new_files(spark, ingest.raw_csv_stream(spark, landing), table, ck).count() == 3


def test_refresh_from_a_raw_csv_folder(spark, scratch_dir):
    import os
    import time

    header = "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES\n"
    raw = f"{scratch_dir}/raw"
    os.makedirs(raw)
    # Made-up feed files for the test.
    for name, body in (("a.csv", "2019,1,S,1,D,WINE,1,1,1\n2019,1,S,1,D,WINE,1,1,1\n"), ("b.csv", "2020,2,T,2,E,BEER,2,0,0\n")):
        with open(f"{raw}/{name}", "w") as fh:
            fh.write(header + body)
        time.sleep(0.01)
    rows = batch.refresh_snapshot(spark, raw, f"{scratch_dir}/table").collect()
    assert sorted((r["year"], r["supplier"]) for r in rows) == [(2019, "s"), (2019, "s"), (2020, "t")]
    assert ingest.ingest_new_files(spark, raw, f"{scratch_dir}/t2", f"{scratch_dir}/ck").count() == 3


def test_continuous_ingest_picks_up_files(spark, scratch_dir):
    import os
    import time

    header = "YEAR,MONTH,SUPPLIER,ITEM CODE,ITEM DESCRIPTION,ITEM TYPE,RETAIL SALES,RETAIL TRANSFERS,WAREHOUSE SALES\n"
    landing, table = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    os.makedirs(landing)
    # Made-up feed file for the test.
    with open(f"{landing}/a.csv", "w") as fh:
        fh.write(header + "2019,1,S,1,D,WINE,1,1,1\n")
    query = ingest.ingest_new_files(spark, landing, table, f"{scratch_dir}/ck", every="1 second")
    try:
        query.processAllAvailable()
        assert ingest.ingested_table(spark, table).count() == 1
        with open(f"{landing}/b.csv", "w") as fh:
            fh.write(header + "2019,2,S,2,E,BEER,2,0,0\n")
        time.sleep(1.5)
        query.processAllAvailable()
        assert ingest.ingested_table(spark, table).count() == 2
    finally:
        query.stop()


def test_a_delivery_spread_over_batches_arrives_whole_and_a_resend_is_skipped(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    name = feed.groupBy("file_name").count().orderBy(F.desc("count")).first()["file_name"]
    one = first_deliveries(feed.filter(F.col("file_name") == name)).cache()
    landing, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("parts", "parts_table", "parts_checkpoint"))
    resend = one.withColumn("delivered_at", F.expr("delivered_at + interval 1 day"))
    for part in (one.filter("line_no % 2 = 0"), one.filter("line_no % 2 = 1"), resend):
        part.coalesce(1).write.mode("append").parquet(landing)
        got = ingest.ingest_new_files(spark, ingest.feed_record_stream(spark, landing), table, checkpoint)
    assert normalise(got.collect()) == normalise(clean_sales(raw_records(one)).collect())


def test_readers_never_see_half_a_refresh(spark, sf0001, scratch_dir, monkeypatch):
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    table, old_names = f"{scratch_dir}/table", F.col("delivered_at") < "2019-01-01"
    old = batch.refresh_snapshot(spark, feed.where(old_names), table)
    rows = normalise(old.collect())
    # A refresh that fails on its way has written some files, but is never read.
    broken = feed.withColumn("raw_year", F.when(F.col("line_no") > 20, F.raise_error(F.lit("stopped"))).otherwise(F.col("raw_year")))
    try:
        batch.refresh_snapshot(spark, broken, table)
        raise AssertionError("the refresh should have failed")
    except Exception as exc:
        assert "stopped" in str(exc)
    assert normalise(table_scan(spark, table).collect()) == rows
    new = normalise(batch.refresh_snapshot(spark, feed, table).collect())
    # A reader that began before the refresh still reads the old table.
    assert normalise(old.collect()) == rows and len(new) > len(rows)
    assert normalise(table_scan(spark, table).collect()) == new and len(unused_folders(spark, table)) == 1


def test_merged_batches_keep_their_rows_and_the_ledger(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet").repartition(13, "file_name")
    landing, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("landing", "table", "checkpoint"))
    want = normalise(clean_sales(raw_records(first_deliveries(feed))).collect())
    # Resends lie after all first deliveries, so that batches of single files arrive in order.
    first_deliveries(feed).write.parquet(landing)

    def run():
        stream = ingest.feed_record_stream(spark, landing, max_files_per_trigger=1)
        return ingest.ingest_new_files(spark, stream, table, checkpoint, compact_every=4)

    got = run()
    assert normalise(got.collect()) == want and len(got.inputFiles()) <= 8
    ingest.merge_batches(spark, table)
    ingest.merge_batches(spark, f"{table}__ingested_files")
    assert normalise(ingest.ingested_table(spark, table).collect()) == want
    feed.withColumn("delivered_at", F.expr("delivered_at + interval 9 years")).write.mode("append").parquet(landing)
    assert normalise(run().collect()) == want
