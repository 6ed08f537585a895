"""Changes stored per delivery, and summaries kept up to date with them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caskflow import jobs
from caskflow.operators.cleaning import clean_sales
from caskflow.operators.summaries import summary_bundle
from caskflow.plans import batch_sql, changes
from caskflow.sources.feed import latest_deliveries, raw_records
from caskflow.sources.versions import published
from tests.compare import diff, duck_connection, normalise


@pytest.mark.parametrize("name", ["sales_table_changes", "current_summaries"])
def test_jobs_match_their_sql(spark, sf001, odd, name):
    for folder in (sf001, odd):
        want = duck_connection(folder).execute(getattr(batch_sql, f"{name.upper()}_SQL")).fetchall()
        assert diff(getattr(jobs, name)(spark, folder).collect(), want) == ""


def test_summaries_after_every_stop_equal_a_full_refresh(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    # One file comes back without most of its records, so that groups disappear.
    name = feed.groupBy("file_name").count().orderBy(F.desc("count")).first()["file_name"]
    resend = feed.where((F.col("file_name") == name) & (F.col("line_no") < 5)).withColumn("delivered_at", F.expr("timestamp_ntz'2030-01-01 00:00:00'"))
    feed = feed.unionByName(resend).cache()
    times = sorted(row[0] for row in feed.select("delivered_at").distinct().collect())
    stops = [times[0], times[7], times[-2], times[-1], times[-1]]
    for stop in stops:
        got = changes.update_summaries(spark, feed, f"{scratch_dir}/changes", f"{scratch_dir}/summaries", until=stop)
        want = summary_bundle(clean_sales(raw_records(latest_deliveries(feed.where(F.col("delivered_at") <= stop)))))
        assert normalise(got.collect()) == normalise(want.collect())
    # The last run had nothing to do, and earlier summaries can still be read.
    assert len(published(spark, f"{scratch_dir}/summaries")) == len(published(spark, f"{scratch_dir}/changes")) == len(set(stops))
    early = changes.summaries_as_of(spark, f"{scratch_dir}/summaries", times[3])
    want = summary_bundle(clean_sales(raw_records(latest_deliveries(feed.where(F.col("delivered_at") <= times[3])))))
    assert normalise(early.collect()) == normalise(want.collect())


def test_no_feed_gives_no_changes(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet").limit(0)
    assert changes.update_summaries(spark, feed, f"{scratch_dir}/changes", f"{scratch_dir}/summaries").collect() == []
    assert changes.stored_changes(spark, f"{scratch_dir}/changes").collect() == []


def test_each_run_marks_the_last_totals_of_a_group(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/sales_feed.parquet")
    changes.update_summaries(spark, feed, f"{scratch_dir}/changes", f"{scratch_dir}/summaries")
    stored = spark.read.parquet(published(spark, f"{scratch_dir}/summaries")[-1].folder)
    groups = stored.groupBy(*changes.KEY).agg(F.count_if("is_last").alias("marked"), (F.max_by("is_last", "delivered_at")).alias("latest_is_marked"))
    assert groups.count() < stored.count()
    assert groups.where("marked <> 1 or not latest_is_marked").count() == 0
