"""Ready-to-run jobs over a folder of feed tables.

Each job takes a session and the folder holding the Parquet tables
(``sales_feed``, ``csv_uploads``, ``reply_log``, ``model_reports``, ``question_bank``) and
returns a DataFrame.  Analytic jobs read the feed, clean it
(:func:`caskflow.operators.cleaning.clean_sales`) and apply one operator;
the cleaning is fused into the scan, and only the nine raw columns are
read.  Jobs that write tables (exports, loads, refreshes, reports) write
under the session's shared checkpoint folder and return what they read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskflow.operators import audits, cleaning, continuity, insights, items, questions, report_figures, summaries
from caskflow.plans import answers, batch, changes, corrections, narrative
from caskflow.schema import FEED_RECORD_KEY, UPLOAD_SCHEMA
from caskflow.session import work_dir
from caskflow.sources import csv_io
from caskflow.sources.feed import latest_deliveries, raw_records, read_table
from caskflow.sources.uploads import stage_uploads
from caskflow.streaming import ingest
from caskflow.streaming.ingest import feed_record_stream


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed records table."""
    return read_table(spark, _path(tables_dir, "sales_feed"))


def sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sales table over every feed record."""
    return cleaning.clean_sales(raw_records(feed(spark, tables_dir)))


def current_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sales table over the latest delivery of each feed file."""
    return cleaning.clean_sales(raw_records(latest_deliveries(feed(spark, tables_dir))))


# ---- cleaning steps, one output row per feed record -------------------------


def drop_null_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop rows with a NULL in any of ``subset`` (default: the nine raw fields)."""
    return cleaning.drop_null_rows(feed(spark, tables_dir))


def cast_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast text columns to STRING under new names (a no-op on CSV text)."""
    return cleaning.cast_text(feed(spark, tables_dir)).select(*FEED_RECORD_KEY, "item_description")


def cast_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer year and month from their raw text (integer part, truncated)."""
    return cleaning.cast_period(feed(spark, tables_dir)).select(*FEED_RECORD_KEY, "year", "month")


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three measures as exact decimals (or ``double``) from their raw text."""
    return cleaning.cast_measures(feed(spark, tables_dir)).select(
        *FEED_RECORD_KEY, "retail_sales", "retail_transfers", "warehouse_sales"
    )


def rename_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rename the nine raw fields to their clean names; other columns pass through."""
    return cleaning.rename_columns(feed(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case and strip end spaces of the four text columns."""
    return cleaning.normalize_text(feed(spark, tables_dir)).select(
        *FEED_RECORD_KEY, "supplier", "item_code", "item_description", "item_type"
    )


def zero_pad_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the month as text padded to two digits (NULL stays NULL)."""
    df = cleaning.cast_period(feed(spark, tables_dir))
    return cleaning.zero_pad_month(df).select(*FEED_RECORD_KEY, "month_text")


def period_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add ``yyyy-MM-01`` built from year and padded month."""
    df = cleaning.cast_period(feed(spark, tables_dir))
    return cleaning.period_string(df).select(*FEED_RECORD_KEY, "period")


def month_start_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the first-of-month date; impossible periods give NULL, never an error."""
    df = cleaning.cast_period(feed(spark, tables_dir))
    return cleaning.month_start_date(df).select(*FEED_RECORD_KEY, "date")


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned ten-column sales table over every feed record."""
    return sales(spark, tables_dir)


# ---- the nine standard summaries, bundle, profile and sample ---------------


def total_retail_sales_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total retail sales per item type."""
    return summaries.total_retail_sales_by_item_type(sales(spark, tables_dir))


def total_retail_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total retail sales per year (rows with an unreadable month included)."""
    return summaries.total_retail_sales_by_year(sales(spark, tables_dir))


def monthly_sales_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total retail sales per observed (year, month); absent months are absent."""
    return summaries.monthly_sales_trend(sales(spark, tables_dir))


def retail_sales_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total retail sales per supplier, placeholders and blanks included."""
    return summaries.retail_sales_by_supplier(sales(spark, tables_dir))


def retail_transfers_by_item_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total retail transfers per item type, negative values included."""
    return summaries.retail_transfers_by_item_type(sales(spark, tables_dir))


def warehouse_vs_retail_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Warehouse and retail sales totals side by side per item type."""
    return summaries.warehouse_vs_retail_sales(sales(spark, tables_dir))


def seasonal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean retail sales per row for each calendar month, years pooled."""
    return summaries.seasonal_trends(sales(spark, tables_dir))


def supplier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail and warehouse sales totals per supplier."""
    return summaries.supplier_performance(sales(spark, tables_dir))


def summary_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine summaries as long rows ``(section, key, measure, value, rank)``."""
    return summaries.summary_bundle(sales(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the row count (repeats counted) and the ordered column names."""
    return summaries.table_profile(sales(spark, tables_dir))


def top_5_items_by_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` descriptions with the largest retail totals."""
    return summaries.top_5_items_by_sales(sales(spark, tables_dir))


def head_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first."""
    return summaries.head_sample(sales(spark, tables_dir))


# ---- business questions ------------------------------------------------------


def sales_by_type_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total retail sales per item type and year."""
    return questions.sales_by_type_and_year(sales(spark, tables_dir))


def top_supplier_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supplier(s) with the highest retail sales in each month; ties all kept."""
    return questions.top_supplier_per_month(sales(spark, tables_dir))


def channel_sales_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail and warehouse sales and their signed difference per type and month."""
    return questions.channel_sales_over_time(sales(spark, tables_dir))


def top_items_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ``k`` descriptions by retail sales within each year, ranked 1..k."""
    return questions.top_items_per_year(sales(spark, tables_dir))


def seasonal_trend_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item type and calendar month: total sales, years observed, sales per year."""
    return questions.seasonal_trend_by_type(sales(spark, tables_dir))


def supplier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier: total, rank (ties share, gaps follow), gaps to leader and mean."""
    return questions.supplier_comparison(sales(spark, tables_dir))


def avg_transfer_by_supplier_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean retail transfer per row for each supplier and item type."""
    return questions.avg_transfer_by_supplier_type(sales(spark, tables_dir))


def volume_by_month_and_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail and warehouse sales per year-month, year subtotals and a grand total."""
    return questions.volume_by_month_and_year(sales(spark, tables_dir))


def warehouse_retail_lag_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item type and lag ``k``: correlation of W(p) with R(p+k), and pair count."""
    return questions.warehouse_retail_lag_correlation(sales(spark, tables_dir))


def retail_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retail sales, year-to-date sales, and a trailing mean of present months."""
    return questions.retail_trend(sales(spark, tables_dir))


def item_growth_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-on-month and year-on-year retail growth per item code."""
    return questions.item_growth_rates(sales(spark, tables_dir))


def peak_month_for_most_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, per calendar month, the item codes whose best month it is."""
    return questions.peak_month_for_most_items(sales(spark, tables_dir))


def seasonal_index_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per observed year over the type's mean across its present months."""
    return questions.seasonal_index_by_type(sales(spark, tables_dir))


def avg_sales_by_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean retail sales per row for each item description."""
    return questions.avg_sales_by_description(sales(spark, tables_dir))


def top_item_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` item codes with the most retail sales, with their supplier counts."""
    return questions.top_item_code(sales(spark, tables_dir))


def top_items_by_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` descriptions with the highest total retail transfers."""
    return questions.top_items_by_transfers(sales(spark, tables_dir))


def item_channel_discrepancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` item codes with the largest ``abs(retail - warehouse)``, signed gap kept."""
    return questions.item_channel_discrepancy(sales(spark, tables_dir))


def item_type_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share of rows and distinct item codes per item type."""
    return questions.item_type_frequency(sales(spark, tables_dir))


def top_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` suppliers with the most retail sales."""
    return questions.top_supplier(sales(spark, tables_dir))


def supplier_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each supplier's percentage of total retail sales (retail only)."""
    return questions.supplier_sales_share(sales(spark, tables_dir))


def steady_transfer_low_retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers that transfer stock in most months while selling little at retail."""
    return questions.steady_transfer_low_retail(sales(spark, tables_dir))


def supplier_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly retail and warehouse sales per supplier with its linear retail trend."""
    return questions.supplier_monthly_trend(sales(spark, tables_dir))


def supplier_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier and year: retail sales and growth over exactly the year before."""
    return questions.supplier_yearly_growth(sales(spark, tables_dir))


def item_seasonal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item code and calendar month: retail sales and share of the item's total."""
    return questions.item_seasonal_profile(sales(spark, tables_dir))


def item_transfer_warehouse_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item code: correlation of monthly transfers with monthly warehouse sales."""
    return questions.item_transfer_warehouse_correlation(sales(spark, tables_dir))


def warehouse_uplift_after_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose warehouse sales rise after retail sales first reach ``threshold``."""
    return questions.warehouse_uplift_after_threshold(sales(spark, tables_dir))


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail sales, warehouse sales and retail transfers per year."""
    return questions.yearly_totals(sales(spark, tables_dir))


def sales_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of retail sales per (item type, supplier)."""
    return questions.sales_distribution(sales(spark, tables_dir))


def sales_distribution_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same distribution with approximate quartiles for very large groups."""
    return questions.sales_distribution_approx(sales(spark, tables_dir))


# ---- insights ----------------------------------------------------------------


def item_type_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item type's percentage of total retail sales."""
    return insights.item_type_sales_share(sales(spark, tables_dir))


def year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: sales, rank, months observed, completeness, and sales per observed month."""
    return insights.year_coverage(sales(spark, tables_dir))


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-of-month dates between the first and last month with no rows."""
    return insights.missing_months(sales(spark, tables_dir))


def peak_and_trough_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` strongest and ``k`` weakest year-months by retail sales."""
    return insights.peak_and_trough_months(sales(spark, tables_dir))


def monthly_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months whose sales lie at least ``z`` sample deviations from the type's monthly mean."""
    return insights.monthly_spikes(sales(spark, tables_dir))


def negative_value_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key and measure with negative rows: their count and sum, and the net total."""
    return insights.negative_value_audit(sales(spark, tables_dir))


def channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item type: retail share of retail plus warehouse sales, and a channel label."""
    return insights.channel_mix(sales(spark, tables_dir))


def top_suppliers_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The top ``k`` suppliers by retail sales and the top ``k`` by warehouse sales."""
    return insights.top_suppliers_by_channel(sales(spark, tables_dir))


def warehouse_heavy_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers whose warehouse sales are positive and at least ``ratio`` times retail."""
    return insights.warehouse_heavy_suppliers(sales(spark, tables_dir))


def low_volume_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suppliers with less than ``max_share`` of total retail sales (zero and negative included)."""
    return insights.low_volume_suppliers(sales(spark, tables_dir))


def placeholder_supplier_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and retail sales booked to placeholder suppliers, per item type."""
    return insights.placeholder_supplier_sales(sales(spark, tables_dir))


def supplier_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of total retail sales held by the top ``k`` suppliers (one row)."""
    return insights.supplier_concentration(sales(spark, tables_dir))


def supplier_abc_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ABC tiers by the cumulative share of the suppliers ranked before each one."""
    return insights.supplier_abc_tiers(sales(spark, tables_dir))


def item_fragmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item type: number of item codes and the share held by its top ``k`` codes."""
    return insights.item_fragmentation(sales(spark, tables_dir))


def item_supplier_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item codes sold by at least ``min_suppliers`` suppliers, with each one's share."""
    return insights.item_supplier_shares(sales(spark, tables_dir))


# ---- feed audits ---------------------------------------------------------------


def feed_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered feed file: records read, records dropped, and unparseable values."""
    return audits.feed_quality_audit(feed(spark, tables_dir))


def duplicate_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose nine fields repeat exactly, with copy and file counts."""
    return audits.duplicate_feed_records(feed(spark, tables_dir))



# ---- sources, sinks and loads ------------------------------------------------


def _uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, _path(tables_dir, "csv_uploads"))


def _staged_raw_dir(spark: SparkSession, tables_dir: str) -> str:
    """The raw CSV folder: the latest upload of each file name, written out."""
    return stage_uploads(_uploads(spark, tables_dir), work_dir(spark, "raw"))


def csv_scan_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw CSV folder (the latest upload of each file name) as nine text columns."""
    return csv_io.csv_scan_quoted(spark, _staged_raw_dir(spark, tables_dir))


def preprocess_raw_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw CSV record and write the result as one fully quoted CSV file; rows read back."""
    raw = _staged_raw_dir(spark, tables_dir)
    return batch.preprocess_raw_feed(spark, raw, work_dir(spark, "processed"))


def load_processed_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the processed CSV as gzip and load it into a new typed table by position; loaded rows."""
    raw = _staged_raw_dir(spark, tables_dir)
    processed = work_dir(spark, "processed")
    batch.preprocess_raw_feed(spark, raw, processed)
    return batch.load_processed_to_table(
        spark, processed, work_dir(spark, "staged"), work_dir(spark, "loaded_table")
    )


def load_skip_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw CSV folder into typed columns, keeping records that fail with their text."""
    return csv_io.load_skip_bad_rows(spark, _staged_raw_dir(spark, tables_dir), UPLOAD_SCHEMA)


def csv_sink_quoted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as fully quoted CSV; rows read back."""
    out = work_dir(spark, "quoted")
    csv_io.csv_sink_quoted(sales(spark, tables_dir), out)
    return csv_io.csv_scan_glob(spark, f"{out}/*.csv")


def csv_sink_compacted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as one fully quoted CSV file; rows read back."""
    out = work_dir(spark, "compacted")
    csv_io.csv_sink_compacted(sales(spark, tables_dir), out, num_files=1)
    return csv_io.csv_scan_glob(spark, f"{out}/*.csv")


def csv_scan_glob(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as four CSV files and read every *.csv part back."""
    out = work_dir(spark, "parts")
    csv_io.csv_sink_compacted(sales(spark, tables_dir), out, num_files=4)
    return csv_io.csv_scan_glob(spark, f"{out}/*.csv")


def csv_sink_gzip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned table as load-ready gzip CSV; rows read back."""
    out = work_dir(spark, "gzip")
    csv_io.csv_sink_gzip(sales(spark, tables_dir), out)
    return csv_io.csv_scan_glob(spark, f"{out}/*.csv.gz")


def bulk_load_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gzip CSV and append it to a new typed table by position; the table after the load."""
    staged = work_dir(spark, "gzip")
    csv_io.csv_sink_gzip(sales(spark, tables_dir), staged)
    return csv_io.bulk_load_csv(spark, staged, work_dir(spark, "bulk_table"))


def refresh_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the year-partitioned sales table with the cleaned latest delivery of each file."""
    return batch.refresh_snapshot(spark, feed(spark, tables_dir), work_dir(spark, "sales_table"))


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the sales table and read all of it back."""
    table = work_dir(spark, "sales_table")
    batch.refresh_snapshot(spark, feed(spark, tables_dir), table)
    return csv_io.table_scan(spark, table)


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the feed and append the first delivery of each new file name to the sales table."""
    records = feed_record_stream(spark, _path(tables_dir, "sales_feed"))
    return ingest.ingest_new_files(
        spark, records, work_dir(spark, "ingested_table"), work_dir(spark, "ingest_checkpoint")
    )


def sales_table_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the rows that each delivery adds to the sales table or removes from it."""
    return changes.store_changes(spark, feed(spark, tables_dir), work_dir(spark, "changes"))


def current_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the nine summaries up to date delivery by delivery; the summaries after the last one."""
    return changes.update_summaries(spark, feed(spark, tables_dir), work_dir(spark, "changes"), work_dir(spark, "summaries"))


# ---- items, and corrections of the feed ----------------------------------------


def item_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One description, type and supplier per item code, with its first and last month."""
    return items.item_catalog(current_sales(spark, tables_dir))


def yearly_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's change in retail sales by new, lost and continuing items."""
    return items.yearly_change_drivers(current_sales(spark, tables_dir))


def forecast_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's retail sales forecast for three months, and forecasts of past months to compare."""
    return items.forecast_item_sales(current_sales(spark, tables_dir))


def renumbered_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item codes that went out of use, with the codes under which the items go on."""
    return continuity.renumbered_items(current_sales(spark, tables_dir))


def sales_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months from which an item sells at a lastingly higher or lower level."""
    return continuity.sales_level_shifts(current_sales(spark, tables_dir))


def sales_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each month's retail sales changed as corrections and resends arrived."""
    return corrections.sales_restatements(feed(spark, tables_dir))


def recover_dropped_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records dropped for a missing supplier, description or type, completed from the item catalog."""
    return corrections.recover_dropped_records(feed(spark, tables_dir), work_dir(spark, "set_aside"))


def answer_business_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every question of the question bank from the sales table and store the answers."""
    bank = read_table(spark, _path(tables_dir, "question_bank"))
    return answers.answer_business_questions(sales(spark, tables_dir), bank, work_dir(spark, "answers"))


# ---- prompts, answers and reports ---------------------------------------------


def _questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, _path(tables_dir, "question_bank"))


def _reply_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, _path(tables_dir, "reply_log"))


def summary_as_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per segment with the nine summaries as one JSON document."""
    return narrative.summary_as_json(sales(spark, tables_dir))


def sample_as_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per segment: up to ``n`` rows in head-sample order as CSV text."""
    return narrative.sample_as_csv(sales(spark, tables_dir))


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prompt per segment: columns, nine labelled summaries, sample, questions."""
    return narrative.build_prompts(sales(spark, tables_dir), _questions(spark, tables_dir))


def answer_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prompts whose latest model call failed, from the call log."""
    return narrative.answer_failures(_reply_log(spark, tables_dir))


def report_text_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save each segment's latest successful answer from the call log as its report text."""
    return narrative.report_text_sink(spark, _reply_log(spark, tables_dir), work_dir(spark, "reports"))


def check_report_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Figures in written reports that the sales records don't bear out, with the right ones."""
    reports = read_table(spark, _path(tables_dir, "model_reports"))
    return report_figures.wrong_figures(reports, latest_deliveries(feed(spark, tables_dir)))


def supplier_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One prompt per supplier: that supplier's summaries, sample and the questions."""
    return narrative.build_prompts(sales(spark, tables_dir), _questions(spark, tables_dir), by=("supplier",))
