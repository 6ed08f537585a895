"""Answers to the business questions as stored tables, computed instead of asked of a model."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskflow.operators import questions
from caskflow.session import work_dir

# The operator that answers each question, in the order of the question ids from 1.
ANSWERS = (
    questions.sales_by_type_and_year,
    questions.top_supplier_per_month,
    questions.channel_sales_over_time,
    questions.top_items_per_year,
    questions.seasonal_trend_by_type,
    questions.supplier_comparison,
    questions.avg_transfer_by_supplier_type,
    questions.volume_by_month_and_year,
    questions.warehouse_retail_lag_correlation,
    questions.retail_trend,
    questions.item_growth_rates,
    questions.peak_month_for_most_items,
    questions.seasonal_index_by_type,
    questions.avg_sales_by_description,
    questions.top_item_code,
    questions.top_items_by_transfers,
    questions.item_channel_discrepancy,
    questions.item_type_frequency,
    questions.top_supplier,
    questions.supplier_sales_share,
    questions.steady_transfer_low_retail,
    questions.supplier_monthly_trend,
    questions.item_seasonal_profile,
    questions.item_transfer_warehouse_correlation,
    questions.warehouse_uplift_after_threshold,
    questions.yearly_totals,
    questions.sales_distribution,
)

# Answers computed side by side.
AT_A_TIME = 6


def answer_business_questions(sales: DataFrame, question_bank: DataFrame, answers_path: str) -> DataFrame:
    """Store the answer to every question as the table ``<answers_path>/<answer_query>``.

    The cleaned sales are written once and read by all answers, each of which
    reads only its columns.  A second run replaces the answers.  Returns each
    question with the name and the number of rows of its answer, NULL for a
    question without one.
    """
    spark = sales.sparkSession
    stored = f"{work_dir(spark, 'answers')}/sales"
    sales.write.parquet(stored)
    asked = {r.question_id for r in question_bank.where(F.col("question_id").between(1, len(ANSWERS))).select("question_id").distinct().collect()}

    def store(question_id: int) -> DataFrame:
        answer = ANSWERS[question_id - 1]
        path = f"{answers_path}/{answer.__name__}"
        answer(spark.read.parquet(stored)).write.mode("overwrite").parquet(path)
        rows = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows"))
        return rows.select(F.lit(question_id).alias("question_id"), F.lit(answer.__name__).alias("answer_query"), "n_rows")

    # Small stages of one answer leave room for those of others.
    with ThreadPoolExecutor(AT_A_TIME) as pool:
        sizes = list(pool.map(store, sorted(asked)))
    questions_asked = question_bank.select("question_id", "question")
    if not sizes:
        return questions_asked.withColumns({"answer_query": F.lit(None).cast("string"), "n_rows": F.lit(None).cast("bigint")})
    return questions_asked.join(reduce(DataFrame.union, sizes), "question_id", "left")
