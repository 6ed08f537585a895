"""The scheduled daily run: refresh the sales table, summarise, ask the model, save the report."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.plans.batch import refresh_snapshot
from caskflow.plans.narrative import answer_prompts, answers_as_call_log, build_prompts, report_text_sink
from caskflow.schema import clean_schema
from caskflow.session import materialize
from caskflow.sources.csv_io import table_scan

log = logging.getLogger(__name__)

RETRY_DELAY_SECONDS = 600


def daily_sales_run(
    spark: SparkSession,
    feed: DataFrame,
    questions: DataFrame,
    table_path: str,
    report_path: str,
    answers_path: str,
    client_factory: Callable[[], object],
    model: str | None = None,
    retries: int = 1,
    retry_delay: float = RETRY_DELAY_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Run the day's steps in order; a failing step stops the later ones.

    Steps: refresh the year-partitioned sales table from the feed snapshot,
    build the prompt over it and the questions, answer it with the caller's
    client, and save the report text.  A prompt without an answer fails the
    run too, so that no old report stands beside new figures.  If a step fails the run is retried
    from the start (``retries`` times, ``retry_delay`` seconds later), and
    the last failure is raised.  Re-running the day gives the same table,
    reuses the stored answer of an unchanged prompt instead of calling the
    model again, and replaces the report.  Returns the sales table.
    """
    for attempt in range(retries + 1):
        try:
            table = refresh_snapshot(spark, feed, table_path)
            prompts = materialize(build_prompts(table, questions))
            answers = answer_prompts(spark, prompts, client_factory, answers_path, model=model)
            failed = answers.filter(F.col("error_kind").isNotNull()).first()
            if failed:
                raise RuntimeError(f"no answer to prompt {failed['prompt_id']}: {failed['error_message']}")
            stored = spark.read.parquet(answers_path).join(prompts.select("prompt_id"), "prompt_id", "left_semi")
            report_text_sink(spark, answers_as_call_log(stored), report_path)
            return table_scan(spark, table_path, clean_schema())
        except Exception:
            if attempt == retries:
                raise
            log.warning("daily run failed; retrying in %s s", retry_delay, exc_info=True)
            sleep(retry_delay)
    raise AssertionError("unreachable")
