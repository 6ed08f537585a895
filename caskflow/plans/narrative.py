"""Summaries to prompts, prompts to model answers, answers to reports.

Everything up to the prompt text is built by Spark from the cleaned table:
one prompt per segment (the whole table, or one per supplier, year, ...).
Prompts are answered in parallel by a chat client that the caller supplies
(no client is bundled), one client per task, and the answers are written
once keyed by prompt id so repeated actions never call the model again.
"""

from __future__ import annotations

import json
import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskflow.operators._common import attach_totals, with_keys
from caskflow.operators.summaries import SECTIONS, bundle_with_amounts
from caskflow.session import materialize

JSON_OPTIONS = {"ignoreNullFields": "false"}
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "sep": ",",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("prompt_id", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("error_kind", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("attempt", T.IntegerType()),
    ]
)


def segment_label(by: Sequence[str]) -> Column:
    """``all`` for the whole table, else ``col=value`` pairs joined by commas."""
    if not by:
        return F.lit("all")
    return F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in by])


def _map(entries: Column, value_field: str) -> Column:
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e[value_field])))


def _by_key(a, b):
    return F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)


def _by_period(a, b):
    return F.when(a["period"] < b["period"], -1).when(a["period"] > b["period"], 1).otherwise(0)


def _largest_first(a, b):
    va, vb = F.coalesce(a["value"], F.lit(float("-inf"))), F.coalesce(b["value"], F.lit(float("-inf")))
    return F.when(va > vb, -1).when(va < vb, 1).otherwise(_by_key(a, b))


def _summary_struct(max_entries: int | None) -> Column:
    def section(name: str, measure: str | None = None):
        picked = F.filter(
            F.col("_e"),
            lambda e: (e["section"] == name) & (F.lit(True) if measure is None else e["measure"] == measure),
        )
        if max_entries is not None and name != "top_5_items_by_sales":
            # Keep the largest entries (the latest months for the trend).
            if name == "monthly_sales_trend":
                keep = F.array_sort(picked, lambda a, b: _by_period(b, a))
            else:
                keep = F.array_sort(picked, _largest_first)
            picked = F.slice(keep, 1, max_entries)
        if name == "top_5_items_by_sales":
            picked = F.array_sort(picked, lambda a, b: (a["rank"] - b["rank"]).cast("int"))
        elif name == "monthly_sales_trend":
            picked = F.array_sort(picked, _by_period)
        else:
            picked = F.array_sort(picked, _by_key)
        return picked

    def amounts(name, measure=None):
        return _map(section(name, measure), "amount")

    monthly = F.transform(
        section("monthly_sales_trend"),
        lambda e: F.struct(
            e["period"]["year"].alias("year"),
            e["period"]["month"].alias("month"),
            e["amount"].alias("retail_sales"),
        ),
    )
    return F.struct(
        amounts("total_retail_sales_by_item_type").alias("total_retail_sales_by_item_type"),
        amounts("total_retail_sales_by_year").alias("total_retail_sales_by_year"),
        amounts("top_5_items_by_sales").alias("top_5_items_by_sales"),
        monthly.alias("monthly_sales_trend"),
        amounts("retail_sales_by_supplier").alias("retail_sales_by_supplier"),
        amounts("retail_transfers_by_item_type").alias("retail_transfers_by_item_type"),
        F.create_map(
            F.lit("warehouse_sales"), amounts("warehouse_vs_retail_sales", "warehouse_sales"),
            F.lit("retail_sales"), amounts("warehouse_vs_retail_sales", "retail_sales"),
        ).alias("warehouse_vs_retail_sales"),
        _map(section("seasonal_trends"), "value").alias("seasonal_trends"),
        F.create_map(
            F.lit("retail_sales"), amounts("supplier_performance", "retail_sales"),
            F.lit("warehouse_sales"), amounts("supplier_performance", "warehouse_sales"),
        ).alias("supplier_performance"),
    )


def summary_structs(df: DataFrame, by: Sequence[str] = (), max_entries: int | None = None) -> DataFrame:
    """One row per segment: ``segment`` and the nine summaries as a struct ``summary``.

    The summaries come from one grouping-sets pass; each segment's entries
    are gathered into one row (their number is bounded by the distinct
    types, years, months and suppliers of the segment).  ``max_entries``
    caps each summary to its largest values (the latest months for the
    monthly trend), listed in key order.
    """
    by = list(by)
    bundle = bundle_with_amounts(df, by)
    entry = F.struct("section", "key", "measure", "value", "amount", "rank", "period")
    grouped = bundle.groupBy(*by).agg(F.collect_list(entry).alias("_e"))
    return grouped.select(segment_label(by).alias("segment"), _summary_struct(max_entries).alias("summary"))


def summary_as_json(df: DataFrame, by: Sequence[str] = (), max_entries: int | None = None) -> DataFrame:
    """One row per segment with the nine summaries as one JSON document.

    Six summaries map key to value, two map measure to key to value, and the
    monthly trend is a list of ``{year, month, retail_sales}`` in date order.
    Sums are exact decimals with two places; nulls are written.
    """
    s = summary_structs(df, by, max_entries)
    cols = [F.col("summary_json")] if not by else [F.col("segment"), F.col("summary_json")]
    return s.select("segment", F.to_json("summary", JSON_OPTIONS).alias("summary_json")).select(*cols)


def sample_as_csv(df: DataFrame, by: Sequence[str] = (), n: int = 100) -> DataFrame:
    """One row per segment: up to ``n`` rows in head-sample order as CSV text.

    A header of the column names, then one record per row, quoted only
    where needed, NULL as an empty field, every line ending in LF.  The
    ``row_number() <= n`` filter is applied per task before the shuffle.
    """
    by = list(by)
    cols = df.columns
    order = [F.col(c).asc_nulls_first() for c in cols]
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = with_keys(df, by).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    lines = ranked.select(
        *by, "_rn", F.to_csv(F.struct(*[F.col(c) for c in cols]), CSV_OPTIONS).alias("_line")
    )
    header = ",".join(cols) + "\n"
    body = F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("_rn", "_line"))), lambda x: F.concat(x["_line"], F.lit("\n"))),
        "",
    )
    out = lines.groupBy(*by).agg(F.concat(F.lit(header), body).alias("sample_csv"))
    if not by:
        # A global aggregate: one row, a header-only text for an empty table.
        return out
    return out.select(segment_label(by).alias("segment"), "sample_csv")


def question_text(questions: DataFrame) -> DataFrame:
    """One row: every question in ``question_id`` order, one per line."""
    ordered = F.array_sort(F.collect_list(F.struct("question_id", "question")))
    return questions.agg(
        F.array_join(F.transform(ordered, lambda q: q["question"]), "\n").alias("questions")
    )


def build_prompts(df: DataFrame, questions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One prompt per segment: columns, nine labelled summaries, sample, questions.

    ``prompt_id`` is the hex SHA-256 of the prompt's UTF-8 bytes, so the
    same input always gives the same id.
    """
    by = list(by)
    summaries = summary_structs(df, by)
    sample = sample_as_csv(df, by)
    if not by:
        sample = sample.withColumn("segment", F.lit("all"))
    parts = summaries.join(sample, "segment")
    parts = attach_totals(parts, question_text(questions))
    lines = [
        F.lit(
            "# Role\nSales analyst for a drinks distributor. Base each answer on the figures below only, name the months "
            "and units it rests on, and write 'not in the data' where they do not settle a question.\n\n# Columns\n"
            + "".join(f"- {c}\n" for c in df.columns)
            + "\n# Figures (JSON, over all rows)\n"
        )
    ]
    for name in SECTIONS:
        figures = F.to_json(F.struct(F.col("summary")[name].alias(name)), JSON_OPTIONS)
        lines.append(F.concat(F.lit(f"## {name}\n"), figures, F.lit("\n")))
    lines += [F.lit("\n# Rows (CSV, the first ones only)\n"), F.col("sample_csv"), F.lit("\n# Questions\n"), F.col("questions"), F.lit("\n")]
    prompt = F.concat(*lines)
    return parts.select("segment", F.sha2(prompt, 256).alias("prompt_id"), prompt.alias("prompt"))


def _classify(exc: BaseException) -> tuple[str, int | None]:
    status = getattr(exc, "status_code", None)
    response = getattr(exc, "response", None)
    if status is None and response is not None:
        status = getattr(response, "status_code", None)
    if status is not None:
        return "http_status", int(status)
    if isinstance(exc, json.JSONDecodeError):
        return "json_decode", None
    return "other", None


def _call(client, prompt_id: str, prompt: str, model: str | None) -> str:
    messages = [{"role": "user", "content": prompt}]
    chat = getattr(client, "chat", None)
    if chat is not None and hasattr(chat, "completions"):
        response = chat.completions.create(
            model=model, messages=messages, extra_headers={"Idempotency-Key": prompt_id}
        )
        return response.choices[0].message.content
    return client(messages)


class FolderStore:
    """Texts by name in a shared folder, one file each, written once and kept.

    The folder can be on any storage that the Python library pyarrow reaches by
    its path or URI: a shared disk, or an object or Hadoop store.
    """

    def __init__(self, path: str) -> None:
        from pyarrow import fs

        self.files, self.root = fs.FileSystem.from_uri(path)
        self.files.create_dir(self.root, recursive=True)

    def get(self, name: str) -> str | None:
        """The text stored under the name, or None."""
        try:
            with self.files.open_input_stream(f"{self.root}/{name}") as stream:
                return stream.read().decode("utf-8")
        except FileNotFoundError:
            return None

    def __setitem__(self, name: str, text: str) -> None:
        # The file gets its name once it is complete.
        unfinished = f"{self.root}/{name}-{uuid.uuid4().hex}.part"
        with self.files.open_output_stream(unfinished) as stream:
            stream.write(text.encode("utf-8"))
        self.files.move(unfinished, f"{self.root}/{name}")


def _answer_batches(client_factory: Callable[[], object], model: str | None, store_factory: Callable[[], object], run_id: str):
    def answer(client, store, prompt_id: str, prompt: str) -> tuple:
        """The answer and, if there is none, the failure's kind, message and HTTP status."""
        text = store.get(prompt_id)
        if text is not None:
            return text, None, None, None
        # A failure counts for this run only, so that a later run can try again.
        failed = f"{prompt_id}-{run_id}"
        failure = store.get(failed)
        if failure is not None:
            return None, *json.loads(failure)
        try:
            text = _call(client, prompt_id, prompt, model)
        except Exception as exc:
            kind, status = _classify(exc)
            store[failed] = json.dumps([kind, str(exc), status])
            return None, kind, str(exc), status
        if text is None:
            store[failed] = json.dumps([None, None, None])
        else:
            store[prompt_id] = text
        return text, None, None, None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        store = store_factory()
        for batch in batches:
            out = []
            rows = zip(batch["prompt_id"], batch["segment"], batch["prompt"], batch["attempt"])
            for prompt_id, segment, prompt, attempt in rows:
                at = datetime.now(timezone.utc).replace(tzinfo=None)
                out.append((prompt_id, segment, *answer(client, store, prompt_id, prompt), at, int(attempt)))
            yield pd.DataFrame(out, columns=ANSWER_SCHEMA.fieldNames())

    return run


def _ship_with_tasks(*objs) -> None:
    """Pickle the modules defining ``objs`` by value, so Python workers need
    not have them installed (an application's own client code, or this
    package when it is not installed on the executors)."""
    from pyspark import cloudpickle

    for obj in objs:
        module = sys.modules.get(getattr(obj, "__module__", "") or "")
        if module is not None and module.__name__ not in ("__main__", "builtins"):
            cloudpickle.register_pickle_by_value(module)


def answer_prompts(
    spark: SparkSession,
    prompts: DataFrame,
    client_factory: Callable[[], object],
    answers_path: str,
    model: str | None = None,
    concurrency: int | None = None,
    store_factory: Callable[[], object] | None = None,
) -> DataFrame:
    """Send each prompt to the caller's chat model and keep the first choice's text.

    ``client_factory`` builds a client in each task; it is either
    OpenAI-compatible (``client.chat.completions.create``) or a callable
    taking the message list and returning text.  A failed call is recorded
    with ``error_kind`` (``http_status``, ``json_decode`` or ``other``) and
    its message, and does not stop the job.

    Every call is appended once to ``answers_path`` with its attempt number,
    and the result is read back from there, so re-reading the result never
    calls the model again.  A prompt that already has a successful answer is
    not sent again; one whose calls all failed is sent again as its next
    attempt.  Returns the latest attempt of each prompt.

    The outcome of each call is also kept at once in a store on shared storage,
    which is asked before each call, so a task that is retried after a lost
    executor does not send its prompts again.  By default that is a folder
    beside ``answers_path`` (:class:`FolderStore`); ``store_factory`` can open
    another mapping from names to texts in each task.  Only a call that is
    under way when its executor is lost is repeated; compatible clients get the
    prompt id as the request's idempotency key for that case.

    Calls wait on the network, so prompts are spread over ``concurrency``
    tasks (default: the cluster's default parallelism) rather than left in
    however few partitions the prompt plan ended with; set it to bound the
    number of parallel calls.
    """
    prompts = materialize(prompts.select("prompt_id", "segment", "prompt"))
    todo = prompts
    done = _existing_answers(spark, answers_path)
    if done is not None:
        answered = done.filter(F.col("error_kind").isNull()).select("prompt_id")
        tried = done.groupBy("prompt_id").agg(F.max("attempt").alias("_tried"))
        todo = (
            todo.join(answered, "prompt_id", "left_anti")
            .join(tried, "prompt_id", "left")
            .withColumn("attempt", (F.coalesce("_tried", F.lit(0)) + 1).cast("int"))
            .drop("_tried")
        )
    else:
        todo = todo.withColumn("attempt", F.lit(1))
    todo = todo.repartition(concurrency or spark.sparkContext.defaultParallelism)
    _ship_with_tasks(client_factory, _answer_batches, *([store_factory] if store_factory else []))
    store_factory = store_factory or partial(FolderStore, f"{answers_path.rstrip('/')}__sent")
    todo.mapInPandas(_answer_batches(client_factory, model, store_factory, uuid.uuid4().hex), ANSWER_SCHEMA).write.mode("append").parquet(answers_path)
    return latest_answers(spark.read.schema(ANSWER_SCHEMA).parquet(answers_path), prompts)


def latest_answers(answers: DataFrame, prompts: DataFrame | None = None) -> DataFrame:
    """The latest attempt of each prompt (restricted to ``prompts`` when given)."""
    if prompts is not None:
        answers = answers.join(prompts.select("prompt_id"), "prompt_id", "left_semi")
    last = F.max(F.struct("attempt", "requested_at", "segment", "answer", "error_kind", "error_message"))
    return answers.groupBy("prompt_id").agg(last.alias("_l")).select(
        "prompt_id",
        F.col("_l.segment").alias("segment"),
        F.col("_l.answer").alias("answer"),
        F.col("_l.error_kind").alias("error_kind"),
        F.col("_l.error_message").alias("error_message"),
    )


def _existing_answers(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(ANSWER_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


# Status names of a call log and the error kinds they correspond to.
STATUS_OF_KIND = {"http_status": "http_error", "json_decode": "json_error", "other": "error"}


def answers_as_call_log(answers: DataFrame) -> DataFrame:
    """Stored answers in the call-log layout, one row per call."""
    status = F.coalesce(
        F.when(F.col("error_kind").isNull(), F.lit("ok")),
        F.create_map(*[F.lit(x) for kv in STATUS_OF_KIND.items() for x in kv])[F.col("error_kind")],
    )
    return answers.select(
        F.xxhash64("prompt_id", "attempt", "requested_at").alias("call_id"),
        "prompt_id",
        "segment",
        "attempt",
        "requested_at",
        status.alias("status"),
        "http_status",
        "answer",
        "error_message",
    )


def answer_failures(log: DataFrame) -> DataFrame:
    """Prompts whose latest call failed, for retry.

    The latest call of a prompt has the largest attempt (then later
    ``requested_at``, then larger ``call_id``); ``max`` over a struct in
    that order finds it in one aggregation.  A call logged twice counts once.
    """
    latest = F.max(
        F.struct("attempt", "requested_at", "call_id", "status", "http_status", "error_message", "segment")
    ).alias("_last")
    per_prompt = log.groupBy("prompt_id").agg(latest, F.count_distinct("attempt").alias("attempts"))
    return per_prompt.filter(F.col("_last.status") != "ok").select(
        "prompt_id",
        F.col("_last.segment").alias("segment"),
        "attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.http_status").alias("last_http_status"),
        F.col("_last.error_message").alias("last_error_message"),
        F.col("_last.requested_at").alias("last_requested_at"),
    )


def latest_reports(log: DataFrame) -> DataFrame:
    """Per segment, the answer of its latest successful call (by time, then call id)."""
    best = F.max(F.struct("requested_at", "call_id", "answer")).alias("_best")
    return (
        log.filter(F.col("status") == "ok")
        .groupBy("segment")
        .agg(best)
        .select("segment", F.col("_best.answer").alias("report"))
    )


def report_text_sink(spark: SparkSession, log: DataFrame, path: str) -> DataFrame:
    """Write each segment's latest successful answer as its report text.

    One folder per segment under ``path``; a new run replaces the folders of
    the segments it reports and leaves the others.  Returns the reports read
    back as whole text, exactly as answered.
    """
    reports = latest_reports(log)
    (
        reports.select(F.coalesce("report", F.lit("")).alias("value"), "segment")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("segment")
        .text(path)
    )
    return read_reports(spark, path)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Reports saved by :func:`report_text_sink`, one row per segment."""
    empty = spark.createDataFrame([], "segment STRING, report STRING")
    try:
        # Partition discovery lists the segment folders; none means no report.
        if "segment" not in spark.read.format("text").load(path).columns:
            return empty
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return empty
    text = spark.read.format("text").schema("value STRING, segment STRING").option("wholetext", "true").load(path)
    # The text writer ends each report with one line end; drop exactly that one.
    return text.select("segment", F.expr("substring(value, 1, length(value) - 1)").alias("report"))
