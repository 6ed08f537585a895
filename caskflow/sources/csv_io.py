"""CSV scans and sinks for feed files, processed exports and load files.

All reads use a declared schema (no inference pass) and Spark's CSV
reader; all writes use Spark's CSV writer, so every step is a distributed
job.  Note that ``multiLine`` CSV (needed for line breaks inside quotes)
and gzip files are read one file per task: parallelism comes from having
many files, which is how feeds arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caskflow.functions.casts import DECIMAL_PATTERN
from caskflow.schema import CLEAN_SCHEMA, RAW_SCHEMA
from caskflow.sources.versions import published

# Quote and escape are both '"': a quote inside a quoted field is doubled.
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "sep": ",", "mode": "PERMISSIVE"}
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "sep": ",",
    "dateFormat": "yyyy-MM-dd",
    # Keep leading and trailing spaces of text exactly as they are.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Files with line breaks inside quotes and gzip files are read whole by one
# task, so a task that writes many records divides them into several files.
RECORDS_PER_FILE = 1_000_000


def csv_scan_quoted(
    spark: SparkSession,
    path: str,
    multiline: bool = True,
    schema: T.StructType = RAW_SCHEMA,
    recursive: bool = True,
) -> DataFrame:
    """Read a folder of quoted CSV files with headers as text columns.

    Fields map to ``schema`` by position (header names and a byte order mark
    are ignored); short records get NULLs, extra fields are dropped, empty
    fields are NULL and spaces are kept.  ``multiline`` allows line breaks
    inside quotes; turn it off for files without them to split large files.
    """
    reader = spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)


def _padded_month(df: DataFrame) -> DataFrame:
    if "month" in df.columns and isinstance(df.schema["month"].dataType, T.IntegerType):
        return df.withColumn(
            "month", F.when(F.col("month").isNotNull(), F.format_string("%02d", F.col("month")))
        )
    return df


def csv_sink_quoted(df: DataFrame, path: str, pad_month: bool = True) -> None:
    """Replace ``path`` with CSV files: header, every field quoted, quotes doubled.

    The month is written with two digits and dates as ``yyyy-MM-dd``.  No file
    has more than ``RECORDS_PER_FILE`` records.
    """
    _write_quoted(df, path, pad_month, RECORDS_PER_FILE)


def _write_quoted(df: DataFrame, path: str, pad_month: bool, records_per_file: int) -> None:
    out = _padded_month(df) if pad_month else df
    writer = out.write.options(**WRITE_OPTIONS).option("maxRecordsPerFile", records_per_file)
    writer.option("quoteAll", "true").mode("overwrite").csv(path)


def csv_sink_compacted(df: DataFrame, path: str, num_files: int = 1, pad_month: bool = True) -> None:
    """As :func:`csv_sink_quoted`, in exactly ``num_files`` files (fewer only
    when there are fewer rows).

    Rows are range-partitioned on an increasing row id, which gives
    ``num_files`` non-empty slices of about equal size even when the input
    partitions are small (round-robin could leave some empty).  On large
    tables choose ``num_files`` so that each file stays a sensible size (one
    file means one writing task).
    """
    slices = df.repartitionByRange(num_files, F.monotonically_increasing_id())
    _write_quoted(slices, path, pad_month, records_per_file=0)  # no limit


def csv_scan_glob(spark: SparkSession, pattern: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read every CSV file matching ``pattern`` as typed rows, skipping each header."""
    return spark.read.schema(schema).options(**READ_OPTIONS).option("multiLine", "true").csv(pattern)


def csv_sink_gzip(df: DataFrame, path: str, pad_month: bool = True) -> None:
    """Replace ``path`` with load-ready gzip CSV: header, quotes only where needed.

    Fields holding the separator, a quote or a line break are quoted, with
    quotes doubled; blank text is written as nothing; no row-number column is added.
    No file has more than ``RECORDS_PER_FILE`` records.
    """
    out = _padded_month(df) if pad_month else df
    writer = out.write.options(**WRITE_OPTIONS).option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("compression", "gzip").option("emptyValue", "").mode("overwrite").csv(path)


def bulk_load_csv(
    spark: SparkSession, path: str, table_path: str, schema: T.StructType = CLEAN_SCHEMA
) -> DataFrame:
    """Append CSV (plain or gzip) files to a Parquet table by column position.

    One header line per file is skipped and header names are ignored;
    quoted and unquoted fields are both accepted and empty fields load as
    NULL.  Returns the whole table after the load.
    """
    rows = spark.read.schema(schema).options(**READ_OPTIONS).options(multiLine="true", enforceSchema="true").csv(path)
    rows.write.mode("append").parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)


def table_scan(spark: SparkSession, table_path: str, schema: T.StructType = CLEAN_SCHEMA) -> DataFrame:
    """Read the whole stored sales table (filters later reach its partitions).

    If the table has versions, the latest is read, also while a new one is written.
    """
    versions = published(spark, table_path)
    path = versions[-1].folder if versions else table_path
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


# A text that no real field starts with: it keeps every record failing
# to parse, so Spark hands back each record's original text.  The NULL
# marker is one no field equals, so even a lone empty field is parsed (and
# fails) instead of being taken as NULL.
_NEVER_DATE = "'\u0001\u0002'yyyy"
_NEVER_NULL = "\u0001\u0002null"
# A quoted field, with doubled quotes inside it; a quote later in a field is
# an ordinary character.  Written unrolled with
# possessive quantifiers so that long fields do not recurse per character.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'


def _records_with_text(spark: SparkSession, path: str, with_source: str | None = None) -> DataFrame:
    """One row per CSV record with its original text (line end excluded).

    Every record is read against a one-column schema whose only field can
    never parse, so Spark's permissive reader keeps each record's text in
    the corrupt-record column; the header line of each file is skipped and
    blank lines are no records.
    """
    reader = (
        spark.read.schema("_never DATE, _record STRING")
        .options(**READ_OPTIONS)
        .options(
            multiLine="true",
            columnNameOfCorruptRecord="_record",
            dateFormat=_NEVER_DATE,
            nullValue=_NEVER_NULL,
            recursiveFileLookup="true",
        )
    )
    rows = reader.csv(path)
    cols = [F.coalesce(F.col("_never").cast("string"), F.col("_record")).alias("record")]
    if with_source:
        meta = F.col("_metadata")
        cols.append(
            F.concat_ws(
                "|",
                meta.getField("file_path"),
                meta.getField("file_size").cast("string"),
                meta.getField("file_modification_time").cast("string"),
            ).alias(with_source)
        )
    return rows.select(*cols)


def _field_count(record: Column) -> Column:
    unquoted = F.regexp_replace(record, _QUOTED_FIELD, "$1")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _typed(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, ok) of one text field for a column type; empty text is NULL and ok."""
    text = F.trim(field)
    empty = field.isNull() | (field == "")
    if isinstance(dtype, T.IntegerType):
        value = F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("int"))
    elif isinstance(dtype, T.DecimalType):
        value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(dtype.simpleString()))
    elif isinstance(dtype, T.DateType):
        value = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    else:
        return F.when(~empty, field), F.lit(True)
    return F.when(~empty, value), empty | value.isNotNull()


def load_skip_bad_rows(
    spark: SparkSession, path: str, schema: T.StructType, with_source: str | None = None
) -> DataFrame:
    """Load CSV into typed columns by position, keeping records that fail.

    A record is rejected when it has a different number of fields than the
    schema, or a non-empty numeric or date field that is not a plain value
    of its type (after trimming end spaces).  Accepted rows carry typed
    values and a NULL ``bad_record``; rejected rows carry NULL values and
    the record's text.  Accepted plus rejected equals records read.
    ``with_source`` names an extra column identifying each record's file
    (path, size and modification time).
    """
    n = len(schema.fields)
    text_schema = ", ".join(f"`_f{i}` STRING" for i in range(n))
    records = _records_with_text(spark, path, with_source)
    extra = [with_source] if with_source else []
    parsed = records.select(
        "record",
        *extra,
        _field_count(F.col("record")).alias("_n"),
        F.from_csv("record", text_schema, {"quote": '"', "escape": '"', "sep": ","}).alias("_p"),
    )
    values, oks = [], [F.col("_n") == n]
    for i, field in enumerate(schema.fields):
        value, ok = _typed(F.col("_p").getField(f"_f{i}"), field.dataType)
        values.append((field.name, value, field.dataType))
        oks.append(ok)
    accepted = oks[0]
    for ok in oks[1:]:
        accepted = accepted & ok
    return parsed.withColumn("_ok", accepted).select(
        *[F.when(F.col("_ok"), v).cast(t).alias(name) for name, v, t in values],
        F.when(~F.col("_ok"), F.col("record")).alias("bad_record"),
        *extra,
    )
