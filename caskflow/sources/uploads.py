"""Hand-uploaded CSV files, kept as a table of (file name, upload time, text).

The raw directory that the cleaning job reads holds, for each file name,
the text of its latest upload.  Staging writes those texts with Spark's
text writer, one folder per file name, so uploads are never pulled
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A field, quoted or not, without what ends it; a quote opens a quoted field only at its start.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+")?+[^,\r\n]*+'
# A record that ends with CRLF, from the end of the previous match.
_CRLF_RECORD = rf"\G((?:{_FIELD}(?:[,\n]|\r(?!\n)))*+{_FIELD})\r\n"


def latest_uploads(uploads: DataFrame) -> DataFrame:
    """For each file name, the body of its latest upload (ties: larger upload id).

    ``max`` over a struct keeps only the current best body per group, so
    the aggregation holds one body per file name and task, not all uploads.
    """
    best = F.max(F.struct("uploaded_at", "upload_id", "body")).alias("_best")
    return uploads.groupBy("file_name").agg(best).select("file_name", F.col("_best.body").alias("body"))


def stage_uploads(uploads: DataFrame, raw_dir: str) -> str:
    """Replace ``raw_dir`` with one file per uploaded file name; returns ``raw_dir``.

    Each file holds the latest body followed by a line end (a blank final
    line is no CSV record).  Records that end with CRLF get a plain line end,
    so that the CSV reader leaves line breaks inside quotes as they are.
    """
    (
        latest_uploads(uploads)
        .select(F.regexp_replace("body", _CRLF_RECORD, "$1\n").alias("body"), "file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("file_name")
        .text(raw_dir)
    )
    return raw_dir
