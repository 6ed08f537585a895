"""Stored tables that grow or change by whole folders, so that readers never see half a write.

A new folder is written first and then named in a log beside it, one small
file for each entry.  Readers look up the log once and read the folders that it
names.  A write that fails leaves a folder that no entry names.  Nothing is
deleted: a reader that has begun with an old version can finish, and
:func:`unused_folders` lists what can be removed afterwards.  One writer at a
time is assumed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

LOG = "published"
LOG_SCHEMA = "number bigint, folder string, until timestamp_ntz"


def read_or_none(spark: SparkSession, *paths: str) -> DataFrame | None:
    """The Parquet data under the paths, or None if there is none yet."""
    try:
        return spark.read.parquet(*paths)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def published(spark: SparkSession, path: str) -> list[Row]:
    """The log of a table in order: ``number``, ``folder`` (its full path) and ``until``."""
    log = read_or_none(spark, f"{path.rstrip('/')}/{LOG}")
    rows = log.orderBy("number", "folder").collect() if log is not None else []
    return [Row(number=r.number, folder=f"{path.rstrip('/')}/{r.folder}", until=r.until) for r in rows]


def publish(
    spark: SparkSession, path: str, write: Callable[[str], None], number: int | None = None, until: datetime | None = None
) -> str:
    """Let ``write`` fill a new folder under ``path``, then enter it in the log.

    ``number`` orders the entries (default: one more than the last) and
    ``until`` can tell which deliveries are covered.  Returns the folder's path.
    """
    path = path.rstrip("/")
    if number is None:
        number = max((entry.number for entry in published(spark, path)), default=0) + 1
    folder = f"version-{number:08d}-{uuid.uuid4().hex[:8]}"
    write(f"{path}/{folder}")
    spark.createDataFrame([(number, folder, until)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/{LOG}")
    return f"{path}/{folder}"


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier versions of a table that is replaced as a whole."""
    return [entry.folder for entry in published(spark, path)[:-1]]
