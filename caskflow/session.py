"""Spark session defaults and the shared working folder for written tables.

Jobs that write intermediate or output tables (CSV exports, staged loads,
refreshed tables, stream checkpoints) put them under the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared storage on a
cluster, so any executor can read what another wrote, and a lost executor
does not take written data with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files of intermediate tables once they are unused.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Shuffle bytes aimed at per partition when sizing from the input.
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 200) -> int:
    """Shuffle partitions for an input of ``input_bytes``: about 128 MB each."""
    return max(minimum, -(-input_bytes // TARGET_PARTITION_BYTES))


def build_session(
    app_name: str = "caskflow",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    input_bytes: int | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset and pass ``input_bytes`` (the size of
    the feed read by a job) or ``shuffle_partitions``: shuffles then start
    with about one partition per 128 MB of input, and AQE
    coalesces small partitions and splits skewed ones at run time.  Spark's
    default of 200 partitions would put hundreds of gigabytes in each one at
    100 TB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes and not shuffle_partitions:
        shuffle_partitions = shuffle_partitions_for(input_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session
    without it (a laptop or a test run) gets a private folder of its own;
    a cluster session without it is an error, because a machine-local
    folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write tables"
        )
    root = tempfile.mkdtemp(prefix="caskflow-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return spark.conf.get(CHECKPOINT_CONF)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder; writers create it."""
    root = checkpoint_root(spark)
    return f"{root}/caskflow-work/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return it read back.

    Used for small intermediate tables that are read more than once (for
    example counted, then broadcast), so they are computed once and survive
    the loss of the executors that computed them.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
