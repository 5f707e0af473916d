"""Spark session settings the coder expects, and where it keeps intermediate data."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default run timestamp of the packaged jobs, so repeated runs over the same
# input give identical output.  Pass ``run_ts`` to stamp with another time.
DEFAULT_RUN_TS = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "lexicode", extra: dict | None = None) -> SparkSession:
    """A session with the settings the coder relies on (UTC, adaptive execution)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def run_timestamp(run_ts: dt.datetime | None = None, whole_seconds: bool = False) -> Column:
    """The run stamp as a timestamp literal (UTC)."""
    ts = run_ts or DEFAULT_RUN_TS
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    if whole_seconds:
        ts = ts.replace(microsecond=0)
    return F.lit(ts).cast("timestamp")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that persist snapshots, queues or streaming checkpoints without an
    explicit output folder write beneath it.  A local-mode session without
    the setting (a single machine, as in tests) gets a fresh scratch folder,
    registered as its checkpoint folder; a cluster session must name one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no output folder given and spark.checkpoint.dir is not set; "
                "set it to a folder every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lexicode-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """df written once as Parquet in the shared folder and read again.

    Cuts the lineage, so a lost executor costs no recomputation of what came before, and
    gives the planner the true size, so it broadcasts the table only where that is small.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/lexicode-work/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
