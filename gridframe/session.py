"""Spark session defaults and the shared folder jobs write into.

Jobs that write tables (hourly load, archives, registers, exports) place them
under the folder the cluster names in ``spark.checkpoint.dir``; on a cluster
that folder is shared storage, so a lost executor never takes written output
with it.  When the setting is absent and Spark runs in local mode (tests,
a laptop), a fresh temporary folder is created and registered as the
checkpoint folder; on a cluster an absent setting is an error.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Target partition size after shuffles (adaptive execution coalesces toward it) and
    # the split size of file scans, so a task's data fits comfortably in executor memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
}

PARTITION_BYTES = 128 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Shuffle settings for a run reading ``input_bytes`` on ``total_cores``:
    about one 128 MB partition per shuffle task (at least three waves of the
    cores), which adaptive execution then coalesces where data shrinks."""
    parts = max(3 * total_cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
    }


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """Session with adaptive execution on, UTC session time and no web UI."""
    builder = SparkSession.builder.master(master).appName("gridframe")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update({k: str(v) for k, v in conf.items()})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set one only in local mode)."""
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    local = tempfile.mkdtemp(prefix="gridframe-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_dir(spark)}/runs/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def run_user(spark: SparkSession) -> str:
    return os.environ.get("GRIDFRAME_USER") or spark.sparkContext.sparkUser()


def run_time() -> _dt.datetime:
    """Run time to the whole second (half a second rounds up), without zone."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return (now + _dt.timedelta(microseconds=500_000)).replace(microsecond=0)
