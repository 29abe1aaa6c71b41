"""Session helpers: building a session and finding the shared work folder.

Jobs that write (stores, quarantines, stream sinks and checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``.  That
folder is shared by every executor, so a lost executor never takes written
state with it.  Only when the setting is absent, as in a local test session,
is a private folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Session settings the jobs are designed for: adaptive execution (runtime
# coalescing of shuffle partitions, skew-join splitting, runtime broadcast
# conversion), a UTC session clock, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "dutyworks",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for written state: ``spark.checkpoint.dir``.

    If a session on one machine names none, a private folder is made and
    registered as the checkpoint folder, so later calls agree; on a cluster that
    is an error.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark appends a per-application folder; use its parent's choice.
        return current.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="dutyworks-work-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set(CHECKPOINT_CONF, local)
    return local


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused output folder for one run of ``job``."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"
