"""Session conventions shared by every job.

All times are UTC, and every job that writes intermediate or final tables
writes them under the shared folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a local session,
as in tests) does a job pick a fresh local folder and set it.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates of instants are UTC dates."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. A local session without the setting
    gets a fresh folder of its own; a cluster session without it is an error,
    since a machine-local folder is invisible to other executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="keywatch-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path, unique to this run of ``job``, under the shared folder.

    Nothing is created here; writers create it on first write.
    """
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/keywatch/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
