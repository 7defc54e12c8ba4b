"""Session settings and the shared work folder.

Jobs that write (warehouse loads, CSV and document exports) keep their output
under the shared folder the cluster names in ``spark.checkpoint.dir``. It is
read from the session, never invented here, so every executor sees the same
storage and a lost executor's work can be recomputed or re-read.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs are written for. AQE re-plans joins and coalesces
# partitions at run time; skew-join splitting guards the hot series. The
# jobs are batch jobs, so the web UI stays off.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "indicio", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with setCheckpointDir).

    Only a local-mode session without the setting gets a fresh folder of its
    own; on a cluster the setting is required.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        # A single-machine session may keep its work under a fresh local folder.
        configured = tempfile.mkdtemp(prefix="indicio-")
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    if not configured:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to storage every executor can reach."
        )
    return configured.rstrip("/")


def new_run_id() -> str:
    """A sortable, unique id for one job run (UTC time, then a random suffix)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job `name` inside the shared folder."""
    return f"{shared_dir(spark)}/indicio/{name}/{new_run_id()}"
