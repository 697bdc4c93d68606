"""Session settings and the shared work folder.

Jobs write their tables under the folder the cluster names in ``spark.checkpoint.dir``:
on a cluster that is shared storage every executor can reach, so written tables and
checkpoints survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from hydroflux.config import SPAN_FROM, SPAN_UNTIL

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "hydroflux", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC clock, AQE on)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def reading_span(spark: SparkSession) -> tuple[datetime, datetime]:
    """The time span [from, until) of readings that jobs and streams take as real.

    Set ``spark.hydroflux.readings.from`` and ``.until`` (ISO times with an offset) to move it.
    """
    ends = (("from", SPAN_FROM), ("until", SPAN_UNTIL))
    given = [(spark.conf.get(f"spark.hydroflux.readings.{name}", None), default) for name, default in ends]
    first, last = (datetime.fromisoformat(text) if text else default for text, default in given)
    return first, last


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints, from ``spark.checkpoint.dir``.

    Only a local session without that setting gets a fresh folder of its own (the setting
    is fixed at start-up, so the folder is remembered per application); a cluster session
    without it is an error, since a machine-local folder would be lost with its executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = _LOCAL_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="hydroflux-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "hydroflux", job, uuid.uuid4().hex[:12])


def home_dir(spark: SparkSession, root: str, name: str) -> str:
    """The lasting folder under the shared folder for what is kept between runs about ``root``."""
    owner = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "hydroflux", "kept", owner, name)


def table_path(root: str, name: str) -> str:
    """Path of a landed table inside a dataset folder."""
    return os.path.join(root, f"{name}.parquet")
