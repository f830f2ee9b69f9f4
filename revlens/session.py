"""Spark session settings the jobs rely on, and the shared storage folders."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, ANSI arithmetic (bad casts and division by
# zero are errors unless guarded with try_* / nullif), AQE with skew-join splitting.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app: str = "revlens", shuffle_partitions: int = 8,
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", driver_memory)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session (idempotent)."""
    for k, v in JOB_CONF.items():
        try:
            spark.conf.set(k, v)
        except Exception:  # static settings of an already running context stay as they are
            pass


_LOCAL_ROOT: dict[int, str] = {}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    Read from the session (`spark.checkpoint.dir`). Only in local mode, when nothing is
    configured, a fresh scratch folder is taken; on a cluster a missing setting is an
    error, because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if not root and current:
        root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = _LOCAL_ROOT.get(id(sc)) or tempfile.mkdtemp(prefix="revlens-ckpt-")
        _LOCAL_ROOT[id(sc)] = root
    if not current:
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession, source_folder: str) -> str:
    """Folder for tables and exports a job writes for one input folder.

    `revlens.output.dir` in the session names it; otherwise `revlens-output` under the
    checkpoint folder. Outputs of different input folders never mix.
    """
    base = spark.conf.get("revlens.output.dir", None) or f"{checkpoint_dir(spark).rstrip('/')}/revlens-output"
    tag = hashlib.sha1(os.path.abspath(source_folder).encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/{tag}"
