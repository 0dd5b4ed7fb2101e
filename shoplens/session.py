"""Session settings and storage locations.

Jobs that write tables (stored aggregates, loads, published reports) put them
under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``. On a
cluster the library never invents a folder: if the setting is missing the
caller has to provide one. Only a session running in local mode, where the
executors share the machine's disk, gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that keep plans distributed and skew-tolerant at any size.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` for this session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="shoplens-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return folder.rstrip("/")


def new_run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/shoplens/{job}/{uuid.uuid4().hex}"


def run_concurrently(actions, workers: int = 4) -> list:
    """Run independent Spark actions from a few threads, so their jobs share the cluster.

    Each action is a callable that triggers its own distributed job (a write,
    say). Small jobs otherwise leave most executors idle while they wait for
    each other; together they keep them busy. Results come back in order; the
    first failure is raised.
    """
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if len(actions) <= 1 or workers <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
