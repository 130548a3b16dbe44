"""Session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.talentlens.workspace"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "talentlens", master: str | None = None, partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (AQE on, UTC, Arrow)."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # one BLAS thread per Python worker: Spark already runs one worker per core
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        "spark.executorEnv.OMP_NUM_THREADS": "1",
        "spark.executorEnv.MKL_NUM_THREADS": "1",
    }
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    On a cluster it must be set (spark.checkpoint.dir names a shared folder). A local
    session without one gets a fresh folder under the system temporary directory, since
    there the driver's disk is the only disk.
    """
    sc = spark.sparkContext
    cur = sc.getCheckpointDir()
    if cur:
        return cur
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="talentlens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def workspace(spark: SparkSession) -> str:
    """Root folder for job outputs: the workspace setting, else the checkpoint folder."""
    base = spark.conf.get(WORKSPACE_CONF, None) or ensure_checkpoint_dir(spark)
    return base.rstrip("/")


def output_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Stable output location of table `name` computed from the inputs in `tables_dir`."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{workspace(spark)}/tables-{tag}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for intermediate data of one run."""
    return f"{workspace(spark)}/scratch/{name}-{uuid.uuid4().hex}"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Each result saved inside frees the disk space of its own shuffles as soon as it is complete.

    Otherwise Spark keeps them until the driver's garbage collection finds them unused, and a job of
    many steps takes the space of all steps at once.
    """
    before = spark.conf.get(CLEANUP_CONF, "false")
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP_CONF, before)
