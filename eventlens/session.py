"""Session settings and the shared work folder.

Jobs that write intermediate or final files put them under the folder the cluster
names in ``spark.checkpoint.dir``.  Only when that setting is missing on a local
master (tests, a laptop) does :func:`work_dir` create a private folder and record it
in the session, so that every later call in the same session reuses it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on.  The click log is GBK: Spark 4 only decodes it with
# the Java charsets enabled, and a replacing decoder lets us flag bad bytes instead
# of failing the task.
REQUIRED_CONF = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# Settings that suit the jobs at scale; applied by build_session only.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the readers need; safe to call repeatedly."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "eventlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``.  On a local master with no such setting a
    private folder is created once per session and recorded in the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write files need a shared folder")
    root = tempfile.mkdtemp(prefix="eventlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/{job}/{run_id}"


def input_dir(spark: SparkSession, job: str, *names: str) -> str:
    """The folder under the shared checkpoint root where ``job`` keeps what belongs to the input ``names``.

    A later run of the job on the same input finds it again.
    """
    return work_dir(spark, job, hashlib.sha256("\n".join(names).encode()).hexdigest()[:16])
