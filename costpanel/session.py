"""Session helpers: a local builder for development and the shared stage folder.

Stage tables and checkpoints live under ``spark.checkpoint.dir``, the folder the
cluster shares between executors. On a cluster that setting must be present;
only a ``local`` master gets a fresh folder of its own when it is unset.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

STAGE_DIR_CONF = "costpanel.stage.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "costpanel") -> SparkSession:
    """A local session tuned for small inputs: adaptive execution on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder set on the context). When it is
    unset and the master is local, a new folder is made and registered; on a
    cluster an unset folder is an error, because executors cannot share a
    machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="costpanel-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme that Spark takes it to have, so that tasks which open files themselves agree."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(hadoop_path).toString()


def stage_root(spark: SparkSession) -> str:
    """Root folder for stored stage tables: ``costpanel.stage.dir`` or the checkpoint folder."""
    explicit = spark.conf.get(STAGE_DIR_CONF, None)
    return _qualified(spark, explicit or checkpoint_dir(spark)).rstrip("/")


def new_run_dir(spark: SparkSession, label: str = "run") -> str:
    """A fresh, unique folder path under the stage root for one run's tables."""
    return f"{stage_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def state_folder(spark: SparkSession, job: str, input_dir: str) -> str:
    """The folder where a job keeps what it must find again when it next runs over the same input.

    It lies in the configured shared folder itself, not in the part of it that ends with the session.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get(STAGE_DIR_CONF, None) or conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{job}-{hashlib.sha256(input_dir.rstrip('/').encode()).hexdigest()[:16]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller created earlier in the same run.

    Only for folders a job made itself (per-batch work tables); never for input
    paths or folders named by settings.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
