"""Spark session helpers and the shared working folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be on shared
storage (HDFS, an object store, a network file system) so that a lost
executor's output can be re-read by others.  Only in local mode, where every
task runs in this one process, do we fall back to a fresh temporary folder
when the setting is absent.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import threading
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "campuscard",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for these jobs.

    AQE stays on so that joins against dimension tables become broadcasts
    only after their measured size is known, skewed join partitions are
    split and small shuffle partitions are coalesced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    Spark runs in local mode, a fresh temporary folder is created and
    registered as the checkpoint folder.  On a cluster an unset value is an
    error: a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS or an object store) before running these jobs")
    local = tempfile.mkdtemp(prefix="campuscard-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job``, unique so that reruns never collide."""
    return f"{shared_dir(spark)}/campuscard-out/{job}/{uuid.uuid4().hex}"


def join_path(root: str, *parts: str) -> str:
    """Join path components with '/', keeping URI schemes intact."""
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per session).

    Python tasks (pandas UDFs) unpickle functions by module reference, so the
    workers need the package.  When it is not installed on the cluster, a zip
    of it is written to the shared folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if getattr(sc, "_campuscard_shipped", False):
            return
        _ship(sc, spark)


_SHIP_LOCK = threading.Lock()


def _ship(sc, spark: SparkSession) -> None:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = join_path(shared_dir(spark), "campuscard-py", uuid.uuid4().hex)
    local_target = target[len("file:"):] if target.startswith("file:") else target
    if "://" in local_target:
        staging = tempfile.mkdtemp(prefix="campuscard-zip-")
        archive = shutil.make_archive(os.path.join(staging, "campuscard"), "zip",
                                      os.path.dirname(package_dir), os.path.basename(package_dir))
    else:
        os.makedirs(local_target, exist_ok=True)
        archive = shutil.make_archive(os.path.join(local_target, "campuscard"), "zip",
                                      os.path.dirname(package_dir), os.path.basename(package_dir))
    sc.addPyFile(archive)
    sc._campuscard_shipped = True
