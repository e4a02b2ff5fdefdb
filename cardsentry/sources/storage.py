"""Where jobs keep what they write.

Written tables, models and streaming checkpoints go under the shared
folder the cluster names in ``spark.checkpoint.dir``.  Only when the
session has none (a local test run) is a fresh folder created and
registered as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

APP_FOLDER = "cardsentry"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; only a local session without one gets a new folder.

    On a cluster a folder of one machine would leave the others without its
    files, so there ``spark.checkpoint.dir`` must name a shared one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            # Set after start-up: the context does not know it yet, and checkpoints need it.
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    master = spark.conf.get("spark.master", "local")
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    local = tempfile.mkdtemp(prefix="cardsentry-")
    spark.sparkContext.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def output_location(spark: SparkSession, kind: str, source: str | None = None) -> str:
    """``<shared>/cardsentry/<kind>[/<digest of source>]``.

    The digest keeps outputs built from different inputs apart.
    """
    parts = [shared_dir(spark), APP_FOLDER, kind]
    if source is not None:
        parts.append(hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12])
    return "/".join(p.rstrip("/") for p in parts)


def new_output(spark: SparkSession, kind: str, source: str | None = None) -> str:
    """A folder for one run's output.

    Every run has its own, named by its start, so nothing that an earlier
    result still reads is ever replaced.
    """
    started = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_location(spark, kind, source)}/{started}-{uuid.uuid4().hex[:8]}"


def newest_output(spark: SparkSession, kind: str, source: str | None = None, table: str = "") -> str | None:
    """The latest run's finished ``table`` under ``output_location``, None if there is none."""
    return newest_table(spark, output_location(spark, kind, source), table)


def newest_table(spark: SparkSession, folder: str, table: str = "") -> str | None:
    """The finished ``table`` in the last of ``folder``'s subfolders by name, None if there is none."""
    if not path_exists(spark, folder):
        return None
    files, path = _file_system(spark, folder)
    runs = sorted((s.getPath().toString() for s in files.listStatus(path)), reverse=True)
    tables = (f"{run}/{table}".rstrip("/") for run in runs)
    return next((t for t in tables if path_exists(spark, f"{t}/_SUCCESS")), None)


def input_version(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and times of all files at ``path``; it changes when the data does."""
    files, root = _file_system(spark, path)
    found, seen = files.listFiles(root, True), []
    while found.hasNext():
        status = found.next()
        seen.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()


def _file_system(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    files, hpath = _file_system(spark, path)
    return bool(files.exists(hpath))


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (once per application).

    Python functions that run inside tasks (the streaming state function)
    are pickled by reference, so the workers need the package itself.  It
    is zipped into the shared folder and added with ``addPyFile``.
    """
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target_dir = output_location(spark, "pyfiles")
    local = target_dir.startswith("/") or target_dir.startswith("file:")
    folder = target_dir.replace("file:", "", 1) if local else tempfile.mkdtemp(prefix="cardsentry-zip-")
    os.makedirs(folder, exist_ok=True)
    archive = os.path.join(folder, f"cardsentry-{app}.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def clustered_by(df, partition_col: str, tie_col: str):
    """Rows range-partitioned on (partition_col, tie_col) before a partitioned write.

    Each task then holds a contiguous run of partition values, so a write
    partitioned by ``partition_col`` makes about one file per task instead
    of one per task and value; large values still spread over several
    tasks because ``tie_col`` splits them.
    """
    return df.repartitionByRange(partition_col, tie_col)
