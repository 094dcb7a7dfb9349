"""Where jobs keep the tables they store and the lineage cuts they take.

Everything lives under the shared folder the session names in
``spark.checkpoint.dir``, so every executor can read what another wrote and
a lost executor never takes stored data with it.  Only a local session with no
such setting gets a private temporary folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for stored tables and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session, else the context's
    checkpoint folder if one was set.  When neither exists, a local session
    gets a fresh temporary folder (also made its checkpoint folder); a
    cluster session must name one, because a machine-local folder is
    invisible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app not in _ROOTS:
        existing = sc.getCheckpointDir()
        if existing:
            _ROOTS[app] = existing.rstrip("/")
        elif not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        else:
            _ROOTS[app] = tempfile.mkdtemp(prefix="tillstar-")
            sc.setCheckpointDir(f"{_ROOTS[app]}/checkpoints")
    return _ROOTS[app]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared root for one run."""
    return f"{shared_root(spark)}/tillstar/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, as Spark writes a table, and not a single file."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it is missing."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def files_version(spark: SparkSession, folder: str) -> str:
    """A short name for what a folder holds now: its path, and its files' names, sizes and times."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files, found = fs.listFiles(hpath, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    told = "\n".join([str(fs.makeQualified(hpath)), *sorted(found)])
    return hashlib.sha256(told.encode()).hexdigest()[:16]


def steady_folder(spark: SparkSession, label: str, folder: str) -> str:
    """A folder path for a job over ``folder`` that stays the same until its files change."""
    return f"{shared_root(spark)}/tillstar/{label}-{files_version(spark, folder)}"
