"""Spark session settings and the shared work folder.

Jobs write their intermediate tables under the folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor never loses a finished stage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Broadcast a join side only when its measured size is under this bound.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "staylens", conf: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def task_partitions(df) -> int:
    """Parts for rows that cost much CPU or memory for their bytes. Spark keeps a number that is given,
    where it would join parts into a few by their compressed size."""
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism * 2, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (the configured base folder, so that a restarted
    application finds the stages an earlier one finished), else from the context's checkpoint
    folder. Only a local session without either gets a fresh folder of its own; a cluster
    session without one is a configuration error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="staylens-ckpt-")
    sc.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def work_path(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder for one output below the checkpoint folder; ``fresh`` makes it unique per call."""
    root = checkpoint_root(spark).rstrip("/")
    leaf = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{root}/staylens/{leaf}"


def local_path(path: str) -> str | None:
    """The local file-system path behind ``path``, or None for remote stores."""
    if path.startswith("file:"):
        return path[len("file:"):].replace("//", "/", 1) if path.startswith("file://") else path[5:]
    if "://" in path:
        return None
    return os.path.abspath(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def input_fingerprint(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A short hash of the sizes and modification times of ``paths`` and of ``extra`` text, so
    stored results are reused only for unchanged inputs and settings."""
    import hashlib

    h = hashlib.sha1(extra.encode())
    for path in paths:
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            h.update(f"{path}:missing".encode())
            continue
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        h.update(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers before a grouped Python job runs.

    Executors import the fit functions by module name. When the package is not installed on
    them, a zip of it is added to the session once with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    on_path = parent in [os.path.abspath(p) for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    if not on_path:
        folder = tempfile.mkdtemp(prefix="staylens-code-")
        archive = os.path.join(folder, "staylens.zip")
        with zipfile.ZipFile(archive, "w") as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        zf.write(full, os.path.relpath(full, parent))
        sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df, name: str):
    """Write ``df`` below the checkpoint folder and return the stored table.

    Used for intermediates that several branches of a plan read: Spark would otherwise
    recompute them once per branch (branches prune columns differently, so their exchanges are
    not reused). The stored copy also cuts the lineage, so a lost executor does not trigger a
    recomputation from the sources.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
