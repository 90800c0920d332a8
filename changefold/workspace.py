"""Where jobs put the folders they write: logs, tables, quarantines, checkpoints.

Every run writes below the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``, in a fresh sub-folder, so concurrent or repeated
runs never touch each other's output and any executor can read it back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Falls back to the session's warehouse folder, the other shared location a
    cluster names, when no checkpoint folder is configured.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_changefold_work"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder name for one run of ``job``."""
    return f"{checkpoint_root(spark)}/changefold/{job}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and continue from there.

    Used where an intermediate result feeds several branches of a plan, so it
    is computed once, and a lost executor only costs the work after it.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors' Python workers.

    Keyed-state processors are Python classes that workers unpickle, so the
    workers need the package.  It is zipped in memory, written once per
    content hash into the shared checkpoint folder through Hadoop's
    FileSystem API (any cluster file system), and added with ``addPyFile``.
    The Python process Spark starts on the driver to plan keyed state takes
    its search path from the context's environment, which gets the
    package's folder.
    """
    import hashlib
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in sorted(os.walk(pkg_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    arc = os.path.join("changefold", os.path.relpath(full, pkg_dir))
                    zf.writestr(zipfile.ZipInfo(arc, (2020, 1, 1, 0, 0, 0)), open(full, "rb").read())
    data = buf.getvalue()
    digest = hashlib.sha256(data).hexdigest()[:16]
    key = f"{sc.applicationId}:{digest}"
    if key in _SHIPPED:
        return
    path = f"{checkpoint_root(spark)}/changefold/pyfiles/changefold-{digest}.zip"
    jvm = sc._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        out = fs.create(hpath, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(path)
    parent = os.path.dirname(pkg_dir)
    paths = [p for p in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if parent not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([parent] + paths)
    _SHIPPED.add(key)
