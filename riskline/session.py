"""Spark session settings and the shared working folder.

Jobs write intermediate tables and streaming checkpoints under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors, so a
lost executor never takes a needed file with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session time, adaptive execution with
# runtime skew splitting and broadcast conversion by measured size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "riskline", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the recommended settings; extra keyword settings win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder shared by all executors")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/riskline/{name}-{uuid.uuid4().hex[:12]}"


def small_task_session(spark: SparkSession) -> SparkSession:
    """A session with the same settings whose tasks take smaller shares of the data.

    A megabyte of a compressed table or shuffle can hold a hundred thousand payments, so with the
    usual shares a large table is sorted on disk instead of in memory.  Adaptive execution merges
    the shares of small tables.  Tables are written with Zstandard, which makes those of payment ids
    much smaller than Snappy does.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if name.startswith("spark.sql.") and spark.conf.isModifiable(name):
            session.conf.set(name, value)
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 16 * spark.sparkContext.defaultParallelism)
    session.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions))
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")
    session.conf.set("spark.sql.files.maxPartitionBytes", "16m")
    session.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return session


def write_shared_file(spark: SparkSession, path: str, data: bytes) -> None:
    """Write bytes to a path on the cluster's file system (local, HDFS, object stores)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hadoop_path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def ship_to_executors(spark: SparkSession) -> str:
    """Make this package importable by executor Python workers.

    Zips the package into the shared checkpoint folder and adds it with
    ``addPyFile`` (once per application).  Deployments that install the
    package on every node, or pass it with ``--py-files``, do not need this.
    """
    import io
    import os
    import zipfile

    import riskline

    sc = spark.sparkContext
    shipped = getattr(sc, "_riskline_shipped", None)
    if shipped:
        return shipped
    package_dir = os.path.dirname(riskline.__file__)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    archive = f"{work_folder(spark, 'package')}/riskline.zip"
    write_shared_file(spark, archive, buffer.getvalue())
    sc.addPyFile(archive)
    sc._riskline_shipped = archive
    return archive
