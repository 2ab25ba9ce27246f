"""Session helpers: building a session for command-line use and locating shared output folders."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "feedpulse", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a data folder laid out as ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def warehouse_root(spark: SparkSession) -> str:
    """The session's warehouse folder, where jobs keep the tables they own."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for ``DataFrame.checkpoint``: ``spark.checkpoint.dir`` when the cluster
    names one, else the context's checkpoint folder, else a folder under the warehouse (which is
    then registered as the context's checkpoint folder)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have ``path``, a folder that this application has just written, removed when it ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage the way ``checkpoint`` does, computing the frame only once: later steps plan
    from a short scan, and a lost executor re-reads the written files instead of recomputing
    from the raw logs. Each call writes a new folder, which is removed when the application ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/feedpulse-{job}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def dataset_tag(*paths: str, settings: Sequence[str] = ()) -> str:
    """Short stable tag for a set of input locations, so outputs of different inputs never mix.

    ``settings`` are told apart as plain text, so the tag does not depend on the working directory.
    """
    text = "|".join([*(os.path.abspath(p) if "://" not in p else p for p in paths), *settings])
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def job_folder(spark: SparkSession, job: str, *inputs: str, under: str = "warehouse") -> str:
    """Folder owned by ``job`` for the given inputs, under the warehouse or the checkpoint root."""
    root = warehouse_root(spark) if under == "warehouse" else checkpoint_root(spark)
    return f"{root}/feedpulse/{job}/{dataset_tag(*inputs)}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``feedpulse`` importable in Python workers for jobs that run pandas UDFs.

    On a cluster the package is expected on every node (installed, or passed with
    ``--py-files``). In local mode a source checkout is zipped once per application and added
    with ``SparkContext.addPyFile``, since local workers do not see the driver's import path.
    """
    import shutil
    import tempfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    sc = spark.sparkContext
    if "site-packages" in package_dir or "dist-packages" in package_dir or not sc.master.startswith("local"):
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    staging = tempfile.mkdtemp(prefix="feedpulse-pyfiles-")
    archive = shutil.make_archive(
        os.path.join(staging, "feedpulse"), "zip", os.path.dirname(package_dir), os.path.basename(package_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
