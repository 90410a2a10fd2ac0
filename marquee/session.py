"""Session-level helpers: where jobs write, and how executors get this package.

Jobs that write tables put them under the shared folder the cluster names in
``spark.checkpoint.dir``; that folder must be reachable from every executor (HDFS, object
storage or a shared mount), so a lost executor never takes written results with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    This is ``spark.checkpoint.dir`` as configured on the session. When it is unset, the
    session's warehouse folder (shared storage on a cluster) is used and also registered
    as the checkpoint folder, so ``DataFrame.checkpoint`` writes there too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    fallback = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/marquee/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing ``path``) and return the table read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it (local, HDFS, S3 ...)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def complete_tables(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write was committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath().getParent().toString()) for status in fs.globStatus(path) or []]


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per application).

    Functions run by ``mapInPandas`` and ``mapInArrow`` refer to helpers of this package. It
    is zipped on the driver and handed to ``addPyFile``, which serves it to every executor,
    whatever file system the cluster uses for its data.
    """
    import tempfile
    import zipfile
    from pathlib import Path

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = Path(__file__).resolve().parent
    target = Path(tempfile.mkdtemp(prefix="marquee-")).resolve() / f"{root.name}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(root.rglob("*")):
            if path.suffix in {".py", ".sql"} and "__pycache__" not in path.parts:
                archive.write(path, f"{root.name}/{path.relative_to(root)}")
    spark.sparkContext.addPyFile(str(target))
    _SHIPPED.add(app)
