"""Intermediate tables in the folder that every executor shares.

The folder is the one named by ``spark.checkpoint.dir`` (or set on the
session with ``setCheckpointDir``). A local session without it uses a fresh
temporary folder; on a cluster a missing setting is an error, since
executors cannot see each other's local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data of this session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    root = tempfile.mkdtemp(prefix="logmart-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def file_system(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it wants it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


class Workspace:
    """A fresh folder for the intermediate tables of one job.

    Used as a context manager, it removes what it wrote when the job ends.
    Otherwise its tables last as long as the application, for results that
    are read from them later, and are removed when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = f"{shared_root(spark)}/logmart-{uuid.uuid4().hex}"
        self.tables = 0
        files, target = file_system(spark, self.path)
        files.mkdirs(target)
        files.deleteOnExit(target)

    def folder(self, name: str) -> str:
        """A path of its own for files that a step writes itself."""
        self.tables += 1
        return f"{self.path}/{self.tables:03d}-{name}"

    def keep(self, df: DataFrame, name: str = "table", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as Parquet and return the written table; its lineage ends there."""
        path = self.folder(name)
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        """Remove the folder that this object made."""
        files, target = file_system(self.spark, self.path)
        files.delete(target, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.close()
