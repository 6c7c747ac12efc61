"""Scratch space in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from posixpath import normpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    active_dir = sc.getCheckpointDir()
    if configured_dir and normpath(urlparse(configured_dir).path) not in (
        active_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif active_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starload-"))
    return sc.getCheckpointDir()


def unique_name(label: str) -> str:
    """Generate a unique name that is valid for a directory, schema or table."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path for a scratch directory."""
    return f"{get_scratch_root(spark)}/{unique_name(label)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving partitioning and row order."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, giving the optimizer accurate size statistics.

    The data is written to a unique directory that is deleted when the application exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_folder(spark, "rows")
    df.write.parquet(scratch_dir)
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(scratch_dir)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(
        hadoop_path
    )
    return spark.read.schema(df.schema).parquet(scratch_dir)
