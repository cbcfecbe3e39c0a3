"""Where jobs write their tables, models and streaming checkpoints.

All job output goes under the shared folder the session names in
``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``), so that it
survives the loss of any executor and is visible to every node. Only a local
session without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_LOCAL_BASES: dict[int, str] = {}


def checkpoint_base(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A local session without one gets a fresh folder, set as its checkpoint
    directory; a cluster session without one is an error.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if base:
            sc.setCheckpointDir(base)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = id(sc)
        if key not in _LOCAL_BASES:
            _LOCAL_BASES[key] = tempfile.mkdtemp(prefix="tonecast-")
        base = _LOCAL_BASES[key]
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint base."""
    return f"{checkpoint_base(spark)}/tonecast/{job}/{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A fresh folder for tables that only this run of ``job`` needs; removed at the end, also after an error."""
    folder = run_folder(spark, job)
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting its lineage.

    The written table is reused by later stages and, unlike a cache, is not
    lost with an executor.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
