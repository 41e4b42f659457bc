"""Readers for stored tables and the working folder that jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventlens.schema import EXPORT_LINE_SCHEMA


#: To be raised when a streaming job's query changes so that it cannot read its earlier state.
STATE_VERSION = 2


def table_path(data_dir: str, name: str) -> str:
    """Location of the stored table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """The stored nested event table. Nothing is cached: reports prune it per query."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw export lines with their declared layout."""
    return spark.read.schema(EXPORT_LINE_SCHEMA).parquet(table_path(data_dir, "export_lines"))


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write tables and stream checkpoints to.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without one
    (tests, a laptop) gets a fresh private folder; a cluster must name a shared
    folder, because executors can be lost and their local disks with them.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    d = tempfile.mkdtemp(prefix="eventlens-")
    spark.sparkContext.setCheckpointDir(d)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """An unused path under the working root for one run of ``job``; its writer creates it."""
    return f"{work_root(spark)}/eventlens/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder in which a streaming ``job`` over ``data_dir`` keeps its tables and its progress;
    the same at every run, so the next run goes on where the last one stopped. A new
    STATE_VERSION makes all jobs start afresh."""
    source = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/eventlens/{job}/v{STATE_VERSION}-{source}"


def has_folder(spark: SparkSession, path: str, create: bool = False) -> bool:
    """Whether ``path`` exists, on any store that Spark reaches; ``create`` makes it a folder first."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.mkdirs(place) if create else store.exists(place)


def read_partitioned(spark: SparkSession, path: str, schema: StructType, *partitions: str) -> DataFrame:
    """A table written to ``path`` with these partition columns, which come last. It may hold no
    file at all, as a partitioned table without rows does."""
    fields = [f for f in schema.fields if f.name not in partitions] + [schema[p] for p in partitions]
    return spark.read.schema(StructType(fields)).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the working root and read back, so that later steps and retries
    read the stored rows and never repeat the work above them."""
    spark = df.sparkSession
    path = new_output_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the cluster's default parallelism.

    A scan has one task per file split; an input of a few large unsplittable
    files would otherwise run a CPU-heavy stage (parsing, checking, writing) on
    a few cores. Inputs that already have enough splits are returned as they
    are, so this adds no shuffle at scale.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)
