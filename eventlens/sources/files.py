"""Readers of export files: JSON lines, plain or compressed (``.jsonl``, ``.jsonl.gz``).

Both give the layout of stored export lines. A path that does not exist is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.sources.tables import stored

#: File parts whose line counts are sent to every task (about 100 bytes each).
MAX_PARTS = 500_000

LAYOUT = ("line_id", "file_name", "line_no", "delivered_at", "line")


def read_jsonl(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The lines of all files under ``path``, numbered within their file.

    ``delivered_at`` is the time at which the file was last written. Large plain files are
    read by several tasks: the lines of each part are counted first, and only those counts are
    added up per file. Every task gets them all, one row for each part, so the lines themselves
    stay where they are read; only above MAX_PARTS parts are they shuffled.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("_metadata.file_modification_time").alias("delivered_at"), F.col("value").alias("line"))
    before = F.sum("n").over(Window.partitionBy("file_name").orderBy("part")) - F.col("n")
    parts = stored(lines.groupBy("file_name", "part").agg(F.min("line_id").alias("first"), F.count(F.lit(1)).alias("n"))
                   .select("file_name", "part", (before - F.col("first") + 1).alias("shift")), "file_parts")
    if parts.count() <= MAX_PARTS:
        parts = F.broadcast(parts)
    return lines.join(parts, ["file_name", "part"]).withColumn("line_no", F.col("line_id") + F.col("shift")).select(*LAYOUT)


def stream_jsonl(spark: SparkSession, path: str, batch_bytes: int = 16 << 30) -> DataFrame:
    """The lines of files as they arrive in the folder ``path``, about ``batch_bytes`` at a time.

    A line's id is a hash of its file and text; lines are not numbered.
    """
    file = F.col("_metadata.file_path")
    return (spark.readStream.option("maxBytesPerTrigger", batch_bytes).option("lineSep", "\n").text(path)
            .select(F.xxhash64(file, "value").alias("line_id"), file.alias("file_name"),
                    F.lit(None).cast("long").alias("line_no"),
                    F.col("_metadata.file_modification_time").alias("delivered_at"), F.col("value").alias("line")))
