"""Fixity audit of replicated files with Merkle trees.

Every indexed record of a replica is hashed where it should lie. Runs of ``FANOUT``
neighbouring records, in order of offset, are hashed together into a node, runs of nodes into
nodes of the next level, up to one root per file. Two replicas are compared from the roots
down; only children of differing nodes are looked at, so an audit of sound replicas ends at
their roots.

Bytes missing at the end of a shortened file, or a file that is missing, count as differing.
Bytes that no record accounts for, after the last one or in a file that the index lacks, are
found by the files' lengths.
Records with equal content are told apart by their place. An empty index has no trees and no
differences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlens.llm.token_shards import open_store

FANOUT = 64
#: Records that one task reads together.
RANGE_RECORDS = 4096


def hash_records(index: DataFrame, folder: str) -> DataFrame:
    """``index`` (file, ordinal, offset, length, ...) with the hash of each record's bytes in ``folder``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        name, file = None, None
        for batch in batches:
            hashes = []
            for wanted, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))):
                if wanted != name:
                    if file is not None:
                        file.close()
                    name = wanted
                    found = store.get_file_info(f"{root}/{name}").type == pa.fs.FileType.File
                    file = store.open_input_file(f"{root}/{name}") if found else None
                data = b""
                if file is not None and offset < file.size():
                    file.seek(offset)
                    data = file.read(length)
                hashes.append(hashlib.sha256(data).hexdigest())
            yield batch.append_column("hash", pa.array(hashes, pa.string()))
        if file is not None:
            file.close()

    ranges = F.floor(F.col("ordinal") / RANGE_RECORDS)
    return (index.repartition("file", ranges).sortWithinPartitions("file", "offset")
            .mapInArrow(run, StructType([*index.schema, StructField("hash", StringType())])))


def build_tree(hashed: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes (file, node, hash) by level: the records first, then ``levels`` levels of parents."""
    tree = [hashed.select("file", F.col("ordinal").alias("node"), "hash")]
    for _ in range(levels):
        children = F.array_sort(F.collect_list(F.struct("node", "hash")))  # FANOUT at most
        tree.append(tree[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("parent"))
                    .agg(F.sha2(F.concat_ws(",", F.transform(children, lambda c: c["hash"])), 256).alias("hash"))
                    .withColumnRenamed("parent", "node"))
    return tree


def levels_above(index: DataFrame) -> int:
    """How many levels of parents it takes until the longest file has one root."""
    last, levels = index.agg(F.max("ordinal")).first()[0] or 0, 0
    while last:
        last, levels = last // FANOUT, levels + 1
    return levels


def differing_records(left: list[DataFrame], right: list[DataFrame]) -> DataFrame:
    """(file, node) of the records in which two trees over one index differ."""
    suspects = None
    for ours, theirs in zip(reversed(left), reversed(right)):
        if suspects is not None:  # the children of nodes that differ
            parents = suspects.select("file", F.col("node").alias("parent"))
            below = F.floor(F.col("node") / FANOUT)
            ours = ours.withColumn("parent", below).join(parents, ["file", "parent"], "left_semi").drop("parent")
        other = theirs.withColumnRenamed("hash", "other")
        suspects = (ours.join(other, ["file", "node"], "left").where(~F.col("hash").eqNullSafe(F.col("other")))
                    .select("file", "node"))
    return suspects


def corrupt_ranges(index: DataFrame, differing: DataFrame) -> DataFrame:
    """Runs of neighbouring damaged records as byte ranges, with the pages they hold."""
    found = index.join(differing.withColumnRenamed("node", "ordinal"), ["file", "ordinal"], "left_semi")
    run = F.col("ordinal") - F.row_number().over(Window.partitionBy("file").orderBy("ordinal"))
    return (found.withColumn("run", run).groupBy("file", "run")
            .agg(F.min("offset").alias("offset"), F.max(F.col("offset") + F.col("length")).alias("end_offset"),
                 F.array_sort(F.collect_list("page_id")).alias("page_ids"))
            .drop("run"))


def surplus_ranges(index: DataFrame, folder: str) -> DataFrame:
    """Byte ranges of the WARC files in ``folder`` that hold no indexed record, as ``corrupt_ranges``
    gives them, without pages. Only the files' lengths are read."""
    known = index.groupBy("file").agg(F.max(F.col("offset") + F.col("length")).alias("end"))
    files = (index.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
             .select(F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("end_offset")))
    end = F.coalesce("end", F.lit(0))
    return (files.join(known, "file", "left").where(F.col("end_offset") > end)
            .select("file", end.alias("offset"), "end_offset", F.array().cast("array<long>").alias("page_ids")))
