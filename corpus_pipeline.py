"""Turns raw documents into token ids for training: five stages over a table of documents.

Low-quality documents go first, by learned rules and then by a learned classifier; one document
of each group of near duplicates stays; documents that hold benchmark passages go; the rest are
encoded. Each stage takes ``(spark, docs, data_dir)``, works on all rows that the one before
kept, and is stored before the next one reads it, so lost executors never repeat earlier stages.
Rows without an id, or that share one, are documents like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import byte_cnn, decision_list, parity_join, phrase_index, rank_queue_bpe
from eventlens.llm.jobs import GOOD_SCORE, held_out, tokenizer_file
from eventlens.sources.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    labels = read_table(spark, data_dir, "labels")
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id"), "doc_id", "left_semi")
    statistics = (labelled.select("doc_id", decision_list.text_statistics("text").alias("s")).select("doc_id", "s.*"))
    return decision_list.keep_clean(docs, decision_list.learn_from_labels(statistics, labels))


def quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the byte network takes for good ones."""
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    net = byte_cnn.fit_from_labels(docs, labels)
    return docs.where(byte_cnn.score("text", net) >= GOOD_SCORE)


def numbered(docs: DataFrame) -> DataFrame:
    """(row, doc): the rows of a stored table, each with a number of its own, the same at every reading."""
    files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    places = docs.sparkSession.createDataFrame(list(enumerate(files)), "file long, path string")
    rows = docs.select(F.struct("*").alias("doc"), F.col("_metadata.file_path").alias("path"),
                       F.col("_metadata.row_index").alias("index"))
    return (rows.join(F.broadcast(places), "path")  # one row for each file
            .select((F.shiftleft("file", 40) + F.col("index")).alias("row"), "doc"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, if any has one."""
    rows = numbered(docs)
    found = parity_join.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    groups = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "doc.doc_id"), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    rows = numbered(docs)
    found = phrase_index.contamination(rows.select(F.col("row").alias("doc_id"), "doc.text"),
                                       read_table(spark, data_dir, "benchmark"))
    return rows.join(found.where("n_hit > 0").select(F.col("doc_id").alias("row")), "row", "left_anti").select("doc.*")


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, little-endian 32-bit integers, and how many there are."""
    ranks = rank_queue_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return (docs.withColumn("token_ids", rank_queue_bpe.encode("text", ranks))
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("byte-pair encoding", byte_pair_encoding),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
