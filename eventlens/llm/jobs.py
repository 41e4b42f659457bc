"""Corpus jobs over stored tables: each takes ``(spark, data_dir)`` and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import (
    byte_cnn, decision_list, exact_whitening, licence_digests, parity_join, path_templates, phrase_index,
    rank_queue_bpe, stream_bpe, token_links, token_shards,
)
from eventlens.sources.tables import new_output_dir, read_table, stored

END_OF_DOCUMENT = 1


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as binary token shards and lists what the files hold."""
    folder = new_output_dir(spark, "token_shards")
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    manifest = token_shards.write_shards(read_table(spark, data_dir, "documents"), folder, tokenizer,
                                         END_OF_DOCUMENT)
    return token_shards.document_table(manifest, folder)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the learned quality rules keep it."""
    docs = read_table(spark, data_dir, "documents")
    statistics = stored(docs.select("doc_id", decision_list.text_statistics("text").alias("s"))
                        .select("doc_id", "s.*"), "text_statistics")
    rules = decision_list.learn_from_labels(statistics, read_table(spark, data_dir, "labels"))
    failed = decision_list.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    measures = decision_list.rates(*(F.col(c) for c in decision_list.STATISTICS))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & decision_list.verdict(rules, measures)).alias("kept"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text decoded from them."""
    ranks = rank_queue_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents")
    return (docs.select("doc_id", rank_queue_bpe.round_trip("text", ranks).alias("c"))
            .select("doc_id", (F.octet_length("c.ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("c.ids", 256).alias("ids_sha256"), F.sha2("c.decoded", 256).alias("decoded_sha256")))


#: Host and path rules: what an address that fits is.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allows or blocks every page address: by the rules, or by the template that it falls
    under, judged by the addresses that the rules decide."""
    url = F.col("url")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", path_templates.host_of(url).alias("host"), path_templates.path_of(url).alias("path"))
    pages = pages.withColumn("rule", path_templates.matching_rule(F.col("host"), F.col("path"), URL_RULES))
    by_rule = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule, verdict in URL_RULES.items():
        by_rule = by_rule.when(F.col("rule") == rule, F.lit(verdict))
    judged = path_templates.judge(pages, by_rule == "block")
    verdict = F.coalesce(by_rule, F.when(F.col("rejected"), F.lit("block")).otherwise(F.lit("allow")))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "template")


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are, or hold as a line, a known licence text."""
    known = spark.createDataFrame(licence_digests.known_texts(), "licence string, text string")
    return licence_digests.find_licences(read_table(spark, data_dir, "documents"), known)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the benchmark items whose passages it holds."""
    found = phrase_index.contamination(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


#: Scores from here on count as good.
GOOD_SCORE = 0.7


def held_out(doc_id: Column) -> Column:
    """Documents whose labels no model may learn from: about a quarter, by their ids' checksum."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a network that never saw the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    net = byte_cnn.fit_from_labels(docs, labels)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), byte_cnn.score("text", net).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int")))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return parity_join.near_duplicates(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding on the strongest components of all of them, at unit variance."""
    return exact_whitening.whitened(read_table(spark, data_dir, "embeddings"))


def streamed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's word-level ids and of the text that they decode to."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        coded = stream_bpe.round_trip("text", f.read())
    return (read_table(spark, data_dir, "documents").select("doc_id", coded.alias("c"))
            .select("doc_id", F.size("c.ids").cast("long").alias("n_tokens"),
                    F.sha2(F.concat_ws(" ", F.col("c.ids").cast("array<string>")), 256).alias("ids_sha256"),
                    F.sha2("c.decoded", 256).alias("decoded_sha256")))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies go together in every document, and how common that is."""
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        return token_links.linked_tokens(read_table(spark, data_dir, "documents"), a.read(), b.read())
