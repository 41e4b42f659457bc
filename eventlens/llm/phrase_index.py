"""Benchmark decontamination with a positional inverted index of the training documents.

The index stores, for every benchmark term, each place where it stands in a document. An item
is cut into windows of ``WINDOW`` words. Starting from a window's two rarest terms, by their
number of postings, the places are moved back by the term's offset in the window; where both
lists agree, the window may begin, and the document's words there are compared with the whole
window. ``find_near`` relaxes this to terms that stand close together in any order.

Everything is DataFrame operations. The index is a stored table, so lost executors repeat
single tasks, and only rare terms' postings are ever joined, so frequent words cost no more
than their storage. Null texts have no words; an item without words is never found. Rows of
``documents`` that share an id, or have none, count as one document that has the words and hits of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.sources.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Anything but ASCII digits, lower-case letters and characters beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Benchmark terms that every executor may hold: some tens of MB.
MAX_BROADCAST_TERMS = 500_000


def words(text: Column) -> Column:
    """The words of a text, letters A-Z lower-cased."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN)
    return F.filter(parts, lambda w: w != "")


def _small(terms: DataFrame) -> DataFrame:
    """``terms`` to be broadcast if they are counted to fit; else both sides of a join are shuffled."""
    return F.broadcast(terms) if terms.count() <= MAX_BROADCAST_TERMS else terms


def windows(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """(window_id, item_id, terms): every run of ``width`` words of an item, or all words of a
    shorter one."""
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - width, F.lit(0)))
    runs = F.transform(starts, lambda i: F.slice("w", i + 1, width))
    return (items.select("item_id", words(F.col("text")).alias("w")).where(F.size("w") > 0)
            .select("item_id", F.explode(runs).alias("terms"))
            .select(F.xxhash64("item_id", "terms").alias("window_id"), "item_id", "terms").distinct())


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Stored postings (term, doc_id, position) of ``terms`` (a column ``term``) in ``docs``.

    The empty term stands at the position after each document's last word."""
    wanted = terms.select("term").where("term <> ''").distinct()
    wanted = wanted.union(terms.sparkSession.createDataFrame([("",)], "term string"))
    wanted = _small(wanted)
    placed = docs.select("doc_id", F.posexplode(F.array_append(words(F.col("text")), F.lit(""))).alias("position", "term"))
    return stored(placed.join(wanted, "term").select("term", "doc_id", "position"), "term_postings")


def _rarest(index: DataFrame, wins: DataFrame, count: int) -> DataFrame:
    """(window_id, term, offset, place) of each window's ``count`` rarest terms. Windows with a
    term that occurs nowhere are left out, for they cannot occur."""
    frequency = index.groupBy("term").agg(F.count(F.lit(1)).alias("postings"))
    each = wins.select("window_id", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    own = Window.partitionBy("window_id")
    return (each.join(frequency, "term").withColumn("found", F.count(F.lit(1)).over(own)).where("found = size")
            .withColumn("place", F.row_number().over(own.orderBy("postings", "term", "offset")))
            .where(F.col("place") <= count).select("window_id", "term", "offset", "place", "size"))


def find_phrases(docs: DataFrame, index: DataFrame, wins: DataFrame) -> DataFrame:
    """(doc_id, n_hit, item_ids): documents that hold whole windows, with the number of their
    words inside any of them and the items found."""
    rare = stored(_rarest(index, wins, 2), "rarest_terms")
    begins = (index.join(_small(rare), "term").select("window_id", "doc_id", "place", "size",
                                              (F.col("position") - F.col("offset")).alias("begin"))
              .where("begin >= 0"))
    both = (begins.groupBy("window_id", "doc_id", "begin", "size").agg(F.count_distinct("place").alias("places"))
            .where("places = least(size, 2)"))
    maybe = (both.join(wins, "window_id").groupBy("doc_id")
             .agg(F.collect_list(F.struct("begin", "item_id", "terms")).alias("maybe")))
    # the text is cut into words once, outside the comparisons
    found = F.flatten(F.transform(F.array(words(F.col("text"))), lambda w: F.filter(
        "maybe", lambda m: F.slice(w, m["begin"] + 1, F.size(m["terms"])) == m["terms"])))
    hit = F.array_distinct(F.flatten(F.transform(
        "found", lambda m: F.sequence(m["begin"], m["begin"] + F.size(m["terms"]) - 1))))
    maybe = maybe.withColumnRenamed("doc_id", "maybe_id")
    return (docs.select("doc_id", "text").join(maybe, F.col("doc_id").eqNullSafe(F.col("maybe_id")))
            .select("doc_id", found.alias("found"))
            .where(F.size("found") > 0)
            .select("doc_id", F.size(hit).cast("long").alias("n_hit"), F.col("found.item_id").alias("item_ids"))
            .groupBy("doc_id").agg(F.sum("n_hit").alias("n_hit"),
                                   F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids")))


def find_near(index: DataFrame, wins: DataFrame, span: int, terms: int = 3) -> DataFrame:
    """(doc_id, item_id): documents in which the ``terms`` rarest terms of a window stand within
    ``span`` words of the rarest one, in any order."""
    rare = _rarest(index, wins, terms)
    postings = index.join(rare, "term").select("window_id", "doc_id", "place", "size", "position")
    first = postings.where("place = 1").select("window_id", "doc_id", F.col("position").alias("centre"))
    near = (first.join(postings, ["window_id", "doc_id"]).where(F.abs(F.col("position") - F.col("centre")) <= span)
            .groupBy("window_id", "doc_id", "centre", "size").agg(F.count_distinct("place").alias("places"))
            .where(F.col("places") == F.least(F.col("size"), F.lit(terms))))
    return near.join(wins, "window_id").select("doc_id", "item_id").distinct()


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document with its number of words, of words inside benchmark windows, and the items found."""
    wins = stored(windows(items), "benchmark_windows")
    index = build_index(docs, wins.select(F.explode("terms").alias("term")))
    sizes = index.where("term = ''").groupBy("doc_id").agg(F.sum("position").alias("n_words"))
    found = find_phrases(docs, index, wins).withColumnRenamed("doc_id", "found_id")
    return (sizes.join(found, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids")))
