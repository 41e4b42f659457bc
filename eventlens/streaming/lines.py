"""Streaming jobs over export lines as they arrive.

Lines arrive in delivery order (``delivered_at``, then ``line_id``). Every job is a
Structured Streaming query with its state and progress in a checkpoint folder, so
a restarted query resumes where it stopped and never counts a line twice:

* de-duplication keeps, per event identity, the first arrival. Each micro-batch
  picks its own first copy per identity exactly (a window over the batch) and
  anti-joins it against identities already kept within the look-back period;
  winners are written as the batch's own partition, so a replayed batch
  overwrites itself instead of appending twice;
* counters are streaming aggregations in update mode. Each micro-batch writes
  the groups it changed, tagged with the batch id (a change feed for alerting);
  the current counters are read straight from the query's state store, one row
  per group, so reading them never scans the change history;
* session windows that no event can join any more are written out and leave the state.
"""

from __future__ import annotations

import datetime as _dt
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from eventlens.functions.columns import FUNNEL_STEPS, micros_to_timestamp, session_id, session_key
from eventlens.schema import EXPORT_LINE_SCHEMA
from eventlens.sources import exports
from eventlens.sources.tables import has_folder, read_partitioned

IDENTITY = ("user_pseudo_id", "event_timestamp", "event_name", "event_bundle_sequence_id")

# How far back a re-delivered copy is still recognised as one.
DEDUPE_LOOKBACK = _dt.timedelta(days=3)

# Characters of lines that one task of a micro-batch checks and keeps, about.
TASK_CHARS = 32 << 20


def read_line_stream(spark: SparkSession, path: str, batch_bytes: int = 16 << 30,
                     base_path: str | None = None) -> DataFrame:
    """Export lines stored as Parquet under ``path`` (a folder or a glob), as a stream.

    Each micro-batch takes waiting files of about ``batch_bytes``, oldest first.
    ``base_path`` is needed when ``path`` is a glob naming files directly.
    """
    r = spark.readStream.schema(EXPORT_LINE_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    if base_path:
        r = r.option("basePath", base_path)
    return r.parquet(path)


def spread_stream(lines: DataFrame) -> DataFrame:
    """Arriving lines spread over the default parallelism before the per-line checks; those of one
    micro-batch over more tasks if they are many, so that no task's share grows with them."""
    tasks = lines.sparkSession.sparkContext.defaultParallelism
    if lines.isStreaming:
        return lines.repartition(tasks)
    chars = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    return lines.repartition(max(tasks, math.ceil(chars / TASK_CHARS)), "line_id")


def good_line_events(lines: DataFrame) -> DataFrame:
    """Good lines with their line metadata and the parsed event (stateless, per row).

    A line whose only fault is an unreadable date stays, with a null date."""
    c = exports.classify_lines(spread_stream(lines))
    return c.where((F.col("outcome") == exports.GOOD) | (F.col("reason") == exports.BAD_DATE)).select(
        "line_id", "file_name", "delivered_at", "event_dt", "event")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def dedupe_lines(stream: DataFrame, out: str, checkpoint: str,
                 lookback: _dt.timedelta = DEDUPE_LOOKBACK) -> DataFrame:
    """Keep each event identity once, the first to arrive; lines with a null part all stay.

    Writes the kept lines under ``out``, partitioned by delivery day and batch id,
    and returns them. Within a micro-batch the first copy of an identity is a
    ``min`` over (delivered_at, line_id), an aggregate with a partial step, so an
    identity delivered very many times is still reduced in every task. Earlier
    batches are consulted only for the delivery days inside the look-back, which
    the partition layout prunes to.
    """
    spark = stream.sparkSession

    def good_lines(lines: DataFrame) -> DataFrame:
        return good_line_events(lines).select(
            "line_id", "file_name", "delivered_at",
            *[F.col(f"event.{c}").alias(c) for c in IDENTITY], F.col("event").alias("event"),
            F.col("event_dt"))

    good = good_lines(stream)
    keyed = F.greatest(*[F.col(c).isNull() for c in IDENTITY]) == F.lit(False)
    rest = ["delivered_at", "line_id", "file_name", "event", "event_dt"]
    written = (StructType([good.schema[c] for c in (*IDENTITY, *rest)])
               .add("delivered_day", "date").add("batch_id", "integer"))
    has_folder(spark, out, create=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = good_lines(batch).persist()
        try:
            # Whole events are shuffled below: over as many tasks as checked them, if that is more than
            # usual. The session is the stream's own.
            tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), batch.rdd.getNumPartitions())
            batch.sparkSession.conf.set("spark.sql.shuffle.partitions", tasks)
            first = (batch.where(keyed).groupBy(*IDENTITY)
                     .agg(F.min(F.struct(*rest)).alias("_m")).select(*IDENTITY, "_m.*"))
            lo = batch.agg(F.min("delivered_at")).first()[0]
            if lo is not None:
                since = lo - lookback
                kept = read_partitioned(spark, out, written, "delivered_day", "batch_id").where(
                    (F.col("delivered_day") >= F.lit(since.date()))
                    & (F.col("delivered_at") >= F.lit(since)) & (F.col("batch_id") < batch_id))
                first = first.join(kept.select(*IDENTITY), list(IDENTITY), "left_anti")
            winners = first.unionByName(batch.where(~keyed))
            (winners.withColumn("delivered_day", F.to_date("delivered_at"))
             .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy("delivered_day", "batch_id").parquet(out))
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(merge), checkpoint)
    return read_partitioned(spark, out, written, "delivered_day", "batch_id")


def _update_counts(agg: DataFrame, out: str, checkpoint: str, mode: str = "update") -> None:
    """Run a streaming aggregation, writing the groups that each batch changed (or, in append mode, finished)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out))
    _run(agg.writeStream.outputMode(mode).foreachBatch(write), checkpoint)


def current_groups(agg: DataFrame, checkpoint: str) -> DataFrame:
    """Current groups of the streaming aggregation ``agg``, from its state store.

    One row per group as of the last committed micro-batch, in the layout of ``agg``, whose
    grouping keys come first and whose other columns are counts, minima or maxima (their
    state is their value). A query that has seen no data yet has no state and gives no rows.
    """
    spark = agg.sparkSession
    if not has_folder(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], agg.schema)
    state = spark.read.format("statestore").load(checkpoint)
    held = len(state.schema["value"].dataType.fields)  # session windows hold their keys as well
    values = StructType([StructField(f.name, f.dataType) for f in agg.schema.fields[-held:]])
    return state.select(*(F.col(f"key.{k}").alias(k) for k in agg.columns[:-held]),
                        F.col("value").cast(values).alias("_v")).select(*agg.columns[:-held], "_v.*")


def session_funnel(stream: DataFrame, work: str) -> DataFrame:
    """Per session: which funnel steps it reached, its counted events and its last event time.

    Stage one de-duplicates the lines by event identity; stage two streams the
    kept events into a per-session aggregation whose state lives in its
    checkpoint.
    """
    spark = stream.sparkSession
    kept = f"{work}/kept"
    schema = dedupe_lines(stream, kept, f"{work}/checkpoint/dedupe").schema
    events = spark.readStream.schema(schema).parquet(kept)
    ev = F.col("event")
    base = events.select(
        ev["user_pseudo_id"].alias("user_pseudo_id"), session_id(ev["event_params"]).alias("ga_session_id"),
        ev["event_name"].alias("event_name"), micros_to_timestamp(ev["event_timestamp"]).alias("ts"),
    ).dropna(subset=["user_pseudo_id", "ga_session_id"])
    steps = FUNNEL_STEPS[1:]
    agg = base.groupBy("user_pseudo_id", "ga_session_id").agg(
        *[F.max(F.col("event_name") == F.lit(s)).alias(f"reached_{s}") for s in steps],
        F.count(F.lit(1)).alias("events"), F.max("ts").alias("last_event"))
    _update_counts(agg, f"{work}/sessions", f"{work}/checkpoint/sessions")
    cur = current_groups(agg, f"{work}/checkpoint/sessions")
    return cur.select(F.concat("user_pseudo_id", "ga_session_id").alias("session_key"), "user_pseudo_id", "ga_session_id",
                      *[F.coalesce(F.col(f"reached_{s}"), F.lit(False)).alias(f"reached_{s}")
                        for s in steps], "events", "last_event")


def live_daily_counts(stream: DataFrame, work: str) -> DataFrame:
    """Events and distinct sessions per event date of good lines, late lines included.

    The streaming state holds one counter per (date, session); the per-date
    figures are summed from the current counters, so a late line updates its
    own date whenever it arrives.
    """
    good = good_line_events(stream)
    ev = F.col("event")
    base = good.select(F.col("event_dt").alias("event_date"),
                       session_key(ev["user_pseudo_id"], ev["event_params"]).alias("session_key"))
    agg = base.groupBy("event_date", "session_key").agg(F.count(F.lit(1)).alias("events"))
    _update_counts(agg, f"{work}/date_sessions", f"{work}/checkpoint/date_sessions")
    cur = current_groups(agg, f"{work}/checkpoint/date_sessions")
    return cur.groupBy("event_date").agg(F.sum("events").cast("long").alias("events"),
                                         F.count("session_key").alias("sessions"))


def hourly_step_counts(stream: DataFrame, work: str, steps=FUNNEL_STEPS) -> DataFrame:
    """Funnel events per UTC hour of the event, device category and event name."""
    good = good_line_events(stream)
    ev = F.col("event")
    micros = ev["event_timestamp"].try_cast("long")
    base = good.select(
        F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias("hour"),
        ev["device"]["category"].alias("device_category"),
        ev["event_name"].alias("event_name"),
    ).where(F.col("hour").isNotNull() & F.col("event_name").isin(*steps))
    agg = base.groupBy("hour", "device_category", "event_name").agg(F.count(F.lit(1)).alias("events"))
    _update_counts(agg, f"{work}/hourly", f"{work}/checkpoint/hourly")
    return current_groups(agg, f"{work}/checkpoint/hourly")


#: A longer pause between two events of a session starts a new window.
SESSION_PAUSE = "30 minutes"
#: How much older than the newest event an event may be and still count; the state of
#: windows that ended before that is dropped.
SESSION_LATENESS = "8 days 1 minute"


def session_window_funnel(stream: DataFrame, work: str) -> DataFrame:
    """Funnel steps reached per window of a session, windows still open included.

    Finished windows are written once, when no event can join them any more, and leave the
    state; open ones are read from the state store. Repeated lines and the order of arrival
    change nothing.
    """
    spark = stream.sparkSession
    ev = F.col("event")
    events = good_line_events(stream).select(
        ev["user_pseudo_id"].alias("user_pseudo_id"), session_id(ev["event_params"]).alias("ga_session_id"),
        micros_to_timestamp(ev["event_timestamp"]).alias("ts"),
        *(F.coalesce(ev["event_name"] == s, F.lit(False)).alias(f"reached_{s}") for s in FUNNEL_STEPS[1:]))
    reached = [f"reached_{s}" for s in FUNNEL_STEPS[1:]]
    windows = (events.where("user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL AND ts IS NOT NULL")
               .withWatermark("ts", SESSION_LATENESS)
               .groupBy("user_pseudo_id", "ga_session_id", F.session_window("ts", SESSION_PAUSE))
               .agg(F.min("ts").alias("first_event"), F.max("ts").alias("last_event"),
                    *(F.max(c).alias(c) for c in reached)))
    out, checkpoint = f"{work}/finished", f"{work}/checkpoint"
    _update_counts(windows, out, checkpoint, mode="append")
    both = current_groups(windows, checkpoint)
    if has_folder(spark, out):
        both = both.unionByName(spark.read.schema(windows.schema).parquet(out).drop("batch_id"))
    return both.drop("session_window")


def export_lines_path(data_dir: str) -> str:
    """A glob matching the stored export lines (a file source streams folders or globs)."""
    return os.path.join(data_dir, "export_lines*.parquet")


def incremental_ingest(stream: DataFrame, target: str, checkpoint: str,
                       quarantine: str | None = None) -> DataFrame:
    """Append each newly delivered export file's good lines to the event table once.

    The table is partitioned by ``event_date`` (a date), so a late event lands in
    its own date's partition and the next report run sees it. The Parquet sink
    and the checkpoint together make every file count exactly once, also after
    a restart. Bad lines go to ``quarantine`` (with their reason) when given.
    """
    spark = stream.sparkSession
    schema = exports.good_events(exports.classify_lines(stream)).schema.add("batch_id", "integer")
    has_folder(spark, target, create=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = exports.classify_lines(spread_stream(batch)).persist()
        try:
            events = exports.good_events(batch).withColumn("batch_id", F.lit(batch_id))
            (events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date", "batch_id").parquet(target))
            if quarantine:
                (exports.quarantine(batch).withColumn("batch_id", F.lit(batch_id))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(quarantine))
        finally:
            batch.unpersist()

    _run(stream.writeStream.foreachBatch(write), checkpoint)
    return read_partitioned(spark, target, schema, "event_date", "batch_id")
