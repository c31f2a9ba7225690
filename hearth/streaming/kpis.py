"""Structured Streaming versions of the event ingest and of two event KPIs.

All three read the raw product-event log as a file stream in arrival order
and keep their progress in a checkpoint under the cluster's shared checkpoint
folder, so a stopped or failed job resumes where it left off. No watermark is
used: events may arrive days late and still count, so the state keeps every
uuid (or user-day) seen, on the executors' disks rather than in their heaps.

Keyed results (per day, per week) are small tables that each micro-batch
writes anew, in turn to one of two folders (:func:`keyed_sink`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.calendar import utc_day, week_key
from hearth.functions.jsonprops import parse_properties
from hearth.functions.numeric import pct
from hearth.plans.product import ONE_TIME_SCOPE, PLAN_LABELS
from hearth.session import source_dir
from hearth.sources.catalog import Catalog, open_catalog
from hearth.sources.schemas import SCHEMAS
from hearth.streaming.compaction import read_event_batches
from hearth.streaming.events import typed

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def event_stream(spark: SparkSession, source: Catalog | str, files_per_batch: int = 1000) -> DataFrame:
    """The raw product-event log as a file stream, oldest files first.

    A backlog is worked off in batches of ``files_per_batch`` files.
    """
    path = open_catalog(spark, source).path("product_event")
    # As a pattern that fits this name alone, the table may be a folder or a single file.
    return (spark.readStream.schema(SCHEMAS["product_event"]).option("latestFirst", "false")
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{path[:-1]}[{path[-1]}]"))


def _run(writer, checkpoint: str, once: bool):
    SparkSession.active().conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")
    handle = writer.start()
    if once:
        handle.awaitTermination()
    return handle


def _workdir(spark: SparkSession, source: Catalog | str, name: str, out_dir: str | None) -> str:
    return out_dir or source_dir(spark, name, open_catalog(spark, source))


def _first_arrivals(rows: DataFrame) -> DataFrame:
    """The earliest arrival of each uuid, and the times of the first and the latest batch that had it."""
    first = F.struct("received_at", *[c for c in rows.columns if c not in ("uuid", "received_at")])
    return rows.withColumn("batch_time", F.current_timestamp()).groupBy("uuid").agg(
        F.min(first).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("until"))


NEW = "since = until"  # holds for a uuid in the first batch that has it


# --- typed event table ------------------------------------------------------

def stream_event_table(spark: SparkSession, source: Catalog | str, out_dir: str | None = None,
                       once: bool = True):
    """Continuously append new uuids to ``out_dir/table``, partitioned by micro-batch and event_date.

    Only rows that are new in a batch are written, to a folder of that batch, so that a
    repeated batch replaces its own rows. :mod:`hearth.streaming.compaction` reads the
    table and merges its files.
    """
    base = _workdir(spark, source, "product_event_stream", out_dir)
    seen = _first_arrivals(typed(event_stream(spark, source)))

    def append(batch: DataFrame, batch_id: int) -> None:
        # Streams with state run without adaptive execution, and rebalancing does nothing without it:
        # every task would then write a file for every day.
        conf = batch.sparkSession.conf
        before = conf.get("spark.sql.adaptive.enabled")
        conf.set("spark.sql.adaptive.enabled", "true")
        try:
            (batch.where(NEW).select("uuid", "first.*").hint("rebalance", F.col("event_date"))
             .write.mode("overwrite").partitionBy("event_date").parquet(f"{base}/table/batch={batch_id}"))
        finally:
            conf.set("spark.sql.adaptive.enabled", before)

    return base, _run(seen.writeStream.outputMode("update").foreachBatch(append), f"{base}/checkpoint", once)


def product_event_stream_ingest(spark: SparkSession, source: Catalog | str,
                                out_dir: str | None = None) -> DataFrame:
    """Run the streaming ingest until the available input is processed; return the table."""
    base, _ = stream_event_table(spark, source, out_dir, once=True)
    return read_event_batches(spark, base)


# --- keyed result tables ----------------------------------------------------

def keyed_sink(path: str):
    """foreachBatch function that writes the whole result, one row per key, as one file.

    Batches take turns between two folders: while one is written, the other holds
    the result before it, and the number of files never grows.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).repartition(1).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")
    return write


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The result that the latest batch wrote."""
    results = spark.read.parquet(path)
    return results.where(F.col("batch") == results.select(F.max("batch")).scalar()).drop("batch", "turn")


def stream_login_rate(spark: SparkSession, source: Catalog | str, out_dir: str | None = None, once: bool = True):
    """Daily login-rate counts maintained from the event stream.

    Each (day, user) and each (day, logged-in user) passes a de-duplication
    step once; their first appearances are counted per day.
    """
    base = _workdir(spark, source, "login_rate_daily", out_dir)
    rows = (event_stream(spark, source).filter(F.col("event").isin("$pageview", "customer-init"))
            .select(utc_day("ts").alias("date"), "distinct_id", "event"))
    seen = rows.select("date", "distinct_id").dropDuplicates(["date", "distinct_id"]).select(
        "date", F.lit(1).alias("u"), F.lit(0).alias("l"))
    logged = (rows.filter(F.col("event") == "customer-init").select("date", "distinct_id")
              .dropDuplicates(["date", "distinct_id"]).select("date", F.lit(0).alias("u"), F.lit(1).alias("l")))
    counts = seen.unionByName(logged).groupBy("date").agg(F.sum("u").alias("users"),
                                                          F.sum("l").alias("logged_in_users"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(keyed_sink(f"{base}/table"))
    return base, _run(writer, f"{base}/checkpoint", once)


def login_rate_daily_stream(spark: SparkSession, source: Catalog | str, out_dir: str | None = None) -> DataFrame:
    """Process the available events, then return the keyed daily login-rate table."""
    base, _ = stream_login_rate(spark, source, out_dir, once=True)
    table = read_keyed_table(spark, f"{base}/table")
    return table.select("date", F.col("users").cast("bigint"), F.col("logged_in_users").cast("bigint"),
                        pct(F.col("logged_in_users"), F.col("users"), half_even=True).alias("login_rate_pct"))


def stream_slot_seekers(spark: SparkSession, source: Catalog | str, out_dir: str | None = None, once: bool = True):
    """Weekly slot-seeking attempts maintained from the event stream, each uuid counted once by its earliest arrival.

    A batch adds the attempts that are new in it to the result before it.
    """
    base = _workdir(spark, source, "slot_seekers_weekly", out_dir)
    p = parse_properties(F.col("properties"))
    onetime = (F.col("event") == "view") & (p["scope"] == ONE_TIME_SCOPE)
    sub = (F.col("event") == "click") & p["label"].isin(*PLAN_LABELS)
    kind = F.when(onetime, F.lit("onetime")).otherwise(F.lit("sub")).alias("kind")
    seen = _first_arrivals(event_stream(spark, source).filter(onetime | sub).select("uuid", "received_at", "ts", "distinct_id", kind))
    write = keyed_sink(f"{base}/table")

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.where(NEW).select(week_key("first.ts").alias("week"), *[
            (F.col("first.kind") == kind).cast("bigint").alias(f"{kind}_incidents") for kind in ("onetime", "sub")])
        if batch_id > 0:
            before = batch.sparkSession.read.parquet(f"{base}/table/turn={(batch_id - 1) % 2}")
            counts = counts.unionByName(before.drop("batch"))
        write(counts.groupBy("week").agg(*[F.sum(c).alias(c) for c in ("onetime_incidents", "sub_incidents")]), batch_id)

    return base, _run(seen.writeStream.outputMode("update").foreachBatch(add), f"{base}/checkpoint", once)


def slot_seekers_weekly_stream(spark: SparkSession, source: Catalog | str, out_dir: str | None = None) -> DataFrame:
    base, _ = stream_slot_seekers(spark, source, out_dir, once=True)
    table = read_keyed_table(spark, f"{base}/table")
    return table.select("week", F.col("onetime_incidents").cast("bigint"), F.col("sub_incidents").cast("bigint"))
