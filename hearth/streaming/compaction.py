"""Merge the small files that continuous ingestion leaves in the typed event table.

Each micro-batch adds files to every day that it has events of, below
``batch=<number>/event_date=<day>``. A merge writes the events of a day anew, to
``batch=-<version>/event_date=<day>``, and then enters the day, the version and the last
batch in it into a small index. Whoever opens the table by :func:`read_event_batches`
gets, for each day, the version that the index names and the batches after it:

* the entry is one file that appears at once, so a reader finds every event exactly once,
  before, during and after a merge;
* a merge that stops midway leaves files that no entry names, which nobody reads;
* files of merged batches stay for those still reading them. :func:`replaced_files` lists
  what may be deleted once they are done; nothing is deleted here.
"""

from __future__ import annotations

import time
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.streaming.events import TYPED_COLUMNS, TYPED_SCHEMA

INDEX = "event_date date, version long, last_batch long"
DAYS = "event_date date, event_count long, files_before long"
TASKS = "event_date date, first_task int, files int"


def _current(spark: SparkSession, base: str) -> Column:
    """Condition on a day and a batch that is true for the folders that make up the table now."""
    try:
        index = spark.read.schema(INDEX).parquet(f"{base}/merged")
    except AnalysisException as error:  # no day has been merged yet
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return F.col("batch") >= 0
    latest = index.groupBy("event_date").agg(F.max(F.struct("version", "last_batch")).alias("merge"))
    merges = defaultdict(list)
    for row in latest.collect():  # one row a day
        merges[row.merge].append(row.event_date)
    merged_days = [day for days in merges.values() for day in days]
    current = (F.col("batch") >= 0) & ~F.coalesce(F.col("event_date").isin(merged_days), F.lit(False))
    for merge, days in merges.items():
        newest = (F.col("batch") == -merge.version) | (F.col("batch") > merge.last_batch)
        current = current | (F.col("event_date").isin(days) & newest)
    return current


def _stored(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(f"{TYPED_SCHEMA}, batch long").parquet(f"{base}/table")


def read_event_batches(spark: SparkSession, base: str) -> DataFrame:
    """The event table that micro-batches and merges have written below ``base``."""
    return _stored(spark, base).where(_current(spark, base)).select(*TYPED_COLUMNS)


def replaced_files(spark: SparkSession, base: str) -> DataFrame:
    """Path of each file that new readers of the table no longer open."""
    return _stored(spark, base).where(~_current(spark, base)).select(F.col("_metadata.file_path").alias("path")).distinct()


def _files(spark: SparkSession, base: str) -> DataFrame:
    """The table's present files with their day, batch, size and number of events, from the files' footers."""
    file = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")]
    return _stored(spark, base).where(_current(spark, base) & F.col("event_date").isNotNull()) \
        .groupBy("event_date", "batch", *file).agg(F.count("*").alias("events"))


def merge_small_files(spark: SparkSession, base: str, target_mb: int = 128, running: bool = True) -> DataFrame:
    """Merge the files of each day into as few as ``target_mb`` for each allows.

    While the ingestion is ``running``, its newest batch may be half written and is left
    for the next merge. Days without new files since their last merge, and days that have
    no file too many, are left alone. Returns event_date, event_count, files_before and
    files_after, one row for each day of the table.
    """
    files = _files(spark, base).persist()
    try:
        newest = files.agg(F.max("batch")).first()[0]
        last = -1 if newest is None else newest - running
        ready = F.col("batch") <= last
        days = files.groupBy("event_date").agg(
            F.sum("events").alias("event_count"), F.count("*").alias("files_before"), F.count_if(ready).alias("ready_files"),
            F.coalesce(F.sum(F.when(ready, F.col("size"))), F.lit(0)).alias("bytes"),
            F.coalesce(F.sum(F.when(ready, F.col("events"))), F.lit(0)).alias("ready_events"),
            F.coalesce(F.bool_or(ready & (F.col("batch") >= 0)), F.lit(False)).alias("grown")).orderBy("event_date").collect()  # one row a day
    finally:
        files.unpersist()

    target = target_mb << 20
    tasks, expected, filled = [], 0, 0
    for day in days:
        wanted = -(-day.bytes // target)
        if day.grown and day.ready_files > wanted:
            # Small days share a task; a large one is spread over as many tasks as it gets files.
            tasks.append((day.event_date, filled // target, wanted))
            expected, filled = expected + day.ready_events, filled + day.bytes
    if tasks:
        _merge(spark, base, tasks, last, expected)
    before = spark.createDataFrame([(d.event_date, d.event_count, d.files_before) for d in days], DAYS)
    after = _files(spark, base).groupBy("event_date").agg(F.count("*").alias("files_after"))
    return before.join(after, "event_date")


def _merge(spark: SparkSession, base: str, tasks: list[tuple], last: int, expected: int) -> None:
    """Write the days of ``tasks`` anew up to batch ``last``, and enter them into the index."""
    version = time.time_ns() // 1_000_000
    folder = f"{base}/table/batch=-{version}"
    rows = _stored(spark, base).where(_current(spark, base) & (F.col("batch") <= last) & F.col("event_date").isin([day for day, *_ in tasks]))
    task = (F.col("first_task") + F.pmod(F.xxhash64("uuid"), F.col("files"))).cast("int")
    placed = rows.join(spark.createDataFrame(tasks, TASKS), "event_date").repartitionById(max(first + files for _, first, files in tasks), task)
    placed.select(*TYPED_COLUMNS).write.partitionBy("event_date").parquet(folder)
    written = spark.read.schema(TYPED_SCHEMA).parquet(folder).count()
    if written != expected:
        raise RuntimeError(f"merged {written} events instead of {expected}; the table is unchanged")
    entries = [(day, version, last) for day, *_ in tasks]
    spark.createDataFrame(entries, INDEX).coalesce(1).write.mode("append").parquet(f"{base}/merged")
