"""Merging the files of the streamed event table: same events for every reader, few files, nothing touched twice."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from hearth.oracle import diff, rows_of_spark
from hearth.streaming import compaction
from hearth.streaming.compaction import merge_small_files, read_event_batches, replaced_files
from hearth.streaming.events import typed_events


def add_batches(events, base, first, batches):
    """Write the events as batches, dealt by their ids."""
    events.withColumn("batch", F.pmod(F.xxhash64("uuid"), F.lit(batches)) + first).repartition("batch", "event_date") \
        .write.mode("append").partitionBy("batch", "event_date").parquet(f"{base}/table")


def assert_same(spark, base, events):
    assert not diff(rows_of_spark(read_event_batches(spark, base), events.columns), rows_of_spark(events, events.columns))


def state(base):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{base}/**/part-*", recursive=True)}


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return typed_events(spark, sf0001).where("ts >= '2026-04-01'").cache()


def test_merge_keeps_events_and_leaves_one_file_a_day(spark, events, tmp_path):
    base, late = str(tmp_path), F.col("event_date") >= "2026-05-20"
    add_batches(events.where(~late), base, 0, 4)
    reader = read_event_batches(spark, base)  # opened before the merge
    count = reader.count()
    report = merge_small_files(spark, base, running=False).collect()
    assert all(r.files_after == 1 <= r.files_before <= 4 for r in report) and any(r.files_before > 1 for r in report)
    assert sum(r.event_count for r in report) == count == reader.count()
    assert_same(spark, base, events.where(~late))

    before = state(base)
    assert all(r.files_before == r.files_after == 1 for r in merge_small_files(spark, base, running=False).collect())
    assert state(base) == before

    # New batches bring new days: only those are merged, without the newest batch, which may be half written.
    add_batches(events.where(late), base, 4, 3)
    assert_same(spark, base, events)
    merge_small_files(spark, base).collect()
    assert_same(spark, base, events)
    written = [f for f in state(base).keys() - before.keys() if "batch=-" in f]
    assert written and all(f.split("event_date=")[1][:10] >= "2026-05-20" for f in written)
    paths = {r.path.removeprefix("file://") for r in replaced_files(spark, base).collect()}
    assert paths and not any("batch=6" in path for path in paths)
    merge_small_files(spark, base, running=False).collect()
    assert_same(spark, base, events)


def test_a_large_day_gets_several_files(spark, tmp_path):
    base = str(tmp_path)
    rows = spark.range(60000).select(
        F.sha2(F.col("id").cast("string"), 256).alias("uuid"), F.lit("view").alias("event"), F.lit("2026-01-01 10:00").cast("timestamp").alias("ts"),
        F.lit("2026-01-01 11:00").cast("timestamp").alias("received_at"), F.lit("a").alias("distinct_id"), F.lit("2026-01-01").cast("date").alias("event_date"),
        *[F.lit(None).cast("string").alias(c) for c in ("scope", "label", "is_test", "country")], F.lit(1.5).alias("value"))
    add_batches(rows, base, 0, 12)
    row, = merge_small_files(spark, base, target_mb=1, running=False).collect()
    assert row.event_count == 60000 and row.files_before == 12 and 2 < row.files_after < 6
    sizes = [os.path.getsize(f) for f in glob.glob(f"{base}/table/batch=-*/*/part-*")]
    assert max(sizes) < 1.2 * 2 ** 20
    assert read_event_batches(spark, base).select("uuid").distinct().count() == 60000


def test_a_stopped_merge_changes_nothing(spark, events, tmp_path, monkeypatch):
    base = str(tmp_path)
    add_batches(events, base, 0, 3)
    with monkeypatch.context() as patch:
        patch.setattr(compaction, "INDEX", "made up for the test: the index can't be written")
        patch.setattr(compaction, "_current", lambda spark, base: F.col("batch") >= 0)
        with pytest.raises(Exception):
            merge_small_files(spark, base, running=False)
    assert glob.glob(f"{base}/table/batch=-*")
    assert_same(spark, base, events)
    merge_small_files(spark, base, running=False).collect()
    assert_same(spark, base, events)


def test_an_empty_table(spark, events, tmp_path):
    add_batches(events.limit(0), str(tmp_path), 0, 1)
    assert merge_small_files(spark, str(tmp_path)).collect() == []
