"""Streaming restart, the refresh job, cross-KPI identities and plan shape."""

import glob
import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from hearth.jobs.refresh import kpi_daily_refresh, refresh_all, with_parsed_log
from hearth.oracle import diff, rows_of_spark
from hearth.plans import product, quality, visits
from hearth.sources.catalog import Catalog, SchemaMismatch
from hearth.sources.schemas import SCHEMAS
from hearth.streaming import events, kpis
from tests.fixtures import catalog, ts


def _split_event_log(src_root, dst_root):
    """Copy the event log as two arrival-ordered files (earlier and later arrivals)."""
    table = pq.read_table(f"{src_root}/product_event.parquet").sort_by("received_at")
    half = table.num_rows // 2
    os.makedirs(f"{dst_root}/product_event.parquet", exist_ok=True)
    pq.write_table(table.slice(0, half), f"{dst_root}/product_event.parquet/part-0.parquet")
    return table, half


def test_stream_ingest_resumes_without_loss_or_duplicates(spark, sf0001, tmp_path):
    src = tmp_path / "src"
    table, half = _split_event_log(sf0001, str(src))
    cat = Catalog(spark, str(src))
    out = str(tmp_path / "events")
    kpis.stream_event_table(spark, cat, out, once=True)
    first = spark.read.parquet(f"{out}/table").count()
    # the rest of the log arrives, repeating some earlier uuids; the job restarts from its checkpoint
    pq.write_table(table.slice(half), f"{src}/product_event.parquet/part-1.parquet")
    kpis.stream_event_table(spark, Catalog(spark, str(src)), out, once=True)
    kpis.stream_event_table(spark, Catalog(spark, str(src)), out, once=True)
    final = spark.read.parquet(f"{out}/table")
    batch = events.typed_events(spark, sf0001)
    assert first <= final.count() == batch.count() == final.select("uuid").distinct().count()
    cols = batch.columns
    assert not diff(rows_of_spark(final, cols), rows_of_spark(batch, cols))


def test_stream_ingest_writes_one_file_for_a_small_day(spark, sf0001, tmp_path):
    table = kpis.product_event_stream_ingest(spark, sf0001, str(tmp_path))
    assert len(table.inputFiles()) == table.select("event_date").distinct().count() > 100


def test_streaming_kpis_equal_batch(spark, sf0001, tmp_path):
    stream = kpis.login_rate_daily_stream(spark, sf0001, str(tmp_path / "login"))
    batch = product.login_rate_daily(spark, sf0001)
    cols = batch.columns
    assert not diff(rows_of_spark(stream, cols), rows_of_spark(batch, cols))
    weekly = kpis.slot_seekers_weekly_stream(spark, sf0001, str(tmp_path / "seekers"))
    assert not diff(rows_of_spark(weekly, ["week", "onetime_incidents", "sub_incidents"]),
                    rows_of_spark(product.slot_seekers_weekly(spark, sf0001),
                                  ["week", "onetime_incidents", "sub_incidents"]))


def test_batch_event_table_load_is_idempotent(spark, sf0001, tmp_path):
    path = str(tmp_path / "typed")
    added = events.load_event_table(spark, sf0001, path)
    again = events.load_event_table(spark, sf0001, path)
    assert added > 0 and again == 0
    assert spark.read.parquet(path).count() == added


def _contents(folder):
    return [open(name).read() for name in sorted(glob.glob(f"{folder}/part-*"), key=lambda name: name.rsplit("/", 1)[1][:10])]


def test_refresh_keeps_previous_file_for_empty_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    refresh_all(spark, sf0001, out)
    before = open(glob.glob(f"{out}/visit_monthly.csv/part-*")[0]).read()
    cat = Catalog(spark, sf0001)
    cat.register("visit", cat.table("visit").limit(0))
    report = dict((r[0], r[2]) for r in refresh_all(spark, cat, out))
    assert report["visit_monthly"] is False
    assert open(glob.glob(f"{out}/visit_monthly.csv/part-*")[0]).read() == before


def test_schema_mismatch_fails_the_load(spark, sf0001):
    from pyspark.sql import types as T

    from hearth.sources.schemas import SCHEMAS

    bad = dict(SCHEMAS)
    bad["unit"] = T.StructType(SCHEMAS["unit"].fields + [T.StructField("floor", T.IntegerType())])
    with pytest.raises(SchemaMismatch):
        Catalog(spark, sf0001, schemas=bad).table("unit")


def test_invariants_hold(spark, sf001):
    rows = quality.kpi_invariant_checks(spark, sf001).collect()
    assert len(rows) == 7
    assert all(r.holds for r in rows), [r for r in rows if not r.holds]


def test_the_parsed_log_keeps_every_arrival(spark):
    seen = '{"scope": "one-time-calendar"}'
    rows = [("a", "view", ts("2026-01-05 10:00"), ts("2026-01-05 10:01"), "u", "{}"),  # the same id, first seen as another event
            ("a", "view", ts("2026-01-12 10:00"), ts("2026-01-12 10:01"), "u", seen), ("b", "view", ts("2026-01-05 11:00"), ts("2026-01-05 11:01"), "v", seen)]
    columns = ["uuid", "event", "ts", "received_at", "distinct_id", "properties"]
    log = catalog(spark, product_event=[tuple(dict(zip(columns, row))[c] for c in SCHEMAS["product_event"].names) for row in rows])
    parsed, kept = with_parsed_log(log)
    weeks = [rows_of_spark(df, df.columns) for df in (product.slot_seekers_weekly(spark, cat) for cat in (log, parsed))]
    kept.unpersist()
    assert weeks[0] == weeks[1] and len(weeks[0]) == 2


def test_properties_are_parsed_once_for_all_typed_columns(spark, sf0001):
    plan = events.typed(Catalog(spark, sf0001).table("product_event"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 2  # one expression that names the parsed text twice


def test_a_second_load_opens_only_new_files(spark, sf0001, tmp_path):
    table, half = _split_event_log(sf0001, str(tmp_path / "src"))
    log, path = f"{tmp_path}/src/product_event.parquet", str(tmp_path / "typed")
    first = events.load_event_table(spark, str(tmp_path / "src"), path)
    pq.write_table(table.slice(0, 0), f"{log}/part-0.parquet")  # emptied for the test: it must not be opened again
    pq.write_table(table.slice(half - 100), f"{log}/part 1.parquet")
    second = events.load_event_table(spark, str(tmp_path / "src"), path)
    assert events.load_event_table(spark, str(tmp_path / "src"), path) == 0
    expected = events.typed_events(spark, sf0001)
    assert 0 < first < first + second == expected.count()
    assert not diff(rows_of_spark(events.event_table(spark, path), expected.columns), rows_of_spark(expected, expected.columns))


def test_scan_prunes_columns_and_pushes_filters(spark, sf0001):
    plan = visits.visit_duration_histogram(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(status" in plan or "PushedFilters: [IsNotNull(net_duration)" in plan \
        or "In(status, [COMPLETED,FINISHED])" in plan
    assert "cancel_comments" not in plan


def test_ingest_twice_by_the_same_source_adds_no_rows(spark, sf0001):
    first = events.product_event_ingest(spark, sf0001).count()
    assert first == events.product_event_ingest(spark, sf0001).count() == events.typed_events(spark, sf0001).count()


def test_keyed_stream_goes_on_and_keeps_few_files(spark, sf0001, tmp_path):
    table, half = _split_event_log(sf0001, str(tmp_path / "src"))
    out = str(tmp_path / "login")
    kpis.login_rate_daily_stream(spark, str(tmp_path / "src"), out)
    for n in (1, 2, 3):  # the rest of the log arrives three times
        pq.write_table(table.slice(half), f"{tmp_path}/src/product_event.parquet/part-{n}.parquet")
        stream = kpis.login_rate_daily_stream(spark, str(tmp_path / "src"), out)
    batch = product.login_rate_daily(spark, sf0001)
    assert not diff(rows_of_spark(stream, batch.columns), rows_of_spark(batch, batch.columns))
    assert len(glob.glob(f"{out}/table/turn=*/part-*")) == 2


@pytest.mark.parametrize("fn", [product.slot_seekers_monthly, product.slot_seekers_weekly], ids=lambda f: f.__name__)
def test_seekers_scan_the_log_once_for_their_kinds_of_event(spark, sf0001, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "In(event, [click,view])" in plan


def test_keyed_results_are_computed_in_as_many_tasks_as_before_they_are_written(spark, tmp_path):
    def tasks(batches):
        for batch in batches:
            yield batch.assign(task=TaskContext.get().taskAttemptId())

    kpis.keyed_sink(str(tmp_path))(spark.range(0, 8, 1, 8).mapInPandas(tasks, "id long, task long"), 0)
    assert spark.read.parquet(str(tmp_path)).select("task").distinct().count() == 8
    assert len([*tmp_path.glob("turn=0/part-*")]) == 1
