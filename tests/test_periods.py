"""Stored summaries of days, states at the time of an event, and KPIs from the typed event table."""

import datetime as dt
import glob
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hearth.functions.calendar import utc_day
from hearth.oracle import diff, duckdb_frame, rows_of_pandas, rows_of_spark
from hearth.operators.asof import state_at_event
from hearth.plans import history, periods, product
from hearth.plans.product import events, page_loads
from hearth.sources.catalog import Catalog
from hearth.streaming.events import load_event_table, with_event_table
from tests.fixtures import ts


def test_users_of_any_period(spark, sf0001, tmp_path):
    path = str(tmp_path / "users")
    found = {(r.date, r.days, r.activity): r.users for r in periods.unique_users_any_period(spark, sf0001, path).collect()}
    rows = events(Catalog(spark, sf0001)).select(utc_day("ts").alias("day"), "distinct_id", *[c.alias(n) for n, c in periods.activities().items()]).collect()
    users, days, names = defaultdict(set), {r.day for r in rows}, list(periods.activities())
    for r in rows:
        for activity in names:
            if r[activity]:
                for n in (1, 7, 28):
                    for back in range(n):
                        users[r.day + dt.timedelta(back), n, activity].add(r.distinct_id)
    assert found == {key: len(ids) for key, ids in users.items() if key[0] in days}
    month = {r.activity: r.users for r in periods.users_between(spark, path, dt.date(2025, 3, 1), dt.date(2025, 3, 31)).collect()}
    assert month["Seen"] == len({r.distinct_id for r in rows if r.Seen and (r.day.year, r.day.month) == (2025, 3)})


def test_percentiles_of_any_period(spark, sf001, tmp_path):
    path = str(tmp_path / "loads")
    rows = periods.page_load_any_period(spark, sf001, path).collect()
    by_day = defaultdict(list)
    for r in page_loads(Catalog(spark, sf001)).select(utc_day("ts").alias("day"), "v").collect():
        by_day[r.day].append(r.v)
    assert {(r.date, r.days) for r in rows} == {(day, n) for day in by_day for n in (1, 7, 28)}
    for r in rows:
        values = sorted(v for back in range(r.days) for v in by_day.get(r.date - dt.timedelta(back), []))
        assert r["count"] == len(values) and r.p50 <= r.p75 <= r.p95 <= r.p99
        for name, p in periods.LOAD_PERCENTILES.items():
            assert bisect_right(values, r[name]) >= (p - 0.01) * len(values) and len(values) - bisect_left(values, r[name]) >= (0.99 - p) * len(values)
            assert values[bisect_left(values, r[name])] == r[name]
    whole = periods.loads_between(spark, path, min(by_day), max(by_day)).first()
    assert whole["count"] == sum(map(len, by_day.values()))


def test_late_events_change_only_their_day(spark, sf0001, tmp_path):
    path = str(tmp_path / "loads")
    cat = Catalog(spark, sf0001)
    periods.store_daily_loads(spark, cat, path)
    before = {f: open(f, "rb").read() for f in glob.glob(f"{path}/date=*/part-*")}
    day = page_loads(cat).select(F.min(utc_day("ts"))).first()[0]
    first = cat.table("product_event").where((F.col("event") == "performance") & (utc_day("ts") == day))
    late = cat.with_tables(product_event=cat.table("product_event").union(first.withColumn("uuid", F.concat("uuid", F.lit("-late")))))
    periods.store_daily_loads(spark, late, path, [day])
    after = {f: open(f, "rb").read() for f in glob.glob(f"{path}/date=*/part-*")}
    assert {f.split("date=")[1][:10] for f in before.keys() ^ after.keys()} == {str(day)}
    assert periods.loads_between(spark, path, day, day).first()["count"] == 2 * page_loads(cat).where(utc_day("ts") == day).count()


@pytest.mark.parametrize("kpi,sql", [(history.visits_by_status_then, history.VISITS_BY_STATUS_THEN_SQL),
                                     (history.household_revenue_cohorts, history.HOUSEHOLD_REVENUE_COHORTS_SQL)], ids=["status", "revenue"])
def test_history_kpis_match_sql(spark, sf001, kpi, sql):
    df = kpi(spark, sf001)
    assert not diff(rows_of_spark(df, df.columns), rows_of_pandas(duckdb_frame(sql, sf001), df.columns))


def test_state_at_event_with_ties_and_gaps(spark):
    log = spark.createDataFrame([(1, 7, "A", ts("2025-01-01T10:00:00")), (2, 7, "B", ts("2025-01-01T10:00:00")), (3, 7, None, ts("2025-01-01T11:00:00")),
                                 (4, 7, "C", ts("2025-01-03T00:00:00")), (5, None, "D", ts("2024-01-01T00:00:00"))], "id long, unit long, state string, at timestamp")
    times = ["2025-01-01T09:59:59", "2025-01-01T10:00:00", "2025-01-01T12:00:00", "2025-01-02T12:00:00", "2025-01-02T12:00:00", "2025-01-03T00:00:00", None]
    rows = [(7, ts(t)) for t in times] + [(8, ts("2025-01-05T00:00:00"))]
    found = state_at_event(spark.createDataFrame(rows, "unit long, visited timestamp"), log, "unit", "visited", "state", "at", "id", "then")
    expected = [*zip(rows, [None, "B", "B", "B", "B", "C", None, None])]
    assert sorted(map(repr, ((r.unit, r.visited and r.visited.replace(tzinfo=dt.timezone.utc), r.then) for r in found.collect()))) == \
        sorted(repr((unit, at, state)) for (unit, at), state in expected)


TYPED = [product.signup_funnel_window, product.page_load_daily_quantiles, product.login_rate_daily, product.slot_seekers_monthly]


def test_kpis_from_the_event_table_read_only_their_days(spark, sf0001, tmp_path):
    path = str(tmp_path / "events")
    load_event_table(spark, sf0001, path)
    typed = with_event_table(spark, sf0001, path)
    for kpi in TYPED:
        df = kpi(spark, typed)
        assert "from_json" not in df._jdf.queryExecution().optimizedPlan().toString()
        assert not diff(rows_of_spark(df, df.columns), rows_of_spark(kpi(spark, sf0001), df.columns)), kpi.__name__
    window = rows_of_spark(product.signup_funnel_window(spark, sf0001, 30, "2025-06-30"), ["step", "count"])
    for file in glob.glob(f"{path}/event_date=*/part-*"):  # made unreadable for the test
        if not "2025-05-31" <= file.split("event_date=")[1][:10] <= "2025-06-30":
            open(file, "wb").write(b"no parquet file")
    spark.catalog.clearCache()
    assert rows_of_spark(product.signup_funnel_window(spark, with_event_table(spark, sf0001, path), 30, "2025-06-30"), ["step", "count"]) == window
