"""Crew peaks, signup dropout and the KPI history."""

import datetime as dt
from collections import defaultdict
from statistics import median

import pytest

from hearth.jobs.snapshots import snapshot_history, store_snapshot
from hearth.oracle import diff, duckdb_frame, rows_of_pandas, rows_of_spark
from hearth.plans import capacity, product, visits
from hearth.plans.product import SIGNUP_STEPS, events, step_conditions
from hearth.sources.catalog import Catalog


def test_crew_peaks_match_sql(spark, sf0001):
    df = capacity.crew_demand_peaks(spark, sf0001)
    assert not diff(rows_of_spark(df, df.columns), rows_of_pandas(duckdb_frame(capacity.CREW_DEMAND_PEAKS_SQL, sf0001), df.columns))


def test_signup_dropout_follows_each_client(spark, sf001):
    clients = defaultdict(lambda: defaultdict(list))
    names = [column for *_, column in SIGNUP_STEPS]
    rows = events(Catalog(spark, sf001)).where("event IN ('view', 'register-init', 'click')") \
        .select("distinct_id", "ts", *[c.alias(n) for n, c in step_conditions().items()]).collect()
    for row in map(lambda r: r.asDict(), rows):
        for n in names:
            if row[n]:
                clients[row["distinct_id"]][n].append(row["ts"])
    reached, hours = defaultdict(int), defaultdict(list)
    for steps in clients.values():
        at = month = None
        for n, name in enumerate(names, 1):
            later = [ts for ts in steps[name] if at is None or ts >= at]
            if not later:
                break
            month = month or f"{min(later):%Y-%m}"
            reached[month, n] += 1
            if n > 1:
                hours[month, n].append((min(later) - at) / dt.timedelta(hours=1))
            at = min(later)
    found = {(r.month, r.step_order): r for r in product.signup_dropout(spark, sf001).collect()}
    assert found.keys() == {(month, n) for month, _ in reached for n in range(1, 9)}
    for key, r in found.items():
        assert r.users == reached[key] and r.pct_of_first == pytest.approx(100 * reached[key] / reached[key[0], 1])
        assert r.median_hours == (pytest.approx(median(hours[key]), abs=1e-9) if hours[key] else None)


def test_approximate_percentiles_have_nearly_the_wanted_rank(spark, sf0001):
    loads = defaultdict(list)
    for row in product.page_loads(Catalog(spark, sf0001)).selectExpr("to_date(ts) AS day", "v").collect():
        loads[row.day].append(row.v)
    found = {r.date: r for r in product.page_load_daily_quantiles_approx(spark, sf0001).collect()}
    assert found.keys() == loads.keys()
    for day, values in loads.items():
        row, values = found[day], sorted(values)
        assert row["count"] == len(values) and row.avg_ms == pytest.approx(sum(values) / len(values), abs=0.51)
        for p in (25, 50, 75, 95):
            below, upto = (sum(v < row[f"p{p}"] for v in values), sum(v <= row[f"p{p}"] for v in values))
            assert row[f"p{p}"] in values and below <= p / 100 * len(values) + 1 and upto >= p / 100 * len(values) - 1


def test_history_keeps_other_dates(spark, sf0001, tmp_path):
    path, cat = str(tmp_path), Catalog(spark, sf0001)
    few = cat.with_tables(visit=cat.table("visit").where("visit_id % 2 = 0"))
    for day, tables in ((1, few), (2, cat), (4, cat)):
        store_snapshot(spark, tables, dt.date(2026, 5, day), path)
    rows = {(r.run_date.day, r.measure): r for r in snapshot_history(spark, path).collect()}
    assert len(rows) == 3 * 15
    pending = [t.first()["pending"] for t in (visits.visit_summary(spark, few), visits.visit_summary(spark, cat))]
    assert [rows[day, "visit_summary.pending"].change for day in (1, 2, 4)] == [None, pending[1] - pending[0], None]
    store_snapshot(spark, few, dt.date(2026, 5, 2), path)
    assert [r.value for r in snapshot_history(spark, path).where("measure = 'visit_summary.pending'").orderBy("run_date").collect()] == [pending[0], pending[0], pending[1]]
