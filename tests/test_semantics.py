"""Edge cases on small hand-built tables (every row here is invented for the test)."""

from pyspark.sql import functions as F

from hearth.functions.filters import FilterSpec
from hearth.functions.numeric import pct
from hearth.functions.text import cancel_category, cancel_source
from hearth.plans import noslots, product, visits
from tests.fixtures import SITES, catalog, ts

UNITS = [
    (10, 1, "North", "RECURRING_SUBSCRIPTION"),
    (11, 1, None, "ON_DEMAND_SUBSCRIPTION"),
    (12, 2, "Unknown", None),
    (13, 3, "North", "LEAD"),      # test site
    (14, 4, "South", "CHURN"),     # closed site
    (15, 5, "South", "FROZEN"),    # live site without a project name
]


def visit(vid, unit, status, date, price=10.0, dur=1.0, actor=None, ctype=None, comment=None, created=None):
    return (vid, unit, status, ts(date), ts(created or date or "2025-01-01T08:00:00"), price, dur, actor, ctype,
            comment)


def test_visit_summary_statuses_currency_and_midnight_bound(spark):
    cat = catalog(spark, site=SITES, unit=UNITS, visit=[
        visit(1, 10, "FINISHED", "2025-01-31T00:00:00", price=36.5),       # ILS -> 10 USD
        visit(2, 10, "COMPLETED", "2025-01-31T10:00:00", price=None),      # NULL price ignored
        visit(3, 12, "FINISHED", "2025-02-01T00:00:00", price=100.0),      # GBP -> 127 USD
        visit(4, 12, "finished", "2025-02-01T00:00:00"),                   # lower case: ignored
        visit(5, 12, None, "2025-02-01T00:00:00"),                         # NULL status: ignored
        visit(6, 13, "FINISHED", "2025-02-01T00:00:00"),                   # test site
        visit(7, 11, "CANCELLED", None),
        visit(8, 11, "PENDING", "2025-03-01T00:00:00"),
    ])
    row = visits.visit_summary(spark, cat).first()
    assert (row.finished_completed, row.finished, row.completed, row.pending, row.cancelled) == (3, 2, 1, 1, 1)
    assert row.net_revenue == 137.0
    bounded = visits.visit_summary(spark, cat, FilterSpec(date_to="2025-01-31")).first()
    assert bounded.finished_completed == 1, "a bare upper date excludes the rest of that day"
    assert visits.visit_summary(spark, cat, FilterSpec(sub_type="non_sub")).first().finished_completed == 0
    assert visits.visit_summary(spark, cat, FilterSpec(project="all")).first().finished_completed == 3


def test_visit_monthly_keeps_null_month_and_zero_denominator(spark):
    cat = catalog(spark, site=SITES, unit=UNITS, visit=[
        visit(1, 10, "PENDING", None), visit(2, 10, "FINISHED", "2025-01-05T00:00:00", dur=0.0),
        visit(3, 10, "FINISHED", "2025-01-06T00:00:00", dur=5.99), visit(4, 11, "CANCELLED", "2025-01-07T00:00:00"),
    ])
    rows = {r.visit_month: r for r in visits.visit_monthly(spark, cat).collect()}
    assert rows[None].pending == 1 and rows[None].finished_pct is None and rows[None].avg_duration_mins is None
    assert rows["2025-01"].finished_pct == 66.7
    assert rows["2025-01"].avg_duration_mins == 359.0


def test_duration_bands_cap(spark):
    cat = catalog(spark, site=SITES, unit=UNITS, visit=[
        visit(1, 10, "FINISHED", "2025-01-01T00:00:00", dur=5.99), visit(2, 10, "FINISHED", "2025-01-01T00:00:00", dur=6.0),
        visit(3, 10, "FINISHED", "2025-01-01T00:00:00", dur=9.75), visit(4, 10, "FINISHED", "2025-01-01T00:00:00", dur=0.5),
        visit(5, 10, "FINISHED", "2025-01-01T00:00:00", dur=0.0),
    ])
    got = {(r.label, r.bucket_min): r["count"] for r in visits.visit_duration_histogram(spark, cat).collect()}
    assert got == {("330-360 min", 330): 1, ("360+ min", 360): 2, ("30-60 min", 30): 1}


def test_cancellation_classifier(spark):
    rows = [("APP_CANCELLED_OUT_POLICY", 5.0, "dup"), ("ADMIN_CANCELLED_OUT_POLICY", None, "dup$ again"),
            ("ADMIN_FREE_CANCELLATION", 0.0, "DOUBLE.BOOKING"), ("ADMIN_FREE_CANCELLATION", 0.0, "doubleXbooking"),
            ("ADMIN", 0.0, None), ("SYSTEM_EXPIRED", 0.0, "dup x"), ("APP_CANCELLED_IN_FREE_TRIAL", 0.0, "")]
    df = spark.createDataFrame(rows, "t string, p double, c string")
    got = df.select(cancel_category(F.col("t"), F.col("p")).alias("cat"),
                    cancel_source(F.col("t"), F.col("c")).alias("src")).collect()
    assert [(r.cat, r.src) for r in got] == [
        ("OOP Charged", "Customer"), ("OOP Free", "Ops"), ("From Free", "Ops"), ("From Free", "Admin"),
        ("Other", "Customer"), ("Other", "Ops"), ("From Plan", "Customer")]


def test_noslot_elements_and_same_day_success(spark):
    events = [(1, 10, ts("2025-01-01T09:00:00"), 60.0, '[{"frequency": "once-a-week"}, {"frequency": "once"}]'),
              (2, 10, ts("2025-01-01T10:00:00"), 0.0, '{"frequency": "every-day"}'),
              (3, 11, ts("2025-01-02T10:00:00"), None, "[]"),
              (4, 11, ts("2025-01-02T11:00:00"), 30.0, "not json"),
              (5, 11, ts("2025-01-02T12:00:00"), 90.0, '[{"frequency": null}, {"rooms": 2}]')]
    cat = catalog(spark, site=SITES, unit=UNITS, noslot_event=events,
                  visit=[visit(1, 10, "DRAFT", "2025-02-01T00:00:00", created="2025-01-01T23:00:00")])
    items = noslots.noslot_request_items(spark, cat)
    assert items.count() == 7
    s = noslots.noslot_summary(spark, cat).first()
    assert (s.total_apt_days, s.subscription_apt_days, s.onetime_apt_days, s.found_slot_count) == (3, 1, 2, 2)
    assert (s.avg_time_sub_mins, s.avg_time_onetime_mins, s.success_rate_pct) == (60.0, 65.0, 66.7)
    inc = noslots.noslot_incidents_summary(spark, cat).first()
    assert (inc.total_incidents, inc.sub_incidents, inc.onetime_incidents) == (7, 2, 5)


def test_percent_is_rounded_from_its_exact_value(spark):
    row = spark.range(1).select(pct(F.lit(23), F.lit(80)).alias("p"), pct(F.lit(1), F.lit(0)).alias("none")).first()
    assert (row.p, row.none) == (28.8, None)


def test_empty_filter_texts_do_not_filter(spark):
    cat = catalog(spark, site=SITES, unit=UNITS, visit=[visit(1, 10, "FINISHED", "2025-01-31T00:00:00")])
    nothing = FilterSpec(date_from="", date_to="", project="", neighbourhood="", sub_type="")
    assert visits.visit_summary(spark, cat, nothing).first().finished_completed == 1


def test_earliest_arrival_of_a_repeated_page_load_counts(spark):
    def load(day, arrived, value):
        return ("u1", "performance", ts(day), ts(arrived), "c", '{"value": %s}' % value)

    cat = catalog(spark, product_event=[load("2025-01-02", "2025-01-03", 900), load("2025-01-01", "2025-01-01", 500)])
    row = product.page_load_daily_quantiles(spark, cat).first()
    assert (str(row.date), row.avg_ms, row["count"]) == ("2025-01-01", 500.0, 1)


def test_sketched_funnel_stays_close_to_the_exact_one(spark, sf001):
    exact = {r.month: r for r in product.signup_funnel_monthly(spark, sf001).collect()}
    found = product.signup_funnel_monthly_approx(spark, sf001).collect()
    assert len(found) == len(exact)
    for row in found:
        for name in row.asDict().keys() - {"month"}:
            want = exact[row.month][name]
            assert abs(row[name] - want) <= (0.05 * want if want >= 100 else 0), (row.month, name)
