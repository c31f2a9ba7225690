"""Chore pairs, churn risks and booking forecasts on small tables whose rows are invented for the test."""

import pytest

from hearth.plans import visits
from hearth.plans.outlook import subscriber_churn_risk, weekly_booking_forecast
from tests.fixtures import SITES, catalog, ts
from tests.test_requests import UNITS, visit


def test_chore_pairs_count_each_visit_once(spark):
    booked = [(1, "Mop"), (1, "Mop"), (1, "Iron"), (2, "Mop"), (3, "Mop"), (3, "Iron"), (3, None), (4, "Iron"), (5, "Dust"), (5, "Mop")]
    cat = catalog(spark, site=SITES, unit=UNITS,
                  visit=[visit(n, unit, "2025-01-01T00:00:00", status) for n, unit, status in
                         [(1, 10, "FINISHED"), (2, 11, "COMPLETED"), (3, 10, "FINISHED"), (4, 10, "FINISHED"), (5, 13, "FINISHED")]],
                  visit_task=[{"id": n, "visit_id": v, "entity_id": 1, "entity_type": "task", "title": t} for n, (v, t) in enumerate(booked)])
    found = {(r.chore, r.other_chore): (r.visits_together, r.confidence, r.lift) for r in visits.chore_associations(spark, cat).collect()}
    lift = pytest.approx(2 * 4 / (3 * 3))
    assert found == {("Mop", "Iron"): (2, 2 / 3, lift), ("Iron", "Mop"): (2, 2 / 3, lift)}


def test_forecast_weighs_recent_weeks_and_keeps_projects_apart(spark):
    # Alpha: 4 bookings in the week of 6 January, none in the next, 2 in the third; the fourth week isn't over.
    days = ["2025-01-06"] * 3 + ["2025-01-12", "2025-01-20", "2025-01-26", "2025-01-27"]
    cat = catalog(spark, site=SITES, unit=[*UNITS, (15, 5, None, None)],
                  visit=[visit(n, 10, f"{d}T23:00:00", "CANCELLED") for n, d in enumerate(days)]
                  + [visit(20, 15, "2025-01-21T00:00:00"), visit(21, 13, "2025-01-21T00:00:00"), visit(22, 11, "2025-01-28T00:00:00")])
    rows = weekly_booking_forecast(spark, cat, "2025-01-28", 1, decay=0.5).collect()
    assert {(r.project, r.week): (r.bookings, round(r.predicted, 9)) for r in rows} == {
        ("Alpha", "2025-01-20"): (2, round(4 * 0.5 / 1.5, 9)), ("Alpha", "2025-01-27"): (None, round((4 * 0.25 + 2) / 1.75, 9)),
        (None, "2025-01-20"): (1, 0), (None, "2025-01-27"): (None, 1)}


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    rows = weekly_booking_forecast(spark, sf001, "2026-03-15").toPandas()
    past = rows[rows["bookings"].notna()]
    start = weekly_booking_forecast(spark, sf001, "2026-02-09").toPandas()  # ends with the week before the test weeks
    last = start[start["week"] == "2026-02-02"].set_index("project")["bookings"]
    naive = past["project"].map(last).fillna(0)
    assert ((past["predicted"] - past["bookings"]) ** 2).sum() < ((naive - past["bookings"]) ** 2).sum()


def test_risks_follow_traits_and_never_look_ahead(spark):
    sub, gone = "RECURRING_SUBSCRIPTION", "CHURNED"
    history = [(n, n, sub, None, ts("2025-01-10T00:00:00")) for n in range(40)]
    # Units that book nothing leave in March; the others stay. In April one more leaves.
    history += [(100 + n, n, gone, None, ts("2025-03-31T23:59:59")) for n in range(10)]
    later = [(200, 39, gone, None, ts("2025-04-30T00:00:00")), (201, 38, gone, None, ts("2025-05-01T00:00:00"))]
    booked = [visit(n * 10 + m, n, f"2025-0{m}-05T00:00:00") for n in range(10, 39) for m in (2, 3, 4)]
    ask = lambda rows, as_of: {(r.month, r.unit_id): (r.risk, r.has_left) for r in subscriber_churn_risk(
        spark, catalog(spark, status_history=rows, visit=booked), as_of, prior_units=5).collect()}
    found = ask(history + later, "2025-05-01")
    assert {m for m, _ in found} == {"2025-03", "2025-04"} and len(found) == 30 + 29
    assert found["2025-03", 39][1] is True and found["2025-03", 20][1] is False and found["2025-04", 20][1] is None
    assert found["2025-03", 39][0] > 2 * found["2025-03", 20][0]
    before = ask(history, "2025-04-15")
    assert all(before["2025-03", n][0] == found["2025-03", n][0] for n in range(10, 40))
    assert ask([], "2025-05-01") == {}
