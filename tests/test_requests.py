"""Every KPI by name, and the newer KPIs on small tables whose rows are invented for the test."""

from collections import Counter

import pytest

from hearth.plans import interactive, noslots, visits
from hearth.plans.sessions import event_sessions
from tests.fixtures import SITES, catalog, ts

UNITS = [(10, 1, "North", None), (11, 2, None, None), (13, 3, "North", None)]


def visit(vid, unit, created, status="FINISHED", date="2025-01-05T10:00:00"):
    return (vid, unit, status, ts(date), ts(created), 10.0, 1.0, None, None, None)


@pytest.mark.parametrize("kpi", sorted(interactive.KPIS))
def test_every_kpi_answers_by_name_and_ignores_empty_filters(spark, sf0001, kpi):
    assert interactive.filtered_kpi_request(spark, sf0001, kpi, project="all", date_from="", sub_type=None).columns


def test_requests_pass_a_kpis_own_parameters_and_refuse_others(spark, sf0001):
    def ask(kpi, **options):
        return interactive.filtered_kpi_request(spark, sf0001, kpi, **options)

    assert ask("signup_funnel_window", days=7).first().days == 7
    assert ask("review_step_monthly_users", date_from="2999-01-01").count() == 0
    assert ask("visit_monthly", project="no such project").count() == 0
    with pytest.raises(ValueError, match="takes no project"):
        ask("login_rate_daily", project="Alpha")
    with pytest.raises(KeyError):
        ask("no_such_kpi")


def test_upsells_count_by_placement_whatever_their_case(spark):
    cat = catalog(spark, site=SITES, unit=UNITS, visit=[
        visit(1, 10, "2025-01-01T00:00:00"), visit(2, 11, "2025-01-01T00:00:00", "CANCELLED"),
        visit(3, 13, "2025-01-01T00:00:00"), visit(4, 10, "2025-01-01T00:00:00", date=None)],
        upsell=[(1, 1, None, "Home", None), (2, 1, None, "HOME", None), (3, 2, None, "home", None),
                (4, 3, None, "home", None), (5, 4, None, "cart ", None)])
    rows = {tuple(r) for r in visits.upsell_origin_monthly(spark, cat).collect()}
    assert rows == {("2025-01", "HOME", 3, 2), (None, "CART ", 1, 1)}


def test_vain_tries_and_the_booking_that_followed(spark):
    tries = [(1, 10, "2025-01-01T10:00:00"), (2, 10, "2025-01-01T10:45:30"), (3, 10, "2025-01-01T23:30:00"),
             (4, 10, "2025-01-09T00:00:00"), (5, 13, "2025-01-01T10:00:00"), (6, 11, "2025-01-02T00:00:00")]
    cat = catalog(spark, site=SITES, unit=UNITS,
                  noslot_event=[{"id": i, "unit_id": u, "created_at": ts(t)} for i, u, t in tries],
                  visit=[visit(7, 10, "2025-01-01T10:45:30"), visit(6, 10, "2025-01-01T10:45:30"),
                         visit(8, 10, "2025-01-03T11:30:00", "CANCELLED"), visit(9, 10, "2025-01-01T09:00:00")])
    days = {(r.unit_id, r.day.day): (r.tries, r.repeat_tries, r.span_mins, r.found_slot)
            for r in noslots.noslot_repeat_tries(spark, cat).collect()}
    assert days == {(10, 1): (3, 2, 810.0, True), (10, 9): (1, 0, 0.0, False), (11, 2): (1, 0, 0.0, False)}
    found = {r.id: (r.next_visit_id, r.hours_to_booking) for r in noslots.noslot_recovery(spark, cat).collect()}
    assert found == {1: (6, 45.5 / 60), 2: (6, 0.0), 3: (8, 36.0), 4: (None, None), 6: (None, None)}


def test_sessions_cross_midnight_and_whole_days(spark):
    times = ["2025-01-01T23:00:00", "2025-01-01T23:50:00", "2025-01-02T00:20:00", "2025-01-02T00:50:01", "2025-01-04T12:00:00"]
    cat = catalog(spark, product_event=[
        {"uuid": str(n), "event": "$pageview", "ts": ts(t), "received_at": ts(t), "distinct_id": "a", "properties": "{}"}
        for n, t in enumerate(times)] * 2)
    assert Counter(r.event_count for r in event_sessions(spark, cat).collect()) == {1: 3, 2: 1}
    long = event_sessions(spark, cat, gap_minutes=3 * 24 * 60).collect()
    assert [(r.event_count, r.page_views, r.logged_in) for r in long] == [(5, 5, False)]
