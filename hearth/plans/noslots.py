"""Unmet-demand KPIs: a unit looked for a visit slot and found none.

Each event's JSON request is unnested into element rows (a bare object is one
element; NULL, '[]' or unparsable text is one element-less row), classified
as a subscription or one-time request. Element rows are reduced to the
(unit, day, type) or (unit, period, type) grain before the live-unit join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.calendar import month_key, utc_day, week_key
from hearth.functions.filters import FilterSpec, as_spec, where
from hearth.functions.jsonprops import request_items, visit_type
from hearth.functions.numeric import pct, ratio, round_half_up
from hearth.plans.dims import live_units, unknown_if_null
from hearth.plans.product import SLOT_SEEKERS_WEEKLY_SQL, slot_seekers_weekly
from hearth.sources.catalog import Catalog, open_catalog


def request_elements(cat: Catalog, filters: FilterSpec | None = None) -> DataFrame:
    spec = as_spec(filters)
    events = where(cat.table("noslot_event"), spec.date_condition(F.col("created_at")))
    return (events.select("id", "unit_id", "created_at", "time_needed",
                          F.posexplode_outer(request_items(F.col("request"))).alias("pos", "element"))
            .select("id", "unit_id", "created_at", "time_needed",
                    (F.col("pos") + 1).cast("int").alias("item"),
                    F.col("element.frequency").alias("frequency"))
            .withColumn("visit_type", visit_type(F.col("frequency"))))


def noslot_request_items(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """One row per request element of every unmet-demand event (no site condition)."""
    return request_elements(open_catalog(spark, source))


NOSLOT_REQUEST_ITEMS_SQL = """
WITH e AS (SELECT *, CASE WHEN request IS NULL OR NOT json_valid(request) THEN NULL
                          WHEN json_type(request::JSON) = 'ARRAY' THEN request::JSON
                          WHEN json_type(request::JSON) = 'OBJECT' THEN ('[' || request || ']')::JSON END AS arr
           FROM noslot_event),
x AS (SELECT id, unit_id, created_at, time_needed, arr,
             CASE WHEN coalesce(json_array_length(arr), 0) = 0 THEN [NULL::BIGINT]
                  ELSE range(json_array_length(arr)::BIGINT) END AS idx FROM e),
y AS (SELECT id, unit_id, created_at, time_needed, arr, unnest(idx) AS i FROM x)
SELECT id, unit_id, created_at, time_needed, (i + 1)::INTEGER AS item,
       arr -> (i::INTEGER) ->> 'frequency' AS frequency,
       CASE WHEN (arr -> (i::INTEGER) ->> 'frequency') IN ('once-a-week','twice-a-week','three-a-week',
            'four-times-a-week','every-day','once-in-2-week','once-a-month') THEN 'Subscription' ELSE 'One-time' END
         AS visit_type
FROM y
"""


def visit_booking_days(cat: Catalog) -> DataFrame:
    """Distinct (unit_id, UTC day) on which the unit booked any visit."""
    return (cat.table("visit").select("unit_id", utc_day("created_at").alias("day")).distinct()
            .withColumn("found_slot", F.lit(True)))


def unit_days(cat: Catalog, filters: FilterSpec | None = None) -> DataFrame:
    spec = as_spec(filters)
    positive = F.col("time_needed") > 0
    groups = (request_elements(cat, spec)
              .groupBy("unit_id", utc_day("created_at").alias("day"), "visit_type")
              .agg(F.sum(F.when(positive, F.col("time_needed"))).alias("_tsum"),
                   F.count_if(positive).alias("_tn")))
    groups = groups.join(live_units(cat, spec).select("unit_id"), "unit_id", "left_semi")
    return (groups.join(visit_booking_days(cat), ["unit_id", "day"], "left")
            .select("unit_id", "day", "visit_type", ratio(F.col("_tsum"), F.col("_tn")).alias("avg_mins"),
                    F.coalesce(F.col("found_slot"), F.lit(False)).alias("found_slot")))


def noslot_unit_days(spark: SparkSession, source: Catalog | str,
                     filters: FilterSpec | None = None) -> DataFrame:
    """Unit-day-type grain: mean minutes needed and whether a visit was still booked that day."""
    return unit_days(open_catalog(spark, source), filters)


_LIVE = """WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE'),
items AS (""" + NOSLOT_REQUEST_ITEMS_SQL + """),
el AS (SELECT items.* FROM items JOIN lu ON lu.unit_id = items.unit_id)"""

NOSLOT_UNIT_DAYS_SQL = _LIVE + """
SELECT unit_id, (created_at AT TIME ZONE 'UTC')::DATE AS day, visit_type,
       avg(time_needed) FILTER (WHERE time_needed > 0) AS avg_mins,
       EXISTS (SELECT 1 FROM visit v WHERE v.unit_id = el.unit_id
               AND (v.created_at AT TIME ZONE 'UTC')::DATE = (el.created_at AT TIME ZONE 'UTC')::DATE) AS found_slot
FROM el GROUP BY unit_id, day, visit_type, found_slot
"""


def _day_measures():
    sub, one = F.col("visit_type") == "Subscription", F.col("visit_type") == "One-time"
    return [F.count_if(sub).alias("subscription_apt_days"), F.count_if(one).alias("onetime_apt_days"),
            round_half_up(F.avg(F.when(sub, F.col("avg_mins"))), 0).alias("avg_time_sub_mins"),
            round_half_up(F.avg(F.when(one, F.col("avg_mins"))), 0).alias("avg_time_onetime_mins")]


def noslot_summary(spark: SparkSession, source: Catalog | str,
                   filters: FilterSpec | None = None) -> DataFrame:
    """One row over unit-days: counts by request type, mean minutes, same-day success rate."""
    days = unit_days(open_catalog(spark, source), filters)
    agg = days.agg(F.count("*").alias("total_apt_days"), *_day_measures(),
                   F.count_if("found_slot").alias("found_slot_count"))
    return agg.select("total_apt_days", "subscription_apt_days", "onetime_apt_days", "avg_time_sub_mins",
                      "avg_time_onetime_mins", "found_slot_count",
                      pct(F.col("found_slot_count"), F.col("total_apt_days")).alias("success_rate_pct"))


NOSLOT_SUMMARY_SQL = "WITH d AS (" + NOSLOT_UNIT_DAYS_SQL + """)
SELECT count(*) AS total_apt_days,
       count(*) FILTER (WHERE visit_type = 'Subscription') AS subscription_apt_days,
       count(*) FILTER (WHERE visit_type = 'One-time') AS onetime_apt_days,
       round(avg(avg_mins) FILTER (WHERE visit_type = 'Subscription')) AS avg_time_sub_mins,
       round(avg(avg_mins) FILTER (WHERE visit_type = 'One-time')) AS avg_time_onetime_mins,
       count(*) FILTER (WHERE found_slot) AS found_slot_count,
       round(100.0::DOUBLE * count(*) FILTER (WHERE found_slot) / nullif(count(*), 0), 1) AS success_rate_pct
FROM d
"""


def noslot_monthly(spark: SparkSession, source: Catalog | str,
                   filters: FilterSpec | None = None) -> DataFrame:
    """Per month of the unit-day: counts by type, mean minutes and same-day success rate."""
    days = unit_days(open_catalog(spark, source), filters)
    agg = days.groupBy(F.date_format("day", "yyyy-MM").alias("month")).agg(
        *_day_measures(), F.count("*").alias("_n"), F.count_if("found_slot").alias("_f"))
    return agg.select("month", "subscription_apt_days", "onetime_apt_days", "avg_time_sub_mins",
                      "avg_time_onetime_mins", pct(F.col("_f"), F.col("_n")).alias("success_rate_pct"))


NOSLOT_MONTHLY_SQL = "WITH d AS (" + NOSLOT_UNIT_DAYS_SQL + """)
SELECT strftime(day, '%Y-%m') AS month,
       count(*) FILTER (WHERE visit_type = 'Subscription') AS subscription_apt_days,
       count(*) FILTER (WHERE visit_type = 'One-time') AS onetime_apt_days,
       round(avg(avg_mins) FILTER (WHERE visit_type = 'Subscription')) AS avg_time_sub_mins,
       round(avg(avg_mins) FILTER (WHERE visit_type = 'One-time')) AS avg_time_onetime_mins,
       round(100.0::DOUBLE * count(*) FILTER (WHERE found_slot) / nullif(count(*), 0), 1) AS success_rate_pct
FROM d GROUP BY 1
"""


def _incidents(cat: Catalog, filters: FilterSpec | None, key=None) -> DataFrame:
    rows = request_elements(cat, filters)
    keys = ["unit_id"] + ([key.alias("period")] if key is not None else [])
    sub = F.col("visit_type") == "Subscription"
    per_unit = rows.groupBy(*keys).agg(F.count("*").alias("t"), F.count_if(sub).alias("s"),
                                       F.count_if(~sub).alias("o"))
    return per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")


def _inc_totals():
    return [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n)
            for c, n in (("t", "total_incidents"), ("s", "sub_incidents"), ("o", "onetime_incidents"))]


def noslot_incidents_summary(spark: SparkSession, source: Catalog | str,
                             filters: FilterSpec | None = None) -> DataFrame:
    """One row: request element rows (not events), split by request type."""
    return _incidents(open_catalog(spark, source), filters).agg(*_inc_totals())


NOSLOT_INCIDENTS_SUMMARY_SQL = _LIVE + """
SELECT count(*) AS total_incidents, count(*) FILTER (WHERE visit_type = 'Subscription') AS sub_incidents,
       count(*) FILTER (WHERE visit_type = 'One-time') AS onetime_incidents FROM el
"""


def noslot_incidents_monthly(spark: SparkSession, source: Catalog | str,
                             filters: FilterSpec | None = None) -> DataFrame:
    return (_incidents(open_catalog(spark, source), filters, month_key("created_at"))
            .groupBy(F.col("period").alias("month")).agg(*_inc_totals()))


NOSLOT_INCIDENTS_MONTHLY_SQL = _LIVE + """
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS total_incidents,
       count(*) FILTER (WHERE visit_type = 'Subscription') AS sub_incidents,
       count(*) FILTER (WHERE visit_type = 'One-time') AS onetime_incidents FROM el GROUP BY 1
"""


def noslot_incidents_weekly(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Per Monday week: request element rows by type (no user filters)."""
    agg = (_incidents(open_catalog(spark, source), None, week_key("created_at"))
           .groupBy(F.col("period").alias("week")).agg(*_inc_totals()))
    return agg.select("week", "sub_incidents", "onetime_incidents")


NOSLOT_INCIDENTS_WEEKLY_SQL = _LIVE + """
SELECT strftime(date_trunc('week', created_at AT TIME ZONE 'UTC'), '%Y-%m-%d') AS week,
       count(*) FILTER (WHERE visit_type = 'Subscription') AS sub_incidents,
       count(*) FILTER (WHERE visit_type = 'One-time') AS onetime_incidents FROM el GROUP BY 1
"""


def noslot_cube_monthly(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Distinct unmet-demand events by month, project, neighbourhood, unit status and type."""
    cat = open_catalog(spark, source)
    per_unit = (request_elements(cat).filter(F.col("created_at").isNotNull())
                .select("unit_id", month_key("created_at").alias("ns_month"), "visit_type", "id").distinct()
                .groupBy("unit_id", "ns_month", "visit_type").agg(F.count("*").alias("n")))
    units = live_units(cat).select("unit_id", "project", "neighbourhood", "unit_status")
    grouped = (per_unit.join(units, "unit_id")
               .groupBy("ns_month", "project", "neighbourhood", "unit_status", "visit_type")
               .agg(F.sum("n").alias("count")))
    return grouped.select("ns_month", unknown_if_null(F.col("project")).alias("project"),
                          unknown_if_null(F.col("neighbourhood")).alias("neighbourhood"),
                          F.col("unit_status").alias("apt_status"), "visit_type", "count")


NOSLOT_CUBE_MONTHLY_SQL = """WITH lu AS (SELECT u.unit_id, u.neighbourhood, u.status, s.project FROM unit u
            JOIN site s ON u.site_id = s.site_id WHERE NOT s.is_test AND s.status = 'ACTIVE'),
items AS (""" + NOSLOT_REQUEST_ITEMS_SQL + """)
SELECT strftime(i.created_at AT TIME ZONE 'UTC', '%Y-%m') AS ns_month, coalesce(lu.project, 'Unknown') AS project,
       coalesce(lu.neighbourhood, 'Unknown') AS neighbourhood, lu.status AS apt_status, i.visit_type,
       count(DISTINCT i.id) AS count
FROM items i JOIN lu ON lu.unit_id = i.unit_id WHERE i.created_at IS NOT NULL
GROUP BY 1, lu.project, lu.neighbourhood, lu.status, i.visit_type
"""


def noslot_failure_rate_weekly(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Per Monday week: unmet-demand rows over slot-seeking attempts, per request type.

    Both sides are already one row per week, so the full outer join is between
    two small per-week tables.
    """
    cat = open_catalog(spark, source)
    noslot = noslot_incidents_weekly(spark, cat).select(
        "week", F.col("sub_incidents").alias("sub_noslot"), F.col("onetime_incidents").alias("onetime_noslot"))
    seekers = slot_seekers_weekly(spark, cat).select(
        "week", F.col("sub_incidents").alias("sub_seekers"), F.col("onetime_incidents").alias("onetime_seekers"))
    both = noslot.join(seekers, "week", "full")
    z = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
         for c in ("sub_noslot", "sub_seekers", "onetime_noslot", "onetime_seekers")}
    return both.select(
        "week", z["sub_noslot"].alias("sub_noslot"), z["sub_seekers"].alias("sub_seekers"),
        pct(z["sub_noslot"], z["sub_seekers"]).alias("sub_failure_pct"),
        z["onetime_noslot"].alias("onetime_noslot"), z["onetime_seekers"].alias("onetime_seekers"),
        pct(z["onetime_noslot"], z["onetime_seekers"]).alias("onetime_failure_pct"))


NOSLOT_FAILURE_RATE_WEEKLY_SQL = "WITH n AS (" + NOSLOT_INCIDENTS_WEEKLY_SQL + "), s AS (" + SLOT_SEEKERS_WEEKLY_SQL + """)
SELECT week, coalesce(n.sub_incidents, 0) AS sub_noslot, coalesce(s.sub_incidents, 0) AS sub_seekers,
       round(100.0::DOUBLE * coalesce(n.sub_incidents, 0) / nullif(s.sub_incidents, 0), 1) AS sub_failure_pct,
       coalesce(n.onetime_incidents, 0) AS onetime_noslot, coalesce(s.onetime_incidents, 0) AS onetime_seekers,
       round(100.0::DOUBLE * coalesce(n.onetime_incidents, 0) / nullif(s.onetime_incidents, 0), 1) AS onetime_failure_pct
FROM n FULL JOIN s USING (week)
"""


def noslot_repeat_tries(spark: SparkSession, source: Catalog | str, filters: FilterSpec | None = None) -> DataFrame:
    """How often each unit looked in vain for a slot on one UTC day, and whether it booked a visit that day.

    An event is one try however many visits it asked for. span_mins lies between the
    day's first and last try.
    """
    cat, spec = open_catalog(spark, source), as_spec(filters)
    tries = where(cat.table("noslot_event"), spec.date_condition(F.col("created_at"))) \
        .groupBy("unit_id", utc_day("created_at").alias("day")).agg(
            F.count("*").alias("tries"), F.min("created_at").alias("first"), F.max("created_at").alias("last"))
    return (tries.join(live_units(cat, spec).select("unit_id"), "unit_id", "left_semi")
            .join(visit_booking_days(cat), ["unit_id", "day"], "left")
            .select("unit_id", "day", "tries", (F.col("tries") - 1).alias("repeat_tries"),
                    ((F.unix_micros("last") - F.unix_micros("first")) / 60e6).alias("span_mins"),
                    F.coalesce("found_slot", F.lit(False)).alias("found_slot")))


def noslot_recovery(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """The next visit each unit booked at or after an event of unmet demand, and the hours until then.

    The search goes day by day, so that a unit with very many visits never meets in one
    task: the next booking of the event's own day, else the first one of a later day.
    """
    cat = open_catalog(spark, source)
    booking = F.struct(F.col("created_at").alias("booked_at"), F.col("visit_id").alias("next_visit_id"))
    events = cat.table("noslot_event").select("id", "unit_id", "created_at", F.lit(None).cast("bigint").alias("visit_id"))
    bookings = cat.table("visit").select(F.lit(None).cast("bigint").alias("id"), "unit_id", "created_at", "visit_id")
    both = events.unionByName(bookings).join(live_units(cat).select("unit_id"), "unit_id", "left_semi") \
        .withColumn("day", utc_day("created_at")).withColumn("booking", F.when(F.col("visit_id").isNotNull(), booking))

    # From latest to earliest; at equal times bookings come before events, and the lowest visit_id last.
    backwards = Window.partitionBy("unit_id", "day").orderBy(F.desc("created_at"), F.desc_nulls_last("visit_id"))
    same_day = both.withColumn("same_day", F.last("booking", ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, 0))).where("id IS NOT NULL")
    later = Window.partitionBy("unit_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("unit_id", "day").agg(F.min("booking").alias("first")) \
        .select("unit_id", "day", F.last("first", ignorenulls=True).over(later).alias("later_day"))
    found = same_day.join(days, ["unit_id", "day"]).withColumn("next", F.coalesce("same_day", "later_day"))
    return found.select("id", "unit_id", "created_at", "next.next_visit_id", "next.booked_at",
                        ((F.unix_micros("next.booked_at") - F.unix_micros("created_at")) / 3600e6).alias("hours_to_booking"))


NOSLOT_RECOVERY_SQL = """
SELECT e.id, e.unit_id, e.created_at, v.visit_id AS next_visit_id, v.created_at AS booked_at,
       epoch_us(v.created_at - e.created_at) / 3600e6 AS hours_to_booking
FROM noslot_event e JOIN unit u ON u.unit_id = e.unit_id JOIN site s ON s.site_id = u.site_id
LEFT JOIN LATERAL (SELECT visit_id, created_at FROM visit WHERE unit_id = e.unit_id AND created_at >= e.created_at
                   ORDER BY created_at, visit_id LIMIT 1) v ON true
WHERE NOT s.is_test AND s.status = 'ACTIVE'
"""
