"""Product-event KPIs: unique users per step, signup funnel, page-load
latency, login rate and slot seekers.

Distinct-user counts are two-phase: rows are reduced to distinct
(period, user) pairs with per-step flags by a partial aggregate, then counted.
A monitoring client that sends a tenth of all rows therefore collapses
map-side before any shuffle. Event ids repeated by at-least-once delivery are
counted once wherever the KPI counts events.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.calendar import instant, month_key, utc_day, week_key
from hearth.functions.jsonprops import parse_properties
from hearth.functions.numeric import number_or_null, pct, round_half_even
from hearth.operators.quantiles import approx_percentiles, exact_percentiles
from hearth.sources.catalog import Catalog, open_catalog


def events(cat: Catalog, start: Column | None = None, end: Column | None = None) -> DataFrame:
    """Product events from ``start`` to ``end`` with the known properties (struct column ``p``).

    A catalog with the table ``typed_event`` (:func:`hearth.streaming.events.with_event_table`)
    serves them from there: no JSON is parsed, and only the folders of the wanted days are read.
    """
    typed = cat.has("typed_event")
    pe = cat.table("typed_event" if typed else "product_event")
    for bound, compare in ((start, Column.__ge__), (end, Column.__le__)):
        if bound is not None:
            pe = pe.filter(compare(F.col("ts"), bound))
            if typed:
                pe = pe.filter(compare(F.col("event_date"), utc_day(bound)))
    if typed:
        p = F.struct("scope", "label", F.col("is_test").alias("isTest"), F.col("country").alias("$geoip_country_code"), "value")
        return pe.select("uuid", "event", "ts", "received_at", "distinct_id", p.alias("p"))
    return pe.select("uuid", "event", "ts", "received_at", "distinct_id",
                     parse_properties(F.col("properties")).alias("p"))


def _ev():
    return F.col("event")


def _scope():
    return F.col("p.scope")


def _label():
    return F.col("p.label")

# --- review step ------------------------------------------------------------

REVIEW_STEP_SCOPE = "subscription-review-before-booking"


def review_step_monthly_users(spark: SparkSession, source: Catalog | str, date_from: str | None = None,
                              date_to: str | None = None) -> DataFrame:
    """Monthly distinct users who viewed the review-before-booking step."""
    bounds = [None if date is None else F.lit(instant(date)) for date in (date_from, date_to)]
    rows = events(open_catalog(spark, source), *bounds).filter((_ev() == "view") & (_scope() == REVIEW_STEP_SCOPE))
    pairs = rows.select(month_key("ts").alias("month"), "distinct_id").distinct()
    return pairs.groupBy("month").agg(F.count("*").alias("unique_users"))


REVIEW_STEP_MONTHLY_USERS_SQL = """
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, count(DISTINCT distinct_id) AS unique_users
FROM product_event WHERE event = 'view' AND properties::JSON ->> 'scope' = 'subscription-review-before-booking'
GROUP BY 1
"""

# --- signup funnel ----------------------------------------------------------

FUNNEL_EVENTS = ("view", "register-init", "click")
# (order, display name, column) of the eight signup steps.
SIGNUP_STEPS = (
    (1, "View Bedrooms", "view_bedrooms"),
    (2, "View Bathrooms", "view_bathrooms"),
    (3, "View Contact", "view_contact"),
    (4, "View Building", "view_building"),
    (5, "Become Lead", "become_lead"),
    (6, "Choose Service", "choose_service"),
    (7, "Review Booking", "review_booking"),
    (8, "Register Success", "register_success"),
)


def step_conditions() -> dict[str, Column]:
    """Per step, the row condition; steps are independent, not a sequence."""
    view = _ev() == "view"
    return {
        "view_bedrooms": view & (_scope() == "register-how-many-bedrooms") & (F.col("p.$geoip_country_code") == "US"),
        "view_bathrooms": view & (_scope() == "register-how-many-bathrooms"),
        "view_contact": view & (_scope() == "register-contact-details"),
        "view_building": view & (_scope() == "register-building-details"),
        "become_lead": (_ev() == "register-init") & ~F.col("p.isTest").eqNullSafe("true"),
        "choose_service": view & (_scope() == "subscription-choose-service"),
        "review_booking": view & (_scope() == REVIEW_STEP_SCOPE),
        "register_success": view & _scope().isin("register-success", "subscription-success"),
    }


def _user_steps(rows: DataFrame, keys: list) -> DataFrame:
    conds = step_conditions()
    return rows.groupBy(*keys, "distinct_id").agg(
        *[F.bool_or(F.coalesce(c, F.lit(False))).alias(n) for n, c in conds.items()])


def signup_funnel_monthly(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Monthly distinct users at each of the eight signup steps (one column per step)."""
    rows = events(open_catalog(spark, source)).filter(_ev().isin(*FUNNEL_EVENTS))
    users = _user_steps(rows.withColumn("month", month_key("ts")), ["month"])
    return users.groupBy("month").agg(*[F.count_if(n).alias(n) for _, _, n in SIGNUP_STEPS])


_STEP_SQL = """
    count(DISTINCT distinct_id) FILTER (WHERE event = 'view' AND p ->> 'scope' = 'register-how-many-bedrooms'
                                          AND p ->> '$."$geoip_country_code"' = 'US') AS view_bedrooms,
    count(DISTINCT distinct_id) FILTER (WHERE event = 'view' AND p ->> 'scope' = 'register-how-many-bathrooms') AS view_bathrooms,
    count(DISTINCT distinct_id) FILTER (WHERE event = 'view' AND p ->> 'scope' = 'register-contact-details') AS view_contact,
    count(DISTINCT distinct_id) FILTER (WHERE event = 'view' AND p ->> 'scope' = 'register-building-details') AS view_building,
    count(DISTINCT distinct_id) FILTER (WHERE event = 'register-init' AND (p ->> 'isTest') IS DISTINCT FROM 'true') AS become_lead,
    count(DISTINCT distinct_id) FILTER (WHERE event = 'view' AND p ->> 'scope' = 'subscription-choose-service') AS choose_service,
    count(DISTINCT distinct_id) FILTER (WHERE event = 'view' AND p ->> 'scope' = 'subscription-review-before-booking') AS review_booking,
    count(DISTINCT distinct_id) FILTER (WHERE event = 'view' AND p ->> 'scope' IN ('register-success','subscription-success')) AS register_success
"""

SIGNUP_FUNNEL_MONTHLY_SQL = """
WITH e AS (SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS p FROM product_event
           WHERE event IN ('view','register-init','click'))
SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month,""" + _STEP_SQL + """
FROM e GROUP BY 1
"""


def signup_funnel_monthly_approx(spark: SparkSession, source: Catalog | str, sketch_bits: int = 14) -> DataFrame:
    """Monthly users per signup step from theta sketches, exact up to ``2**sketch_bits`` users."""
    rows = events(open_catalog(spark, source)).filter(_ev().isin(*FUNNEL_EVENTS)).withColumn("month", month_key("ts"))
    return rows.groupBy("month").agg(*[
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(F.when(c, F.col("distinct_id")), sketch_bits)), F.lit(0))
        .cast("double").alias(n) for n, c in step_conditions().items()])


def signup_funnel_window(spark: SparkSession, source: Catalog | str, days: int = 30,
                         as_of: str | datetime | None = None) -> DataFrame:
    """Eight signup steps over [as_of - days, as_of]: users per step and percent of step one.

    Without ``as_of`` the window ends at the newest event time in the log.
    """
    cat = open_catalog(spark, source)
    end = F.lit(instant(as_of)) if as_of is not None else events(cat).select(F.max("ts")).scalar()
    start = end - F.make_dt_interval(F.lit(int(days)))
    rows = events(cat, start, end).filter(_ev().isin(*FUNNEL_EVENTS))
    totals = _user_steps(rows, []).agg(*[F.count_if(n).alias(n) for _, _, n in SIGNUP_STEPS])
    stacked = ", ".join(f"{o}, '{name}', {col}" for o, name, col in SIGNUP_STEPS)
    long = totals.select(F.col("view_bedrooms").alias("_top"),
                         F.expr(f"stack({len(SIGNUP_STEPS)}, {stacked}) AS (step_order, step, count)"))
    top = F.when(F.col("_top") == 0, F.lit(1)).otherwise(F.col("_top"))
    return long.select(F.col("step_order").cast("int"), "step", F.col("count").cast("bigint"),
                       pct(F.col("count"), top, half_even=True).alias("pct_of_top"),
                       F.lit(int(days)).cast("int").alias("days"))


SIGNUP_FUNNEL_WINDOW_SQL = """
WITH e AS (SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS p FROM product_event
           WHERE event IN ('view','register-init','click')
             AND ts >= (SELECT max(ts) FROM product_event) - INTERVAL 30 DAY
             AND ts <= (SELECT max(ts) FROM product_event)),
t AS (SELECT""" + _STEP_SQL + """ FROM e),
l AS (UNPIVOT t ON view_bedrooms, view_bathrooms, view_contact, view_building, become_lead, choose_service,
                  review_booking, register_success INTO NAME col VALUE count)
SELECT CASE col WHEN 'view_bedrooms' THEN 1 WHEN 'view_bathrooms' THEN 2 WHEN 'view_contact' THEN 3
                WHEN 'view_building' THEN 4 WHEN 'become_lead' THEN 5 WHEN 'choose_service' THEN 6
                WHEN 'review_booking' THEN 7 ELSE 8 END AS step_order,
       CASE col WHEN 'view_bedrooms' THEN 'View Bedrooms' WHEN 'view_bathrooms' THEN 'View Bathrooms'
                WHEN 'view_contact' THEN 'View Contact' WHEN 'view_building' THEN 'View Building'
                WHEN 'become_lead' THEN 'Become Lead' WHEN 'choose_service' THEN 'Choose Service'
                WHEN 'review_booking' THEN 'Review Booking' ELSE 'Register Success' END AS step,
       count,
       round_even(100.0::DOUBLE * count / (SELECT CASE WHEN view_bedrooms = 0 THEN 1 ELSE view_bedrooms END FROM t), 1)
         AS pct_of_top,
       30 AS days
FROM l
"""

def signup_dropout(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Clients of each month that went through the signup steps in order, and the median hours from step to step.

    A client reaches a step at its first event of that step since it reached the step before.
    The month is that of the first step.
    """
    steps = F.filter(F.array(*[F.when(step_conditions()[column], F.lit(n)) for n, _, column in SIGNUP_STEPS]), lambda n: n.isNotNull())
    rows = events(open_catalog(spark, source)).filter(_ev().isin(*FUNNEL_EVENTS)) \
        .select("distinct_id", "ts", F.explode(steps).alias("step_order")).distinct()
    client = Window.partitionBy("distinct_id")
    for n, _, column in SIGNUP_STEPS:
        since = F.lit(True) if n == 1 else F.col("ts") >= F.col(SIGNUP_STEPS[n - 2][2])
        rows = rows.withColumn(column, F.min(F.when((F.col("step_order") == n) & since, F.col("ts"))).over(client))
    reached = rows.groupBy("distinct_id").agg(*[F.first(column).alias(column) for *_, column in SIGNUP_STEPS]).where("view_bedrooms IS NOT NULL")
    places = [F.struct(F.lit(n).alias("step_order"), F.lit(name).alias("step"), F.col(column).alias("at"),
                       (F.col(SIGNUP_STEPS[n - 2][2]) if n > 1 else F.lit(None).cast("timestamp")).alias("before")) for n, name, column in SIGNUP_STEPS]
    steps = reached.select(month_key("view_bedrooms").alias("month"), F.explode(F.array(*places)).alias("s")).select("month", "s.*")

    users = steps.groupBy("month", "step_order", "step").agg(F.count("at").alias("users"))
    first = users.where("step_order = 1").select("month", F.col("users").alias("first"))
    hours = steps.where("at IS NOT NULL AND before IS NOT NULL") \
        .withColumn("hours", (F.unix_micros("at") - F.unix_micros("before")) / 3_600_000_000)
    median = exact_percentiles(hours, ["month", "step_order"], "hours", [0.5], ["median_hours"]).drop("_n")
    return users.join(first, "month").join(median, ["month", "step_order"], "left") \
        .select("month", "step_order", "step", "users", (100.0 * F.col("users") / F.col("first")).alias("pct_of_first"), "median_hours")


# --- page load --------------------------------------------------------------

LOAD_FRACTIONS = (0.25, 0.5, 0.75, 0.95)
BAND_FRACTIONS = (0.5, 0.75, 0.9, 0.95, 0.99)
MAX_LOAD_MS = 60000.0


def page_loads(cat: Catalog) -> DataFrame:
    """Earliest arrival of each performance event with v = load time in ms, kept when 0 < v < 60000."""
    v = F.coalesce(number_or_null(F.col("p.value").cast("string")), F.lit(0.0))
    first = (events(cat).filter(_ev() == "performance")
             .groupBy("uuid").agg(F.min(F.struct("received_at", "ts", v.alias("v"))).alias("first")))
    return first.select("first.ts", "first.v").filter((F.col("v") > 0) & (F.col("v") < MAX_LOAD_MS))


def _load_stats(loads: DataFrame, key: str, fractions, names, approx: bool) -> DataFrame:
    stats = loads.groupBy(key).agg(F.count("*").alias("count"), F.avg("v").alias("avg_ms"))
    if approx:
        q = approx_percentiles(loads, [key], "v", fractions, names)
    else:
        q = exact_percentiles(loads, [key], "v", fractions, names).drop("_n")
    return stats.join(q, key)


def page_load_daily_quantiles(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Daily mean and exact p25/p50/p75/p95 page-load times, whole ms half to even."""
    loads = page_loads(open_catalog(spark, source)).withColumn("date", utc_day("ts"))
    names = ["p25", "p50", "p75", "p95"]
    s = _load_stats(loads, "date", LOAD_FRACTIONS, names, False)
    return s.select("date", round_half_even(F.col("avg_ms")).alias("avg_ms"),
                    *[round_half_even(F.col(n)).alias(n) for n in names], "count")


_LOADS_SQL = """
WITH e AS (SELECT DISTINCT ON (uuid) uuid, ts,
                  coalesce(TRY_CAST(CASE WHEN json_valid(properties) THEN properties::JSON ->> 'value' END AS DOUBLE), 0)
                    AS v
           FROM product_event WHERE event = 'performance' ORDER BY uuid, received_at, ts, v),
l AS (SELECT * FROM e WHERE v > 0 AND v < 60000)
"""

def _percentile_sql(fraction: float, name: str) -> str:
    """Interpolated with whole-number weights, so that a value half-way between two whole numbers is exact."""
    at = f"(n - 1) * {round(fraction * 100)}"
    return f"round_even((v[{at} // 100 + 1] * (100 - {at} % 100) + v[least({at} // 100 + 2, n)] * ({at} % 100)) / 100, 0) AS {name}"


PAGE_LOAD_DAILY_QUANTILES_SQL = _LOADS_SQL + """,
d AS (SELECT (ts AT TIME ZONE 'UTC')::DATE AS date, avg(v) AS mean, count(*) AS n, list(v ORDER BY v) AS v FROM l GROUP BY 1)
SELECT date, round_even(mean, 0) AS avg_ms, """ + ", ".join(_percentile_sql(p, f"p{p * 100:.0f}") for p in LOAD_FRACTIONS) + """, n AS count
FROM d
"""


def page_load_daily_quantiles_approx(spark: SparkSession, source: Catalog | str,
                                     accuracy: int = 10000) -> DataFrame:
    """Daily page-load mean (exact) with sketch percentiles (rank error <= 1/accuracy)."""
    loads = page_loads(open_catalog(spark, source)).withColumn("date", utc_day("ts"))
    names = ["p25", "p50", "p75", "p95"]
    stats = loads.groupBy("date").agg(F.count("*").alias("count"), F.avg("v").alias("avg_ms"))
    q = approx_percentiles(loads, ["date"], "v", LOAD_FRACTIONS, names, accuracy)
    return stats.join(q, "date").select("date", round_half_even(F.col("avg_ms")).alias("avg_ms"),
                                        *names, "count")


def page_load_monthly_bands(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Monthly load count, mean, exact p50..p99 and counts in four latency bands."""
    loads = page_loads(open_catalog(spark, source)).withColumn("month", month_key("ts"))
    names = ["p50", "p75", "p90", "p95", "p99"]
    v = F.col("v")
    stats = loads.groupBy("month").agg(
        F.count("*").alias("event_count"), F.avg("v").alias("avg_ms"),
        F.count_if(v < 2000).alias("under_2s"), F.count_if((v >= 2000) & (v < 5000)).alias("btw_2_5s"),
        F.count_if((v >= 5000) & (v < 10000)).alias("btw_5_10s"), F.count_if(v >= 10000).alias("over_10s"))
    q = exact_percentiles(loads, ["month"], "v", BAND_FRACTIONS, names).drop("_n")
    return stats.join(q, "month").select(
        "month", "event_count", round_half_even(F.col("avg_ms")).alias("avg_ms"),
        *[round_half_even(F.col(n)).alias(n) for n in names], "under_2s", "btw_2_5s", "btw_5_10s", "over_10s")


PAGE_LOAD_MONTHLY_BANDS_SQL = _LOADS_SQL + """,
m AS (SELECT strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month, avg(v) AS mean, count(*) AS n, list(v ORDER BY v) AS v FROM l GROUP BY 1)
SELECT month, n AS event_count, round_even(mean, 0) AS avg_ms, """ + ", ".join(_percentile_sql(p, f"p{p * 100:.0f}") for p in BAND_FRACTIONS) + """,
       len(list_filter(v, lambda x: x < 2000)) AS under_2s, len(list_filter(v, lambda x: x >= 2000 AND x < 5000)) AS btw_2_5s,
       len(list_filter(v, lambda x: x >= 5000 AND x < 10000)) AS btw_5_10s, len(list_filter(v, lambda x: x >= 10000)) AS over_10s
FROM m
"""

# --- login rate -------------------------------------------------------------

LOGIN_EVENTS = ("$pageview", "customer-init")


def _login_rate(cat: Catalog, period: Column, names: tuple[str, str, str, str]) -> DataFrame:
    rows = events(cat).filter(_ev().isin(*LOGIN_EVENTS))
    per_user = rows.groupBy(period.alias("period"), "distinct_id").agg(
        F.bool_or(_ev() == "customer-init").alias("logged_in"))
    agg = per_user.groupBy("period").agg(F.count("*").alias("users"), F.count_if("logged_in").alias("logged"))
    key, users, logged, rate = names
    return agg.select(F.col("period").alias(key), F.col("users").alias(users), F.col("logged").alias(logged),
                      pct(F.col("logged"), F.col("users"), half_even=True).alias(rate))


def login_rate_daily(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Daily distinct users seen and the share of them with a login event."""
    return _login_rate(open_catalog(spark, source), utc_day("ts"),
                       ("date", "users", "logged_in_users", "login_rate_pct"))


def login_rate_monthly(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Monthly distinct users seen (user-months) and the share with a login event."""
    return _login_rate(open_catalog(spark, source), month_key("ts"),
                       ("month", "sessions", "login_completed", "login_rate_pct"))


_LOGIN_SQL = """
SELECT {period} AS {key}, count(DISTINCT distinct_id) AS {users},
       count(DISTINCT distinct_id) FILTER (WHERE event = 'customer-init') AS {logged},
       round_even(100.0::DOUBLE * count(DISTINCT distinct_id) FILTER (WHERE event = 'customer-init')
                  / count(DISTINCT distinct_id), 1) AS login_rate_pct
FROM product_event WHERE event IN ('$pageview', 'customer-init') GROUP BY 1
"""
LOGIN_RATE_DAILY_SQL = _LOGIN_SQL.format(period="(ts AT TIME ZONE 'UTC')::DATE", key="date", users="users",
                                         logged="logged_in_users")
LOGIN_RATE_MONTHLY_SQL = _LOGIN_SQL.format(period="strftime(ts AT TIME ZONE 'UTC', '%Y-%m')", key="month",
                                           users="sessions", logged="login_completed")

# --- slot seekers -----------------------------------------------------------

ONE_TIME_SCOPE = "one-time-calendar"
# Click labels that start a subscription booking (exact text).
PLAN_LABELS = ("Proceed with Standard plan", "Proceed with Custom plan", "Proceed with Daily plan")


def seeking_rows(cat: Catalog) -> DataFrame:
    """Slot-seeking events with kind 'onetime' or 'sub', the earliest arrival of each event id."""
    onetime = (_ev() == "view") & (_scope() == ONE_TIME_SCOPE)
    sub = (_ev() == "click") & _label().isin(*PLAN_LABELS)
    kind = F.when(onetime, F.lit("onetime")).otherwise(F.lit("sub"))
    return (events(cat).filter(_ev().isin("view", "click")).filter(onetime | sub)
            .groupBy("uuid").agg(F.min(F.struct("received_at", "ts", "distinct_id", kind.alias("kind"))).alias("first"))
            .select("first.ts", "first.distinct_id", "first.kind"))


SEEKER_COLUMNS = ("onetime_users", "sub_users", "onetime_incidents", "sub_incidents", "onetime_user_days",
                  "sub_user_days")


def _seekers(cat: Catalog, period: Column) -> DataFrame:
    """Users, attempts and user-days of each period, from one scan: counted by user and day, then by user."""
    days = seeking_rows(cat).groupBy(period.alias("period"), "distinct_id", "kind", utc_day("ts").alias("day")) \
        .agg(F.count("*").alias("attempts"))
    users = days.groupBy("period", "distinct_id", "kind").agg(F.sum("attempts").alias("incidents"), F.count("*").alias("user_days")) \
        .withColumn("users", F.lit(1))
    return users.groupBy("period").agg(*[
        F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(measure))), F.lit(0)).cast("bigint").alias(f"{kind}_{measure}")
        for measure in ("users", "incidents", "user_days") for kind in ("onetime", "sub")])


def slot_seekers_monthly(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Monthly users, attempts and user-days seeking a one-time or subscription slot."""
    s = _seekers(open_catalog(spark, source), month_key("ts"))
    return s.select(F.col("period").alias("month"), *SEEKER_COLUMNS)


def slot_seekers_all_time(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """One row: all-time users, attempts and user-days of slot seekers (zeros when none)."""
    totals = _seekers(open_catalog(spark, source), F.lit("all"))
    return totals.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in SEEKER_COLUMNS])


_SEEKERS_SQL = """
WITH e AS (SELECT DISTINCT ON (uuid) uuid, ts, distinct_id,
                  CASE WHEN event = 'view' THEN 'onetime' ELSE 'sub' END AS kind
           FROM (SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS p FROM product_event)
           WHERE (event = 'view' AND p ->> 'scope' = 'one-time-calendar')
              OR (event = 'click' AND p ->> 'label' IN ('Proceed with Standard plan', 'Proceed with Custom plan',
                                                        'Proceed with Daily plan'))
           ORDER BY uuid, received_at, ts, distinct_id)
SELECT {select}
       count(DISTINCT distinct_id) FILTER (WHERE kind = 'onetime') AS onetime_users,
       count(DISTINCT distinct_id) FILTER (WHERE kind = 'sub') AS sub_users,
       count(DISTINCT uuid) FILTER (WHERE kind = 'onetime') AS onetime_incidents,
       count(DISTINCT uuid) FILTER (WHERE kind = 'sub') AS sub_incidents,
       count(DISTINCT (distinct_id, (ts AT TIME ZONE 'UTC')::DATE)) FILTER (WHERE kind = 'onetime') AS onetime_user_days,
       count(DISTINCT (distinct_id, (ts AT TIME ZONE 'UTC')::DATE)) FILTER (WHERE kind = 'sub') AS sub_user_days
FROM e {group}
"""
SLOT_SEEKERS_MONTHLY_SQL = _SEEKERS_SQL.format(select="strftime(ts AT TIME ZONE 'UTC', '%Y-%m') AS month,",
                                               group="GROUP BY 1")
SLOT_SEEKERS_ALL_TIME_SQL = _SEEKERS_SQL.format(select="", group="")


def slot_seekers_weekly(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Per Monday week: slot-seeking attempts by kind (uuid counted once)."""
    return seeking_rows(open_catalog(spark, source)).groupBy(week_key("ts").alias("week")).agg(
        F.count_if(F.col("kind") == "onetime").alias("onetime_incidents"), F.count_if(F.col("kind") == "sub").alias("sub_incidents"))


SLOT_SEEKERS_WEEKLY_SQL = """
WITH e AS (SELECT DISTINCT ON (uuid) uuid, ts, CASE WHEN event = 'view' THEN 'onetime' ELSE 'sub' END AS kind
           FROM (SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS p FROM product_event)
           WHERE (event = 'view' AND p ->> 'scope' = 'one-time-calendar')
              OR (event = 'click' AND p ->> 'label' IN ('Proceed with Standard plan', 'Proceed with Custom plan',
                                                        'Proceed with Daily plan'))
           ORDER BY uuid, received_at, ts, distinct_id)
SELECT strftime(date_trunc('week', ts AT TIME ZONE 'UTC'), '%Y-%m-%d') AS week,
       count(DISTINCT uuid) FILTER (WHERE kind = 'onetime') AS onetime_incidents,
       count(DISTINCT uuid) FILTER (WHERE kind = 'sub') AS sub_incidents
FROM e GROUP BY 1
"""
