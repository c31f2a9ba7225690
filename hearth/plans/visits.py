"""Visit KPIs: status totals, monthly series, chores, duration, booking source.

Plan shape shared by every KPI here: visits are filtered (status, visit-date
range), aggregated to the (unit_id, output keys) grain with map-side partial
aggregation, joined to the live-unit dimension (project, neighbourhood, unit
status, currency filters), then aggregated to the output keys. Aggregating
before the join keeps a unit that owns a large share of visits from turning
into one oversized join task, and currency conversion is applied per unit to
the partial sums (it is linear).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.calendar import month_key
from hearth.functions.filters import FilterSpec, as_spec
from hearth.functions.money import usd
from hearth.functions.numeric import pct, ratio, round_half_up, rows_print
from hearth.plans.dims import DONE_STATUSES, VISIT_STATUSES, live_units, visits_in_scope
from hearth.sources.catalog import Catalog, open_catalog

def _done():
    return F.col("status").isin(*DONE_STATUSES)


def _zero(col):
    return F.coalesce(col, F.lit(0)).cast("bigint")


# --- status totals ----------------------------------------------------------

def visit_summary(spark: SparkSession, source: Catalog | str,
                  filters: FilterSpec | None = None) -> DataFrame:
    """One row: visits by status and net USD revenue of finished/completed visits."""
    cat = open_catalog(spark, source)
    per_unit = (visits_in_scope(cat, filters).groupBy("unit_id").agg(
        F.count_if(_done()).alias("fc"),
        F.count_if(F.col("status") == "FINISHED").alias("fin"),
        F.count_if(F.col("status") == "COMPLETED").alias("comp"),
        F.count_if(F.col("status") == "PENDING").alias("pend"),
        F.count_if(F.col("status") == "CANCELLED").alias("canc"),
        F.sum(F.when(_done(), F.col("final_price"))).alias("price")))
    joined = per_unit.join(live_units(cat, filters), "unit_id")
    return joined.agg(
        _zero(F.sum("fc")).alias("finished_completed"),
        _zero(F.sum("fin")).alias("finished"),
        _zero(F.sum("comp")).alias("completed"),
        _zero(F.sum("pend")).alias("pending"),
        _zero(F.sum("canc")).alias("cancelled"),
        round_half_up(F.sum(usd(F.col("price"), F.col("currency"))), 2).alias("net_revenue"))


VISIT_SUMMARY_SQL = """
WITH lu AS (SELECT u.unit_id, s.currency FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE')
SELECT count(*) FILTER (WHERE v.status IN ('FINISHED','COMPLETED')) AS finished_completed,
       count(*) FILTER (WHERE v.status = 'FINISHED') AS finished,
       count(*) FILTER (WHERE v.status = 'COMPLETED') AS completed,
       count(*) FILTER (WHERE v.status = 'PENDING') AS pending,
       count(*) FILTER (WHERE v.status = 'CANCELLED') AS cancelled,
       round(sum(CASE WHEN v.status IN ('FINISHED','COMPLETED') THEN
             CASE lu.currency WHEN 'ILS' THEN v.final_price / 3.65
                              WHEN 'GBP' THEN v.final_price * 1.27 ELSE v.final_price END END), 2)
         AS net_revenue
FROM visit v JOIN lu ON v.unit_id = lu.unit_id
WHERE v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED')
"""


def unit_visit_months(cat: Catalog, filters: FilterSpec | None = None) -> DataFrame:
    """Visits of each unit and month: counts by status, prices and minutes of finished or completed ones, and ``rows``,
    which changes with any of the visits."""
    s, timed = F.col("status"), _done() & (F.col("net_duration") > 0)
    return (visits_in_scope(cat, filters).groupBy("unit_id", month_key("visit_date").alias("visit_month")).agg(
        F.count_if(_done()).alias("fc"), F.count_if(s == "FINISHED").alias("fin"), F.count_if(s == "COMPLETED").alias("comp"),
        F.count_if(s == "PENDING").alias("pend"), F.count_if(s == "CANCELLED").alias("canc"),
        F.sum(F.when(_done(), F.col("final_price"))).alias("price"),
        F.sum(F.when(timed, F.col("net_duration") * 60.0)).alias("mins"), F.count_if(timed).alias("timed"),
        rows_print("visit_id", "status", "final_price", "net_duration").alias("rows")))


def visit_monthly(spark: SparkSession, source: Catalog | str,
                  filters: FilterSpec | None = None) -> DataFrame:
    """Per visit month: counts, completion percentage, mean duration in minutes."""
    cat = open_catalog(spark, source)
    per_unit = unit_visit_months(cat, filters)
    joined = per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")
    out = joined.groupBy("visit_month").agg(
        F.sum("fc").alias("finished_completed"), F.sum("pend").alias("pending"),
        F.sum("canc").alias("cancelled"), F.sum("mins").alias("mins"), F.sum("timed").alias("timed"))
    return out.select(
        "visit_month", "finished_completed", "pending", "cancelled",
        pct(F.col("finished_completed"), F.col("finished_completed") + F.col("cancelled")).alias("finished_pct"),
        round_half_up(ratio(F.col("mins"), F.col("timed")), 0).alias("avg_duration_mins"))


VISIT_MONTHLY_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE'),
v AS (SELECT v.*, strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month
      FROM visit v JOIN lu ON v.unit_id = lu.unit_id
      WHERE v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED'))
SELECT visit_month,
       count(*) FILTER (WHERE status IN ('FINISHED','COMPLETED')) AS finished_completed,
       count(*) FILTER (WHERE status = 'PENDING') AS pending,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       round(100.0::DOUBLE * count(*) FILTER (WHERE status IN ('FINISHED','COMPLETED'))
             / nullif(count(*) FILTER (WHERE status IN ('FINISHED','COMPLETED','CANCELLED')), 0), 1)
         AS finished_pct,
       round(avg(net_duration * 60.0::DOUBLE) FILTER (WHERE status IN ('FINISHED','COMPLETED')
                                                 AND net_duration > 0)) AS avg_duration_mins
FROM v GROUP BY visit_month
"""


# --- chores -----------------------------------------------------------------

def _tasks_per_visit(cat: Catalog, catalogued_only: bool) -> DataFrame:
    tasks = cat.table("visit_task").filter(F.col("entity_type") == "task")
    if catalogued_only:
        tasks = tasks.filter(F.col("title").isNotNull())
    return tasks.groupBy("visit_id").agg(F.count("*").alias("tasks"), F.sum("price").alias("task_price"),
                                         rows_print("id", "price").alias("task_rows"))


def chores_summary(spark: SparkSession, source: Catalog | str, filters: FilterSpec | None = None,
                   statuses: tuple[str, ...] = VISIT_STATUSES) -> DataFrame:
    """One row: catalogued chores booked on in-scope visits and their catalogue price."""
    cat = open_catalog(spark, source)
    visits = visits_in_scope(cat, filters, tuple(statuses)).select("visit_id", "unit_id")
    per_unit = (_tasks_per_visit(cat, True).join(visits, "visit_id")
                .groupBy("unit_id").agg(F.sum("tasks").alias("tasks"), F.sum("task_price").alias("amount")))
    joined = per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")
    return joined.agg(_zero(F.sum("tasks")).alias("chore_count"),
                      round_half_up(F.sum("amount"), 2).alias("total_amount"))


CHORES_SUMMARY_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE')
SELECT count(*) AS chore_count, round(sum(t.price), 2) AS total_amount
FROM visit_task t JOIN visit v ON t.visit_id = v.visit_id JOIN lu ON v.unit_id = lu.unit_id
WHERE t.entity_type = 'task' AND t.title IS NOT NULL
  AND v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED')
"""


def unit_chore_months(cat: Catalog, filters: FilterSpec | None = None) -> DataFrame:
    """Visits and tasks of each unit and month, and ``rows``, which changes with any of them.

    A visit with k tasks weighs max(k, 1) in price averages.
    """
    visits = visits_in_scope(cat, filters).select("visit_id", "unit_id", "visit_date", "status", "final_price")
    pairs = (visits.join(_tasks_per_visit(cat, False), "visit_id", "left")
             .withColumn("tasks", F.coalesce(F.col("tasks"), F.lit(0)))
             .withColumn("weight", F.greatest(F.col("tasks"), F.lit(1))))
    return pairs.groupBy("unit_id", month_key("visit_date").alias("visit_month")).agg(
        F.sum("tasks").alias("tasks"), F.count("*").alias("visits"),
        F.sum(F.col("final_price") * F.col("weight")).alias("wprice"),
        F.sum(F.when(F.col("final_price").isNotNull(), F.col("weight"))).alias("wcount"),
        F.sum("task_price").alias("amount"), rows_print("visit_id", "status", "final_price", "task_rows").alias("rows"))


def chores_monthly(spark: SparkSession, source: Catalog | str,
                   filters: FilterSpec | None = None) -> DataFrame:
    """Per visit month: tasks per visit and the task-weighted mean USD visit price."""
    cat = open_catalog(spark, source)
    per_unit = unit_chore_months(cat, filters)
    joined = per_unit.join(live_units(cat, filters).select("unit_id", "currency"), "unit_id")
    out = joined.groupBy("visit_month").agg(
        F.sum("tasks").alias("tasks"), F.sum("visits").alias("visits"),
        F.sum(usd(F.col("wprice"), F.col("currency"))).alias("wprice"), F.sum("wcount").alias("wcount"))
    return out.select("visit_month",
                      round_half_up(ratio(F.col("tasks"), F.col("visits")), 2).alias("avg_tasks_per_visit"),
                      round_half_up(ratio(F.col("wprice"), F.col("wcount")), 2).alias("avg_visit_price"))


CHORES_MONTHLY_SQL = """
WITH lu AS (SELECT u.unit_id, s.currency FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE'),
pairs AS (
  SELECT v.visit_id, strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month, t.id AS task_id,
         CASE lu.currency WHEN 'ILS' THEN v.final_price / 3.65 WHEN 'GBP' THEN v.final_price * 1.27
              ELSE v.final_price END AS price_usd
  FROM visit v JOIN lu ON v.unit_id = lu.unit_id
  LEFT JOIN visit_task t ON t.visit_id = v.visit_id AND t.entity_type = 'task'
  WHERE v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED'))
SELECT visit_month,
       round(count(task_id)::DOUBLE / nullif(count(DISTINCT visit_id), 0), 2) AS avg_tasks_per_visit,
       round(avg(price_usd)::DECIMAL(38, 9), 2)::DOUBLE AS avg_visit_price
FROM pairs GROUP BY visit_month
"""


def visit_duration_histogram(spark: SparkSession, source: Catalog | str,
                             filters: FilterSpec | None = None) -> DataFrame:
    """Finished visits by duration in 30-minute bands, 360+ minutes as the last band."""
    cat = open_catalog(spark, source)
    bucket = F.least(F.floor(F.col("net_duration") * 60.0 / 30.0) * 30, F.lit(360)).cast("int")
    per_unit = (visits_in_scope(cat, filters, DONE_STATUSES).filter(F.col("net_duration") > 0)
                .groupBy("unit_id", bucket.alias("bucket_min")).agg(F.count("*").alias("n")))
    out = (per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")
           .groupBy("bucket_min").agg(F.sum("n").alias("count")))
    label = F.when(F.col("bucket_min") >= 360, F.lit("360+ min")).otherwise(
        F.format_string("%d-%d min", F.col("bucket_min"), F.col("bucket_min") + 30))
    return out.select(label.alias("label"), "bucket_min", "count")


VISIT_DURATION_HISTOGRAM_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE'),
b AS (SELECT least(floor(v.net_duration * 60 / 30) * 30, 360)::INTEGER AS bucket_min
      FROM visit v JOIN lu ON v.unit_id = lu.unit_id
      WHERE v.status IN ('FINISHED','COMPLETED') AND v.net_duration > 0)
SELECT CASE WHEN bucket_min >= 360 THEN '360+ min'
            ELSE bucket_min::VARCHAR || '-' || (bucket_min + 30)::VARCHAR || ' min' END AS label,
       bucket_min, count(*) AS count
FROM b GROUP BY bucket_min
"""


def task_counts_by_title(spark: SparkSession, source: Catalog | str,
                         filters: FilterSpec | None = None) -> DataFrame:
    """Catalogued task rows on finished or completed visits, per title (all titles)."""
    cat = open_catalog(spark, source)
    tasks = (cat.table("visit_task").filter((F.col("entity_type") == "task") & F.col("title").isNotNull())
             .groupBy("visit_id", "title").agg(F.count("*").alias("n")))
    visits = visits_in_scope(cat, filters, DONE_STATUSES).select("visit_id", "unit_id")
    per_unit = tasks.join(visits, "visit_id").groupBy("unit_id", "title").agg(F.sum("n").alias("n"))
    return (per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")
            .groupBy(F.col("title").alias("task_name")).agg(F.sum("n").alias("count")))


def task_distribution_top30(spark: SparkSession, source: Catalog | str,
                            filters: FilterSpec | None = None, top: int = 30) -> DataFrame:
    """The ``top`` most booked chore titles (ties at the cut broken by title)."""
    counts = task_counts_by_title(spark, source, filters)
    return counts.orderBy(F.desc("count"), F.asc("task_name")).limit(top)


TASK_DISTRIBUTION_TOP30_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE')
SELECT t.title AS task_name, count(*) AS count
FROM visit_task t JOIN visit v ON t.visit_id = v.visit_id JOIN lu ON v.unit_id = lu.unit_id
WHERE t.entity_type = 'task' AND t.title IS NOT NULL AND v.status IN ('FINISHED','COMPLETED')
GROUP BY t.title ORDER BY count DESC, task_name LIMIT 30
"""


def chore_associations(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Pairs of chores booked on the same finished or completed visit, in both directions.

    ``confidence`` is the share of visits with ``chore`` that also have ``other_chore``;
    ``lift`` compares it with the share among all visits. Visits with the same set of
    chores are counted together before any pair is formed.
    """
    cat = open_catalog(spark, source)
    sets = (cat.table("visit_task").filter((F.col("entity_type") == "task") & F.col("title").isNotNull())
            .groupBy("visit_id").agg(F.sort_array(F.collect_set("title")).alias("chores")))
    visits = visits_in_scope(cat, None, DONE_STATUSES).select("visit_id", "unit_id")
    per_unit = sets.join(visits, "visit_id").groupBy("unit_id", "chores").agg(F.count("*").alias("n"))
    baskets = (per_unit.join(live_units(cat).select("unit_id"), "unit_id")
               .groupBy("chores").agg(F.sum("n").alias("n")))
    pairs = (baskets.select("chores", "n", F.explode("chores").alias("chore"))
             .select("chore", F.explode("chores").alias("other_chore"), "n")
             .groupBy("chore", "other_chore").agg(F.sum("n").alias("together")))
    single = pairs.filter("chore = other_chore")  # a chore meets itself on each of its visits
    total = baskets.agg(F.sum("n")).scalar().cast("double")
    return (pairs.filter("chore != other_chore")
            .join(single.select("chore", F.col("together").alias("n_chore")), "chore")
            .join(single.select("other_chore", F.col("together").alias("n_other")), "other_chore")
            .select("chore", "other_chore", F.col("together").alias("visits_together"),
                    (F.col("together") / F.col("n_chore")).alias("confidence"),
                    (F.col("together") * total / (F.col("n_chore").cast("double") * F.col("n_other"))).alias("lift")))


CHORE_ASSOCIATIONS_SQL = """
WITH b AS (SELECT DISTINCT t.visit_id, t.title
           FROM visit_task t JOIN visit v ON t.visit_id = v.visit_id JOIN unit u ON v.unit_id = u.unit_id
                JOIN site s ON u.site_id = s.site_id
           WHERE NOT s.is_test AND s.status = 'ACTIVE' AND t.entity_type = 'task' AND t.title IS NOT NULL
                 AND v.status IN ('FINISHED','COMPLETED')),
c AS (SELECT title, count(*) AS n FROM b GROUP BY title)
SELECT x.title AS chore, y.title AS other_chore, count(*) AS visits_together, count(*) / any_value(cx.n) AS confidence,
       count(*) / any_value(cx.n) / (any_value(cy.n) / (SELECT count(DISTINCT visit_id) FROM b)) AS lift
FROM b x JOIN b y ON x.visit_id = y.visit_id AND x.title != y.title
     JOIN c cx ON x.title = cx.title JOIN c cy ON y.title = cy.title
GROUP BY x.title, y.title
"""


# --- booking source ---------------------------------------------------------

def member_pairs(cat: Catalog) -> DataFrame:
    """Distinct (unit_id, account_id) links; repeated member rows collapse."""
    return (cat.table("member_account").select("unit_id", "account_id").distinct()
            .withColumn("is_member", F.lit(True)))


def _booking_source_counts(cat: Catalog, filters: FilterSpec | None, by_month: bool) -> DataFrame:
    keys = ["unit_id", "changed_by_account"] + (["visit_month"] if by_month else [])
    visits = visits_in_scope(cat, filters, DONE_STATUSES)
    if by_month:
        visits = visits.withColumn("visit_month", month_key("visit_date"))
    per_actor = visits.groupBy(*keys).agg(F.count("*").alias("n"))
    members = member_pairs(cat).withColumnRenamed("account_id", "changed_by_account")
    flagged = (per_actor.join(members, ["unit_id", "changed_by_account"], "left")
               .withColumn("booked_by", F.when(F.col("changed_by_account").isNull() | F.col("is_member"),
                                               F.lit("App")).otherwise(F.lit("Admin"))))
    return flagged.join(live_units(cat, filters).select("unit_id"), "unit_id")


def bookings_by_source(spark: SparkSession, source: Catalog | str,
                       filters: FilterSpec | None = None) -> DataFrame:
    """Finished visits booked in the app (household or no actor) versus by staff."""
    cat = open_catalog(spark, source)
    return (_booking_source_counts(cat, filters, False)
            .groupBy("booked_by").agg(F.sum("n").alias("count")))


BOOKINGS_BY_SOURCE_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE'),
b AS (SELECT CASE WHEN v.changed_by_account IS NULL OR EXISTS (
                 SELECT 1 FROM member_account m WHERE m.account_id = v.changed_by_account
                   AND m.unit_id = v.unit_id) THEN 'App' ELSE 'Admin' END AS booked_by,
             strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month
      FROM visit v JOIN lu ON v.unit_id = lu.unit_id
      WHERE v.status IN ('FINISHED','COMPLETED'))
SELECT booked_by, count(*) AS count FROM b GROUP BY booked_by
"""


def bookings_by_source_monthly(spark: SparkSession, source: Catalog | str,
                               filters: FilterSpec | None = None) -> DataFrame:
    cat = open_catalog(spark, source)
    return (_booking_source_counts(cat, filters, True).groupBy("visit_month").agg(
        _zero(F.sum(F.when(F.col("booked_by") == "App", F.col("n")))).alias("app_booked"),
        _zero(F.sum(F.when(F.col("booked_by") == "Admin", F.col("n")))).alias("admin_booked")))


BOOKINGS_BY_SOURCE_MONTHLY_SQL = BOOKINGS_BY_SOURCE_SQL.replace(
    "SELECT booked_by, count(*) AS count FROM b GROUP BY booked_by",
    "SELECT visit_month, count(*) FILTER (WHERE booked_by = 'App') AS app_booked,\n"
    "       count(*) FILTER (WHERE booked_by = 'Admin') AS admin_booked FROM b GROUP BY visit_month")


# --- last-minute deals ------------------------------------------------------

LAST_MINUTE_ORIGIN = "LAST_MINUTE_DEALS_CAROUSEL"


def _user_type(status):
    return (F.when(status == "RECURRING_SUBSCRIPTION", F.lit("Subscribers"))
            .when(status == "ON_DEMAND_SUBSCRIPTION", F.lit("On Demand"))
            .otherwise(F.lit("Free / Other")))


def last_minute_by_user_type(spark: SparkSession, source: Catalog | str,
                             filters: FilterSpec | None = None,
                             statuses: tuple[str, ...] = VISIT_STATUSES) -> DataFrame:
    """Carousel purchases by buyer type: status stored on the latest purchase, else the unit's."""
    from hearth.operators.dedupe import latest_per_key

    cat = open_catalog(spark, source)
    upsells = cat.table("upsell").filter(F.col("origin") == LAST_MINUTE_ORIGIN)
    latest = latest_per_key(upsells, ["visit_id"], ["unit_status"],
                            [F.col("created_at").isNull(), F.col("created_at"), F.col("id")])
    visits = visits_in_scope(cat, filters, tuple(statuses)).select("visit_id", "unit_id")
    per_unit = (latest.join(visits, "visit_id").groupBy("unit_id", "unit_status")
                .agg(F.count("*").alias("n")).withColumnRenamed("unit_status", "bought_status"))
    joined = per_unit.join(live_units(cat, filters).select("unit_id", "unit_status"), "unit_id")
    return (joined.groupBy(_user_type(F.coalesce(F.col("bought_status"), F.col("unit_status"))).alias("user_type"))
            .agg(F.sum("n").alias("visit_count")))


LAST_MINUTE_BY_USER_TYPE_SQL = """
WITH lu AS (SELECT u.unit_id, u.status AS unit_status FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE'),
latest AS (SELECT DISTINCT ON (visit_id) visit_id, unit_status FROM upsell
           WHERE origin = 'LAST_MINUTE_DEALS_CAROUSEL'
           ORDER BY visit_id, created_at DESC NULLS FIRST, id DESC)
SELECT CASE coalesce(l.unit_status, lu.unit_status) WHEN 'RECURRING_SUBSCRIPTION' THEN 'Subscribers'
            WHEN 'ON_DEMAND_SUBSCRIPTION' THEN 'On Demand' ELSE 'Free / Other' END AS user_type,
       count(DISTINCT v.visit_id) AS visit_count
FROM latest l JOIN visit v ON v.visit_id = l.visit_id JOIN lu ON lu.unit_id = v.unit_id
WHERE v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED')
GROUP BY 1
"""


def last_minute_monthly(spark: SparkSession, source: Catalog | str, filters: FilterSpec | None = None,
                        statuses: tuple[str, ...] = VISIT_STATUSES) -> DataFrame:
    cat = open_catalog(spark, source)
    bought = cat.table("upsell").filter(F.col("origin") == LAST_MINUTE_ORIGIN).select("visit_id")
    visits = (visits_in_scope(cat, filters, tuple(statuses))
              .join(bought, "visit_id", "left_semi")
              .groupBy("unit_id", month_key("visit_date").alias("visit_month")).agg(F.count("*").alias("n")))
    return (visits.join(live_units(cat, filters).select("unit_id"), "unit_id")
            .groupBy("visit_month").agg(F.sum("n").alias("lmd_count")))


LAST_MINUTE_MONTHLY_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE')
SELECT strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month, count(DISTINCT v.visit_id) AS lmd_count
FROM visit v JOIN lu ON lu.unit_id = v.unit_id
WHERE v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED')
  AND v.visit_id IN (SELECT visit_id FROM upsell WHERE origin = 'LAST_MINUTE_DEALS_CAROUSEL')
GROUP BY 1
"""


# --- cancellations ----------------------------------------------------------

def cancellations(cat: Catalog, filters: FilterSpec | None = None) -> DataFrame:
    """Cancelled visits (non-null type, reschedules excluded, any visit status)."""
    from hearth.functions.text import RESCHEDULE_TYPES

    return (visits_in_scope(cat, filters, None)
            .filter(F.col("cancel_type").isNotNull() & ~F.col("cancel_type").isin(*RESCHEDULE_TYPES))
            .select("unit_id", "visit_date", "cancel_type", "cancel_comments", "final_price"))


def cancellations_by_category_source(spark: SparkSession, source: Catalog | str,
                                     filters: FilterSpec | None = None) -> DataFrame:
    """Cancellations by policy category and by cause: operations, staff or customer."""
    from hearth.functions.text import cancel_category, cancel_source

    cat = open_catalog(spark, source)
    per_unit = (cancellations(cat, filters).groupBy(
        "unit_id",
        cancel_category(F.col("cancel_type"), F.col("final_price")).alias("cancel_category"),
        cancel_source(F.col("cancel_type"), F.col("cancel_comments")).alias("cancel_source"))
        .agg(F.count("*").alias("n")))
    return (per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")
            .groupBy("cancel_category", "cancel_source").agg(F.sum("n").alias("count")))


CANCELLATIONS_BY_CATEGORY_SOURCE_SQL = r"""
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE'),
c AS (SELECT v.* FROM visit v JOIN lu ON lu.unit_id = v.unit_id
      WHERE v.cancel_type IS NOT NULL AND v.cancel_type NOT IN ('APP_RESCHEDULE_NOW','APP_RESCHEDULE_LATER'))
SELECT CASE WHEN cancel_type IN ('APP_CANCELLED_OUT_POLICY','ADMIN_CANCELLED_OUT_POLICY')
              THEN CASE WHEN final_price > 0 THEN 'OOP Charged' ELSE 'OOP Free' END
            WHEN cancel_type IN ('APP_CANCELLED_IN_POLICY','ADMIN_CANCELLED_IN_POLICY') THEN 'In Policy'
            WHEN cancel_type = 'APP_CANCELLED_IN_FREE_TRIAL' THEN 'From Plan'
            WHEN cancel_type IN ('ADMIN_FREE_CANCELLATION','APP_FREE_CANCELLATION') THEN 'From Free'
            ELSE 'Other' END AS cancel_category,
       CASE WHEN regexp_matches(lower(coalesce(cancel_comments, '')),
              'duplicate|double\.booking|rebook|dbl|dup |dup\$|ooc|edit|removed|churn|frozen|reschedul|cancel ahead|no response|ops |admin |bug |scripted|outstanding balance')
              THEN 'Ops'
            WHEN cancel_type LIKE 'ADMIN_%' THEN 'Admin' ELSE 'Customer' END AS cancel_source,
       count(*) AS count
FROM c GROUP BY 1, 2
"""


def cancellations_monthly_category(spark: SparkSession, source: Catalog | str,
                                   filters: FilterSpec | None = None) -> DataFrame:
    cat = open_catalog(spark, source)
    t = F.col("cancel_type")
    per_unit = (cancellations(cat, filters)
                .groupBy("unit_id", month_key("visit_date").alias("visit_month")).agg(
                    F.count_if(t.isin("APP_CANCELLED_OUT_POLICY", "ADMIN_CANCELLED_OUT_POLICY")).alias("oop"),
                    F.count_if(t.isin("APP_CANCELLED_IN_POLICY", "ADMIN_CANCELLED_IN_POLICY")).alias("inp"),
                    F.count_if(t == "APP_CANCELLED_IN_FREE_TRIAL").alias("plan"),
                    F.count_if(t.isin("ADMIN_FREE_CANCELLATION", "APP_FREE_CANCELLATION")).alias("free")))
    return (per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")
            .groupBy("visit_month").agg(F.sum("oop").alias("out_of_policy"), F.sum("inp").alias("in_policy"),
                                        F.sum("plan").alias("from_plan"), F.sum("free").alias("from_free")))


CANCELLATIONS_MONTHLY_CATEGORY_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE')
SELECT strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month,
       count(*) FILTER (WHERE cancel_type IN ('APP_CANCELLED_OUT_POLICY','ADMIN_CANCELLED_OUT_POLICY')) AS out_of_policy,
       count(*) FILTER (WHERE cancel_type IN ('APP_CANCELLED_IN_POLICY','ADMIN_CANCELLED_IN_POLICY')) AS in_policy,
       count(*) FILTER (WHERE cancel_type = 'APP_CANCELLED_IN_FREE_TRIAL') AS from_plan,
       count(*) FILTER (WHERE cancel_type IN ('ADMIN_FREE_CANCELLATION','APP_FREE_CANCELLATION')) AS from_free
FROM visit v JOIN lu ON lu.unit_id = v.unit_id
WHERE v.cancel_type IS NOT NULL AND v.cancel_type NOT IN ('APP_RESCHEDULE_NOW','APP_RESCHEDULE_LATER')
GROUP BY 1
"""


def cancellations_monthly_app_admin(spark: SparkSession, source: Catalog | str,
                                    filters: FilterSpec | None = None) -> DataFrame:
    cat = open_catalog(spark, source)
    t = F.col("cancel_type")
    per_unit = (cancellations(cat, filters)
                .groupBy("unit_id", month_key("visit_date").alias("visit_month")).agg(
                    F.count_if(t.like("APP_%")).alias("app"), F.count_if(t.like("ADMIN_%")).alias("admin")))
    return (per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id")
            .groupBy("visit_month").agg(F.sum("app").alias("app_cancelled"), F.sum("admin").alias("admin_cancelled")))


CANCELLATIONS_MONTHLY_APP_ADMIN_SQL = """
WITH lu AS (SELECT u.unit_id FROM unit u JOIN site s ON u.site_id = s.site_id
            WHERE NOT s.is_test AND s.status = 'ACTIVE')
SELECT strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month,
       count(*) FILTER (WHERE cancel_type LIKE 'APP_%') AS app_cancelled,
       count(*) FILTER (WHERE cancel_type LIKE 'ADMIN_%') AS admin_cancelled
FROM visit v JOIN lu ON lu.unit_id = v.unit_id
WHERE v.cancel_type IS NOT NULL AND v.cancel_type NOT IN ('APP_RESCHEDULE_NOW','APP_RESCHEDULE_LATER')
GROUP BY 1
"""


# --- upsell placements ------------------------------------------------------

def upsell_origin_monthly(spark: SparkSession, source: Catalog | str,
                          filters: FilterSpec | None = None) -> DataFrame:
    """Upsell purchases, and the visits they were for, by the placement they came from and month of the visit.

    Placements that differ only in case are one. Cancelled and pending visits count.
    """
    cat = open_catalog(spark, source)
    bought = cat.table("upsell").groupBy("visit_id", F.upper("origin").alias("origin")).agg(F.count("*").alias("n"))
    visits = visits_in_scope(cat, filters).select("visit_id", "unit_id", month_key("visit_date").alias("visit_month"))
    per_unit = bought.join(visits, "visit_id").groupBy("unit_id", "visit_month", "origin").agg(
        F.sum("n").alias("purchases"), F.count("*").alias("visits"))
    return (per_unit.join(live_units(cat, filters).select("unit_id"), "unit_id").groupBy("visit_month", "origin")
            .agg(F.sum("purchases").alias("purchases"), F.sum("visits").alias("visits")))


# --- shared base view -------------------------------------------------------

def visit_enriched(spark: SparkSession, source: Catalog | str,
                   filters: FilterSpec | None = None) -> DataFrame:
    """Visit-grain base view on live sites with USD price, minutes and booking source.

    The output keeps one row per visit, so the visit side cannot be reduced
    before the unit join; AQE's skew-join split handles units that hold many
    visits. Visits without an actor match no member; a key of their own each
    spreads them over all tasks of the member lookup.
    """
    cat = open_catalog(spark, source)
    spec = as_spec(filters)
    visits = visits_in_scope(cat, spec, None)
    units = live_units(cat, spec)
    joined = visits.join(units, "unit_id")
    booker = F.struct(F.col("changed_by_account").alias("account"), F.when(F.col("changed_by_account").isNull(), F.col("visit_id")).alias("visit"))
    members = member_pairs(cat).select("unit_id", F.struct(F.col("account_id").alias("account"), F.lit(None).cast("long").alias("visit")).alias("booker"), "is_member")
    rows = joined.withColumn("booker", booker).join(members, ["unit_id", "booker"], "left")
    return rows.select(
        "visit_id", "unit_id", "project", "neighbourhood", "unit_status", "status",
        month_key("visit_date").alias("visit_month"),
        usd(F.col("final_price"), F.col("currency")).alias("price_usd"),
        (F.col("net_duration") * 60.0).alias("duration_mins"),
        F.when(F.col("changed_by_account").isNull() | F.col("is_member"), F.lit("App"))
        .otherwise(F.lit("Admin")).alias("booked_by"))


VISIT_ENRICHED_SQL = """
WITH lu AS (SELECT u.unit_id, u.neighbourhood, u.status AS unit_status, s.project, s.currency
            FROM unit u JOIN site s ON u.site_id = s.site_id WHERE NOT s.is_test AND s.status = 'ACTIVE')
SELECT v.visit_id, v.unit_id, lu.project, lu.neighbourhood, lu.unit_status, v.status,
       strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month,
       CASE lu.currency WHEN 'ILS' THEN v.final_price / 3.65 WHEN 'GBP' THEN v.final_price * 1.27
            ELSE v.final_price END AS price_usd,
       v.net_duration * 60 AS duration_mins,
       CASE WHEN v.changed_by_account IS NULL OR EXISTS (SELECT 1 FROM member_account m
              WHERE m.account_id = v.changed_by_account AND m.unit_id = v.unit_id) THEN 'App'
            ELSE 'Admin' END AS booked_by
FROM visit v JOIN lu ON lu.unit_id = v.unit_id
"""
