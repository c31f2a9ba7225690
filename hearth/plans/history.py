"""KPIs that need what was true at the time: status at a visit, and revenue since a household's first one."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.calendar import instant, month_key, month_start
from hearth.functions.money import usd
from hearth.operators.asof import state_at_event
from hearth.plans.dims import DONE_STATUSES, VISIT_STATUSES, live_units
from hearth.sources.catalog import Catalog, open_catalog


def visits_by_status_then(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Monthly visits and USD revenue per project by the status that the unit had at the visit."""
    cat = open_catalog(spark, source)
    visits = cat.table("visit").where(F.col("visit_date").isNotNull() & F.col("status").isin(*VISIT_STATUSES)) \
        .select("unit_id", "visit_date", "status", "final_price")
    visits = state_at_event(visits, cat.table("status_history"), "unit_id", "visit_date", "new_status", "created_at", "id", "status_then")
    status, done = F.col("status"), F.col("status").isin(*DONE_STATUSES)
    per_unit = visits.groupBy("unit_id", month_key("visit_date").alias("visit_month"), "status_then").agg(
        F.count_if(done).alias("finished_completed"), F.count_if(status == "PENDING").alias("pending"),
        F.count_if(status == "CANCELLED").alias("cancelled"), F.sum(F.when(done, F.col("final_price"))).alias("price"))
    return per_unit.join(live_units(cat), "unit_id").groupBy("visit_month", "project", "status_then").agg(
        *[F.sum(c).alias(c) for c in ("finished_completed", "pending", "cancelled")],
        F.sum(usd(F.col("price"), F.col("currency"))).alias("revenue_usd"))


VISITS_BY_STATUS_THEN_SQL = """
SELECT strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month, s.project,
       (SELECT h.new_status FROM status_history h
        WHERE h.unit_id = v.unit_id AND h.new_status IS NOT NULL AND h.created_at <= v.visit_date
        ORDER BY h.created_at DESC, h.id DESC LIMIT 1) AS status_then,
       count(*) FILTER (WHERE v.status IN ('FINISHED','COMPLETED')) AS finished_completed,
       count(*) FILTER (WHERE v.status = 'PENDING') AS pending, count(*) FILTER (WHERE v.status = 'CANCELLED') AS cancelled,
       sum(CASE s.currency WHEN 'ILS' THEN final_price / 3.65 WHEN 'GBP' THEN final_price * 1.27 ELSE final_price END)
         FILTER (WHERE v.status IN ('FINISHED','COMPLETED')) AS revenue_usd
FROM visit v JOIN unit u ON u.unit_id = v.unit_id JOIN site s ON s.site_id = u.site_id
WHERE NOT s.is_test AND s.status = 'ACTIVE' AND v.visit_date IS NOT NULL AND v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED')
GROUP BY ALL
"""


def household_revenue_cohorts(spark: SparkSession, source: Catalog | str, as_of: str | datetime | None = None) -> DataFrame:
    """Revenue of each cohort of households so many months after their first paid visit.

    Months run to that of ``as_of``; without one, to the month of the latest booking made.
    """
    cat = open_catalog(spark, source)
    visits = cat.table("visit")
    end = F.lit(instant(as_of)) if as_of is not None else visits.select(F.max("created_at")).scalar()
    paid = visits.where(F.col("status").isin(*DONE_STATUSES) & (F.col("final_price") > 0) & (F.col("visit_date") <= end))
    months = paid.groupBy("unit_id", month_start("visit_date").alias("month")).agg(F.sum("final_price").alias("price"))
    cohort = F.min("month").over(Window.partitionBy("unit_id"))
    earned = months.withColumn("cohort", cohort).join(live_units(cat), "unit_id").groupBy("cohort", "month").agg(
        F.sum(usd(F.col("price"), F.col("currency"))).alias("revenue"), F.count("*").alias("households"))
    spine = earned.where("cohort = month").select("cohort", "households", F.explode(F.sequence("cohort", month_start(end), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = spine.join(earned.select("cohort", "month", "revenue"), ["cohort", "month"], "left") \
        .withColumn("revenue_usd", F.sum(F.coalesce("revenue", F.lit(0.0))).over(so_far))
    return total.select(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), F.months_between("month", "cohort").cast("int").alias("months_since"),
                        "households", "revenue_usd", (F.col("revenue_usd") / F.col("households")).alias("revenue_per_household"))


HOUSEHOLD_REVENUE_COHORTS_SQL = """
WITH e AS (SELECT max(created_at) AS as_of FROM visit),
p AS (SELECT v.unit_id, date_trunc('month', v.visit_date AT TIME ZONE 'UTC') AS month,
             CASE s.currency WHEN 'ILS' THEN final_price / 3.65 WHEN 'GBP' THEN final_price * 1.27 ELSE final_price END AS usd
      FROM visit v JOIN unit u ON u.unit_id = v.unit_id JOIN site s ON s.site_id = u.site_id, e
      WHERE NOT s.is_test AND s.status = 'ACTIVE' AND v.status IN ('FINISHED','COMPLETED') AND final_price > 0 AND visit_date <= as_of),
c AS (SELECT unit_id, min(month) AS cohort FROM p GROUP BY unit_id),
k AS (SELECT cohort, count(*) AS households FROM c GROUP BY cohort),
m AS (SELECT cohort, households, unnest(range(datediff('month', cohort, (SELECT as_of AT TIME ZONE 'UTC' FROM e)) + 1)) AS n FROM k)
SELECT strftime(m.cohort, '%Y-%m') AS cohort_month, n::INTEGER AS months_since, households, sum(usd) AS revenue_usd,
       sum(usd) / households AS revenue_per_household
FROM m JOIN c ON c.cohort = m.cohort JOIN p ON p.unit_id = c.unit_id AND datediff('month', m.cohort, p.month) <= n
GROUP BY m.cohort, n, households
"""
