"""How many crews run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.plans.dims import live_units
from hearth.sources.catalog import Catalog, open_catalog

DAY = 86_400_000_000  # microseconds


def crew_demand_peaks(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Most visits at one moment, its first time, and hours of visits, for each project and UTC day.

    Starts and ends are added up for each moment first, so that a busy project's day comes
    to one task as one row for each of its moments.
    """
    cat = open_catalog(spark, source)
    start = F.unix_micros("visit_date")
    visits = cat.table("visit").where(F.col("status").isin("FINISHED", "COMPLETED", "PENDING") & F.col("visit_date").isNotNull() & (F.col("net_duration") > 0)) \
        .select("unit_id", start.alias("start"), (start + F.round(F.col("net_duration") * 3_600_000_000).cast("long")).alias("end"))
    days = F.explode(F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))).alias("day")
    parts = visits.join(live_units(cat).select("unit_id", "project"), "unit_id").select("project", "start", "end", days) \
        .select("project", "day", F.greatest("start", F.col("day") * DAY).alias("start"), F.least("end", (F.col("day") + 1) * DAY).alias("end"))

    moments = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("length")),
                                F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("length")))).alias("moment")
    changes = parts.select("project", "day", moments).groupBy("project", "day", "moment.at") \
        .agg(F.sum("moment.change").alias("change"), F.sum("moment.length").alias("length"))
    so_far = Window.partitionBy("project", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(F.struct(F.col("running"), (-F.col("at")).alias("before")))
    return changes.withColumn("running", F.sum("change").over(so_far)).groupBy("project", "day").agg(peak.alias("peak"), F.sum("length").alias("length")) \
        .select("project", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("peak.running").alias("peak_visits"),
                F.timestamp_micros(-F.col("peak.before")).alias("peak_at"), (F.col("length") / 3_600_000_000).alias("crew_hours"))


CREW_DEMAND_PEAKS_SQL = """
WITH v AS (SELECT s.project, v.visit_date AT TIME ZONE 'UTC' AS a, v.visit_date AT TIME ZONE 'UTC' + to_microseconds(round(net_duration * 3600000000)::BIGINT) AS b
           FROM visit v JOIN unit u ON u.unit_id = v.unit_id JOIN site s ON s.site_id = u.site_id
           WHERE NOT s.is_test AND s.status = 'ACTIVE' AND v.status IN ('FINISHED','COMPLETED','PENDING') AND visit_date IS NOT NULL AND net_duration > 0),
d AS (SELECT project, a, b, unnest(generate_series(a::DATE::TIMESTAMP, (b - INTERVAL 1 MICROSECOND)::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM v),
p AS (SELECT project, day, greatest(a, day) AS a, least(b, day + INTERVAL 1 DAY) AS b FROM d),
n AS (SELECT x.project, x.day, x.a, (SELECT count(*) FROM p y WHERE y.project IS NOT DISTINCT FROM x.project AND y.day = x.day AND y.a <= x.a AND y.b > x.a) AS running
      FROM (SELECT DISTINCT project, day, a FROM p) x),
h AS (SELECT project, day, sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS crew_hours FROM p GROUP BY ALL)
SELECT n.project, n.day::DATE AS day, max(running) AS peak_visits, arg_max(n.a, (running, -epoch_us(n.a))) AS peak_at, any_value(crew_hours)::DOUBLE AS crew_hours
FROM n JOIN h ON h.project IS NOT DISTINCT FROM n.project AND h.day = n.day GROUP BY n.project, n.day
"""
