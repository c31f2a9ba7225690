"""Sessions of product events, which the event log itself doesn't name.

A client may send a third of all events, so no step takes a client's whole history
at once. Events form stretches within a client's day first; a small table with one
row per client and day then tells which days go on with a session of the day before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.sources.catalog import Catalog
from hearth.streaming.events import typed_events


def event_sessions(spark: SparkSession, source: Catalog | str, gap_minutes: float = 30) -> DataFrame:
    """Each client's runs of events that lie at most ``gap_minutes`` apart.

    Every event id counts once. Returns distinct_id, started_at, ended_at,
    event_count, page_views and logged_in.
    """
    def apart(earlier, later):
        return F.unix_micros(later) - F.unix_micros(earlier) > gap_minutes * 60_000_000

    day = Window.partitionBy("distinct_id", "event_date").orderBy("ts")
    before = F.lag("ts").over(day)
    events = typed_events(spark, source).select("distinct_id", "event_date", "ts", "event") \
        .withColumn("opens", before.isNull() | apart(before, F.col("ts")))
    stretches = events.withColumn("stretch", F.sum(F.col("opens").cast("int")).over(day.rowsBetween(Window.unboundedPreceding, 0))) \
        .groupBy("distinct_id", "event_date", "stretch").agg(
            F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), F.count("*").alias("event_count"),
            F.count_if(F.col("event") == "$pageview").alias("page_views"),
            F.bool_or(F.col("event") == "customer-init").alias("logged_in"))

    days = Window.partitionBy("distinct_id").orderBy("event_date")
    last_end = F.lag("ended_at").over(days)
    by_day = stretches.groupBy("distinct_id", "event_date").agg(
        F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"), F.max("ended_at").alias("ended_at")) \
        .withColumn("goes_on", F.coalesce(~apart(last_end, F.col("first_start")), F.lit(False)))
    # The session open at a day's end began with its last stretch, unless that one only goes on with an earlier session.
    opened = F.when(~F.col("goes_on") | (F.col("last_start") > F.col("first_start")), F.col("last_start"))
    carried = by_day.withColumn("opened", opened).withColumn(
        "session_start", F.last("opened", ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1))) \
        .where("goes_on").select("distinct_id", "event_date", F.lit(1).cast("long").alias("stretch"), "session_start")

    return stretches.join(carried, ["distinct_id", "event_date", "stretch"], "left") \
        .groupBy("distinct_id", F.coalesce("session_start", "started_at").alias("started_at")).agg(
            F.max("ended_at").alias("ended_at"), F.sum("event_count").alias("event_count"),
            F.sum("page_views").alias("page_views"), F.bool_or("logged_in").alias("logged_in"))


EVENT_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT ON (uuid) distinct_id, ts, event FROM product_event ORDER BY uuid, received_at, event, ts, distinct_id),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY distinct_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens FROM e),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY distinct_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM g)
SELECT distinct_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS event_count,
       count(*) FILTER (WHERE event = '$pageview') AS page_views, bool_or(event = 'customer-init') AS logged_in
FROM s GROUP BY distinct_id, session
"""
