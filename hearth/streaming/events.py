"""Typed, de-duplicated product-event table.

The raw log is at-least-once: an event id (uuid) may arrive more than once.
The typed table keeps one row per uuid (the earliest arrival), the UTC event
day as partition column, and the few properties the KPIs read, parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearth.functions.calendar import utc_day
from hearth.functions.jsonprops import parse_properties
from hearth.functions.numeric import number_or_null
from hearth.session import source_dir
from hearth.sources.catalog import Catalog, open_catalog

TYPED_COLUMNS = ("uuid", "event", "ts", "received_at", "distinct_id", "event_date", "scope", "label", "is_test",
                 "country", "value")
TYPED_SCHEMA = ("uuid string, event string, ts timestamp, received_at timestamp, distinct_id string, event_date date, "
                "scope string, label string, is_test string, country string, value double")


def typed(log: DataFrame) -> DataFrame:
    """The log's rows with typed event columns instead of their properties (works on batch and streaming frames).

    The properties are parsed in a step before, as Spark would parse them again for each column that reads them.
    """
    p = F.col("properties")
    return log.withColumn("properties", parse_properties(p)).select(
        "uuid", "event", "ts", "received_at", "distinct_id", utc_day("ts").alias("event_date"),
        p["scope"].alias("scope"), p["label"].alias("label"), p["isTest"].alias("is_test"),
        p["$geoip_country_code"].alias("country"), number_or_null(p["value"]).alias("value"))


def typed_events(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Typed product events, one row per uuid: the earliest arrival.

    Rows are typed before the shuffle, so that no raw JSON moves.
    """
    rows = typed(open_catalog(spark, source).table("product_event"))
    first = F.min(F.struct("received_at", *[c for c in TYPED_COLUMNS if c not in ("uuid", "received_at")]))
    return rows.groupBy("uuid").agg(first.alias("first")).select("uuid", "first.*").select(*TYPED_COLUMNS)


def event_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(TYPED_SCHEMA).parquet(table_path).select(*TYPED_COLUMNS)


def with_event_table(spark: SparkSession, source: Catalog | str, table_path: str) -> Catalog:
    """The catalog ``source``, with the typed event table in place of the raw log for all product-event KPIs.

    An event id that arrived again with other content counts by its first arrival alone,
    so KPIs can then differ from those of the log.
    """
    return open_catalog(spark, source).with_tables(typed_event=event_table(spark, table_path))


def load_event_table(spark: SparkSession, source: Catalog | str, table_path: str) -> int:
    """Append newly seen uuids to the event table at ``table_path``, partitioned by event_date.

    Source files that an earlier run loaded aren't opened again; their names are kept in
    the table's folder. They are noted last: a run that stops before reads its files once
    more, and uuids already in the table are skipped. Returns the number of rows appended.
    """
    cat, loaded = open_catalog(spark, source), f"{table_path}/_loaded_files"
    # Appending no rows makes the tables if they aren't there.
    for path, schema, day in ((table_path, TYPED_SCHEMA, ["event_date"]), (loaded, "file string", [])):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*day).parquet(path)
    files = cat.files("product_event")
    if files is not None:
        known = {row.file for row in spark.read.schema("file string").parquet(loaded).collect()}
        files = [file for file in files if file not in known]
        if not files:
            return 0
        cat = cat.with_files("product_event", files)
    appended = Observation()
    fresh = typed_events(spark, cat).join(event_table(spark, table_path).select("uuid"), "uuid", "left_anti").observe(appended, F.count("*").alias("rows"))
    # Rebalancing gives each day few files, and splits a day that is too large for one task.
    fresh.hint("rebalance", F.col("event_date")).write.mode("append").partitionBy("event_date").parquet(table_path)
    if files:
        spark.createDataFrame([(file,) for file in files], "file string").coalesce(1).write.mode("append").parquet(loaded)
    return appended.get["rows"]


def product_event_ingest(spark: SparkSession, source: Catalog | str, table_path: str | None = None) -> DataFrame:
    """Load the product event log into the typed event table and return the table.

    Without ``table_path`` the table lies in the shared folder, under a name made
    from the source's location: a later call adds only what is new.
    """
    cat = open_catalog(spark, source)
    path = table_path or source_dir(spark, "product_event_table", cat)
    load_event_table(spark, cat, path)
    return event_table(spark, path)


PRODUCT_EVENT_INGEST_SQL = """
WITH j AS (SELECT *, CASE WHEN json_valid(properties) THEN properties::JSON END AS p FROM product_event),
t AS (SELECT uuid, event, ts, received_at, distinct_id, (ts AT TIME ZONE 'UTC')::DATE AS event_date,
             p ->> 'scope' AS scope, p ->> 'label' AS label, p ->> 'isTest' AS is_test,
             p ->> '$."$geoip_country_code"' AS country, TRY_CAST(p ->> 'value' AS DOUBLE) AS value FROM j)
SELECT DISTINCT ON (uuid) * FROM t
ORDER BY uuid, received_at, event, ts, distinct_id, scope NULLS FIRST, label NULLS FIRST, is_test NULLS FIRST,
         country NULLS FIRST, value NULLS FIRST
"""
