"""A lasting history of the headline KPIs, which each daily refresh overwrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.plans import funnel, visits
from hearth.sources.catalog import Catalog, open_catalog

HEADLINES = (funnel.funnel_summary, visits.visit_summary)


def store_snapshot(spark: SparkSession, source: Catalog | str, run_date: dt.date, path: str) -> None:
    """Add today's headline KPIs to the history at ``path``. A rerun for a date replaces its rows alone."""
    cat = open_catalog(spark, source)
    for kpi in HEADLINES:
        row = kpi(spark, cat)
        measures = F.array(*[F.struct(F.lit(f"{kpi.__name__}.{c}").alias("measure"), F.col(c).cast("double").alias("value")) for c in row.columns])
        row.select(F.explode(measures).alias("m")).select("m.*").coalesce(1).write.mode("overwrite").parquet(f"{path}/run_date={run_date}/kpi={kpi.__name__}")


def snapshot_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored measure of each date, and its change since the day before."""
    stored = spark.read.parquet(path).select(F.col("run_date").cast("date").alias("run_date"), "measure", "value")
    before = F.lag(F.struct("run_date", "value")).over(Window.partitionBy("measure").orderBy("run_date"))
    change = F.when(F.col("before.run_date") == F.date_sub("run_date", 1), F.col("value") - F.col("before.value"))
    return stored.withColumn("before", before).select("run_date", "measure", "value", change.alias("change"))
