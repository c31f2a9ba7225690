"""Unique users and page-load percentiles of any period, from small stored summaries of days.

Neither can be added up over days. Each day is so stored as sketches that can be merged:
theta sketches hold which users did something, KLL sketches how load times are spread.
A late event changes the summaries of its own day alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.calendar import utc_day
from hearth.plans.product import LOGIN_EVENTS, SIGNUP_STEPS, events, page_loads, step_conditions
from hearth.session import source_dir
from hearth.sources.catalog import Catalog, open_catalog

#: A sketch keeps up to 2**14 users: exact below, with a standard error of 0.8 % beyond.
USER_SKETCH_BITS = 14
#: Rank errors of a KLL sketch of this size stay well below 0.01.
LOAD_SKETCH_SIZE = 1600
LOAD_PERCENTILES = {"p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}


def activities() -> dict[str, Column]:
    """Each activity's name and which events count for it."""
    steps = step_conditions()
    return {"Seen": F.col("event").isin(*LOGIN_EVENTS), "Logged In": F.col("event") == "customer-init"} \
        | {name: steps[column] for _, name, column in SIGNUP_STEPS}


def _wanted(days: Sequence[date] | None) -> Column:
    return F.lit(True) if days is None else utc_day("ts").isin(*days)


def _store(summaries: DataFrame, path: str) -> None:
    """Write each date's summaries to its own folder; dates without new ones keep theirs."""
    summaries.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def store_daily_users(spark: SparkSession, source: Catalog | str, path: str, days: Sequence[date] | None = None) -> None:
    """Summarize the users of each UTC date and activity. With ``days``, only these dates are read and replaced.

    A date with events but none of the activities has one summary without a name.
    """
    did = F.filter(F.array(F.lit(""), *[F.when(c, F.lit(name)) for name, c in activities().items()]), lambda name: name.isNotNull())
    rows = events(open_catalog(spark, source)).where(_wanted(days)).select(utc_day("ts").alias("date"), "distinct_id", F.explode(did).alias("activity"))
    users = rows.groupBy("date", "activity", F.when(F.col("activity") != "", F.col("distinct_id")).alias("user")).agg(F.lit(1).alias("one"))
    _store(users.groupBy("date", "activity").agg(F.theta_sketch_agg("user", USER_SKETCH_BITS).alias("users")), path)


def store_daily_loads(spark: SparkSession, source: Catalog | str, path: str, days: Sequence[date] | None = None) -> None:
    """Summarize the page-load times of each UTC date. With ``days``, only these dates are read and replaced."""
    loads = page_loads(open_catalog(spark, source)).where(_wanted(days))
    _store(loads.groupBy(utc_day("ts").alias("date")).agg(F.count("*").alias("count"), F.kll_sketch_agg_double("v", LOAD_SKETCH_SIZE).alias("loads")), path)


def _periods(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Each summary once for every period that holds its date. Periods end with a stored date."""
    ends = summaries.select(F.col("date").alias("end")).distinct()
    reach = F.explode(F.array(*[F.struct(F.lit(n).alias("days"), F.lit(back).alias("back")) for n in lengths for back in range(n)]))
    spread = summaries.withColumn("reach", reach).withColumn("end", F.date_add("date", F.col("reach.back"))).withColumn("days", F.col("reach.days").cast("int"))
    return spread.join(ends, "end", "left_semi")


def users_between(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """Different users of each activity from ``first`` to ``last``, both included, from stored summaries."""
    stored = spark.read.parquet(path).where(F.col("date").between(first, last) & (F.col("activity") != ""))
    return stored.groupBy("activity").agg(F.theta_sketch_estimate(F.theta_union_agg("users", USER_SKETCH_BITS)).cast("double").alias("users"))


def loads_between(spark: SparkSession, path: str, first: date, last: date) -> DataFrame:
    """Number and percentiles of page-load times from ``first`` to ``last``, both included, from stored summaries."""
    merged = spark.read.parquet(path).where(F.col("date").between(first, last)).agg(F.sum("count").alias("count"), F.kll_merge_agg_double("loads", LOAD_SKETCH_SIZE).alias("loads"))
    return merged.where("count > 0").select("count", *_percentiles())


def _percentiles() -> list[Column]:
    return [F.kll_sketch_get_quantile_double("loads", F.lit(p)).alias(name) for name, p in LOAD_PERCENTILES.items()]


def unique_users_any_period(spark: SparkSession, source: Catalog | str, path: str | None = None, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Store the daily summaries, then answer from them how many users did what in the periods that end with each date."""
    path = path or source_dir(spark, "daily_users", open_catalog(spark, source))
    store_daily_users(spark, source, path)
    users = _periods(spark.read.parquet(path), lengths).where("activity != ''").groupBy(F.col("end").alias("date"), "days", "activity") \
        .agg(F.theta_sketch_estimate(F.theta_union_agg("users", USER_SKETCH_BITS)).cast("double").alias("users"))
    return users.where("users > 0")


def page_load_any_period(spark: SparkSession, source: Catalog | str, path: str | None = None, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Store the daily summaries, then answer from them how slow pages were in the periods that end with each date."""
    path = path or source_dir(spark, "daily_loads", open_catalog(spark, source))
    store_daily_loads(spark, source, path)
    merged = _periods(spark.read.parquet(path), lengths).groupBy(F.col("end").alias("date"), "days") \
        .agg(F.sum("count").alias("count"), F.kll_merge_agg_double("loads", LOAD_SKETCH_SIZE).alias("loads"))
    return merged.select("date", "days", "count", *_percentiles())
