"""What lies ahead: subscribers who may leave, and bookings of the coming weeks.

Both learn from counts alone. Facts are counted per unit and period first, so a unit
or project with a large share of the rows reaches later steps as a few numbers.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.calendar import month_start, utc_wall
from hearth.functions.filters import SUBSCRIPTIONS
from hearth.plans.dims import live_units
from hearth.plans.funnel import as_of_column, state_changes
from hearth.sources.catalog import Catalog, open_catalog

TRAITS = ["state", "standing", "booked", "in_vain"]


def _subscriber_months(cat: Catalog, as_of: str | datetime | None, months: int) -> tuple[DataFrame, Column]:
    """Units subscribed at the end of each of the last ``months`` full months, and the last of these months.

    ``left`` says whether a unit wasn't subscribed a month later. The traits are its kind of
    subscription, how long its status has stood, and what it did in that month.
    """
    month = F.expr("INTERVAL 1 MONTH")
    changes, _, current = state_changes(cat, as_of)
    last = current - month
    first = F.add_months(last, 1 - months).cast("timestamp")
    following = F.lead("state").over(Window.partitionBy("unit_id").orderBy("period"))
    spans = changes.withColumn("next_state", following).where(F.col("state").isin(*SUBSCRIPTIONS)) \
        .withColumn("start", F.greatest("period", first)).withColumn("end", F.least(F.coalesce(F.col("next_period") - month, last), last))
    ends = spans.where(F.col("start") <= F.col("end")).withColumn("month", F.explode(F.sequence("start", "end", month)))
    leaves = (F.col("month") + month == F.col("next_period")) & ~F.col("next_state").isin(*SUBSCRIPTIONS)
    age = F.months_between("month", "period")

    def monthly(table: str) -> DataFrame:
        return cat.table(table).groupBy("unit_id", month_start("created_at").alias("month")).agg(F.count("*").alias(table))

    return ends.join(monthly("visit"), ["unit_id", "month"], "left").join(monthly("noslot_event"), ["unit_id", "month"], "left").select(
        "unit_id", "month", F.coalesce(leaves, F.lit(False)).alias("left"), "state",
        F.when(age < 1, 0).when(age < 3, 1).when(age < 12, 2).otherwise(3).alias("standing"),
        F.least(F.coalesce("visit", F.lit(0)), F.lit(2)).alias("booked"),
        F.col("noslot_event").isNotNull().alias("in_vain")), last


def subscriber_churn_risk(spark: SparkSession, source: Catalog | str, as_of: str | datetime | None = None, *,
                          learned_months: int = 12, prior_units: int = 200) -> DataFrame:
    """Each subscriber's risk of leaving within a month, at the end of the last full month and of the one before.

    The risk is the share of leavers among subscribers with the same traits over the
    ``learned_months`` before. It is drawn towards the share among all, as if
    ``prior_units`` of these had the same traits. ``has_left`` tells what became of the
    earlier month's subscribers; it is null for the last month.
    """
    units, last = _subscriber_months(open_catalog(spark, source), as_of, learned_months + 2)
    before = last - F.expr("INTERVAL 1 MONTH")
    target = F.explode(F.array(before, last)).alias("target")
    counts = units.groupBy("month", *TRAITS).agg(F.count("*").alias("n"), F.count_if("left").alias("gone")).select("*", target) \
        .where((F.col("month") < F.col("target")) & (F.add_months("month", learned_months) >= F.col("target")))
    alike = counts.groupBy("target", *TRAITS).agg(F.sum("n").alias("n"), F.sum("gone").alias("gone"))
    everyone = counts.groupBy("target").agg(((F.sum("gone") + 1) / (F.sum("n") + 20)).alias("usual"))  # 1 in 20 where nothing is known
    usual = F.coalesce("usual", F.lit(1 / 20))
    risk = (F.coalesce("gone", F.lit(0)) + prior_units * usual) / (F.coalesce("n", F.lit(0)) + prior_units)
    return units.where(F.col("month") >= before).withColumnRenamed("month", "target") \
        .join(alike, ["target", *TRAITS], "left").join(everyone, "target", "left") \
        .select(F.date_format("target", "yyyy-MM").alias("month"), "unit_id", risk.alias("risk"),
                F.when(F.col("target") < last, F.col("left")).alias("has_left"))


def weekly_booking_forecast(spark: SparkSession, source: Catalog | str, as_of: str | datetime | None = None,
                            horizon_weeks: int = 4, *, decay: float = 0.9) -> DataFrame:
    """Expected bookings of each project for the coming weeks, and for the last ones as a test of the method.

    The expectation is the mean of all weeks since the project's first booking, in which a
    week weighs ``decay`` times the one after it. Weeks without bookings count as 0. For the
    last ``horizon_weeks`` full weeks it is made from the weeks before them, beside the real count.
    """
    cat = open_catalog(spark, source)
    visits = cat.table("visit")
    week = lambda ts: F.to_date(F.date_trunc("week", utc_wall(ts)))
    last = F.date_sub(week(as_of_column(visits, as_of)), 7)
    weekly = visits.groupBy("unit_id", week("created_at").alias("week")).agg(F.count("*").alias("n")).where(F.col("week") <= last) \
        .join(live_units(cat).select("unit_id", "project"), "unit_id").groupBy("project", "week").agg(F.sum("n").alias("n")) \
        .withColumn("age", F.date_diff(last, "week") / 7)

    def expected(age: Column) -> Column:
        """The weighted mean as of ``age`` 0; the weights of all weeks since the first are a geometric series."""
        known = F.sum(F.when(age >= 0, F.col("n") * F.pow(F.lit(decay), age)))
        return F.coalesce(known * (1 - decay) / (1 - F.pow(F.lit(decay), F.max(age) + 1)), F.lit(0.0))

    recent = F.collect_list(F.when(F.col("age") < horizon_weeks, F.struct("week", "n")))
    projects = weekly.groupBy("project").agg(
        expected(F.col("age") - horizon_weeks).alias("before"), expected(F.col("age")).alias("now"), F.map_from_entries(recent).alias("counts"))
    steps = F.explode(F.sequence(F.lit(1 - horizon_weeks), F.lit(horizon_weeks))).alias("step")
    day, past = F.date_add(last, F.col("step") * 7), F.col("step") <= 0
    return projects.select("*", steps).select(
        "project", F.date_format(day, "yyyy-MM-dd").alias("week"),
        F.when(past, F.coalesce(F.col("counts")[day], F.lit(0))).alias("bookings"),
        F.when(past, F.col("before")).otherwise(F.col("now")).alias("predicted"))
