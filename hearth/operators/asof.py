"""As-of join: give each event the latest state of its key at that time.

A window over all events and changes of a key would bring a busy key's rows into one
task. Here the key's time is cut into days. What a day starts with comes from a window
over the key's days, one row each, and only rows of the same key and day are compared
by their times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.calendar import utc_day


def state_at_event(events: DataFrame, log: DataFrame, key: str, event_ts: str, state: str, log_ts: str, tie: str, name: str) -> DataFrame:
    """``events`` with column ``name``: the ``state`` of the latest change not after ``event_ts``.

    Changes with a null state don't count; of changes at the same time, the one with the
    highest ``tie`` is the latest. Events without an earlier change, a key or a time have a null state.
    """
    changes = log.where(F.col(state).isNotNull()).select(F.col(key).alias("_key"), utc_day(log_ts).alias("_day"), F.col(log_ts).alias("_ts"),
                                                         F.col(tie).alias("_tie"), F.col(state).alias("_state"))
    rows = events.withColumns({"_key": F.col(key), "_day": utc_day(event_ts), "_ts": F.col(event_ts)})

    last = changes.groupBy("_key", "_day").agg(F.max_by("_state", F.struct("_ts", "_tie")).alias("_state"))
    days = last.withColumn("_asked", F.lit(False)).unionByName(rows.select("_key", "_day").distinct().withColumns({"_asked": F.lit(True), "_state": F.lit(None).cast("string")}))
    days = days.groupBy("_key", "_day").agg(F.max("_state").alias("_state"), F.bool_or("_asked").alias("_asked"))
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    start = days.withColumn("_state", F.last("_state", ignorenulls=True).over(earlier)).where("_asked AND _state IS NOT NULL")

    # Within a day: first what it starts with, then changes before events of the same time.
    empty = {c: F.lit(None).cast(kind) for c, kind in events.dtypes}
    side = lambda df, order: df.withColumns({"_order": F.lit(order)} | empty)
    both = rows.withColumns({"_order": F.lit(2), "_tie": F.lit(None).cast("long"), "_state": F.lit(None).cast("string")}) \
        .unionByName(side(changes.join(rows.select("_key", "_day").distinct(), ["_key", "_day"], "left_semi"), 1)) \
        .unionByName(side(start.select("_key", "_day", "_state", F.lit(None).cast("timestamp").alias("_ts"), F.lit(None).cast("long").alias("_tie")), 0))
    so_far = Window.partitionBy("_key", "_day").orderBy(F.col("_ts").asc_nulls_first(), "_order", "_tie").rowsBetween(Window.unboundedPreceding, 0)
    known = F.when(F.col("_ts").isNotNull(), F.last("_state", ignorenulls=True).over(so_far))
    return both.withColumn(name, known).where("_order = 2").select(*events.columns, name)
