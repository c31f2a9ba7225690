"""Month-end state of an effective-dated change log, carried forward.

The state of a key at month M is the value of its latest change before the
start of month M+1. Joining every month with every earlier change is a theta
join that grows with months x history. Instead:

1. each key's last change per month is taken with an aggregate (partial,
   skew-safe);
2. per key, the months with a change are ordered and each change is given the
   month of the next one (a window over one key's change-months, bounded by
   the number of months, not by the number of rows);
3. counts per month are running sums of +1/-1 deltas over the small month
   spine, and per-key month rows (when asked for) are generated from the
   validity intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.calendar import month_start


def monthly_changes(log: DataFrame, key: str, state: str, ts: str, tie: str) -> DataFrame:
    """Last (state, ts) per (key, month) among rows with a non-null state."""
    rows = log.filter(F.col(state).isNotNull()).withColumn("period", month_start(ts))
    picked = rows.groupBy(key, "period").agg(
        F.max_by(F.struct(F.col(state).alias("state"), F.col(ts).alias("changed_at")),
                 F.struct(F.col(ts), F.col(tie))).alias("_last"))
    w = Window.partitionBy(key).orderBy("period")
    return picked.select(
        key, "period", F.col("_last.state").alias("state"), F.col("_last.changed_at").alias("changed_at"),
        F.lead("period").over(w).alias("next_period"),
        F.lag(F.col("_last.state")).over(w).alias("prev_state"))

