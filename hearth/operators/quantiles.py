"""Exact percentiles by histogram refinement, and approximate percentiles.

Exact percentiles with linear interpolation (position p*(n-1) in sorted
order) need order statistics, which a plain aggregate can only provide by
holding a group's values in one buffer. Here the work stays partitioned:

1. values are counted in fixed-width buckets per group (a partial aggregate;
   the number of buckets per group is bounded by range / width);
2. running counts over a group's buckets locate the bucket holding each
   wanted rank;
3. only rows of those few buckets are re-read and counted per distinct
   value, and running counts inside each bucket give the exact value at
   each rank;
4. the two neighbouring order statistics are interpolated with whole-number
   weights, so that a result half-way between two whole values is exact.

Repeated values collapse into counts at every step, so a heavy hitter costs
one row, not millions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


PARTS = 10_000  # fractions are whole numbers of ten-thousandths


def _position(n: Column, fraction: float) -> tuple[Column, Column]:
    """Rank below the wanted position, and the position's distance from it in PARTS."""
    at = (n - 1).cast("long") * round(fraction * PARTS)
    return F.floor(at / PARTS).cast("long"), at % PARTS


def _ranks(n: Column, fractions: Sequence[float]) -> Column:
    places = [_position(n, p) for p in fractions]
    return F.array_distinct(F.array(*[low for low, _ in places],
                                    *[low + (rest > 0).cast("long") for low, rest in places]))


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float],
                      names: Sequence[str], width: float = 1.0) -> DataFrame:
    """keys + one column per fraction (named by ``names``) + ``_n`` (row count).

    ``value`` must be non-null. ``width`` is the first-pass bucket width in
    value units; with values confined to a known range it bounds the buckets
    per group.
    """
    keys = list(keys)
    v = F.col(value)
    bucketed = df.select(*keys, v.alias("_v"), F.floor(v / F.lit(width)).alias("_b"))
    coarse = bucketed.groupBy(*keys, "_b").agg(F.count("*").alias("_c"))
    run = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    coarse = coarse.select(*keys, "_b", "_c", (F.sum("_c").over(run) - F.col("_c")).alias("_lo"),
                           F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    lo, hi = F.col("_lo"), F.col("_lo") + F.col("_c")
    targets = coarse.select(*keys, "_b", "_lo", "_n", F.explode(
        F.filter(_ranks(F.col("_n"), fractions), lambda r: (r >= lo) & (r < hi))).alias("_r"))
    wanted = targets.select(*keys, "_b", "_lo").distinct()
    fine = (bucketed.join(wanted, [*keys, "_b"])
            .groupBy(*keys, "_b", "_lo", "_v").agg(F.count("*").alias("_c")))
    inner = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.select(*keys, "_b", "_v", (F.col("_lo") + F.sum("_c").over(inner) - F.col("_c")).alias("_vlo"),
                       "_c")
    hits = (fine.join(targets.select(*keys, "_b", "_r", "_n"), [*keys, "_b"])
            .filter((F.col("_r") >= F.col("_vlo")) & (F.col("_r") < F.col("_vlo") + F.col("_c"))))
    at = hits.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("_r", "_v"))).alias("_m"),
                                 F.first("_n").alias("_n"))
    out = []
    for p, name in zip(fractions, names):
        low, rest = _position(F.col("_n"), p)
        high = low + (rest > 0).cast("long")
        out.append(((F.element_at("_m", low) * (PARTS - rest) + F.element_at("_m", high) * rest) / PARTS).alias(name))
    return at.select(*keys, *out, "_n")


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float],
                       names: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Percentiles from a mergeable quantile sketch: rank error at most 1/accuracy."""
    q = F.percentile_approx(F.col(value), [float(p) for p in fractions], accuracy)
    agg = df.groupBy(*keys).agg(q.alias("_q"))
    return agg.select(*keys, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
