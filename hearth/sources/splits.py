"""Cut a table into id ranges with about as many rows each, for parallel reads of a database.

Equal steps between the lowest and the highest id leave most reads idle where ids have
gaps, or where one id has many rows.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.catalog import Catalog, open_catalog
from hearth.sources.schemas import SCHEMAS

FINER = 8


def merge_ranges(ranges: list[tuple[int, int, int]], splits: int) -> list[tuple[int, int, int]]:
    """Join neighbouring (lower, upper, rows) until another one would hold over twice the mean.

    Two neighbours of the result hold more than twice the mean together, so there are at most ``splits``.
    """
    most = -(-2 * sum(rows for *_, rows in ranges) // splits)
    merged: list[tuple[int, int, int]] = []
    for lower, upper, rows in sorted(ranges):
        if merged and merged[-1][2] + rows <= most:
            lower, _, before = merged.pop()
            rows += before
        merged.append((lower, upper, rows))
    return merged


def even_ranges(df: DataFrame, key: str, splits: int = 16) -> list[tuple[int, int, int]]:
    """At most ``splits`` ranges (lower, upper, rows), bounds included, that hold every row with a key.

    None holds more than twice the mean, unless all its rows share one key.
    """
    keys = df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("key"))
    places = [n / (FINER * splits) for n in range(1, FINER * splits)]
    cuts = keys.agg(F.percentile_approx("key", places, 100 * FINER * splits)).first()[0]
    if cuts is None:
        return []
    # A key at several places has many rows: it gets a range of its own.
    heavy = {a for a, b in pairwise(cuts) if a == b}
    ends = sorted({*cuts, *(cut - 1 for cut in heavy)})
    place = F.size(F.filter(F.lit(ends), lambda end: end < F.col("key")))
    found = keys.groupBy(place.alias("place")).agg(F.min("key"), F.max("key"), F.count("*")).collect()  # as many rows as ends, at most
    return merge_ranges([tuple(r)[1:] for r in found], splits)


def range_predicates(ranges: list[tuple[int, int, int]], key: str) -> list[str]:
    """SQL conditions that send each row to exactly one read, rows added since and rows without a key included."""
    starts = [lower for lower, *_ in ranges[1:]]
    if not starts:
        return ["1 = 1"]
    return [f"{key} < {starts[0]} OR {key} IS NULL", *(f"{key} >= {a} AND {key} < {b}" for a, b in pairwise(starts)), f"{key} >= {starts[-1]}"]


def source_read_splits(spark: SparkSession, source: Catalog | str, splits: int = 16) -> DataFrame:
    """The even id ranges of every relational table, from a copy of it loaded before."""
    cat = open_catalog(spark, source)
    rows = [(name, n, *part) for name, schema in SCHEMAS.items() if name != "product_event"
            for n, part in enumerate(even_ranges(cat.table(name), schema.fields[0].name, splits), 1)]
    return spark.createDataFrame(rows, "table_name string, split int, lower bigint, upper bigint, row_count bigint")
