"""Data-quality jobs: a load profile of every raw table and cross-KPI identities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.sources.catalog import Catalog, open_catalog
from hearth.sources.schemas import SCHEMAS


def table_profile(cat: Catalog, name: str) -> DataFrame:
    """One row: rows, NULL keys, distinct keys, repeated rows and orphan unit ids of a table.

    Rows are told apart by their key and a 64-bit hash of all columns, so that long
    texts stay out of the shuffle. The hash skips NULLs; where they are is hashed too.
    """
    df = cat.table(name)
    key = df.columns[0]
    digest = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    keys = (df.groupBy(F.col(key).alias("key"), digest.alias("digest")).agg(F.count("*").alias("n"))
            .groupBy("key").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeated")))
    rows = keys.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("key_nulls"),
                    F.count("key").alias("distinct_keys"),
                    F.coalesce(F.sum("repeated"), F.lit(0)).alias("repeated_rows"))
    if "unit_id" in df.columns and name != "unit":
        known = cat.table("unit").select("unit_id").distinct()
        orphans = (df.filter(F.col("unit_id").isNotNull()).join(known, "unit_id", "left_anti")
                   .agg(F.count("*").cast("bigint").alias("orphan_units")))
        orphan_col = orphans.scalar()
    else:
        orphan_col = F.lit(None).cast("bigint")
    return rows.select(F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
                       F.col("key_nulls").cast("bigint"), "distinct_keys",
                       F.col("repeated_rows").cast("bigint"), orphan_col.alias("orphan_units"))


def source_profile(spark: SparkSession, source: Catalog | str, tables: list[str] | None = None) -> DataFrame:
    """Profile each raw table; loading validates the declared columns and types first."""
    cat = open_catalog(spark, source)
    names = tables or list(SCHEMAS)
    return reduce(DataFrame.unionByName, [table_profile(cat, n) for n in names])


def _profile_sql(name: str, cols: list[str]) -> str:
    key = cols[0]
    orphan = ("(SELECT count(*) FROM {t} WHERE unit_id IS NOT NULL AND unit_id NOT IN "
              "(SELECT unit_id FROM unit WHERE unit_id IS NOT NULL))".format(t=name)
              if "unit_id" in cols and name != "unit" else "NULL::BIGINT")
    return (f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE {key} IS NULL) AS key_nulls, "
            f"count(DISTINCT {key}) AS distinct_keys, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows, "
            f"{orphan} AS orphan_units FROM {name}")


SOURCE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(n, [f.name for f in s.fields]) for n, s in SCHEMAS.items())


def kpi_invariant_checks(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Cross-check published KPIs: each identity as (left, right, holds)."""
    from hearth.plans import funnel, noslots, product, ratings, visits

    cat = open_catalog(spark, source)

    def one(df: DataFrame, expr):
        return df.select(F.coalesce(expr, F.lit(0)).cast("bigint")).scalar()

    def total(df: DataFrame, col: str):
        return one(df.agg(F.sum(col).alias("_s")), F.col("_s"))

    fc = visits.visit_summary(spark, cat)
    checks = [
        ("leads_vs_units", one(funnel.funnel_summary(spark, cat), F.col("leads")),
         one(funnel.residents_estimate(spark, cat), F.col("total_apartments"))),
        ("finished_monthly", one(fc, F.col("finished_completed")),
         total(visits.visit_monthly(spark, cat), "finished_completed")),
        ("bookings_total", total(visits.bookings_by_source(spark, cat), "count"), one(fc, F.col("finished_completed"))),
        ("chores_vs_titles", one(visits.chores_summary(spark, cat, statuses=("FINISHED", "COMPLETED")),
                                 F.col("chore_count")),
         total(visits.task_counts_by_title(spark, cat), "count")),
        ("reviews_monthly", one(ratings.ratings_summary(spark, cat), F.col("total_reviews")),
         total(ratings.ratings_monthly(spark, cat), "review_count")),
        ("incidents_weekly", one(noslots.noslot_incidents_summary(spark, cat), F.col("total_incidents")),
         one(noslots.noslot_incidents_weekly(spark, cat).agg(
             F.sum(F.col("sub_incidents") + F.col("onetime_incidents")).alias("_s")), F.col("_s"))),
        ("seekers_weekly", one(product.slot_seekers_all_time(spark, cat),
                               F.col("onetime_incidents") + F.col("sub_incidents")),
         one(product.slot_seekers_weekly(spark, cat).agg(
             F.sum(F.col("onetime_incidents") + F.col("sub_incidents")).alias("_s")), F.col("_s"))),
    ]
    rows = [spark.range(1).select(F.lit(name).alias("check_name"), left.alias("left_value"),
                                  right.alias("right_value"))
            for name, left, right in checks]
    return reduce(DataFrame.unionByName, rows).withColumn(
        "holds", F.col("left_value") == F.col("right_value"))
