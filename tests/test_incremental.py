"""Cubes refreshed by changed months, even read splits, and the SQL functions."""

import glob

import pytest
from pyspark.sql import functions as F

from hearth.functions.sql import register_sql_functions, sql_functions
from hearth.oracle import diff
from hearth.plans import visits
from hearth.sources.splits import even_ranges, merge_ranges, range_predicates, source_read_splits
from tests.fixtures import catalog


def files(out):
    return {f: open(f, "rb").read() for f in glob.glob(f"{out}/*_monthly/month=*/part-*")}


def months_of(names):
    return {(f.split("/month=")[0].rsplit("/", 1)[1], f.split("/month=")[1][:7]) for f in names}


@pytest.mark.parametrize("keys", [
    [2 ** n for n in range(60)], [5] * 900 + [*range(1000, 1100)], [*range(500)] + [1 << 50], [7], [], [3] * 50 + [4] * 50 + [9] * 900, [-5, None, 0, 5]], ids=str)
def test_even_ranges(spark, keys):
    splits = 16
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    known = [k for k in keys if k is not None]
    ranges = even_ranges(df, "id", splits)
    assert len(ranges) <= splits and sum(rows for *_, rows in ranges) == len(known)
    for (lower, upper, rows), after in zip(ranges, [*ranges[1:], None]):
        assert rows == sum(lower <= k <= upper for k in known) > 0
        assert rows <= -(-2 * len(known) // splits) or lower == upper
        assert after is None or upper < after[0]
    conditions = range_predicates(ranges, "id")
    assert df.select(sum((F.coalesce(F.expr(c), F.lit(False)).cast("int") for c in conditions), F.lit(0)).alias("n")).where("n != 1").count() == 0


def test_merged_ranges_stay_below_twice_the_mean():
    assert merge_ranges([(n, n, 1) for n in range(100)], 10) == [(n, n + 19, 20) for n in range(0, 100, 20)]


def test_splits_of_all_tables(spark, sf0001):
    rows = source_read_splits(spark, sf0001, 4).collect()
    assert {r.table_name for r in rows if r.split == 1} >= {"site", "unit", "visit"}
    assert sum(r.row_count for r in rows if r.table_name == "visit") == spark.read.parquet(f"{sf0001}/visit.parquet").count()


def test_plain_sql_gives_the_published_revenue(spark, sf0001):
    published = visits.visit_summary(spark, sf0001).first()["net_revenue"]
    assert sum(r.revenue_usd or 0 for r in sql_functions(spark, sf0001).collect()) == pytest.approx(published, abs=0.01)
    register_sql_functions(spark)
    assert tuple(spark.sql("SELECT usd_amount(3.65, 'ILS'), usd_amount(1, NULL), request_type('every-day'), request_type(NULL), is_live_site(NULL, 'ACTIVE')").first()) \
        == (1.0, 1.0, "Subscription", "One-time", False)
