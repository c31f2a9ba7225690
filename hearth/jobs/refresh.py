"""Daily full refresh: recompute every published KPI dataset and write it.

Order and failure policy:
* every source table is read against its declared schema first (a missing
  column or wrong type aborts before anything is written), and the load
  profile of the sources is published next to the outputs;
* each dataset is computed, counted, and written if it has rows (an empty
  result keeps the previous file);
* a failure in a relational dataset aborts the run before the manifest;
  product-event datasets fail independently and are recorded as not written;
* the freshness manifest with the UTC run time is written last.

A rerun recomputes everything from the sources and overwrites the same
paths, so a run interrupted half-way is repaired by running again.
"""

from __future__ import annotations

import datetime as dt
import uuid as _uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from hearth.plans import extracts, funnel, noslots, product, quality, ratings, visits
from hearth.plans.dims import live_units
from hearth.session import shared_dir
from hearth.sources.catalog import Catalog, open_catalog
from hearth.sources.schemas import SCHEMAS
from hearth.sources.sinks import write_csv, write_json, write_manifest
from hearth.streaming.events import typed

DONE = ("FINISHED", "COMPLETED")

# Results written as JSON documents (single-row records and nested documents).
JSON_DATASETS = {
    "residents_estimate", "funnel_summary", "visit_summary", "chores_summary", "ratings_summary",
    "review_sentiment_counts", "rating_star_distribution", "noslot_summary", "noslot_incidents_summary",
    "filters_document", "slot_seekers_all_time",
}
# Grows with the units served: dealt by key into a fixed number of sorted files, the same in every run.
MANY_ROWS = {"unit_funnel_extract": "apt_id"}
EXTRACT_FILES = 32
# Pages of the dashboard that read one document: its parts and the datasets that they hold.
DOCUMENTS = {
    "last_minute_document": {"by_user_type": "last_minute_by_user_type", "timeseries": "last_minute_monthly"},
    "cancellations_document": {"summary": "cancellations_by_category_source", "by_category": "cancellations_monthly_category",
                               "by_source": "cancellations_monthly_app_admin"},
    "bookings_document": {"summary": "bookings_by_source", "timeseries": "bookings_by_source_monthly"},
    "noslot_incidents_document": {"summary": "noslot_incidents_summary", "timeseries": "noslot_incidents_monthly"},
}
PRODUCT_DATASETS = {
    "page_load_daily_quantiles", "login_rate_daily", "review_step_monthly_users", "signup_funnel_monthly",
    "slot_seekers_monthly", "slot_seekers_all_time", "slot_seekers_weekly",
}


def datasets(as_of: dt.datetime) -> list[tuple[str, Callable[[SparkSession, Catalog], DataFrame]]]:
    """Published datasets in write order, each with its batch parameters."""
    return [
        ("residents_estimate", lambda s, c: funnel.residents_estimate(s, c, fallback="zero")),
        ("funnel_summary", funnel.funnel_summary),
        ("funnel_cohort_months", funnel.funnel_cohort_months),
        ("funnel_breakdown_top100", funnel.funnel_breakdown_top100),
        ("conversion_source_latest", funnel.conversion_source_latest),
        ("conversion_source_first", funnel.conversion_source_first),
        ("recurring_revenue_histogram", funnel.recurring_revenue_histogram),
        ("adhoc_spend_histogram", funnel.adhoc_spend_histogram),
        ("active_subscribers_monthly", lambda s, c: funnel.active_subscribers_monthly(s, c, as_of=as_of)),
        ("visit_summary", visits.visit_summary),
        ("visit_monthly", visits.visit_monthly),
        ("chores_summary", lambda s, c: visits.chores_summary(s, c, statuses=DONE)),
        ("chores_monthly", visits.chores_monthly),
        ("last_minute_by_user_type", lambda s, c: visits.last_minute_by_user_type(s, c, statuses=DONE)),
        ("last_minute_monthly", lambda s, c: visits.last_minute_monthly(s, c, statuses=DONE)),
        ("cancellations_by_category_source", visits.cancellations_by_category_source),
        ("cancellations_monthly_category", visits.cancellations_monthly_category),
        ("cancellations_monthly_app_admin", visits.cancellations_monthly_app_admin),
        ("visit_duration_histogram", visits.visit_duration_histogram),
        ("task_distribution_top30", visits.task_distribution_top30),
        ("bookings_by_source", visits.bookings_by_source),
        ("bookings_by_source_monthly", visits.bookings_by_source_monthly),
        ("ratings_summary", ratings.ratings_summary),
        ("ratings_monthly", ratings.ratings_monthly),
        ("review_sentiment_counts", ratings.review_sentiment_counts),
        ("rating_star_distribution", ratings.rating_star_distribution),
        ("noslot_summary", noslots.noslot_summary),
        ("noslot_monthly", noslots.noslot_monthly),
        ("noslot_incidents_summary", noslots.noslot_incidents_summary),
        ("noslot_incidents_monthly", noslots.noslot_incidents_monthly),
        ("noslot_incidents_weekly", noslots.noslot_incidents_weekly),
        ("filters_document", funnel.filters_document),
        ("unit_funnel_extract", extracts.unit_funnel_extract),
        ("visit_cube_monthly", extracts.visit_cube_monthly),
        ("chores_cube_monthly", extracts.chores_cube_monthly),
        ("ratings_cube_monthly", extracts.ratings_cube_monthly),
        ("noslot_cube_monthly", noslots.noslot_cube_monthly),
        ("page_load_daily_quantiles", product.page_load_daily_quantiles),
        ("login_rate_daily", product.login_rate_daily),
        ("review_step_monthly_users", product.review_step_monthly_users),
        ("signup_funnel_monthly", product.signup_funnel_monthly),
        ("slot_seekers_monthly", product.slot_seekers_monthly),
        ("slot_seekers_all_time", product.slot_seekers_all_time),
        ("slot_seekers_weekly", product.slot_seekers_weekly),
    ]


def star_document(stars: DataFrame) -> DataFrame:
    """The star distribution as one row: the lists visit and app, each with the counts by star."""
    def of(kind: str) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct("star", "count")))).alias(kind)

    return stars.agg(of("visit"), of("app"))


def _write(name: str, result: DataFrame, out_dir: str) -> None:
    if name == "rating_star_distribution":
        result = star_document(result)
    order = [c for c, kind in result.dtypes if not kind.startswith("map")]
    if name in MANY_ROWS:
        result = result.repartition(EXTRACT_FILES, MANY_ROWS[name]).sortWithinPartitions(*order)
    else:
        result = result.coalesce(1).sortWithinPartitions(*order)  # one file: a global sort would shuffle the rows for nothing
    if name in JSON_DATASETS:
        write_json(result, f"{out_dir}/{name}.json")
    else:
        write_csv(result, f"{out_dir}/{name}.csv", one_file=name not in MANY_ROWS)


def document(parts: dict[str, DataFrame]) -> DataFrame:
    """One row with a column for each part: the sorted list of its rows. Every part is one row per period or group."""
    columns = [df.agg(F.array_sort(F.collect_list(F.struct(*df.columns))).alias(name)) for name, df in parts.items()]
    first, *others = columns
    for other in others:
        first = first.crossJoin(other)  # one row each
    return first


def with_parsed_log(cat: Catalog) -> tuple[Catalog, DataFrame | None]:
    """The catalog with the whole event log parsed once and kept on the executors' disks, and the kept rows.

    Unlike the typed event table, it has every arrival of an event id: the datasets choose
    between them as they do in the log. A log that can't be read leaves the catalog as it is.
    Counting parses it before datasets read it in several branches at once, which would each parse it.
    """
    try:
        rows = typed(cat.table("product_event")).persist(StorageLevel.DISK_ONLY)
        rows.count()
    except Exception:  # each product-event dataset then fails, and is reported, on its own
        return cat, None
    return cat.with_tables(typed_event=rows), rows


def shared_steps(cat: Catalog, with_events: bool = True) -> list[DataFrame]:
    """The steps that several datasets begin with.

    While one is persisted, Spark reads it wherever the plan of a dataset holds the same step.
    """
    steps = [live_units, visits.unit_visit_months, visits.unit_chore_months, visits.cancellations, ratings.reviewed_visits,
             noslots.request_elements, noslots.unit_days]
    return [step(cat) for step in steps + ([product.page_loads, product.seeking_rows] if with_events else [])]


def refresh_all(spark: SparkSession, source: Catalog | str, out_dir: str,
                as_of: dt.datetime | None = None) -> list[tuple[str, int | None, bool]]:
    """Recompute and write every dataset; returns (dataset, row_count, written) per dataset."""
    run_time = as_of or dt.datetime.now(dt.timezone.utc)
    cat = open_catalog(spark, source)
    relational = [name for name in SCHEMAS if name != "product_event"]
    for name in relational:
        cat.table(name)
    try:
        write_csv(quality.source_profile(spark, cat), f"{out_dir}/_source_profile.csv")
    except Exception:  # an event log that can't be read must not stop the relational datasets
        write_csv(quality.source_profile(spark, cat, relational), f"{out_dir}/_source_profile.csv")
    cat, log = with_parsed_log(cat)
    shared = [step.persist(StorageLevel.DISK_ONLY) for step in shared_steps(cat, log is not None)]
    report: list[tuple[str, int | None, bool]] = []
    parts = {name for members in DOCUMENTS.values() for name in members.values()}
    kept: dict[str, DataFrame] = {}
    try:
        for name, build in datasets(run_time):
            cached = None
            try:
                cached = build(spark, cat).persist(StorageLevel.MEMORY_AND_DISK)
                rows = cached.count()
                if rows > 0:
                    _write(name, cached, out_dir)
                report.append((name, rows, rows > 0))
                if name in parts:
                    kept[name] = cached
            except Exception:
                if name not in PRODUCT_DATASETS:
                    raise
                report.append((name, None, False))
            finally:
                if cached is not None and name not in kept:
                    cached.unpersist()
        for name, members in DOCUMENTS.items():
            write_json(document({part: kept[dataset] for part, dataset in members.items()}), f"{out_dir}/{name}.json")
    finally:
        for cached in [*kept.values(), *shared, *([] if log is None else [log])]:
            cached.unpersist()
    write_manifest(spark, f"{out_dir}/last_updated.json", run_time)
    return report


def kpi_daily_refresh(spark: SparkSession, source: Catalog | str, out_dir: str | None = None,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Run the refresh into ``out_dir`` (default: a new folder under the shared checkpoint
    directory) and return one row per dataset."""
    target = out_dir or shared_dir(spark, "hearth", "refresh", _uuid.uuid4().hex)
    report = refresh_all(spark, source, target, as_of)
    return spark.createDataFrame(report, "dataset string, row_count bigint, written boolean")
