"""Shared dimensions: live sites and the units on them.

A site is live when it is not a test building and its status is 'ACTIVE'.
The site table is small and fixed-size, so its join is left to Spark's
size-checked broadcast; the unit dimension grows with the business and is
joined by shuffle on unit_id, always *after* facts have been aggregated to the
unit grain (see :func:`per_unit`), so a unit that books a third of all visits
reaches the join as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.filters import FilterSpec, as_spec, where
from hearth.sources.catalog import Catalog

VISIT_STATUSES = ("FINISHED", "COMPLETED", "PENDING", "CANCELLED")
DONE_STATUSES = ("FINISHED", "COMPLETED")


def live_sites(cat: Catalog) -> DataFrame:
    site = cat.table("site")
    return (site.filter(~F.col("is_test") & (F.col("status") == "ACTIVE"))
            .select("site_id", "project", "currency", "approx_units"))


def live_units(cat: Catalog, filters: FilterSpec | None = None) -> DataFrame:
    """unit_id, project, neighbourhood, unit_status, currency of units on live sites.

    Project, neighbourhood and subscription-type filters are applied here;
    date filters belong to each KPI's own date column.
    """
    spec = as_spec(filters)
    units = (cat.table("unit").filter(F.col("unit_id").isNotNull())
             .select("unit_id", "site_id", "neighbourhood", F.col("status").alias("unit_status"))
             .join(live_sites(cat), "site_id")
             .select("unit_id", "project", "neighbourhood", "unit_status", "currency"))
    return where(units, spec.unit_condition(F.col("project"), F.col("neighbourhood"),
                                            F.col("unit_status")))


def unknown_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit("Unknown"))


def visits_in_scope(cat: Catalog, filters: FilterSpec | None = None,
                    statuses: tuple[str, ...] | None = VISIT_STATUSES) -> DataFrame:
    """Visits with an allowed status inside the visit-date range (visit grain)."""
    spec = as_spec(filters)
    visits = cat.table("visit")
    if statuses is not None:
        visits = visits.filter(F.col("status").isin(*statuses))
    return where(visits, spec.date_condition(F.col("visit_date")))
