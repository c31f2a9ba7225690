"""Interactive entry point: any KPI by name, under the dashboard filters or its own parameters."""

from __future__ import annotations

import inspect
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from hearth.functions.filters import FilterSpec
from hearth.plans import extracts, funnel, noslots, outlook, product, quality, ratings, sessions, visits
from hearth.sources.catalog import Catalog

KPIS = {kpi.__name__: kpi for kpi in (
    funnel.funnel_summary, funnel.funnel_cohort_months, funnel.funnel_breakdown_top100,
    funnel.conversion_source_latest, funnel.conversion_source_first, funnel.recurring_revenue_histogram,
    funnel.adhoc_spend_histogram, funnel.active_subscribers_monthly, funnel.unit_month_end_status,
    funnel.subscriber_monthly_movement, funnel.subscriber_retention_cohorts, funnel.residents_estimate,
    funnel.project_filter_values, funnel.neighbourhood_filter_values, funnel.filters_document,
    visits.visit_summary, visits.visit_monthly, visits.chores_summary, visits.chores_monthly,
    visits.visit_duration_histogram, visits.task_distribution_top30, visits.chore_associations, visits.bookings_by_source,
    visits.bookings_by_source_monthly, visits.last_minute_by_user_type, visits.last_minute_monthly,
    visits.upsell_origin_monthly, visits.cancellations_by_category_source, visits.cancellations_monthly_category,
    visits.cancellations_monthly_app_admin, visits.visit_enriched,
    ratings.ratings_summary, ratings.ratings_monthly, ratings.review_sentiment_counts, ratings.rating_star_distribution,
    noslots.noslot_summary, noslots.noslot_monthly, noslots.noslot_unit_days, noslots.noslot_request_items,
    noslots.noslot_incidents_summary, noslots.noslot_incidents_monthly, noslots.noslot_incidents_weekly,
    noslots.noslot_cube_monthly, noslots.noslot_failure_rate_weekly, noslots.noslot_repeat_tries, noslots.noslot_recovery,
    product.review_step_monthly_users, product.signup_funnel_window, product.signup_funnel_monthly,
    product.signup_funnel_monthly_approx, product.page_load_daily_quantiles, product.page_load_daily_quantiles_approx,
    product.page_load_monthly_bands, product.login_rate_daily, product.login_rate_monthly, product.slot_seekers_monthly,
    product.slot_seekers_all_time, product.slot_seekers_weekly, sessions.event_sessions,
    extracts.unit_funnel_extract, extracts.visit_cube_monthly, extracts.chores_cube_monthly,
    extracts.ratings_cube_monthly, extracts.site_scorecard, quality.source_profile, quality.kpi_invariant_checks,
    outlook.subscriber_churn_risk, outlook.weekly_booking_forecast,
)}


def filtered_kpi_request(spark: SparkSession, source: Catalog | str, kpi: str = "visit_monthly",
                         **options: Any) -> DataFrame:
    """Serve one dashboard request; by default the unfiltered monthly visit series.

    ``options`` are the dashboard filters date_from, date_to, project, neighbourhood
    and sub_type, or parameters of the KPI itself, such as days or as_of. None, an
    empty text and 'all' mean no filter. An option that the KPI doesn't take is an error,
    so that no result passes for a filtered one.
    """
    if kpi not in KPIS:
        raise KeyError(f"unknown KPI {kpi!r}; known: {sorted(KPIS)}")
    given = {name: value for name, value in options.items() if value not in (None, "", "all")}
    takes = inspect.signature(KPIS[kpi]).parameters
    if "filters" in takes:
        filters = {name: given.pop(name) for name in inspect.signature(FilterSpec).parameters if name in given}
        given["filters"] = FilterSpec(**filters)
    if unknown := sorted(given.keys() - takes.keys()):
        raise ValueError(f"{kpi} takes no {', '.join(unknown)}")
    return KPIS[kpi](spark, source, **given)
