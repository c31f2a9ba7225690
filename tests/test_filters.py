"""Dashboard filters compared with the same filters written in SQL."""

import pytest

from hearth.functions.filters import FilterSpec
from hearth.oracle import diff, duckdb_frame, rows_of_pandas, rows_of_spark
from hearth.plans import noslots, visits

SPECS = [
    FilterSpec(date_from="2024-01-01", date_to="2024-12-31"),
    FilterSpec(sub_type="recurring"),
    FilterSpec(sub_type="non_sub"),
    FilterSpec(neighbourhood="North Quarter", date_from="2023-06-15T12:00:00"),
]


def _instant(text: str) -> str:
    return text.replace("T", " ") if "T" in text else text + " 00:00:00"


def _where(spec: FilterSpec, date_col: str) -> str:
    parts = ["TRUE"]
    if spec.date_from:
        parts.append(f"{date_col} >= TIMESTAMPTZ '{_instant(spec.date_from)}+00'")
    if spec.date_to:
        parts.append(f"{date_col} <= TIMESTAMPTZ '{_instant(spec.date_to)}+00'")
    if spec.project:
        parts.append(f"s.project = '{spec.project}'")
    if spec.neighbourhood:
        parts.append(f"u.neighbourhood = '{spec.neighbourhood}'")
    if spec.sub_type == "recurring":
        parts.append("u.status = 'RECURRING_SUBSCRIPTION'")
    if spec.sub_type == "non_sub":
        parts.append("u.status NOT IN ('RECURRING_SUBSCRIPTION','ON_DEMAND_SUBSCRIPTION')")
    return " AND ".join(parts)


LIVE = "JOIN unit u ON u.unit_id = {t}.unit_id JOIN site s ON s.site_id = u.site_id AND NOT s.is_test AND s.status = 'ACTIVE'"


def _check(spark, root, df, sql):
    cols = df.columns
    problems = diff(rows_of_spark(df, cols), rows_of_pandas(duckdb_frame(sql, root), cols), tol=0.0100001)
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("spec", SPECS, ids=str)
def test_visit_monthly_filtered(spark, sf001, spec):
    sql = f"""SELECT strftime(v.visit_date AT TIME ZONE 'UTC', '%Y-%m') AS visit_month,
       count(*) FILTER (WHERE v.status IN ('FINISHED','COMPLETED')) AS finished_completed,
       count(*) FILTER (WHERE v.status = 'PENDING') AS pending, count(*) FILTER (WHERE v.status = 'CANCELLED') AS cancelled,
       round(100.0::DOUBLE * count(*) FILTER (WHERE v.status IN ('FINISHED','COMPLETED'))
             / nullif(count(*) FILTER (WHERE v.status IN ('FINISHED','COMPLETED','CANCELLED')), 0), 1) AS finished_pct,
       round(avg(v.net_duration * 60.0::DOUBLE) FILTER (WHERE v.status IN ('FINISHED','COMPLETED') AND v.net_duration > 0))
         AS avg_duration_mins
    FROM visit v {LIVE.format(t='v')}
    WHERE v.status IN ('FINISHED','COMPLETED','PENDING','CANCELLED') AND {_where(spec, 'v.visit_date')}
    GROUP BY 1"""
    _check(spark, sf001, visits.visit_monthly(spark, sf001, spec), sql)


@pytest.mark.parametrize("spec", SPECS, ids=str)
def test_noslot_incidents_filtered(spark, sf001, spec):
    base = noslots.NOSLOT_REQUEST_ITEMS_SQL
    sql = f"""WITH items AS ({base})
    SELECT count(*) AS total_incidents, count(*) FILTER (WHERE visit_type = 'Subscription') AS sub_incidents,
           count(*) FILTER (WHERE visit_type = 'One-time') AS onetime_incidents
    FROM items i {LIVE.format(t='i')} WHERE {_where(spec, 'i.created_at')}"""
    _check(spark, sf001, noslots.noslot_incidents_summary(spark, sf001, spec), sql)
