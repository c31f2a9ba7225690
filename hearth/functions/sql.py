"""The library's own rules as functions for plain Spark SQL.

They are SQL functions, not Python ones, so Spark plans them like the rest of a query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.functions.jsonprops import SUBSCRIPTION_FREQUENCIES
from hearth.functions.money import ILS_PER_USD, USD_PER_GBP
from hearth.sources.catalog import Catalog, open_catalog


def register_sql_functions(spark: SparkSession) -> None:
    """Add usd_amount, request_type and is_live_site to the session."""
    frequencies = ", ".join(f"'{name}'" for name in SUBSCRIPTION_FREQUENCIES)
    for function in (
        f"""usd_amount(amount DOUBLE, currency STRING) RETURNS DOUBLE COMMENT 'Amount of a site''s currency in US dollars'
            RETURN CASE currency WHEN 'ILS' THEN amount / {ILS_PER_USD}D WHEN 'GBP' THEN amount * {USD_PER_GBP}D ELSE amount END""",
        f"""request_type(frequency STRING) RETURNS STRING COMMENT 'Subscription or One-time, by how often a visit was asked for'
            RETURN CASE WHEN frequency IN ({frequencies}) THEN 'Subscription' ELSE 'One-time' END""",
        """is_live_site(is_test BOOLEAN, status STRING) RETURNS BOOLEAN COMMENT 'Whether a site counts in the KPIs'
            RETURN coalesce(NOT is_test AND status = 'ACTIVE', false)""",
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {function}")


PROJECT_DEMAND = """
WITH live AS (SELECT u.unit_id, s.project, s.currency FROM {unit} u JOIN {site} s ON u.site_id = s.site_id WHERE is_live_site(s.is_test, s.status)),
paid AS (SELECT unit_id, sum(final_price) AS price FROM {visit} WHERE status IN ('FINISHED', 'COMPLETED') GROUP BY unit_id),
asked AS (SELECT unit_id, count_if(request_type(item.frequency) = 'Subscription') AS subscription, count_if(request_type(item.frequency) = 'One-time') AS onetime
          FROM {noslot_event} LATERAL VIEW OUTER explode(from_json(request, 'array<struct<frequency:string>>')) AS item GROUP BY unit_id)
SELECT project, sum(usd_amount(price, currency)) AS revenue_usd, coalesce(sum(subscription), 0) AS unmet_subscription, coalesce(sum(onetime), 0) AS unmet_onetime
FROM live LEFT JOIN paid USING (unit_id) LEFT JOIN asked USING (unit_id) GROUP BY project
"""


def sql_functions(spark: SparkSession, source: Catalog | str) -> DataFrame:
    """Revenue and unmet requests of each live project, in plain SQL with the library's functions."""
    register_sql_functions(spark)
    cat = open_catalog(spark, source)
    return spark.sql(PROJECT_DEMAND, **{name: cat.table(name) for name in ("unit", "site", "visit", "noslot_event")})
