"""Declared schemas of the raw tables the KPI jobs read.

Every table is read against these column names and Spark types; a missing
column or a type mismatch fails the load instead of silently yielding NULLs.
Timestamps are instants (``TimestampType``); all calendar bucketing is UTC.
The first column of each table is its key.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, D, B, I, TS = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.IntegerType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "site": _struct(("site_id", L), ("project", S), ("is_test", B), ("status", S),
                    ("currency", S), ("approx_units", I)),
    "unit": _struct(("unit_id", L), ("site_id", L), ("neighbourhood", S), ("status", S)),
    "member_account": _struct(("account_id", L), ("unit_id", L), ("created_at", TS)),
    "signup_request": _struct(("request_id", L), ("unit_id", L), ("step", S), ("is_active", B),
                              ("created_at", TS)),
    "recurring_booking": _struct(("booking_id", L), ("unit_id", L), ("price", D), ("active", B),
                                 ("created_at", TS)),
    "status_history": _struct(("id", L), ("unit_id", L), ("new_status", S), ("changed_by", L),
                               ("created_at", TS)),
    "visit": _struct(("visit_id", L), ("unit_id", L), ("status", S), ("visit_date", TS),
                     ("created_at", TS), ("final_price", D), ("net_duration", D),
                     ("changed_by_account", L), ("cancel_type", S), ("cancel_comments", S)),
    "visit_task": _struct(("id", L), ("visit_id", L), ("entity_id", L), ("entity_type", S),
                          ("title", S), ("price", D)),
    "upsell": _struct(("id", L), ("visit_id", L), ("unit_status", S), ("origin", S),
                      ("created_at", TS)),
    "review": _struct(("id", L), ("visit_id", L), ("visit_rate", D), ("app_rate", D),
                      ("visit_review", S), ("app_review", S), ("created_at", TS)),
    "noslot_event": _struct(("id", L), ("unit_id", L), ("created_at", TS), ("time_needed", D),
                            ("request", S)),
    "product_event": _struct(("uuid", S), ("event", S), ("ts", TS), ("received_at", TS),
                             ("distinct_id", S), ("properties", S)),
}
