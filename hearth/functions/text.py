"""Text classifiers for cancellation records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staff-note keywords marking a cancellation as caused by operations. They are
# matched literally (dot and dollar sign are plain characters) as substrings
# of the lower-cased comment; trailing spaces are part of the keyword.
OPS_KEYWORDS = (
    "duplicate", "double.booking", "rebook", "dbl", "dup ", "dup$", "ooc", "edit",
    "removed", "churn", "frozen", "reschedul", "cancel ahead", "no response",
    "ops ", "admin ", "bug ", "scripted", "outstanding balance",
)

# Cancellation types that are reschedules, not cancellations.
RESCHEDULE_TYPES = ("APP_RESCHEDULE_NOW", "APP_RESCHEDULE_LATER")


def mentions_ops(comment: Column) -> Column:
    text = F.lower(F.coalesce(comment, F.lit("")))
    return reduce(lambda a, b: a | b, [text.contains(k) for k in OPS_KEYWORDS])


def cancel_category(cancel_type: Column, price: Column) -> Column:
    return (F.when(cancel_type.isin("APP_CANCELLED_OUT_POLICY", "ADMIN_CANCELLED_OUT_POLICY"),
                   F.when(price > 0, F.lit("OOP Charged")).otherwise(F.lit("OOP Free")))
            .when(cancel_type.isin("APP_CANCELLED_IN_POLICY", "ADMIN_CANCELLED_IN_POLICY"), "In Policy")
            .when(cancel_type == "APP_CANCELLED_IN_FREE_TRIAL", "From Plan")
            .when(cancel_type.isin("ADMIN_FREE_CANCELLATION", "APP_FREE_CANCELLATION"), "From Free")
            .otherwise("Other"))


def cancel_source(cancel_type: Column, comment: Column) -> Column:
    return (F.when(mentions_ops(comment), "Ops")
            .when(cancel_type.like("ADMIN_%"), "Admin")
            .otherwise("Customer"))
