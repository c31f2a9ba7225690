"""Parsing of JSON payloads: product-event properties and no-slot requests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event properties read by the KPIs, all as raw JSON text (JSON true reads 'true').
PROPERTY_FIELDS = ("scope", "label", "value", "isTest", "$geoip_country_code")
PROPERTIES_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in PROPERTY_FIELDS])

# Request frequencies that make an unmet-demand request a subscription request
# (exact text; any other value, a missing one or no element is one-time).
SUBSCRIPTION_FREQUENCIES = (
    "once-a-week", "twice-a-week", "three-a-week", "four-times-a-week", "every-day",
    "once-in-2-week", "once-a-month",
)
REQUEST_SCHEMA = T.ArrayType(T.StructType([T.StructField("frequency", T.StringType(), True)]))


def _alone(text: Column) -> Column:
    """The text in brackets: as an array, one JSON value and nothing after it has one element."""
    return F.concat(F.lit("["), text, F.lit("]"))


STRICT = {"allowSingleQuotes": "false"}


def parse_properties(properties: Column) -> Column:
    """Struct of the known property fields; NULL fields when unparsable or missing.

    Text after the object, single quotes and anything but an object are unparsable.
    """
    parsed = F.from_json(_alone(properties), T.ArrayType(PROPERTIES_SCHEMA), STRICT)
    return F.when(F.size(parsed) == 1, parsed[0])


def request_items(request: Column) -> Column:
    """Array of request elements; a bare object parses as a one-element array."""
    parsed = F.from_json(_alone(request), T.ArrayType(T.StringType()), STRICT)
    return F.from_json(F.when(F.size(parsed) == 1, parsed[0]), REQUEST_SCHEMA)


def visit_type(frequency: Column) -> Column:
    return F.when(frequency.isin(*SUBSCRIPTION_FREQUENCIES), "Subscription").otherwise("One-time")
