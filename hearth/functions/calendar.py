"""UTC calendar keys: month 'yyyy-MM', Monday week 'yyyy-MM-dd', calendar day.

KPIs bucket instants by the UTC calendar. Sessions built by
:func:`hearth.session.build_session` run in UTC, where these helpers add no
work; under another session time zone the instant is shifted first so the
rendered wall clock is the UTC one.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Universal", "Zulu"}


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    return spark.conf.get("spark.sql.session.timeZone") if spark else "UTC"


def utc_wall(ts: Column | str) -> Column:
    col = F.col(ts) if isinstance(ts, str) else ts
    zone = _session_zone()
    return col if zone in _UTC_NAMES else F.to_utc_timestamp(col, zone)


def month_start(ts: Column | str) -> Column:
    return F.date_trunc("month", utc_wall(ts))


def month_key(ts: Column | str) -> Column:
    """'yyyy-MM' of the UTC month; NULL stays NULL."""
    return F.date_format(utc_wall(ts), "yyyy-MM")


def week_key(ts: Column | str) -> Column:
    """'yyyy-MM-dd' of the Monday that starts the UTC week."""
    return F.date_format(F.date_trunc("week", utc_wall(ts)), "yyyy-MM-dd")


def utc_day(ts: Column | str) -> Column:
    return F.to_date(utc_wall(ts))


def instant(value: str | datetime | None) -> datetime | None:
    """Parse a user bound ('2025-01-31' or ISO time) as a UTC instant.

    A bare date is midnight, so as an upper bound it excludes the rest of that day.
    """
    if value is None or isinstance(value, datetime):
        if isinstance(value, datetime) and value.tzinfo is None:
            return value.replace(tzinfo=timezone.utc)
        return value
    text = str(value).strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)
