"""Dashboard filter algebra.

Five optional filters narrow most KPIs: a date range, a site project, a unit
neighbourhood and a subscription type. The date range applies to the KPI's own
date column (account creation for funnel KPIs, the visit date for visit and
rating KPIs, the event time for unmet demand); the other three apply to the
unit. Unknown or 'all' subscription types are no-ops. Bounds are inclusive; a
bare date is midnight.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.calendar import instant

RECURRING = "RECURRING_SUBSCRIPTION"
ON_DEMAND = "ON_DEMAND_SUBSCRIPTION"
SUBSCRIPTIONS = (RECURRING, ON_DEMAND)


@dataclass(frozen=True)
class FilterSpec:
    date_from: str | None = None
    date_to: str | None = None
    project: str | None = None
    neighbourhood: str | None = None
    sub_type: str | None = None

    @property
    def has_dates(self) -> bool:
        return bool(self.date_from or self.date_to)

    def date_condition(self, col: Column) -> Column | None:
        parts = []
        if self.date_from:
            parts.append(col >= F.lit(instant(self.date_from)))
        if self.date_to:
            parts.append(col <= F.lit(instant(self.date_to)))
        return reduce(lambda a, b: a & b, parts) if parts else None

    def unit_condition(self, project: Column, neighbourhood: Column, status: Column) -> Column | None:
        parts = []
        if self.project and self.project != "all":
            parts.append(project == F.lit(self.project))
        if self.neighbourhood and self.neighbourhood != "all":
            parts.append(neighbourhood == F.lit(self.neighbourhood))
        sub = (self.sub_type or "").lower()
        if sub == "recurring":
            parts.append(status == F.lit(RECURRING))
        elif sub == "ondemand":
            parts.append(status == F.lit(ON_DEMAND))
        elif sub == "non_sub":
            parts.append(status.isNotNull() & ~status.isin(*SUBSCRIPTIONS))
        return reduce(lambda a, b: a & b, parts) if parts else None


NO_FILTERS = FilterSpec()


def where(df: DataFrame, cond: Column | None) -> DataFrame:
    return df if cond is None else df.filter(cond)


def as_spec(filters: "FilterSpec | dict | None") -> FilterSpec:
    if filters is None:
        return NO_FILTERS
    if isinstance(filters, FilterSpec):
        return filters
    return FilterSpec(**{k: v for k, v in dict(filters).items() if v is not None})
