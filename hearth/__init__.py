"""hearth: service-marketplace KPI analytics on Spark.

Every KPI is a lazy Spark DataFrame built from DataFrame expressions over a
:class:`~hearth.sources.catalog.Catalog` of raw tables. Nothing is computed on
the driver; actions happen only in sinks, tests and the refresh job.
"""

from hearth.session import build_session
from hearth.sources.catalog import Catalog, open_catalog
from hearth.functions.filters import FilterSpec

__all__ = ["build_session", "Catalog", "open_catalog", "FilterSpec"]
