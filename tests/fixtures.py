"""Small hand-built tables for semantic edge cases (all rows invented for tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from hearth.sources.catalog import Catalog
from hearth.sources.schemas import SCHEMAS


def ts(text: str | None):
    if text is None:
        return None
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def catalog(spark, **tables) -> Catalog:
    """A catalog whose tables are the given row lists; unspecified tables are empty."""
    cat = Catalog(spark, None)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        cat.register(name, spark.createDataFrame(rows, schema))
    return cat


SITES = [
    (1, "Alpha", False, "ACTIVE", "ILS", 100),
    (2, "Beta", False, "ACTIVE", "GBP", 0),
    (3, "Gamma", True, "ACTIVE", "USD", 50),
    (4, "Delta", False, "CLOSED", None, None),
    (5, None, False, "ACTIVE", None, None),
]
