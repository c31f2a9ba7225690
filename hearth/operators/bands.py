"""Ordered band assignment (label + sort key) by first matching upper edge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def band(value: Column, edges: Sequence[float], orders: Sequence[int], labels: Sequence[str]) -> tuple[Column, Column]:
    """(label, order) for ``value``: the first band whose edge exceeds it, else the last band.

    ``edges`` has one entry fewer than ``labels``. A NULL value falls in the
    last band, like the ELSE branch of a CASE expression.
    """
    label = F.lit(labels[-1])
    order = F.lit(orders[-1])
    for edge, lab, ordv in reversed(list(zip(edges, labels[:-1], orders[:-1]))):
        label = F.when(value < edge, F.lit(lab)).otherwise(label)
        order = F.when(value < edge, F.lit(ordv)).otherwise(order)
    return label, order.cast("int")


def edge_bands(edges: Sequence[int]) -> tuple[list[int], list[str]]:
    """Bands [0, e1), [e1, e2), ..., [e_last, inf) labelled 'a-b' and 'e_last+'."""
    lows = [0, *edges]
    labels = [f"{lo}-{hi}" for lo, hi in zip(lows, edges)] + [f"{edges[-1]}+"]
    return lows, labels
