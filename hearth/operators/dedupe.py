"""Latest / first row per key as an aggregate.

``max_by``/``min_by`` over a struct ordering key aggregates partially on the
map side, so a key holding a third of all rows is reduced before the shuffle;
a window with row_number would instead pull every row of that key into one
task. Ties are broken by the trailing columns of the ordering (typically the
row id) so results are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: Sequence[str], values: Sequence[str], order: Sequence[Column],
          latest: bool) -> DataFrame:
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    payload = F.struct(*[F.col(v) for v in values])
    pick = F.max_by(payload, ordering) if latest else F.min_by(payload, ordering)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values]))


def latest_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                   order: Sequence[Column]) -> DataFrame:
    """For each key, ``values`` of the row with the greatest ``order`` tuple."""
    return _pick(df, keys, values, order, True)


def first_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                  order: Sequence[Column]) -> DataFrame:
    """For each key, ``values`` of the row with the least ``order`` tuple."""
    return _pick(df, keys, values, order, False)
