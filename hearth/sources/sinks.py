"""Output sinks: CSV tables, JSON documents and the freshness manifest.

KPI results are aggregates (one row per period or group), so each is written
as a single file per dataset. A dataset whose result is empty is not written
and its previous output stays in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain(df: DataFrame) -> DataFrame:
    """Decimals become doubles; other types are left to the writer."""
    return df.select(*[F.col(f.name).cast("double") if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
                       for f in df.schema.fields])


def _flatten_for_csv(df: DataFrame) -> DataFrame:
    return df.select(*[F.to_json(F.col(f.name)).alias(f.name)
                       if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
                       for f in df.schema.fields])


def write_csv(df: DataFrame, path: str, one_file: bool = True) -> None:
    rows = _flatten_for_csv(_plain(df))
    ((rows.coalesce(1) if one_file else rows).write.mode("overwrite").option("header", True)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").csv(path))


def write_json(df: DataFrame, path: str) -> None:
    (_plain(df).coalesce(1).write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").option("ignoreNullFields", False).json(path))


def write_manifest(spark: SparkSession, path: str, run_time: dt.datetime) -> None:
    stamp = run_time.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat() + "Z"
    spark.createDataFrame([(stamp,)], "updated_at string").coalesce(1).write.mode("overwrite").json(path)
