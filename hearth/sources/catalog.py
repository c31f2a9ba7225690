"""Catalog of raw tables.

A :class:`Catalog` resolves a logical table name to a DataFrame read with its
declared schema. Parquet folders are the default (one ``<name>.parquet`` file
or directory per table, partitioned layouts included); a JDBC reader can be
plugged in for the relational tables. DataFrames are created once per catalog
so every KPI built from the same catalog shares scans in one plan.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hearth.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def validate_schema(name: str, found: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in found.fields}
    for field in declared.fields:
        if field.name not in have:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        if have[field.name] != field.dataType:
            # Instants may arrive zone-less from some writers; both are accepted.
            pair = {type(have[field.name]), type(field.dataType)}
            if pair != {T.TimestampType, T.TimestampNTZType}:
                raise SchemaMismatch(
                    f"{name}.{field.name}: declared {field.dataType.simpleString()}, "
                    f"found {have[field.name].simpleString()}")


class Catalog:
    """Named raw tables read against their declared schemas.

    ``root`` is a folder holding ``<table>.parquet`` entries. ``readers`` maps
    a table name to a callable returning its DataFrame (for example a
    partitioned JDBC read) and takes precedence over the folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, *,
                 readers: dict[str, Callable[[SparkSession], DataFrame]] | None = None,
                 schemas: dict[str, T.StructType] | None = None,
                 validate: bool = True) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.readers = dict(readers or {})
        self.schemas = dict(schemas or SCHEMAS)
        self.validate = validate
        self._frames: dict[str, DataFrame] = {}
        self._from_folder: set[str] = set()

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no reader and no root folder for table {name!r}")
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name in self.readers:
                df = self.readers[name](self.spark)
            else:
                df = self.spark.read.parquet(self.path(name))
                self._from_folder.add(name)
            self._frames[name] = self._declared(name, df)
        return self._frames[name]

    def _declared(self, name: str, df: DataFrame) -> DataFrame:
        declared = self.schemas.get(name)
        if declared is None:
            return df
        if self.validate:
            validate_schema(name, df.schema, declared)
        return df.select(*[df[f.name].cast(f.dataType) for f in declared.fields])

    def files(self, name: str) -> list[str] | None:
        """The files of a table that lies in the folder; None for a table from elsewhere."""
        df = self.table(name)
        return sorted(map(unquote, df.inputFiles())) if name in self._from_folder else None

    def with_files(self, name: str, files: list[str]) -> "Catalog":
        """A catalog like this one that reads only these files of a table in the folder."""
        part = self.spark.read.option("basePath", self.root).parquet(*files)
        return self.with_tables(**{name: self._declared(name, part)})

    def has(self, name: str) -> bool:
        """Whether ``name`` was registered or has a reader of its own; the folder isn't searched."""
        return name in self._frames or name in self.readers

    def with_tables(self, **tables: DataFrame) -> "Catalog":
        """A catalog like this one that has ``tables`` instead of its own of these names."""
        other = Catalog(self.spark, self.root, readers=self.readers, schemas=self.schemas, validate=self.validate)
        other._frames = self._frames | tables
        other._from_folder = self._from_folder - tables.keys()
        return other

    def register(self, name: str, df: DataFrame) -> None:
        """Use ``df`` as table ``name`` (derived inputs, fixtures)."""
        self._frames[name] = df
        self._from_folder.discard(name)

    __getitem__ = table


def open_catalog(spark: SparkSession, source: "Catalog | str") -> Catalog:
    """Return ``source`` if it already is a catalog, else a parquet catalog at that folder."""
    if isinstance(source, Catalog):
        return source
    return Catalog(spark, str(source))


def jdbc_reader(url: str, table: str, predicates: list[str],
                properties: dict[str, str] | None = None) -> Callable[[SparkSession], DataFrame]:
    """Parallel JDBC scan of a relational table, one read for each predicate.

    :func:`hearth.sources.splits.range_predicates` makes predicates that share the rows
    out evenly. Credentials come from ``properties`` supplied by the caller's environment
    or secret store, never from code.
    """

    def read(spark: SparkSession) -> DataFrame:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})

    return read
