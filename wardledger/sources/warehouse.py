"""Warehouse access: input tables conformed to their declared schemas, plus business rules."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardledger.rules import Rules
from wardledger.sources.folders import contains_path, create_scratch_folder
from wardledger.sources.schemas import TABLES


class MissingColumnError(ValueError):
    """Raised when a table is missing a column required by its declared schema."""


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select and cast the declared columns, raising ``MissingColumnError`` if any are missing.

    Passing the schema to the Parquet reader instead would fill missing columns with nulls, and
    jobs would silently return plausible but incorrect results.
    """
    actual_types = {column.name.lower(): column.dataType for column in df.schema}
    missing_cols = [name for name in schema.names if name not in actual_types]
    if missing_cols:
        raise MissingColumnError(
            f"table {table_name} lacks the columns {', '.join(missing_cols)}"
        )
    if df.schema == schema:
        return df
    return df.select([col(f.name).cast(f.dataType).alias(f.name) for f in schema])


@dataclass(frozen=True)
class NameMapping:
    """Maps declared table and column names to site-specific names where they differ."""

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def table(self, name: str) -> str:
        """Return the physical name of a declared table."""
        return self.tables.get(name, name)

    def renamed(self, df: DataFrame, name: str) -> DataFrame:
        """Expose the table's mapped source columns under their declared names."""
        column_map = self.columns.get(name, {})
        actual_cols = {column.lower() for column in df.columns}
        if missing_cols := ", ".join(
            src for src in column_map.values() if src.lower() not in actual_cols
        ):
            raise MissingColumnError(
                f"table {self.table(name)} lacks the columns {missing_cols}"
            )
        column_exprs = {
            column: col(f"`{src.replace('`', '``')}`")
            for column, src in column_map.items()
        }
        return df.withColumns(column_exprs) if column_map else df


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the star schema's tables by name, e.g. ``warehouse["visits"]``.

    Tables are loaded lazily on first access, so only the tables a job reads need to exist.
    """

    spark: SparkSession
    open_table: Callable[[str], DataFrame]
    rules: Rules = Rules()
    paths: Mapping[str, str] = field(default_factory=dict, compare=False)
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str | os.PathLike,
        rules: Rules = Rules(),
        name_mapping: NameMapping = NameMapping(),
    ) -> Warehouse:
        """Create a warehouse from ``NAME.parquet`` tables, each a file or a folder of files."""
        folder = os.fspath(folder).rstrip("/")
        paths = {name: table_path(folder, name_mapping.table(name)) for name in TABLES}

        def read_table(name: str) -> DataFrame:
            return name_mapping.renamed(
                _read_parquet(spark, paths[name], TABLES[name]), name
            )

        return cls(spark, read_table, rules, paths)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        rules: Rules = Rules(),
        name_mapping: NameMapping = NameMapping(),
    ) -> Warehouse:
        """Create a warehouse from a database in the session catalog."""

        def read_table(name: str) -> DataFrame:
            qualified_name = f"{database}.{name_mapping.table(name)}"
            spark.catalog.refreshTable(qualified_name)
            return name_mapping.renamed(spark.table(qualified_name), name)

        return cls(spark, read_table, rules)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        frames: Mapping[str, DataFrame],
        rules: Rules = Rules(),
    ) -> Warehouse:
        """Create a warehouse from DataFrames keyed by table name."""
        return cls(spark, frames.__getitem__, rules)

    def __getitem__(self, name: str) -> DataFrame:
        self.require(name)
        return self._opened[name]

    def require(self, *names: str) -> None:
        """Open and validate tables up front, so a job fails fast on a missing table or column."""
        for name in names:
            if name not in self._opened:
                self._opened[name] = conform_to_schema(
                    self.open_table(name), TABLES[name], name
                )

    def refreshed(self) -> Warehouse:
        """Return a copy that reopens its tables to pick up their current files."""
        return replace(self, _opened={})

    def with_rules(self, **overrides: object) -> Warehouse:
        """Return a copy with the given business rules overridden."""
        return replace(self, rules=replace(self.rules, **overrides))

    def with_tables(self, **frames: DataFrame) -> Warehouse:
        """Return a copy with the given tables replaced, e.g. by an earlier snapshot."""
        return Warehouse(
            self.spark,
            lambda name: frames[name] if name in frames else self[name],
            self.rules,
        )

    def output_folder(self, folder: str | os.PathLike | None, purpose: str) -> str:
        """Return the requested output folder, or a scratch folder for the session if ``None``.

        Jobs overwrite their output, so a folder that contains warehouse tables is rejected.
        """
        if folder is None:
            return create_scratch_folder(self.spark, purpose)
        folder = os.fspath(folder)
        if any(contains_path(self.spark, folder, path) for path in self.paths.values()):
            raise ValueError(
                f"the output folder {folder} holds tables of the warehouse"
            )
        return folder

    def charges(self) -> DataFrame:
        """Return the billing transactions that are charges or charge reversals."""
        return self["billing_transactions"].where(self.rules.is_charge())

    def current(self, name: str) -> DataFrame:
        """Return the current records of the ``patients`` or ``providers`` dimension."""
        return self[name].where("is_current = 1")


Source = str | os.PathLike | Warehouse


def table_path(folder: str, name: str) -> str:
    """Return the path of a table within a warehouse folder."""
    return f"{folder}/{name}.parquet"


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Resolve ``source``, a Parquet folder or an existing ``Warehouse``, to a ``Warehouse``."""
    return (
        source
        if isinstance(source, Warehouse)
        else Warehouse.from_folder(spark, source)
    )


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet, skipping the schema inference job if a local file's footer matches ``schema``."""
    if os.path.isfile(path) and pq.read_schema(path).equals(to_arrow_schema(schema)):
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)
