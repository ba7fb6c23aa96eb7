"""Read and validate a delivery, which is one batch of the four source tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimhouse.operators.combine import union_all
from claimhouse.runtime.scans import get_table_locations
from claimhouse.sources.schemas import (
    CHARGE_LINES,
    CLAIMS,
    FACILITIES,
    REMITTANCES,
    SOURCE_COLUMNS,
)

# Table name suffixes for the two incremental deliveries stored alongside the base tables.
DELTA_SUFFIX = "_delta"
SECOND_DELTA_SUFFIX = "_delta2"


class MissingColumnsError(ValueError):
    """A source table is missing columns required to build the warehouse."""


def table_location(folder: str, table: str) -> str:
    """Return the Parquet path of a source table under ``folder``."""
    return f"{str(folder).rstrip('/')}/{table}.parquet"


class Delivery:
    """Claim headers, charge lines, remittances and facilities, in their source schemas.

    ``table_loader`` returns a source table by name. Tables are loaded and validated lazily, so a
    job requires only the tables that it reads.
    """

    def __init__(self, table_loader: Callable[[str], DataFrame]) -> None:
        self._open_table = table_loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, suffix: str = ""
    ) -> Delivery:
        """Create a delivery from the files or directories ``<folder>/<table><suffix>.parquet``."""
        return cls(
            lambda table: spark.read.parquet(table_location(folder, table + suffix))
        )

    @classmethod
    def from_catalog(
        cls, spark: SparkSession, database: str = "", suffix: str = ""
    ) -> Delivery:
        """Create a delivery from ``<database>.<table><suffix>`` (current database by default)."""
        prefix = f"{database}." if database else ""
        return cls(lambda table: spark.table(prefix + table + suffix))

    def together_with(self, other: Delivery) -> Delivery:
        """Return the union of both deliveries, keeping duplicates."""
        return Delivery(
            lambda table: union_all([self.table(table), other.table(table)])
        )

    @property
    def claims(self) -> DataFrame:
        return self.table(CLAIMS)

    @property
    def charge_lines(self) -> DataFrame:
        return self.table(CHARGE_LINES)

    @property
    def remittances(self) -> DataFrame:
        return self.table(REMITTANCES)

    @property
    def facilities(self) -> DataFrame:
        return self.table(FACILITIES)

    def table(self, name: str) -> DataFrame:
        """Return a source table. Column validation is case-insensitive and keeps extra columns."""
        if name not in self._tables:
            df = self._open_table(name)
            actual_cols = {column.lower() for column in df.columns}
            missing_cols = [
                column for column in SOURCE_COLUMNS[name] if column not in actual_cols
            ]
            if missing_cols:
                raise MissingColumnsError(
                    f"{name} lacks the columns {', '.join(missing_cols)}"
                )
            self._tables[name] = df
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        """Return all four source tables, keyed by name."""
        return {name: self.table(name) for name in SOURCE_COLUMNS}

    def check_columns(self) -> None:
        """Eagerly validate all tables, raising ``MissingColumnsError`` for missing columns."""
        self.tables()

    def file_version(self) -> str | None:
        """Hash the file paths, sizes and mtimes. Return None unless all tables are full scans."""
        locations = [get_table_locations(df) for df in self.tables().values()]
        if not all(locations):
            return None
        reader = self.claims.sparkSession.read.format("binaryFile")
        files_df = reader.load(sum(locations, []), recursiveFileLookup=True)
        metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        return _digest((locations, files_df.agg(metadata_hash).first()[0]))

    def fingerprint(self, *tables: str) -> str:
        """Hash the contents of ``tables``, independent of row order, file layout and location."""
        row_hashes = union_all(
            self.table(name).select(
                F.lit(name).alias("source"), _row_hash(name).alias("row_hash")
            )
            for name in tables
        )
        checksums = row_hashes.groupBy("source").agg(F.sum("row_hash")).collect()
        return _digest(sorted(map(tuple, checksums)))


def _row_hash(table: str) -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    columns = SOURCE_COLUMNS[table]
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20,0)")


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()
