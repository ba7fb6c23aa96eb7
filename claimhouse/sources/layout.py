"""Physical table layouts based on Spark's native partitioning and bucketing."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from claimhouse.functions.naming import quoted
from claimhouse.operators.combine import union_all
from claimhouse.runtime.scratch import parquet_writer
from claimhouse.runtime.session import get_shuffle_partitions

# Spark supports bucketing only through a catalog. Tables in this database last for one statement.
_BUCKET_DATABASE = "claimhouse_buckets"


@dataclass(frozen=True)
class TableLayout:
    """Partitioning, bucketing and encoding options for a table.

    ``partitions`` maps partition column names to integer SQL expressions and enables partition
    pruning. A join on ``bucket_key`` shuffles only the other side. ``dictionaries`` controls Parquet
    dictionary encoding; tables of mostly IDs and amounts are written faster without it.
    """

    partitions: dict[str, str] = field(default_factory=dict)
    bucket_key: str | None = None
    buckets: int = 0
    dictionaries: bool = True

    def bucketed_by(self, key: str, spark: SparkSession) -> TableLayout:
        """Return a copy of this layout bucketed by ``key``, with one bucket per shuffle partition."""
        return replace(self, bucket_key=key, buckets=get_shuffle_partitions(spark))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key, if any.

        Partition columns need no shuffle, since any task can write to any partition directory.
        """
        return df.repartition(self.buckets, self.bucket_key) if self.bucket_key else df

    def write(self, df: DataFrame, folder: str) -> None:
        """Write the DataFrame in this layout without repartitioning it."""
        writer = parquet_writer(
            self._with_partitions(df), dictionaries=self.dictionaries
        )
        writer = writer.partitionBy(*self.partitions)
        if not self.bucket_key:
            writer.save(folder)
            return
        writer = writer.bucketBy(self.buckets, self.bucket_key)
        with _external_table_name(df.sparkSession) as table_name:
            writer.saveAsTable(table_name, path=folder)

    def scan(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Read all rows from ``folders``, including the partition columns."""
        partition_fields = [
            StructField(name, IntegerType()) for name in self.partitions
        ]
        reader = spark.read.schema(StructType([*schema, *partition_fields]))
        return (
            union_all(map(reader.parquet, folders))
            if partition_fields
            else reader.parquet(*folders)
        )

    def scan_buckets(
        self, spark: SparkSession, folder: str, schema: StructType
    ) -> DataFrame:
        """Read ``folder`` as a bucketed table, with one Spark partition per bucket."""
        with _external_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
                "OPTIONS (recursiveFileLookup true, path :folder) "
                f"CLUSTERED BY ({quoted(self.bucket_key)}) INTO {self.buckets} BUCKETS",
                {"folder": folder},
            )
            return spark.table(table_name)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(sql_expr) for name, sql_expr in self.partitions.items()}
        )


DEFAULT_LAYOUT = TableLayout()
BULK_LAYOUT = TableLayout(dictionaries=False)


@contextmanager
def _external_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_BUCKET_DATABASE}")
    table_name = f"{_BUCKET_DATABASE}.files_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
