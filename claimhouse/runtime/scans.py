"""Inspect a DataFrame's query plan and file metadata without running a Spark job."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Reading more footers than this sequentially would be slower than running a small job.
_MAX_FOOTERS = 16


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return int(_get_optimized_plan(df).stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in estimated bytes, or -1 if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_row_count_upper_bound(df: DataFrame) -> int | None:
    """Return a row count upper bound from Parquet footers, or None if not cheaply available."""
    relation = _find_file_relation(df, ("Project", "Filter", "Aggregate"))
    if relation is None or relation.toString() != "parquet":
        return None
    files = relation.inputFiles()
    if len(files) > _MAX_FOOTERS:
        return None
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    uri_cls = getattr(jvm, "java.net.URI")
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")

    def read_row_count(file: str) -> int:
        with closing(reader_cls.open(hadoop_conf, path_cls(uri_cls(file)))) as reader:
            return reader.getRecordCount()

    return sum(map(read_row_count, files))


def get_table_locations(df: DataFrame) -> list[str]:
    """Return the root paths of a full table scan, or an empty list for any other DataFrame."""
    relation = _find_file_relation(df, ("Project",))
    if relation is None:
        return []
    paths = relation.location().rootPaths()
    return [paths.apply(i).toString() for i in range(paths.size())]


def _find_file_relation(
    df: DataFrame, allowed_nodes: Collection[str]
) -> JavaObject | None:
    """Return the underlying file relation if the plan has only ``allowed_nodes`` above it."""
    plan = _get_optimized_plan(df)
    while (node_name := plan.nodeName()) in allowed_nodes:
        plan = plan.child()
    if node_name != "LogicalRelation":
        return None
    relation = plan.relation()
    return (
        relation if relation.getClass().getSimpleName() == "HadoopFsRelation" else None
    )


def _get_optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
