"""Binning and sampling that reduce the paid vs. billed scatter data to a plottable size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.money import log2_bucket, total
from claimhouse.operators.sampling import random_sample
from claimhouse.operators.weights import copies, weighted_value
from claimhouse.reports.dashboard import scatter_points

SAMPLE_SIZE = 5000


def compute_density_grid(fact: DataFrame) -> DataFrame:
    """Bin all points on a log2 grid and return the count and total amounts per cell."""
    points = scatter_points(fact)
    return points.groupBy(
        log2_bucket("totalcharges").alias("charge_band"),
        log2_bucket("total_paid_amount").alias("paid_band"),
    ).agg(
        F.sum(copies(points)).alias("points"),
        total(weighted_value(points, "totalcharges")).alias("billed"),
        total(weighted_value(points, "total_paid_amount")).alias("paid"),
    )


def sample(fact: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0) -> DataFrame:
    """Return a uniform random sample of ``size`` points, deterministic for a given ``seed``."""
    return random_sample(scatter_points(fact), size, seed)
