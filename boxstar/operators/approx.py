"""Approximate statistics over raw revenue records.

The sketches are Spark's mergeable aggregates: HyperLogLog++ for distinct
counts and the Greenwald-Khanna summary of ``percentile_approx`` for
quantiles. Both combine map-side, so a hot distributor or year is one sketch
per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_titles_per_distributor(revenue: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null titles per non-null distributor value.

    ``rsd`` is the sketch's relative standard deviation; at 0.01 an estimate
    is within 5% with overwhelming probability, and small counts are exact.
    """
    return (revenue.where(F.col("distributor").isNotNull() & F.col("title").isNotNull())
            .groupBy("distributor")
            .agg(F.approx_count_distinct("title", rsd).alias("approx_titles")))


def revenue_quantiles_by_year(revenue: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per year: exact row count and estimated median and 90th percentile of revenue.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    return (revenue.where(F.col("date").isNotNull() & F.col("revenue").isNotNull())
            .groupBy(F.year("date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def heavy_hitter_titles(revenue: DataFrame, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of the non-null-title rows, with counts.

    Per-title counts combine map-side (one row per title and partition), so
    the counts reported are exact, which is within any error bound; the
    threshold compares with the exact total.
    """
    titled = revenue.where(F.col("title").isNotNull())
    total = titled.count()
    return (titled.groupBy("title").agg(F.count(F.lit(1)).alias("approx_rows"))
            .where(F.col("approx_rows") >= F.lit(share * total)))
