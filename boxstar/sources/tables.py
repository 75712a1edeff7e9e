"""Input tables: one Parquet dataset per table below a data folder.

Only the columns a job names are read, so Parquet column pruning applies;
filters written on the returned frames are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Raw daily revenue records as distributors deliver them.
DAILY_REVENUE = "daily_revenue"
#: Raw lines of the revenue CSV files.
REVENUE_CSV = "revenue_csv"
#: One row per HTTP lookup of a title in the film-metadata API.
FILM_LOOKUPS = "film_lookups"
#: Stored dashboard selections.
RANKING_REQUESTS = "ranking_requests"

REVENUE_COLUMNS = ["id", "date", "title", "revenue", "theaters", "distributor", "received_at"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DAILY_REVENUE).select(*REVENUE_COLUMNS)


def film_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FILM_LOOKUPS).select(
        "lookup_id", "title", "status", "body", "fetched_at")


def revenue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REVENUE_CSV).select("file_name", "line_no", "line")


def ranking_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RANKING_REQUESTS).select(
        "request_id", "rank_type", "genre", "year", "requested_at")
