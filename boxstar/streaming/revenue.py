"""Streaming loads of arriving revenue records and film lookups.

- :func:`append_fact`: append arriving records to the revenue fact, each id
  once, rejected rows quarantined.
- :func:`daily_totals`: running revenue per box-office day, ignoring records
  that arrive 15 or more days after their date.
- :func:`grow_distributors`: number distributor names in order of arrival.
- :func:`titles_to_look_up`: each title's first arrival and whether it had
  been looked up by then.
- :func:`latest_documents`: the latest successful film document per title.

A micro-batch is reduced to one row per key and appended; it reads nothing that
is stored, so its cost does not grow with the table. The result merges the
appended rows per key by arrival time, so it does not depend on the order or
the split in which the files are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.functions.values import is_valid_id
from boxstar.operators.facts import (
    FACT_COLUMNS, REVENUE_ORDER, first_per_id, rejected_rows, resolve_revenue,
)
from boxstar.operators.keys import assign_dense_keys, max_key
from boxstar.plans.storage import QUARANTINE, TABLES, TableSpec, Warehouse
from boxstar.sources.lookups import staged_documents
from boxstar.streaming.sinks import append_batches, run_to_end

#: What :data:`REVENUE_ORDER` needs besides the fact's own columns.
_ARRIVAL = [c for c in REVENUE_ORDER if c not in FACT_COLUMNS]
ARRIVED_FACT = TableSpec("arrived_fact", TABLES["fact_revenue"].ddl
                         + ", received_at timestamp, date date, title string, distributor string",
                         required=TABLES["fact_revenue"].required, key=("revenue_id",),
                         references=TABLES["fact_revenue"].references)
COUNTED = TableSpec("counted_revenue", "revenue_id string, date date, revenue bigint, "
                    "received_at timestamp", key=("revenue_id",))
NAMES = TableSpec("arrived_distributors", "name string, first_received_at timestamp", key=("name",))
DISTRIBUTORS = TableSpec("stream_distribution", "distribution_id int, name string, "
                         "first_received_at timestamp", key=("distribution_id",),
                         unique=("name",))
TITLES = TableSpec("arrived_titles", "title string, first_received_at timestamp, rows bigint",
                   key=("title",))
DOCUMENTS = TableSpec("arrived_documents", "title string, lookup_id bigint, "
                      "fetched_at timestamp, body string", key=("title",))


def append_fact(spark: SparkSession, revenue_stream: DataFrame, dims: dict[str, DataFrame],
                root: str) -> DataFrame:
    """Run the fact append over the stream; return the fact: the first arrival of each id."""
    store = Warehouse(spark, f"{root}/tables", [ARRIVED_FACT, QUARANTINE], parents=dims)

    def handle(batch: DataFrame, batch_id: int) -> None:
        resolved = resolve_revenue(batch, dims["dim_movies"], dims["dim_distribution"],
                                   dims["dim_date"]).persist()
        qualifying = resolved.where(F.col("reason").isNull())
        store.append(ARRIVED_FACT.name, first_per_id(qualifying, REVENUE_ORDER, _ARRIVAL), batch_id)
        store.append(QUARANTINE.name, rejected_rows(resolved, batch.columns), batch_id)
        resolved.unpersist()

    run_to_end(revenue_stream, handle, f"{root}/checkpoint")
    return first_per_id(store.table(ARRIVED_FACT.name), REVENUE_ORDER).select(*FACT_COLUMNS)


def earliest_counted(rows: DataFrame) -> DataFrame:
    """One row per ``revenue_id``: the earliest received, ties to the smallest revenue."""
    return (rows.groupBy("revenue_id").agg(F.min(F.struct("received_at", "revenue", "date")).alias("b"))
            .select("revenue_id", "b.date", "b.revenue", "b.received_at"))


def counted_rows(batch: DataFrame, late_days: int = 14) -> DataFrame:
    """Rows the daily totals count, one per lower-cased id."""
    on_time = F.col("received_at") < F.timestamp_seconds(
        F.unix_date(F.date_add("date", late_days + 1)).cast("long") * 86400)
    ok = (is_valid_id("id") & F.col("date").isNotNull() & F.col("revenue").isNotNull()
          & on_time)
    return earliest_counted(batch.where(ok).withColumn("revenue_id", F.lower("id")))


def daily_totals(spark: SparkSession, revenue_stream: DataFrame, root: str,
                 late_days: int = 14) -> DataFrame:
    """Run the daily totals over the stream; return ``date, revenue, rows``."""
    counted = append_batches(spark, revenue_stream, COUNTED,
                             lambda batch: counted_rows(batch, late_days), root)
    return (earliest_counted(counted).groupBy("date")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")))


def grow_distributors(spark: SparkSession, revenue_stream: DataFrame, root: str) -> DataFrame:
    """Run the distributor dimension over the stream; return it as stored.

    Names are numbered once all available input is read, by their earliest
    arrival in it; ids given in an earlier run stay.
    """
    def firsts(rows: DataFrame, received: str) -> DataFrame:
        return (rows.where(F.col("name").isNotNull()).groupBy("name")
                .agg(F.min(received).alias("first_received_at")))

    arrived = append_batches(
        spark, revenue_stream, NAMES,
        lambda batch: firsts(batch.withColumnRenamed("distributor", "name"), "received_at"), root)
    store = Warehouse(spark, f"{root}/dimension", [DISTRIBUTORS])
    stored = store.table(DISTRIBUTORS.name)
    fresh = firsts(arrived, "first_received_at").join(stored.select("name"), "name", "left_anti")
    store.append(DISTRIBUTORS.name,
                 assign_dense_keys(fresh, ["first_received_at", "name"], "distribution_id",
                                   base=max_key(stored, "distribution_id")))
    return store.table(DISTRIBUTORS.name)


def titles_to_look_up(spark: SparkSession, revenue_stream: DataFrame, lookups: DataFrame,
                      root: str) -> DataFrame:
    """Run the first-arrival tracking over the stream; return each title with
    ``first_received_at``, ``rows`` and ``looked_up``."""
    arrived = append_batches(
        spark, revenue_stream, TITLES,
        lambda batch: batch.where(F.col("title").isNotNull()).groupBy("title").agg(
            F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("rows")), root)
    titles = arrived.groupBy("title").agg(F.min("first_received_at").alias("first_received_at"),
                                          F.sum("rows").alias("rows"))
    first_lookup = lookups.groupBy("title").agg(F.min("fetched_at").alias("__first_lookup"))
    return (titles.join(first_lookup, "title", "left")
            .select("title", "first_received_at", "rows",
                    F.coalesce(F.col("__first_lookup") <= F.col("first_received_at"),
                               F.lit(False)).alias("looked_up")))


def latest_documents(spark: SparkSession, lookup_stream: DataFrame, root: str) -> DataFrame:
    """Run the latest-document upsert over the stream; return one row per title."""
    def latest(rows: DataFrame) -> DataFrame:
        return (rows.groupBy("title").agg(F.max(F.struct("fetched_at", "lookup_id", "body")).alias("d"))
                .select("title", "d.lookup_id", "d.fetched_at", "d.body"))

    return latest(append_batches(spark, lookup_stream, DOCUMENTS,
                                 lambda batch: latest(staged_documents(batch)), root))
