"""Corrections of a loaded warehouse. Each can be repeated, also after it stopped half-way."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.operators.corrections import distributor_groups, received_between, withdrawn_rows
from boxstar.operators.facts import resolve_revenue
from boxstar.plans.load import load_warehouse
from boxstar.plans.storage import QUARANTINE, Warehouse
from boxstar.session import materialize


def merge_distributors(wh: Warehouse) -> DataFrame:
    """Merge distributors whose names differ only in case or outer white space.

    Their fact rows go to the member that has the most, and the others leave the
    dimension. Returns :func:`~boxstar.operators.corrections.distributor_groups`.
    """
    fact = wh.table("fact_revenue")
    groups = materialize(distributor_groups(wh.table("dim_distribution"), fact), "distributors")
    merged = groups.where("kept_id <> distribution_id").select("distribution_id", "kept_id")
    moved = materialize(fact.join(merged, "distribution_id").withColumn("distribution_id", F.col("kept_id"))
                        .select(*fact.columns), "moved")
    wh.correct("fact_revenue", moved, moved)
    wh.correct("dim_distribution", merged)  # last, so that every fact row always has its distributor
    return groups


def withdraw_deliveries(wh: Warehouse, revenue: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Take the records received from ``start`` up to ``end`` out of the fact and the quarantine.

    ``revenue`` are all records delivered so far; those outside the period take the
    place of the rows that go. Dimensions stay as they are. Returns
    :func:`~boxstar.operators.corrections.withdrawn_rows`.
    """
    resolved = resolve_revenue(revenue, wh.table("dim_movies"), wh.table("dim_distribution"), wh.table("dim_date"))
    changes = materialize(withdrawn_rows(resolved, start, end), "withdrawn")
    wh.correct("fact_revenue", changes, changes.where("movie_id IS NOT NULL"))
    wh.replace(QUARANTINE.name, wh.table(QUARANTINE.name).where(~received_between(start, end)))
    return changes


def replay_quarantine(wh: Warehouse, lookups: DataFrame) -> DataFrame:
    """Load new film lookups, then try the quarantined revenue again.

    Rows that still can't load stay in the quarantine. Returns the new fact rows.
    """
    first = wh.next_load("fact_revenue")
    load_warehouse(wh, wh.table(QUARANTINE.name).drop("reason"), lookups)
    return wh.table("fact_revenue", since=first)
