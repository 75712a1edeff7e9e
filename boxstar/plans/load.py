"""Loading the star schema: a full load, reruns and restarts.

``load_warehouse`` runs the loads in dependency order against one warehouse:

1. replace both staging tables (raw revenue records unchanged; film lookups
   staged as 30 text columns, parsed once);
2. fill the calendar once (never extended when it has rows);
3. append new distributors and movie versions, then the revenue fact (ids
   already stored are skipped; rejected rows are quarantined with a reason);
4. append new genres and people, then the four bridges.

Every write is checked and fills one partition of a table, all or nothing, and
every step only adds what is absent, so running the load again on the same
input adds nothing, and rerunning a load that stopped after any step ends
with exactly the tables of an uninterrupted load, with the same ids.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from pyspark.sql import DataFrame

from boxstar.operators.bridges import BRIDGES, new_bridge_rows
from boxstar.operators.dimensions import (
    CALENDAR_END, CALENDAR_START, LIST_DIMENSIONS, calendar, new_distributors,
    new_list_members, new_movies,
)
from boxstar.operators.facts import new_fact_rows, rejected_rows, resolve_revenue
from boxstar.plans.storage import WAREHOUSE_TABLES, Warehouse
from boxstar.sources.lookups import stage_films
from boxstar.sources.tables import REVENUE_COLUMNS


def _run_stage(steps: dict[str, Callable[[], int]], parallel: int) -> dict[str, int]:
    """Run independent table loads as concurrent Spark jobs; re-raise the
    first failure after every started load has finished."""
    if parallel <= 1 or len(steps) == 1:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=min(parallel, len(steps))) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        wait(list(futures.values()))
    return {name: future.result() for name, future in futures.items()}


def load_fact(wh: Warehouse, revenue: DataFrame, title_match: str = "exact") -> int:
    """Add revenue records to the fact, each new id once; those that can't load
    replace the quarantined rows. Returns the rows added."""
    # Looking keys up again costs less than storing all records with them.
    resolved = resolve_revenue(revenue, wh.table("dim_movies"), wh.table("dim_distribution"),
                               wh.table("dim_date"), title_match)
    rows = wh.append_new("fact_revenue", new_fact_rows(resolved))
    wh.replace("quarantine_revenue", rejected_rows(resolved, revenue.columns))
    return rows


def load_warehouse(wh: Warehouse, revenue: DataFrame, lookups: DataFrame | None = None,
                   films: DataFrame | None = None,
                   calendar_start: dt.date = CALENDAR_START,
                   calendar_end: dt.date = CALENDAR_END,
                   title_match: str = "exact", parallel: int = 4) -> dict[str, int]:
    """Load raw revenue records and film lookups; return rows added per table.

    ``films`` may be given instead of ``lookups`` when the film staging rows
    are already built. For the staging tables the count is the rows written.
    The loads run in three stages - staging, dimensions, then the fact and
    bridges - and the loads within a stage, which do not read each other's
    tables, run as up to ``parallel`` concurrent Spark jobs.
    """
    added: dict[str, int] = {}
    staged = films if films is not None else stage_films(lookups)
    added.update(_run_stage({
        "stg_revenues": lambda: wh.replace("stg_revenues", revenue.select(*REVENUE_COLUMNS)),
        "stg_movies": lambda: wh.replace("stg_movies", staged),
    }, parallel))
    stg_rev = wh.table("stg_revenues")
    stg_films = wh.table("stg_movies")

    def fill_calendar() -> int:
        if not wh.table("dim_date").isEmpty():
            return 0
        return wh.append("dim_date", calendar(wh.spark, calendar_start, calendar_end))

    def list_dimension(attribute: str, table: str) -> Callable[[], int]:
        return lambda: wh.append(table, new_list_members(stg_films, attribute, wh.table(table)))

    dimension_steps: dict[str, Callable[[], int]] = {
        "dim_date": fill_calendar,
        "dim_distribution": lambda: wh.append(
            "dim_distribution", new_distributors(stg_rev, wh.table("dim_distribution"))),
        "dim_movies": lambda: wh.append("dim_movies", new_movies(stg_films, wh.table("dim_movies"))),
    }
    for attribute, (table, _, _) in LIST_DIMENSIONS.items():
        dimension_steps[table] = list_dimension(attribute, table)
    added.update(_run_stage(dimension_steps, parallel))

    def bridge(attribute: str, table: str) -> Callable[[], int]:
        member_table = LIST_DIMENSIONS[attribute][0]
        return lambda: wh.append_new(table, new_bridge_rows(
            stg_films, wh.table("dim_movies"), wh.table(member_table), attribute))

    last_steps: dict[str, Callable[[], int]] = {
        "fact_revenue": lambda: load_fact(wh, stg_rev, title_match)}
    for attribute, (table, _) in BRIDGES.items():
        last_steps[table] = bridge(attribute, table)
    added.update(_run_stage(last_steps, parallel))
    return {name: added[name] for name in WAREHOUSE_TABLES}


def table_counts(wh: Warehouse) -> dict[str, int]:
    """Current row count of each of the fourteen warehouse tables."""
    return {name: wh.row_count(name) for name in WAREHOUSE_TABLES}


def warehouse_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The current rows of every warehouse table, by name."""
    return {name: wh.table(name) for name in [*WAREHOUSE_TABLES, "quarantine_revenue"]}
