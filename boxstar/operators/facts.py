"""The revenue fact load.

A revenue row *qualifies* when its id is UUID text, its revenue is not null,
its title resolves to exactly one movie row, its date is in the calendar and
its distributor resolves to a distributor row. Each lower-cased id loads
once, from its first qualifying row in arrival order; ids already in the fact
are skipped and stored rows are never updated.

Non-qualifying rows carry the first failing reason, in this order:
``bad_id``, ``null_revenue``, ``null_title``, ``dotted_title`` (exact title
matching only: dimension titles have no dots), ``no_film``,
``ambiguous_film``, ``outside_calendar``, ``null_distributor``
(``unknown_distributor`` for a name missing from the dimension).

Plan shape: revenue is never sorted or dealt by a skewed title or distributor if
the lookups are small enough to broadcast, and never sorted by them otherwise
(:func:`boxstar.operators.keys.as_lookup`). Choosing the row per id is a
``min(struct(...))`` aggregate, which sorts its rows by id. Nearly all ids differ, so
combining rows before the shuffle would sort whole input partitions for nothing:
rows are dealt by id first (:func:`dealt_by_id`) and sorted in small parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.functions.text import fold
from boxstar.functions.values import is_valid_id
from boxstar.operators.keys import as_lookup

#: Arrival order of raw revenue records and the tie rule after it.
REVENUE_ORDER = ["received_at", "revenue", "theaters", "date", "title", "distributor"]

FACT_COLUMNS = ["revenue_id", "movie_id", "date_id", "distribution_id", "revenue", "theaters"]

#: Reasons a revenue row does not load, in the order they are tested.
REJECT_REASONS = ["bad_id", "null_revenue", "null_title", "dotted_title", "no_film",
                  "ambiguous_film", "outside_calendar", "null_distributor",
                  "unknown_distributor"]

TITLE_MATCHES = ("exact", "folded")


def title_lookup(movies: DataFrame, title_match: str = "exact") -> DataFrame:
    """``(__title_key, __films, movie_id)``: movie rows per title key; ``movie_id``
    is meaningful only when ``__films`` is 1."""
    if title_match not in TITLE_MATCHES:
        raise ValueError(f"title_match must be one of {TITLE_MATCHES}")
    key = F.col("title") if title_match == "exact" else fold("title")
    return (movies.where(F.col("title").isNotNull())
            .groupBy(key.alias("__title_key"))
            .agg(F.count(F.lit(1)).alias("__films"), F.min("movie_id").alias("movie_id")))


def resolve_revenue(revenue: DataFrame, movies: DataFrame, distributors: DataFrame,
                    dates: DataFrame, title_match: str = "exact") -> DataFrame:
    """Revenue rows with ``revenue_id``, the three resolved keys and ``reason``
    (NULL when the row qualifies)."""
    titles = as_lookup(title_lookup(movies, title_match), "__title_key")
    title_key = F.col("title") if title_match == "exact" else fold("title")
    rows = revenue.withColumn("__title_key", title_key).join(titles, "__title_key", "left")
    # The calendar's size is fixed by its range of years.
    rows = rows.join(F.broadcast(dates.select(F.col("full_date").alias("date"), "date_id")), "date", "left")
    names = distributors.select(F.col("name").alias("distributor"), "distribution_id")
    rows = rows.join(as_lookup(names, "distributor"), "distributor", "left")
    dotted = F.col("title").contains(".") if title_match == "exact" else F.lit(False)
    reason = (F.when(~is_valid_id("id"), "bad_id")
              .when(F.col("revenue").isNull(), "null_revenue")
              .when(F.col("title").isNull(), "null_title")
              .when(dotted, "dotted_title")
              .when(F.col("__films").isNull(), "no_film")
              .when(F.col("__films") > 1, "ambiguous_film")
              .when(F.col("date_id").isNull(), "outside_calendar")
              .when(F.col("distributor").isNull(), "null_distributor")
              .when(F.col("distribution_id").isNull(), "unknown_distributor"))
    return (rows.withColumn("revenue_id", F.lower("id")).withColumn("reason", reason)
            .drop("__title_key", "__films"))


def dealt_by_id(rows: DataFrame, *columns: str) -> DataFrame:
    """``revenue_id`` and ``columns`` of ``rows``, all rows of an id in one partition.

    Aggregates and windows per id, alone or with other columns, then move nothing more.
    """
    return rows.select("revenue_id", *dict.fromkeys(columns)).repartition("revenue_id")


def first_per_id(qualifying: DataFrame, order: Sequence[str],
                 keep: Sequence[str] = ()) -> DataFrame:
    """One fact row per ``revenue_id``: the first qualifying row in ``order``
    (ascending, NULLs first), with the columns ``keep`` besides the fact's."""
    payload = ["movie_id", "date_id", "distribution_id", "revenue", "theaters", *keep]
    ranked = F.struct(*order, *[c for c in payload if c not in order])
    rows = dealt_by_id(qualifying, *order, *payload)
    best = rows.groupBy("revenue_id").agg(F.min(ranked).alias("__best"))
    return best.select("revenue_id", *[F.col("__best")[c].alias(c) for c in payload])


def new_fact_rows(resolved: DataFrame, existing: DataFrame | None = None,
                  order: Sequence[str] = REVENUE_ORDER) -> DataFrame:
    """The fact rows of resolved revenue whose ids are not in ``existing`` yet."""
    fresh = first_per_id(resolved.where(F.col("reason").isNull()), order)
    if existing is not None:
        fresh = fresh.join(existing.select("revenue_id"), "revenue_id", "left_anti")
    return fresh.select(*FACT_COLUMNS)


def rejected_rows(resolved: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The resolved rows that do not qualify: ``columns`` and ``reason``."""
    return resolved.where(F.col("reason").isNotNull()).select(*columns, "reason")


def load_revenue_fact(revenue: DataFrame, movies: DataFrame, distributors: DataFrame,
                      dates: DataFrame, existing: DataFrame | None = None,
                      order: Sequence[str] = REVENUE_ORDER,
                      title_match: str = "exact") -> tuple[DataFrame, DataFrame]:
    """New fact rows and rejected rows.

    Returns ``(new_rows, rejected)``: ``new_rows`` has :data:`FACT_COLUMNS`
    and skips ids already in ``existing``; ``rejected`` is every
    non-qualifying input row with its ``reason``.
    """
    resolved = resolve_revenue(revenue, movies, distributors, dates, title_match)
    return new_fact_rows(resolved, existing, order), rejected_rows(resolved, revenue.columns)


def unloaded_reasons(revenue: DataFrame, movies: DataFrame, distributors: DataFrame,
                     dates: DataFrame, order: Sequence[str] = REVENUE_ORDER,
                     title_match: str = "exact") -> DataFrame:
    """Rows that do not become fact rows, counted by first failing reason.

    Qualifying rows that are not the chosen row of their id are ``superseded``:
    their totals are those of all qualifying rows without the chosen ones.
    """
    resolved = resolve_revenue(revenue, movies, distributors, dates, title_match)
    loads = F.col("reason").isNull()
    totals = [F.count(F.lit(1)).alias("rows"),
              F.coalesce(F.sum(F.col("revenue").cast("decimal(20,0)")), F.lit(0)).alias("revenue")]
    received = resolved.groupBy(F.when(loads, "superseded").otherwise(F.col("reason")).alias("reason")).agg(*totals)
    chosen = first_per_id(resolved.where(loads), order).agg(*totals).select(
        F.lit("superseded").alias("reason"), (-F.col("rows")).alias("rows"), (-F.col("revenue")).alias("revenue"))
    return (received.unionByName(chosen).groupBy("reason")
            .agg(F.sum("rows").alias("rows"), F.sum("revenue").cast("long").alias("revenue"))
            .where(F.col("rows") > 0))
