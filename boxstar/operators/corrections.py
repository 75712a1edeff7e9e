"""Revenue that the insert-only fact leaves out or should lose: restated figures,
shared titles, faulty deliveries and distributors that are stored twice."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstar.functions.text import nodot, strip_white
from boxstar.operators.facts import FACT_COLUMNS, REVENUE_ORDER, dealt_by_id, first_per_id
from boxstar.operators.keys import as_lookup

_VALUES = [c for c in FACT_COLUMNS if c != "revenue_id"]


def revenue_versions(resolved: DataFrame) -> DataFrame:
    """Every version of each revenue id, numbered by arrival, with its validity.

    ``resolved`` are the rows of :func:`~boxstar.operators.facts.resolve_revenue`;
    of rows received at one instant, the one that the fact would load counts. A
    version starts where any value differs from the row before; the last one has
    no ``valid_to``. The records move once, to the partition of their id.
    """
    best = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(REVENUE_ORDER)],
                          F.struct(*_VALUES).alias("figures")))["figures"]
    arrivals = (dealt_by_id(resolved.where(F.col("reason").isNull()), *REVENUE_ORDER, *_VALUES)
                .groupBy("revenue_id", "received_at").agg(best.alias("figures")))
    order = Window.partitionBy("revenue_id").orderBy("received_at")
    starts = (arrivals.withColumn("before", F.lag("figures").over(order))
              .where(~F.col("before").eqNullSafe(F.col("figures"))))
    return starts.select("revenue_id", F.row_number().over(order).alias("version"), "figures.*",
                         F.col("received_at").alias("valid_from"),
                         F.lead("received_at").over(order).alias("valid_to"))


def latest_versions(versions: DataFrame) -> DataFrame:
    """The corrected fact: each id with its latest figures."""
    return versions.where(F.col("valid_to").isNull()).select(*FACT_COLUMNS)


def released_films(films: DataFrame) -> DataFrame:
    """``imdb_id, title, released`` of each film, from its latest document.

    ``films`` are film staging rows with ``fetched_at``; ``released`` is NULL
    unless written like ``17 Sep 2004``.
    """
    latest = F.max(F.struct("fetched_at", "lookup_id", "Title", "Released"))
    text = F.col("d.Released")
    return (films.where(F.col("imdbID").isNotNull() & (F.col("imdbID") != "N/A"))
            .groupBy(F.col("imdbID").alias("imdb_id")).agg(latest.alias("d"))
            .select("imdb_id", nodot("d.Title").alias("title"),
                    F.when(text.rlike(r"^[0-9]{1,2} [A-Z][a-z]{2} [0-9]{4}\z"),
                           F.try_to_date(text, "d MMM yyyy")).alias("released")))


def recover_shared_titles(resolved: DataFrame, fact: DataFrame, films: DataFrame) -> DataFrame:
    """Revenue blocked by titles of several movie rows, given to one film each.

    The only film of a title takes all its revenue; of several films, the one
    released last by the revenue's date does (ties to the smallest id). Ids that
    ``fact`` holds stay out. ``films`` are :func:`released_films`.
    """
    blocked = resolved.where((F.col("reason") == "ambiguous_film") & F.col("date_id").isNotNull()
                             & F.col("distribution_id").isNotNull())
    # A title has few distinct dates, however many rows it has.
    newest = F.min(F.when(F.col("released") <= F.col("date"),
                          F.struct((-F.unix_date("released")).alias("age"), "imdb_id")))["imdb_id"]
    choice = (blocked.select("title", "date").distinct().join(films, "title").groupBy("title", "date")
              .agg(F.when(F.count(F.lit(1)) == 1, F.min("imdb_id")).otherwise(newest).alias("imdb_id"))
              .where(F.col("imdb_id").isNotNull()))
    given = (blocked.join(choice, ["title", "date"])
             .join(fact.select("revenue_id"), "revenue_id", "left_anti"))
    return first_per_id(given, REVENUE_ORDER, ["imdb_id"]).select(
        "revenue_id", "imdb_id", "date_id", "distribution_id", "revenue", "theaters")


def distributor_groups(distributors: DataFrame, fact: DataFrame) -> DataFrame:
    """``distribution_id, name, kept_id, moved_rows`` of every distributor.

    Names that differ only in case or outer white space belong together. The member
    with the most fact rows is kept, ties to the smallest id; ``moved_rows`` are the
    fact rows that the others give up to it.
    """
    rows = fact.groupBy("distribution_id").agg(F.count(F.lit(1)).alias("rows"))
    sized = (distributors.join(rows, "distribution_id", "left")
             .select("distribution_id", "name", F.coalesce("rows", F.lit(0)).alias("rows"),
                     F.lower(strip_white("name")).alias("folded")))
    largest = F.min(F.struct((-F.col("rows")).alias("least"), "distribution_id"))["distribution_id"]
    kept = sized.groupBy("folded").agg(largest.alias("kept_id"))
    moved = F.when(F.col("kept_id") != F.col("distribution_id"), F.col("rows")).otherwise(0)
    return sized.join(kept, "folded").select("distribution_id", "name", "kept_id", moved.alias("moved_rows"))


def received_between(start: dt.datetime, end: dt.datetime) -> Column:
    """Whether a record arrived from ``start`` up to, but not including, ``end``."""
    return F.coalesce((F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(end)), F.lit(False))


def withdrawn_rows(resolved: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The ids whose fact row arrived in a period, and what the other records put in its place.

    ``resolved`` are the rows of :func:`~boxstar.operators.facts.resolve_revenue` for
    all records delivered so far. ``withdrawn_revenue`` is the lost row's revenue; the
    fact's own columns are those of the replacement, NULL if there is none. Only ids
    with a record from the period can change, so the others' records are not compared.
    """
    faulty = received_between(start, end)
    row = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(REVENUE_ORDER)],
                   faulty.alias("faulty"), F.struct(*_VALUES).alias("figures"))
    rows = resolved.where(F.col("reason").isNull())
    touched = as_lookup(rows.where(faulty).select("revenue_id").distinct(), "revenue_id")
    per_id = (rows.join(touched, "revenue_id", "left_semi").groupBy("revenue_id")
              .agg(F.min(row).alias("loaded"), F.min(F.when(~faulty, row)).alias("left")))
    return per_id.where("loaded.faulty").select(
        "revenue_id", F.col("loaded.figures.revenue").alias("withdrawn_revenue"), "left.figures.*")
