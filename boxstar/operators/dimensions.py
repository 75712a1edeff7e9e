"""Dimension loads: calendar, distributor, movie, genre and people.

Every load follows one pattern: take the distinct candidate members, remove
those already stored (NULLs compare equal), number the rest after the stored
maximum id in a fixed code-point order, and return them for appending.
Stored ids never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.functions.text import clean, nodot, split_list, strip_spaces
from boxstar.operators.keys import append_members

#: The calendar's default range: every day from 2000-01-01 to 2030-12-31.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

#: Film attributes holding comma-separated lists, and the people dimension
#: (table, id column, name column) each one feeds.
LIST_DIMENSIONS = {
    "Genre": ("dim_genre", "genre_id", "genre_name"),
    "Director": ("dim_director", "director_id", "director_name"),
    "Writer": ("dim_writer", "writer_id", "writer_name"),
    "Actors": ("dim_actor", "actor_id", "actor_name"),
}


def calendar(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: date_id (yyyymmdd), full_date,
    year, month, day. Its size is fixed by the range, not by the data."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days).select(d.alias("full_date"))
            .select((F.year("full_date") * 10000 + F.month("full_date") * 100
                     + F.dayofmonth("full_date")).cast("int").alias("date_id"),
                    "full_date",
                    F.year("full_date").cast("int").alias("year"),
                    F.month("full_date").cast("int").alias("month"),
                    F.dayofmonth("full_date").cast("int").alias("day")))


def distributor_candidates(revenue: DataFrame) -> DataFrame:
    """Non-null distributor names, verbatim (case, spaces and dots matter)."""
    return revenue.where(F.col("distributor").isNotNull()).select(
        F.col("distributor").alias("name"))


def new_distributors(revenue: DataFrame, existing: DataFrame) -> DataFrame:
    """New ``(distribution_id, name)`` rows, numbered in code-point order of name."""
    return append_members(distributor_candidates(revenue), existing, ["name"],
                          "distribution_id")


def movie_candidates(films: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and ``(title, year, rated, released, runtime)`` of staged films, title without dots."""
    return films.select(*keep, nodot("Title").alias("title"), F.col("Year").alias("year"),
                        F.col("Rated").alias("rated"), F.col("Released").alias("released"),
                        F.col("Runtime").alias("runtime"))


MOVIE_COLUMNS = ["title", "year", "rated", "released", "runtime"]


def new_movies(films: DataFrame, existing: DataFrame) -> DataFrame:
    """New movie rows, one per distinct five-column tuple (NULLs equal),
    numbered by title, year, rated, released, runtime with NULLs first."""
    return append_members(movie_candidates(films), existing, MOVIE_COLUMNS, "movie_id")


def list_tokens(films: DataFrame, attribute: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per comma-separated token of ``attribute`` with its zero-based
    position; a NULL list gives no rows."""
    return films.select(*extra, F.posexplode(split_list(attribute)).alias("position", "token"))


def list_member(attribute: str, token) -> object:
    """The dimension member a token becomes: genres drop dots and outer spaces,
    people names only outer spaces."""
    return clean(token) if attribute == "Genre" else strip_spaces(token)


def list_candidates(films: DataFrame, attribute: str, name: str) -> DataFrame:
    tokens = list_tokens(films, attribute)
    return tokens.select(list_member(attribute, F.col("token")).alias(name))


def new_list_members(films: DataFrame, attribute: str, existing: DataFrame) -> DataFrame:
    """New members of the genre or people dimension fed by ``attribute``."""
    _, key, name = LIST_DIMENSIONS[attribute]
    return append_members(list_candidates(films, attribute, name), existing, [name], key)
