"""Dashboard rankings: top movies and top genres by revenue, with filters.

Both rankings join every fact row to its movie, the movie's genre bridge
rows, the genre and the date. The revenue is first summed per movie (and
year) and only then joined to the bridge: the totals are the same, but the
hot movie of the fact becomes one row before any join. A year filter becomes
a ``date_id`` range on the fact, which Parquet statistics can use to skip
row groups.

``top_movies`` credits a film's revenue once per genre when no genre is
given (films without a genre vanish); ``top_movies_without_fanout`` counts
each fact row once and uses the bridge only to filter by genre.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstar.functions.text import strip_spaces

Tables = dict[str, DataFrame]


def _year_range(fact: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return fact
    return fact.where(F.col("date_id").between(year * 10000 + 101, year * 10000 + 1231))


def dated_fact(tables: Tables, year: int | None = None) -> DataFrame:
    """Fact rows with a calendar row (inner join, as the dashboard does), with
    their calendar ``year``; the calendar is bounded by its date range."""
    dates = tables["dim_date"].select("date_id", "year")
    if year is not None:
        dates = dates.where(F.col("year") == year)
    return _year_range(tables["fact_revenue"], year).join(F.broadcast(dates), "date_id")


def movie_genres(tables: Tables, genre: str | None = None) -> DataFrame:
    """``(movie_id, genre_name)`` of the genre bridge, optionally for one genre."""
    genres = tables["dim_genre"]
    if genre is not None:
        genres = genres.where(F.col("genre_name") == F.lit(genre))
    return tables["bridge_movie_genre"].join(genres, "genre_id").select("movie_id", "genre_name")


def _revenue_per_movie(tables: Tables, year: int | None) -> DataFrame:
    return (dated_fact(tables, year).groupBy("movie_id")
            .agg(F.sum("revenue").alias("revenue")))


def _top(df: DataFrame, label: str, k: int) -> DataFrame:
    return (df.groupBy(label).agg(F.sum("revenue").alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col(label).asc())
            .limit(k))


def top_movies(tables: Tables, genre: str | None = None, year: int | None = None,
               k: int = 10) -> DataFrame:
    """The ``k`` titles with the highest revenue through the genre bridge."""
    per_movie = _revenue_per_movie(tables, year)
    fanned = per_movie.join(movie_genres(tables, genre), "movie_id")
    titled = fanned.join(tables["dim_movies"].select("movie_id", "title"), "movie_id")
    return _top(titled, "title", k)


def top_genres(tables: Tables, genre: str | None = None, year: int | None = None,
               k: int = 10) -> DataFrame:
    """The ``k`` genres with the highest revenue; a film's whole revenue
    counts for each of its genres."""
    per_movie = _revenue_per_movie(tables, year)
    fanned = per_movie.join(movie_genres(tables, genre), "movie_id")
    return _top(fanned, "genre_name", k)


def top_movies_without_fanout(tables: Tables, genre: str | None = None,
                              year: int | None = None, k: int = 10) -> DataFrame:
    """Top ``k`` titles counting each fact row once; the bridge only filters."""
    per_movie = _revenue_per_movie(tables, year)
    if genre is not None:
        per_movie = per_movie.join(movie_genres(tables, genre).select("movie_id").distinct(),
                                   "movie_id", "left_semi")
    titled = per_movie.join(tables["dim_movies"].select("movie_id", "title"), "movie_id")
    return _top(titled, "title", k)


def genre_options(tables: Tables) -> DataFrame:
    """Every genre name, ascending by code point (the order is the result)."""
    return tables["dim_genre"].select("genre_name").distinct().orderBy("genre_name")


def year_options(tables: Tables) -> DataFrame:
    """Every calendar year, ascending."""
    return tables["dim_date"].select("year").distinct().orderBy("year")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order`` (a total order), ranked 1..k.

    ``row_number() <= k`` over a window is planned with a group limit that
    keeps only ``k`` rows per group in each task before the shuffle, so a
    group holding most rows does not reach one task whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


RANK_TYPES = {"Top Movies": "title", "Top Genres": "genre_name"}
_ALL = "\u0000all"


def answer_requests(tables: Tables, requests: DataFrame, k: int = 10) -> DataFrame:
    """Answer every stored dashboard selection with its top-``k`` ranking.

    A genre of NULL or ``All`` sets no genre filter, any other value must
    equal a genre name exactly. A year of NULL or ``All`` sets no year filter;
    otherwise the value without outer spaces must be an integer (else the
    request gets no rows). Unknown rank types get no rows.

    All requests are answered by one query: revenue is summed by label with
    grouping sets over (genre, year), so each set holds every filter combination.
    Each combination is ranked down to ``k`` rows, which the requests then join.
    """
    year_text = strip_spaces(F.col("year"))
    req = (requests
           .where(F.col("rank_type").isin(list(RANK_TYPES)))
           .withColumn("genre_key", F.when(F.col("genre").isNull() | (F.col("genre") == "All"),
                                           F.lit(_ALL)).otherwise(F.col("genre")))
           .withColumn("year_ok", F.col("year").isNull() | (F.col("year") == "All")
                       | year_text.rlike(r"^[+-]?[0-9]+\z"))
           .where(F.col("year_ok"))
           .withColumn("year_key", F.when(F.col("year").isNull() | (F.col("year") == "All"),
                                          F.lit(_ALL)).otherwise(year_text.try_cast("int").cast("string")))
           .where(F.col("year_key").isNotNull())
           .select("request_id", "rank_type", "genre_key", "year_key"))

    per_movie_year = (dated_fact(tables).groupBy("movie_id", "year")
                      .agg(F.sum("revenue").alias("revenue")))
    fanned = (per_movie_year.join(movie_genres(tables), "movie_id")
              .join(tables["dim_movies"].select("movie_id", "title"), "movie_id"))
    parts = []
    for rank_type, label in RANK_TYPES.items():
        labelled = fanned.withColumn("label", F.col(label))
        sets = (labelled.groupingSets([["label", "genre_name", "year"], ["label", "genre_name"],
                                       ["label", "year"], ["label"]],
                                      "label", "genre_name", "year")
                .agg(F.sum("revenue").alias("total_revenue"),
                     F.grouping("genre_name").alias("g_genre"),
                     F.grouping("year").alias("g_year"))
                .withColumn("genre_key", F.when(F.col("g_genre") == 1, F.lit(_ALL))
                            .otherwise(F.col("genre_name")))
                .withColumn("year_key", F.when(F.col("g_year") == 1, F.lit(_ALL))
                            .otherwise(F.col("year").cast("string")))
                .select(F.lit(rank_type).alias("rank_type"), "genre_key", "year_key",
                        "label", "total_revenue"))
        parts.append(sets)
    totals = parts[0].unionByName(parts[1])
    filters = ["rank_type", "genre_key", "year_key"]
    ranked = top_k_per_group(totals, filters, [F.col("total_revenue").desc(), F.col("label").asc()], k)
    return req.join(ranked, filters).select("request_id", F.col("rank").cast("int"), "label",
                         F.col("total_revenue").cast("long"))
