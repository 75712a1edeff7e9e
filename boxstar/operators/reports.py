"""Revenue reports over a loaded warehouse.

Every report first aggregates the fact to the grain it needs (per movie, per
movie and day, per distributor and year) and only then joins dimensions and
bridges. The fact's hottest movie becomes one row per grain value before any
join, and per-movie windows run over at most one row per calendar day, so
their size is bounded by the calendar's range rather than by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstar.functions.text import nodot
from boxstar.operators.dimensions import MOVIE_COLUMNS
from boxstar.operators.keys import as_lookup, assign_dense_keys
from boxstar.operators.rankings import dated_fact, movie_genres, top_k_per_group
from boxstar.session import materialize

Tables = dict[str, DataFrame]


def _with_calendar(tables: Tables) -> DataFrame:
    """Fact rows with their calendar date, year and month (bounded broadcast)."""
    dates = tables["dim_date"].select("date_id", "full_date", "year")
    return tables["fact_revenue"].join(F.broadcast(dates), "date_id")


def _titles(tables: Tables) -> DataFrame:
    return tables["dim_movies"].select("movie_id", "title")


def _distributors(tables: Tables) -> DataFrame:
    return tables["dim_distribution"].select("distribution_id", F.col("name").alias("distributor"))


def revenue_by_distributor_year(tables: Tables) -> DataFrame:
    """Fact revenue and rows per distributor name and calendar year."""
    per = (_with_calendar(tables).groupBy("distribution_id", "year")
           .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")))
    return (per.join(_distributors(tables), "distribution_id")
            .select("distributor", "year", "revenue", "rows"))


def distributor_share_by_year(tables: Tables) -> DataFrame:
    """Each distributor's share of its year's fact revenue (NULL for a zero year)."""
    per = (_with_calendar(tables).groupBy("distribution_id", "year")
           .agg(F.sum("revenue").alias("revenue")))
    # One row per calendar year: bounded by the calendar's range.
    totals = per.groupBy("year").agg(F.sum("revenue").alias("year_total"))
    shared = per.join(F.broadcast(totals), "year")
    share = F.when(F.col("year_total") != 0,
                   F.col("revenue").cast("double") / F.col("year_total").cast("double"))
    return (shared.join(_distributors(tables), "distribution_id")
            .select("distributor", "year", "revenue", share.alias("share")))


def revenue_by_genre_month(tables: Tables) -> DataFrame:
    """Revenue per genre and month (first day), a film counted in all its genres."""
    per = (_with_calendar(tables)
           .groupBy("movie_id", F.trunc("full_date", "month").alias("month"))
           .agg(F.sum("revenue").alias("revenue")))
    return (per.join(movie_genres(tables), "movie_id")
            .groupBy("genre_name", "month").agg(F.sum("revenue").alias("revenue")))


def _daily(tables: Tables) -> DataFrame:
    """One row per movie and fact day: revenue and peak theaters of that day."""
    return (_with_calendar(tables).groupBy("movie_id", "date_id", "full_date")
            .agg(F.sum("revenue").alias("day_revenue"), F.max("theaters").alias("theaters")))


def movie_run_summary(tables: Tables) -> DataFrame:
    """Per movie row: first and last day, days, total revenue, peak theaters."""
    run = (_daily(tables).groupBy("movie_id")
           .agg(F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
                F.count(F.lit(1)).cast("int").alias("days"),
                F.sum("day_revenue").alias("total_revenue"),
                F.max("theaters").alias("peak_theaters")))
    return (run.join(_titles(tables), "movie_id")
            .select("movie_id", "title", "first_date", "last_date", "days",
                    "total_revenue", "peak_theaters"))


def cumulative_revenue_by_movie(tables: Tables) -> DataFrame:
    """Per movie and fact day: the day's revenue and the running total."""
    w = (Window.partitionBy("movie_id").orderBy("date_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_daily(tables)
            .select("movie_id", "date_id", "day_revenue",
                    F.sum("day_revenue").over(w).alias("cumulative")))


def revenue_milestone_days(tables: Tables, milestone: int = 1_000_000) -> DataFrame:
    """Days from each movie's first fact day to the first day its cumulative
    revenue reaches ``milestone`` (NULL if never)."""
    w = (Window.partitionBy("movie_id").orderBy("date_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = _daily(tables).withColumn("cumulative", F.sum("day_revenue").over(w))
    reached = F.when(F.col("cumulative") >= milestone, F.col("full_date"))
    per = daily.groupBy("movie_id").agg(F.min("full_date").alias("first"),
                                        F.min(reached).alias("reached"))
    return per.select("movie_id",
                      F.datediff("reached", "first").cast("int").alias("days_to_million"))


def _per_title(df: DataFrame, tables: Tables, groups: list[str]) -> DataFrame:
    per_movie = df.groupBy("movie_id", *groups).agg(F.sum("revenue").alias("revenue"))
    return (per_movie.join(_titles(tables), "movie_id")
            .groupBy(*groups, "title").agg(F.sum("revenue").alias("revenue")))


def top_movies_per_year(tables: Tables, k: int = 3) -> DataFrame:
    """The ``k`` highest-earning titles of each year, each fact row counted once."""
    totals = _per_title(_with_calendar(tables), tables, ["year"])
    ranked = top_k_per_group(totals, ["year"],
                             [F.col("revenue").desc(), F.col("title").asc()], k)
    return ranked.select("year", F.col("rank").cast("int"), "title",
                         F.col("revenue").alias("total_revenue"))


def distributor_title_leaderboard(tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` highest-earning titles of each distributor and calendar year."""
    totals = _per_title(_with_calendar(tables), tables, ["distribution_id", "year"])
    ranked = top_k_per_group(totals, ["distribution_id", "year"],
                             [F.col("revenue").desc(), F.col("title").asc()], k)
    return (ranked.join(_distributors(tables), "distribution_id")
            .select("distributor", "year", F.col("rank").cast("int"), "title",
                    F.col("revenue").alias("total_revenue")))


def weekend_chart(tables: Tables) -> DataFrame:
    """Every title's rank and revenue per weekend (Friday to Sunday), beside the
    weekend before: its rank then, and the change as a share of its revenue then
    (NULL unless that was above 0).

    All titles of all weekends are numbered in one parallel sort; a rank is the
    distance from the weekend's first number.
    """
    weekday = F.dayofweek("full_date")
    days = (_with_calendar(tables).where(weekday.isin(6, 7, 1))
            .withColumn("weekend", F.date_sub("full_date", (weekday + 1) % 7)))
    numbered = assign_dense_keys(_per_title(days, tables, ["weekend"]),
                                 [F.col("weekend"), F.col("revenue").desc(), F.col("title")],
                                 "number", key_type="bigint")
    # One row per weekend of the calendar.
    first = F.broadcast(numbered.groupBy("weekend").agg(F.min("number").alias("first")))
    chart = numbered.join(first, "weekend").select(
        "weekend", "title", (F.col("number") - F.col("first") + 1).cast("int").alias("rank"), "revenue")
    before = chart.select(F.date_add("weekend", 7).alias("weekend"), "title",
                          F.col("rank").alias("previous_rank"), F.col("revenue").alias("earlier"))
    change = (F.col("revenue") - F.col("earlier")).cast("double") / F.col("earlier")
    return (chart.join(before, ["weekend", "title"], "left")
            .select("weekend", "title", "rank", "revenue", "previous_rank",
                    F.when(F.col("earlier") > 0, change).alias("change")))


def genre_options_with_counts(tables: Tables) -> DataFrame:
    """Every genre name, ascending, with its films and their fact rows (0 where none)."""
    per_movie = tables["fact_revenue"].groupBy("movie_id").agg(F.count(F.lit(1)).alias("rows"))
    per_genre = (tables["bridge_movie_genre"].join(per_movie, "movie_id", "left").groupBy("genre_id")
                 .agg(F.count(F.lit(1)).alias("films"), F.sum("rows").alias("fact_rows")))
    return (tables["dim_genre"].join(per_genre, "genre_id", "left")
            .select("genre_name", F.coalesce("films", F.lit(0)).alias("films"),
                    F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))
            .orderBy("genre_name"))


def film_documents(movies: DataFrame, films: DataFrame, *columns: str) -> DataFrame:
    """``movie_id, title`` of every movie with the ``lookup_id`` and staging ``columns``
    of its latest film document, NULL without one.

    ``films`` are film staging rows with ``fetched_at``.
    """
    def version(title: Column) -> Column:
        # NULLs compare equal, as they do where the dimension is loaded.
        return F.struct(*[F.coalesce(c, F.lit("\0")).alias(name)
                          for name, c in zip(MOVIE_COLUMNS, [title, *map(F.col, MOVIE_COLUMNS[1:])])]).alias("film")

    latest = F.max(F.struct("fetched_at", "lookup_id", *columns))
    documents = (films.select(version(nodot("Title")), "fetched_at", "lookup_id", *columns)
                 .groupBy("film").agg(latest.alias("document")))
    return (movies.select("movie_id", "title", version(F.col("title"))).join(documents, "film", "left")
            .select("movie_id", "title", *[F.col("document")[c].alias(c) for c in ("lookup_id", *columns)]))


def reported_gross_reconciliation(tables: Tables, films: DataFrame) -> DataFrame:
    """Each movie's gross as its latest film document reports it, the revenue
    loaded for it, and the loaded share.

    ``films`` are film staging rows with ``fetched_at``. A gross that is not
    written like ``$37,762,677`` is NULL.
    """
    gross = F.when(F.col("BoxOffice").rlike(r"^\$,*[0-9][0-9,]*\z"),
                   F.regexp_replace("BoxOffice", "[$,]", "").try_cast("bigint"))
    loaded = tables["fact_revenue"].groupBy("movie_id").agg(F.sum("revenue").alias("loaded"))
    joined = (film_documents(tables["dim_movies"], films, "BoxOffice").join(loaded, "movie_id", "left")
              .select("movie_id", "title", gross.alias("reported_gross"),
                      F.coalesce("loaded", F.lit(0)).alias("loaded_revenue")))
    return joined.withColumn("coverage", F.when(
        F.col("reported_gross") != 0, F.col("loaded_revenue").cast("double") / F.col("reported_gross")))


def rating_score() -> Column:
    """The share of its maximum that a rating's ``value`` reaches: 0.61 for ``6.1/10``,
    0.71 for ``71%``, NULL for other text. Shares equal in 12 digits are the same."""
    number = "([0-9]+(?:[.][0-9]+)?)"
    shape = rf"\A{number}(?:%|/{number})\z"
    reached = F.regexp_extract("value", shape, 1).try_cast("double")
    most = F.when(F.endswith("value", F.lit("%")), 100.0).otherwise(F.regexp_extract("value", shape, 2).try_cast("double"))
    return F.round(F.try_divide(reached, most), 12)


def rating_revenue_correlation(tables: Tables, films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per rating source, Spearman's rank correlation of films' scores and fact revenues.

    ``films`` are film staging rows with ``fetched_at``, ``ratings`` the rows of
    :func:`~boxstar.sources.lookups.film_ratings`. A source's first score in a film's
    latest document counts. The correlation is NULL where either side never varies.
    """
    earned = tables["fact_revenue"].groupBy("movie_id").agg(F.sum("revenue").alias("revenue"))
    documents = film_documents(tables["dim_movies"], films).join(earned, "movie_id")
    scores = (ratings.select("lookup_id", "position", "source", rating_score().alias("score"))
              .where("source IS NOT NULL AND score IS NOT NULL"))
    scored = materialize(
        documents.join(scores, "lookup_id").groupBy("source", "movie_id", "revenue")
        .agg(F.min(F.struct("position", "score"))["score"].alias("score")), "scores")

    def mean_rank(value: str) -> DataFrame:
        # Places run on from one source to the next, which shifts a source's ranks alike and leaves its correlation.
        order = ["source", value, "movie_id"]
        placed = assign_dense_keys(scored.select(*order), order, "place", key_type="bigint")
        return placed.groupBy("source", value).agg(F.avg("place").alias(f"{value}_rank"))

    ranked = scored.join(mean_rank("score"), ["source", "score"]).join(mean_rank("revenue"), ["source", "revenue"])
    spread = F.stddev_pop("score_rank") * F.stddev_pop("revenue_rank")
    found = ranked.groupBy("source").agg(F.count(F.lit(1)).alias("films"), F.try_divide(
        F.covar_pop("score_rank", "revenue_rank"), spread).alias("r"))
    within = F.when(F.col("r") > 1, 1.0).when(F.col("r") < -1, -1.0).otherwise(F.col("r"))  # rounding
    return found.select("source", "films", within.alias("correlation"))


def flat_revenue(tables: Tables) -> DataFrame:
    """Every fact row with the names that its keys stand for.

    Genres and people are sorted lists of distinct names, empty for a film without
    links. They are gathered per film before the fact is joined, so no row repeats, and
    each task hashes its films, so the fact is not sorted by its skewed films.
    """
    films = tables["dim_movies"]
    for people, column in (("genre", "genres"), ("director", "directors"), ("writer", "writers"), ("actor", "actors")):
        names = (tables[f"bridge_movie_{people}"].join(tables[f"dim_{people}"], f"{people}_id")
                 .groupBy("movie_id").agg(F.array_sort(F.collect_set(f"{people}_name")).alias(column)))
        films = films.join(names, "movie_id", "left").withColumn(column, F.coalesce(column, F.array()))
    names = as_lookup(_distributors(tables), "distributor")
    return (_with_calendar(tables).drop("year").join(films.hint("shuffle_hash"), "movie_id").join(names, "distribution_id")
            .select("revenue_id", F.col("full_date").alias("date"), "title", F.col("year").alias("film_year"), "rated",
                    "released", "runtime", "distributor", "revenue", "theaters",
                    *[F.col(c).cast("array<string>").alias(c) for c in ("genres", "directors", "writers", "actors")]))


def daily_top_movies(tables: Tables, k: int = 3) -> DataFrame:
    """The ``k`` highest-earning titles of each fact day (films sharing a title merge)."""
    totals = _per_title(tables["fact_revenue"], tables, ["date_id"])
    ranked = top_k_per_group(totals, ["date_id"],
                             [F.col("revenue").desc(), F.col("title").asc()], k)
    return ranked.select("date_id", F.col("rank").cast("int"), "title", "revenue")


def weekly_revenue_per_theater(tables: Tables) -> DataFrame:
    """Per movie and Monday-based week: revenue, theater-days and revenue per
    theater-day over rows with theaters above 0."""
    f = _with_calendar(tables)
    monday = F.date_sub("full_date", (F.dayofweek("full_date") + 5) % 7)
    positive = F.col("theaters") > 0
    per = (f.groupBy("movie_id", monday.alias("week_start"))
           .agg(F.sum("revenue").alias("revenue"),
                F.sum(F.col("theaters").cast("long")).alias("theater_days"),
                F.sum(F.when(positive, F.col("revenue"))).alias("_rev"),
                F.sum(F.when(positive, F.col("theaters").cast("long"))).alias("_th")))
    return per.select("movie_id", "week_start", "revenue", "theater_days",
                      (F.col("_rev").cast("double") / F.col("_th").cast("double"))
                      .alias("per_theater"))


def genre_year_rollup(tables: Tables) -> DataFrame:
    """Revenue by genre and year with per-genre subtotals and a grand total
    (a film's revenue counted once per genre)."""
    per = dated_fact(tables).groupBy("movie_id", "year").agg(F.sum("revenue").alias("revenue"))
    fanned = (per.join(tables["dim_movies"].select("movie_id"), "movie_id")
              .join(movie_genres(tables), "movie_id"))
    rolled = (fanned.rollup("genre_name", "year")
              .agg(F.sum("revenue").alias("revenue"), F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, "genre_year").when(F.col("_g") == 1, "genre")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "genre_name", F.col("year").cast("int"),
                         "revenue")


def _top_people(tables: Tables, bridge: str, dim: str, key: str, name: str,
                k: int) -> DataFrame:
    per_movie = tables["fact_revenue"].groupBy("movie_id").agg(F.sum("revenue").alias("revenue"))
    credited = (per_movie.join(tables[bridge], "movie_id")
                .join(tables[dim].select(key, name), key))
    return (credited.groupBy(name)
            .agg(F.sum("revenue").alias("total_revenue"),
                 F.countDistinct("movie_id").alias("films"))
            .orderBy(F.col("total_revenue").desc(), F.col(name).asc())
            .limit(k))


def top_actors_by_revenue(tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` actor names whose films earned the most fact revenue."""
    return _top_people(tables, "bridge_movie_actor", "dim_actor", "actor_id", "actor_name", k)


def top_directors_by_revenue(tables: Tables, k: int = 10) -> DataFrame:
    """The ``k`` director names whose films earned the most fact revenue."""
    return _top_people(tables, "bridge_movie_director", "dim_director", "director_id",
                       "director_name", k)


def genre_cooccurrence(tables: Tables) -> DataFrame:
    """Movies carrying each pair of distinct genre names.

    Movies are first grouped by their genre *set*; the pairs of each distinct
    set are expanded once and weighted by the number of movies sharing it, so
    the work grows with the number of distinct sets, not with movies.
    """
    sets = (movie_genres(tables).groupBy("movie_id")
            .agg(F.array_sort(F.collect_set("genre_name")).alias("genres"))
            .groupBy("genres").agg(F.count(F.lit(1)).alias("movies")))
    pairs = sets.select(
        "movies",
        F.explode(F.flatten(F.transform(
            "genres", lambda a, i: F.transform(
                F.slice("genres", i + 2, F.size("genres")),
                lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))).alias("p"))
    return (pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b"))
            .agg(F.sum("movies").alias("movies")))
