"""From revenue titles to the movie dimension: ask the film API, stage its answers, load the films."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.operators.dimensions import MOVIE_COLUMNS, movie_candidates, new_movies
from boxstar.plans.storage import Warehouse
from boxstar.session import materialize
from boxstar.sources.http import Api, look_up_titles
from boxstar.sources.lookups import parse_lookups, staging_rows


def enrich_titles(wh: Warehouse, revenue: DataFrame, api: Api, base: dict[str, str] | None = None) -> DataFrame:
    """Look up every revenue title and load the films found into ``dim_movies``.

    Every title is asked for once. The answers with a film document replace the
    rows of ``stg_movies``, and films that the dimension lacks are added to it; an
    answer without a document stages nothing. Returns what became of each title:
    ``title, status, outcome`` (see :func:`~boxstar.sources.lookups.parse_lookups`)
    and ``movie_id``, the row of its film, NULL unless the outcome is ``film``.
    """
    answers = materialize(parse_lookups(look_up_titles(revenue, api, base)).drop("body"), "parsed-answers")
    wh.replace("stg_movies", staging_rows(answers.where("outcome = 'film'")))
    films = wh.table("stg_movies")
    wh.append("dim_movies", new_movies(films, wh.table("dim_movies")))
    versions = movie_candidates(films, "lookup_id")
    movies = wh.table("dim_movies").select("movie_id", *(F.col(c).alias(f"of_{c}") for c in MOVIE_COLUMNS))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in MOVIE_COLUMNS))
    loaded = versions.join(movies, same).select("lookup_id", "movie_id")
    return answers.join(loaded, "lookup_id", "left").select("title", "status", "outcome", "movie_id")
