"""Bridge loads: many-to-many links between movies and list members.

For each staged film ``s``, each movie row ``m`` whose folded title equals
the folded title of ``s``, and each comma-separated token ``t`` of the film's
list attribute, ``m`` is linked to every member whose *match name* equals the
token's. For genres the match name is the stored name itself (already without
dots); for people both sides drop dots and outer spaces, so ``J.J. Doe`` and
``JJ Doe`` are both linked by either spelling. Pairs are distinct and pairs
already stored are skipped.

The tokens are de-duplicated per folded title before the joins, so a film
staged many times or a title shared by many rows costs one token row each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.functions.text import clean, fold, split_list
from boxstar.operators.dimensions import LIST_DIMENSIONS

#: Bridge table and member key fed by each list attribute.
BRIDGES = {
    "Genre": ("bridge_movie_genre", "genre_id"),
    "Director": ("bridge_movie_director", "director_id"),
    "Writer": ("bridge_movie_writer", "writer_id"),
    "Actors": ("bridge_movie_actor", "actor_id"),
}


def bridge_pairs(films: DataFrame, movies: DataFrame, members: DataFrame,
                 attribute: str) -> DataFrame:
    """Distinct ``(movie_id, member_id)`` pairs for one list attribute."""
    _, key, name = LIST_DIMENSIONS[attribute]
    tokens = (films.select(fold("Title").alias("__ft"),
                           F.explode(split_list(attribute)).alias("__tok"))
              .select("__ft", clean("__tok").alias("__match"))
              .distinct())
    movie_keys = movies.select("movie_id", fold("title").alias("__ft"))
    member_match = F.col(name) if attribute == "Genre" else clean(name)
    member_keys = members.select(key, member_match.alias("__match"))
    return (tokens.join(movie_keys, "__ft").join(member_keys, "__match")
            .select("movie_id", key).distinct())


def new_bridge_rows(films: DataFrame, movies: DataFrame, members: DataFrame,
                    attribute: str, existing: DataFrame | None = None) -> DataFrame:
    """Pairs of :func:`bridge_pairs` not yet stored in the bridge."""
    _, key = BRIDGES[attribute]
    pairs = bridge_pairs(films, movies, members, attribute)
    if existing is not None:
        pairs = pairs.join(existing.select("movie_id", key), ["movie_id", key], "left_anti")
    return pairs
