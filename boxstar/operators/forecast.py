"""Opening-week revenue forecast.

Predicts the revenue of a movie's first seven days from film attributes (rating,
runtime, release year, number of genres, IMDb rating and votes, Metascore) and
from its box office so far. There is one Spark ML regression on log revenue for
each number of days observed, up to ``EARLY_DAYS``: a movie with one day is
predicted by what other movies had earned after one day. Movies whose first week
is complete train the models, but for one in five, held out to measure the error.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.functions.text import fold

NUMERIC_FEATURES = ["log_early", "early_theaters", "runtime_min", "release_year",
                    "genres", "imdb_rating", "log_votes", "metascore"]


def _number(c: str, pattern: str = r"^\s*([0-9]+(\.[0-9]+)?)") -> F.Column:
    return F.regexp_extract(F.regexp_replace(F.col(c), ",", ""), pattern, 1).try_cast("double")


#: Most days of box office that a prediction uses.
EARLY_DAYS = 3


def opening_features(tables: dict[str, DataFrame], films: DataFrame) -> DataFrame:
    """One row per movie with fact revenue and number of ``days`` observed, with
    the features known after these days and ``first_week`` (NULL when the first
    week is not complete yet). ``newest`` marks the movie's last such row."""
    fact = tables["fact_revenue"].join(
        F.broadcast(tables["dim_date"].select("date_id", "full_date")), "date_id")
    daily = fact.groupBy("movie_id", "full_date").agg(
        F.sum("revenue").alias("revenue"), F.max("theaters").alias("theaters"))
    first = daily.groupBy("movie_id").agg(F.min("full_date").alias("opening"),
                                          F.max("full_date").alias("last"))
    day = F.datediff("full_date", "opening")
    known = [F.struct(F.lit(n).alias("days"),
                      F.sum(F.when(day < n, F.col("revenue"))).alias("early"),
                      F.max(F.when(day < n, F.col("theaters"))).alias("early_theaters"))
             for n in range(1, EARLY_DAYS + 1)]
    observed = F.least(F.datediff("last", "opening") + 1, F.lit(EARLY_DAYS))
    per = (daily.join(first, "movie_id").groupBy("movie_id", "opening", "last")
           .agg(F.array(*known).alias("known"), F.sum(F.when(day < 7, F.col("revenue"))).alias("first_week"))
           .select("movie_id", "opening", "last", "first_week", F.inline("known"))
           .where(F.col("days") <= observed))
    # Film attributes: the latest staged document per folded title.
    attrs = (films.groupBy(fold("Title").alias("__fold"))
             .agg(F.max(F.struct("lookup_id", "Rated", "Runtime", "Year", "Genre", "imdbRating",
                                 "imdbVotes", "Metascore")).alias("a")))
    movies = tables["dim_movies"].select("movie_id", "title", fold("title").alias("__fold"))
    joined = per.join(movies, "movie_id").join(attrs, "__fold", "left")
    complete = F.datediff("last", "opening") >= 6
    return joined.select(
        "movie_id", "title", "opening", "days", (F.col("days") == observed).alias("newest"),
        (F.crc32(F.col("movie_id").cast("string")) % 5 == 0).alias("held_out"),
        F.coalesce(F.col("a.Rated"), F.lit("unknown")).alias("rated"),
        F.log1p(F.greatest(F.coalesce("early", F.lit(0)), F.lit(0)).cast("double")).alias("log_early"),
        F.coalesce(F.col("early_theaters"), F.lit(0)).cast("double").alias("early_theaters"),
        F.coalesce(_number("a.Runtime"), F.lit(0.0)).alias("runtime_min"),
        F.coalesce(_number("a.Year"), F.lit(0.0)).alias("release_year"),
        F.coalesce(F.size(F.split("a.Genre", ",")), F.lit(0)).cast("double").alias("genres"),
        F.coalesce(_number("a.imdbRating"), F.lit(0.0)).alias("imdb_rating"),
        F.log1p(F.coalesce(_number("a.imdbVotes"), F.lit(0.0))).alias("log_votes"),
        F.coalesce(_number("a.Metascore"), F.lit(0.0)).alias("metascore"),
        F.when(complete, F.col("first_week")).alias("first_week"))


def fit_forecast(features: DataFrame) -> dict[int, PipelineModel]:
    """The regressions of log first-week revenue, by number of days observed."""
    train = (features.where((F.col("first_week") > 0) & ~F.col("held_out"))
             .withColumn("label", F.log1p(F.col("first_week").cast("double"))))
    stages = [StringIndexer(inputCol="rated", outputCol="rated_idx", handleInvalid="keep"),
              OneHotEncoder(inputCols=["rated_idx"], outputCols=["rated_vec"]),
              VectorAssembler(inputCols=NUMERIC_FEATURES + ["rated_vec"], outputCol="features"),
              LinearRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)]
    return {n: Pipeline(stages=stages).fit(train.where(F.col("days") == n))
            for n in range(1, EARLY_DAYS + 1)}


def forecast(models: dict[int, PipelineModel], features: DataFrame,
             newest_only: bool = True) -> DataFrame:
    """Predicted first-week revenue of every movie, from its latest days or,
    without ``newest_only``, also from fewer days."""
    rows = features.where("newest") if newest_only else features
    return reduce(DataFrame.unionByName, [
        model.transform(rows.where(F.col("days") == n)).select(
            "movie_id", "title", "opening", F.col("days").alias("observed_days"),
            F.expm1("log_early").cast("long").alias("early_revenue"),
            F.col("first_week").alias("actual_first_week"),
            F.greatest(F.expm1("prediction"), F.lit(0.0)).cast("long").alias("predicted_first_week"),
            "held_out")
        for n, model in models.items()])
