"""Restated and shared-title revenue, and the forecast, on made-up records with results worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from boxstar.operators import corrections, forecast
from boxstar.operators.dimensions import calendar
from boxstar.operators.facts import new_fact_rows, resolve_revenue
from tests.builders import revenue, rid, ts

D = dt.date


def _resolved(spark, rows):
    movies = spark.createDataFrame([(1, "One"), (2, "Twin"), (3, "Twin"), (4, "Same"), (5, "Same")],
                                   "movie_id int, title string")
    names = spark.createDataFrame([(1, "D")], "distribution_id int, name string")
    return resolve_revenue(revenue(spark, rows), movies, names, calendar(spark))


def test_versions_follow_each_change_of_a_record(spark):
    def row(n, amount, day, hour=0, theaters=1):
        return rid(n), D(2024, 1, 1), "One", amount, theaters, "D", ts(day, hour)

    resolved = _resolved(spark, [row(1, 10, 0), row(1, 10, 1), row(1, 20, 2), row(1, 15, 2), row(1, 10, 2, 5),
                                 row(1, 10, 9, theaters=None), row(2, 5, 3), row(2, None, 4)])
    versions = corrections.revenue_versions(resolved)
    found = {(r["revenue_id"], r["version"]): (r["revenue"], r["theaters"], r["valid_from"], r["valid_to"])
             for r in versions.collect()}
    at = lambda day, hour=0: ts(day, hour).replace(tzinfo=None)
    assert found == {(rid(1), 1): (10, 1, at(0), at(2)), (rid(1), 2): (15, 1, at(2), at(2, 5)),
                     (rid(1), 3): (10, 1, at(2, 5), at(9)), (rid(1), 4): (10, None, at(9), None),
                     (rid(2), 1): (5, 1, at(3), None)}
    first = versions.where("version = 1").select("revenue_id", "revenue")
    assert sorted(first.collect()) == sorted(new_fact_rows(resolved).select("revenue_id", "revenue").collect())
    assert corrections.latest_versions(versions).count() == 2
    plan = corrections.revenue_versions(resolved)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(revenue_id") == 1  # the records move once


def test_a_withdrawal_compares_only_ids_received_in_its_period(spark):
    rows = [(rid(n), D(2024, 1, 1), "One", 10 * n + day, 1, "D", ts(day)) for n in range(1, 9) for day in (n, n + 5)]
    gone = corrections.withdrawn_rows(_resolved(spark, rows), ts(2), ts(4))
    assert sorted((r["revenue_id"], r["withdrawn_revenue"], r["revenue"]) for r in gone.collect()) == [
        (rid(2), 22, 27), (rid(3), 33, 38)]
    assert "LeftSemi" in gone._jdf.queryExecution().sparkPlan().toString()


def test_shared_titles_go_to_the_film_released_last(spark):
    films = spark.createDataFrame(
        [(1, "Tw.in", "old", "1 Jan 1990", ts(0)), (2, "Twin", "new", "05 Jan 2024", ts(0)),
         (3, "Same", "only", "N/A", ts(0)), (4, "Gone", "moved", "1 Jan 1990", ts(0)),
         (5, "Twin", "moved", "soon", ts(1)), (6, "Twin", "N/A", "1 Jan 2000", ts(0)), (7, "Twin", None, "1 Jan 2000", ts(0))],
        "lookup_id bigint, Title string, imdbID string, Released string, fetched_at timestamp")
    rows = [(rid(1), D(2024, 1, 4), "Twin", 1, 1, "D", ts(0)), (rid(2), D(2024, 1, 5), "Twin", 2, 1, "D", ts(0)),
            (rid(3), D(1980, 1, 1), "Same", 3, 1, "D", ts(0)), (rid(4), D(2001, 1, 1), "Same", 4, 1, "D", ts(0)),
            (rid(5), D(2001, 1, 1), "Same", 5, 1, None, ts(0)), (rid(6), D(2001, 1, 1), "One", 6, 1, "D", ts(1)),
            (rid(6), D(2001, 1, 1), "Same", 6, 1, "D", ts(0))]
    resolved = _resolved(spark, rows)
    found = corrections.recover_shared_titles(resolved, new_fact_rows(resolved), corrections.released_films(films))
    assert {(r["revenue_id"], r["imdb_id"], r["revenue"]) for r in found.collect()} == {
        (rid(1), "old", 1), (rid(2), "new", 2), (rid(4), "only", 4)}


def test_forecast_from_one_day_is_not_biased(spark):
    """Films earn the same each day, at 120 levels; the last ten have only begun."""
    ids = spark.range(1, 121).select(F.col("id").cast("int").alias("movie_id"))
    days = ids.select("movie_id", F.explode(F.sequence(F.lit(1), F.when(F.col("movie_id") > 110, 1).otherwise(7))).alias("d"))
    tables = {
        "dim_date": calendar(spark),
        "dim_movies": ids.withColumn("title", F.concat(F.lit("T"), "movie_id")),
        "fact_revenue": days.select("movie_id", (20240100 + F.col("d")).cast("int").alias("date_id"),
                                    (F.col("movie_id") * 1000).cast("long").alias("revenue"), F.lit(5).alias("theaters"))}
    films = tables["dim_movies"].select(
        F.col("title").alias("Title"), F.col("movie_id").cast("long").alias("lookup_id"), F.lit("PG").alias("Rated"),
        *[F.lit(None).cast("string").alias(c) for c in ["Runtime", "Year", "Genre", "imdbRating", "imdbVotes", "Metascore"]])
    features = forecast.opening_features(tables, films).persist()
    found = forecast.forecast(forecast.fit_forecast(features), features).collect()
    assert len(found) == 120 and {r["observed_days"] for r in found if r["movie_id"] > 110} == {1}
    for r in found:
        if r["held_out"] or r["movie_id"] > 110:
            assert abs(r["predicted_first_week"] / (7000 * r["movie_id"]) - 1) < 0.15
