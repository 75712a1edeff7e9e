"""Jobs about films alone, on made-up lookups in a folder without revenue."""

import datetime as dt
import json

from boxstar.plans import jobs
from tests.builders import LOOKUP_DDL, film_body, lookups, revenue, rid, ts

D = dt.date


def test_film_jobs_need_no_revenue(spark, scratch):
    folder = scratch("films")
    bodies = [film_body("One", "2001", genre="Drama, War", director="J.J. Doe", actors="Ann, Bob"),
              film_body("One", "2011", genre="Drama", director="JJ Doe", actors="Bob, Cid"),
              film_body("Two", "2002", genre="War, Drama", actors="Dan")]
    lookups(spark, bodies).write.parquet(f"{folder}/film_lookups.parquet")

    assert [r[0] for r in jobs.genre_options(spark, folder).collect() if r[0] != "All"] == ["Drama", "War"]
    pairs = jobs.genre_cooccurrence(spark, folder).collect()
    assert [tuple(r) for r in pairs] == [("Drama", "War", 3)]  # both films named One get the genres of either
    assert [r["title"] for r in jobs.ambiguous_movie_titles(spark, folder).collect()] == ["One"]
    assert jobs.people_dot_variants(spark, folder).count() >= 1
    sizes = jobs.actor_collaboration_components(spark, folder).select("size").collect()
    assert sorted(r["size"] for r in sizes) == [1, 3, 3, 3]


def write_inputs(spark, folder, lookup_rows, revenue_rows=()):
    spark.createDataFrame(lookup_rows, LOOKUP_DDL).write.parquet(f"{folder}/film_lookups.parquet")
    revenue(spark, list(revenue_rows)).write.parquet(f"{folder}/daily_revenue.parquet")


def test_reports_on_lookups_and_titles(spark, scratch):
    alpha = film_body("Alpha", genre="Drama,,Co.medy", actors="Cy Fox")
    odd = json.dumps({"Title": "Beta", "Genre": 7, "Actors": None, "Extra": {"Key": [1]}})
    lookup_rows = [
        (1, "Alpha", 500, None, ts(0)), (2, "Alpha", 200, alpha, ts(1)), (3, "Alpha", 200, odd, ts(2)), (4, "Alpha", 429, "x", ts(3)),
        (5, "Gone", 200, "[]", ts(1)), (6, "Gone", 200, '{"Error": "Movie not found!"}', ts(2))]
    titles = ["Alpha", "Alpha", "ALPHA", "Gone", None]
    folder = scratch("inputs")
    write_inputs(spark, folder, lookup_rows, [(rid(i), D(2024, 1, 1), t, 5, 1, "North", ts(i)) for i, t in enumerate(titles)])
    rows = lambda job: sorted((tuple(r) for r in job(spark, folder).collect()), key=str)
    assert rows(jobs.film_list_attributes_long) == [
        (2, "Actors", 0, "Cy Fox", "Cy Fox"), (2, "Genre", 0, "Drama", "Drama"), (2, "Genre", 1, "", ""), (2, "Genre", 2, "Co.medy", "Comedy")]
    assert rows(jobs.film_lookup_unknown_keys) == [(3, "Extra_Key_0")]
    latest, = jobs.latest_film_lookup(spark, folder).collect()
    assert (latest["title"], latest["lookup_id"]) == ("Alpha", 3)
    assert [r["title"] for r in jobs.film_lookup_retry_queue(spark, folder).collect()] == ["Gone"]
    assert {r["title"]: dict(r["params"]) for r in jobs.lookup_request_params(spark, folder).collect()} == {
        t: {"t": t} for t in ("Alpha", "ALPHA", "Gone")}
    audit = {r["title"]: (r["exact_films"], r["folded_films"], r["rows"]) for r in jobs.title_match_audit(spark, folder).collect()}
    assert audit == {"Alpha": (1, 1, 2), "ALPHA": (0, 1, 1), "Gone": (0, 0, 1)}
    reasons = {r["reason"]: (r["rows"], r["revenue"]) for r in jobs.unloaded_revenue_reasons(spark, folder).collect()}
    assert reasons == {"no_film": (2, 10), "null_title": (1, 5)}
    assert [r["revenue_id"] for r in jobs.revenue_fact_as_of(spark, folder, ts(1)).collect()] == []
    assert {r["revenue_id"] for r in jobs.revenue_fact_as_of(spark, folder, ts(1, 1)).collect()} == {rid(0), rid(1)}


def test_latest_film_document_as_lookups_arrive(spark, scratch):
    folder = scratch("inputs")
    body = film_body("Alpha")
    write_inputs(spark, folder, [(1, "Alpha", 200, body, ts(1)), (2, "Alpha", 200, body + " ", ts(1)), (3, "Alpha", 500, None, ts(2))])
    assert [tuple(r)[:2] + (r["body"],) for r in jobs.streaming_latest_film_document(spark, folder).collect()] == [("Alpha", 2, body + " ")]
