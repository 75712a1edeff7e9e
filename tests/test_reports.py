"""Reports and integrity checks over a small made-up warehouse, with results worked out by hand."""

import datetime as dt

import pytest

from boxstar.operators import checks, reports
from boxstar.operators.dimensions import calendar
from tests.builders import ts

D = dt.date


def rows(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    frame = spark.createDataFrame
    return {
        "dim_date": calendar(spark),
        "dim_distribution": frame([(1, "North"), (2, "South")], "distribution_id int, name string"),
        "dim_movies": frame([(1, "One", "2001", None, None, None), (2, "Two", "2002", None, None, None),
                             (3, "One", "2011", None, None, None)],
                            "movie_id int, title string, year string, rated string, released string, runtime string"),
        "dim_genre": frame([(1, "Drama"), (2, "War"), (3, "Unused")], "genre_id int, genre_name string"),
        "dim_actor": frame([(1, "Ann"), (2, "Bob")], "actor_id int, actor_name string"),
        "dim_director": frame([(1, "Dee")], "director_id int, director_name string"),
        "dim_writer": frame([(1, "Wu")], "writer_id int, writer_name string"),
        "bridge_movie_genre": frame([(1, 1), (1, 2), (2, 1)], "movie_id int, genre_id int"),
        "bridge_movie_actor": frame([(1, 1), (3, 1), (2, 2)], "movie_id int, actor_id int"),
        "bridge_movie_director": frame([(1, 1), (2, 1)], "movie_id int, director_id int"),
        "bridge_movie_writer": frame([(1, 1)], "movie_id int, writer_id int"),
        "fact_revenue": frame([
            ("a", 1, 20240105, 1, 100, 10), ("b", 1, 20240106, 1, 50, 5), ("c", 3, 20240106, 2, 30, 0),
            ("d", 2, 20240107, 1, 300, None), ("e", 1, 20240112, 2, 1_000_000, 20), ("f", 2, 20231230, 2, -5, 1)],
            "revenue_id string, movie_id int, date_id int, distribution_id int, revenue bigint, theaters int"),
    }


def test_reports_by_distributor(tables):
    assert rows(reports.distributor_title_leaderboard(tables)) == {
        ("North", 2024, 1, "Two", 300), ("North", 2024, 2, "One", 150),
        ("South", 2024, 1, "One", 1_000_030), ("South", 2023, 1, "Two", -5)}
    assert rows(reports.distributor_title_leaderboard(tables, k=1)) == {
        ("North", 2024, 1, "Two", 300), ("South", 2024, 1, "One", 1_000_030), ("South", 2023, 1, "Two", -5)}
    assert rows(reports.distributor_share_by_year(tables)) == {
        ("North", 2024, 450, 450 / 1_000_480), ("South", 2024, 1_000_030, 1_000_030 / 1_000_480),
        ("South", 2023, -5, 1.0)}


def test_reports_by_day_week_and_year(tables):
    assert rows(reports.cumulative_revenue_by_movie(tables)) == {
        (1, 20240105, 100, 100), (1, 20240106, 50, 150), (1, 20240112, 1_000_000, 1_000_150),
        (2, 20231230, -5, -5), (2, 20240107, 300, 295), (3, 20240106, 30, 30)}
    assert rows(reports.revenue_milestone_days(tables)) == {(1, 7), (2, None), (3, None)}
    assert rows(reports.daily_top_movies(tables)) == {
        (20231230, 1, "Two", -5), (20240105, 1, "One", 100), (20240106, 1, "One", 80),
        (20240107, 1, "Two", 300), (20240112, 1, "One", 1_000_000)}
    assert rows(reports.weekly_revenue_per_theater(tables)) == {
        (1, D(2024, 1, 1), 150, 15, 10.0), (2, D(2024, 1, 1), 300, None, None), (3, D(2024, 1, 1), 30, 0, None),
        (1, D(2024, 1, 8), 1_000_000, 20, 50_000.0), (2, D(2023, 12, 25), -5, 1, -5.0)}
    assert rows(reports.top_movies_per_year(tables)) == {
        (2024, 1, "One", 1_000_180), (2024, 2, "Two", 300), (2023, 1, "Two", -5)}


def test_weekend_chart_compares_with_the_weekend_before(tables):
    assert rows(reports.weekend_chart(tables)) == {
        (D(2023, 12, 29), "Two", 1, -5, None, None), (D(2024, 1, 5), "Two", 1, 300, 1, None),
        (D(2024, 1, 5), "One", 2, 180, None, None), (D(2024, 1, 12), "One", 1, 1_000_000, 2, 999_820 / 180)}


def test_reports_by_genre_and_people(tables):
    assert [tuple(r) for r in reports.genre_options_with_counts(tables).collect()] == [
        ("Drama", 2, 5), ("Unused", 0, 0), ("War", 1, 3)]
    assert rows(reports.revenue_by_genre_month(tables)) == {
        ("Drama", D(2024, 1, 1), 1_000_450), ("Drama", D(2023, 12, 1), -5), ("War", D(2024, 1, 1), 1_000_150)}
    assert [tuple(r) for r in reports.top_actors_by_revenue(tables).collect()] == [("Ann", 1_000_180, 2), ("Bob", 295, 1)]
    assert [tuple(r) for r in reports.top_directors_by_revenue(tables).collect()] == [("Dee", 1_000_445, 2)]


def test_reported_gross_takes_the_latest_document_of_the_same_film(spark, tables):
    films = spark.createDataFrame(
        [(1, "One", "2001", "$9", ts(0)), (2, "O.ne", "2001", "$2,000,300", ts(1)), (3, "Two", "2002", "N/A", ts(0)),
         (4, "One", "2011", "$0", ts(0)), (5, "One", "1999", "$7", ts(5))],
        "lookup_id bigint, Title string, Year string, BoxOffice string, fetched_at timestamp").selectExpr(
        "*", "CAST(NULL AS string) Rated", "CAST(NULL AS string) Released", "CAST(NULL AS string) Runtime")
    assert rows(reports.reported_gross_reconciliation(tables, films)) == {
        (1, "One", 2_000_300, 1_000_150, 1_000_150 / 2_000_300), (2, "Two", None, 295, None), (3, "One", 0, 30, None)}


def test_checks_find_a_planted_null_orphan_and_duplicate(spark, tables):
    assert rows(checks.orphan_references(tables)) == set()
    assert all(r["null_rows"] == 0 for r in checks.null_counts(tables).collect())
    planted = spark.createDataFrame([("x", 77, 20240105, 1, None, 1), ("y", 77, 20240105, 1, 1, 1)],
                                    tables["fact_revenue"].schema)
    broken = tables | {"fact_revenue": tables["fact_revenue"].unionByName(planted)}
    assert rows(checks.orphan_references(broken)) == {("fact_revenue", "movie_id", 77, 2)}
    assert {(r["table_name"], r["column_name"]): r["null_rows"] for r in checks.null_counts(broken).collect()
            if r["null_rows"]} == {("fact_revenue", "revenue"): 1}


def test_flat_revenue_keeps_one_row_per_fact_row(tables):
    plan = reports.flat_revenue(tables)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin [movie_id" in plan  # a film with much revenue is not sorted in one task
    flat = {r["revenue_id"]: r for r in reports.flat_revenue(tables).collect()}
    assert len(flat) == tables["fact_revenue"].count()
    assert tuple(flat["a"]) == ("a", D(2024, 1, 5), "One", "2001", None, None, None, "North", 100, 10,
                                ["Drama", "War"], ["Dee"], ["Wu"], ["Ann"])
    assert (flat["c"]["genres"], flat["c"]["actors"], flat["c"]["writers"]) == ([], ["Ann"], [])


def test_rating_text_becomes_a_share(spark):
    texts = {"6.1/10": 0.61, "61%": 0.61, "7/10": 0.7, "70.0%": 0.7, "5/0": None, "0/5": 0.0, ".5/1": None, "7/10\n": None,
             "N/A": None, "": None, "-7%": None, "7": None, "12/10": 1.2}
    found = spark.createDataFrame([(t,) for t in texts], "value string").select("value", reports.rating_score())
    assert {r[0]: r[1] for r in found.collect()} == texts


def test_rating_correlation_is_that_of_mean_ranks(spark):
    def ranks(values):
        return [sum(w < v for w in values) + (sum(w == v for w in values) + 1) / 2 for v in values]

    scores, revenues = [3, 5, 5, 8, 1, 9, 5], [10, 40, 20, 20, 5, 60, -7]
    n = len(scores)
    numbers = range(1, n + 1)
    tables = {
        "dim_movies": spark.createDataFrame([(i, f"T{i}", None, None, None, None) for i in numbers],
                                            "movie_id int, title string, year string, rated string, released string, runtime string"),
        "fact_revenue": spark.createDataFrame([(i, r) for i, r in zip(numbers, revenues)], "movie_id int, revenue bigint")}
    films = spark.createDataFrame(
        [(i + k, f"T.{i}", None, None, None, None, ts(k)) for i in numbers for k in (0, 100)],  # the later document counts
        "lookup_id bigint, Title string, Year string, Rated string, Released string, Runtime string, fetched_at timestamp")
    ratings = [(100 + i, 1, "S", f"{s}/10") for i, s in zip(numbers, scores)]
    ratings += [(100 + i, 0, "S", "soon") for i in numbers] + [(100 + i, 2, "S", "99%") for i in numbers]
    ratings += [(i, 0, "S", "1%") for i in numbers] + [(101, 3, "One film", "1%"), (101, 4, None, "1%")]
    ratings += [(100 + i, 5, "Equal", "7/10" if i % 2 else "70%") for i in numbers]
    found = reports.rating_revenue_correlation(tables, films, spark.createDataFrame(
        ratings, "lookup_id bigint, position int, source string, value string"))
    a, b = ranks(scores), ranks(revenues)
    mean = (n + 1) / 2
    cov = sum((x - mean) * (y - mean) for x, y in zip(a, b))
    expected = cov / (sum((x - mean) ** 2 for x in a) * sum((y - mean) ** 2 for y in b)) ** 0.5
    assert {r["source"]: (r["films"], r["correlation"]) for r in found.collect()} == {
        "S": (n, pytest.approx(expected)), "One film": (1, None), "Equal": (n, None)}
