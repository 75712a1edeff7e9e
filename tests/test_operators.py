"""Operators checked against brute force on small made-up rows."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from boxstar.operators import approx, graph, keys
from boxstar.operators.dimensions import calendar
from boxstar.operators.facts import new_fact_rows, resolve_revenue, unloaded_reasons
from boxstar.operators.keys import assign_dense_keys
from boxstar.sources import csvlines
from boxstar.sources.lookups import flatten_documents, lookup_outcomes, parse_lookups, stage_films
from boxstar.functions.text import clean, fold, split_list
from tests.builders import revenue, rid, ts


def test_dense_keys_match_a_global_row_number_on_skewed_values(spark):
    values = [f"t{i % 7}" if i % 3 else f"title {i}" for i in range(3000)]
    values += [None, "", " a", "A", "a", "é", "Z"]
    df = spark.createDataFrame([(v,) for v in set(values)], "title string").repartition(5)
    keyed = assign_dense_keys(df, ["title"], "k", base=10, partitions=6)
    expected = df.withColumn("k", F.row_number().over(Window.orderBy(F.col("title").asc_nulls_first())) + 10)
    assert sorted(keyed.collect(), key=lambda r: r["k"]) == sorted(
        expected.select("k", "title").collect(), key=lambda r: r["k"])


def test_hot_and_null_keys_resolve_like_any_other(spark):
    rng = random.Random(7)
    titles = ["hot" if rng.random() < 0.4 else rng.choice([None, "a", "b", "twice", "none", "do.t"]) for _ in range(2000)]
    rows = revenue(spark, [(rid(i), dt.date(2024, 1, 1), t, 1, 1, rng.choice(["D", None]), ts(0))
                           for i, t in enumerate(titles)])
    movies = spark.createDataFrame([(1, "hot"), (2, "a"), (3, "b"), (4, "twice"), (5, "twice"), (6, None)],
                                   "movie_id int, title string")
    names = spark.createDataFrame([(1, "D")], "distribution_id int, name string")
    found = resolve_revenue(rows, movies, names, calendar(spark)).collect()
    ids = {"hot": 1, "a": 2, "b": 3}
    reasons = {None: "null_title", "twice": "ambiguous_film", "none": "no_film", "do.t": "dotted_title"}
    assert len(found) == 2000
    for r in found:
        assert r["reason"] == reasons.get(r["title"], None if r["distributor"] else "null_distributor")
        assert r["title"] not in ids or r["movie_id"] == ids[r["title"]]


def test_text_cleaning(spark):
    row = spark.createDataFrame([("  J.J. Doe\t ", "Drama,,Drama")], "a string, b string").select(
        clean("a").alias("c"), fold("a").alias("f"), split_list("b").alias("s")).head()
    assert row["c"] == "JJ Doe\t" and row["f"] == "jj doe\t" and row["s"] == ["Drama", "", "Drama"]


def test_csv_lines_bind_by_position_and_reject_with_reasons(spark):
    # Made-up CSV lines, including deliberately malformed ones.
    lines = spark.createDataFrame([
        ("f", 1, "﻿ID,Day,Name,Money,Screens,Company"),
        ("f", 2, 'r1,2024-01-02,"Hello, ""World""",100,12.0,Acme\r'),
        ("f", 3, ""), ("f", 4, "r2,2024/01/02,t,1,2,d"), ("f", 5, "r3,2024-01-02,t,1,2"),
        ("f", 6, "r4,2024-01-02,t,x,2,d"), ("f", 7, "r5,,t,,,d"), ("f", 8, "a,b,c,d,e,f,g"),
        ("g", 1, "header"), ("g", 2, 'r6,2024-01-03,"unterminated,1,2,d')],
        "file_name string, line_no int, line string")
    staged = {r["line_no"]: r for r in csvlines.staged_lines(csvlines.parse_lines(lines)).collect()}
    assert staged[2]["title"] == 'Hello, "World"' and staged[2]["theaters"] == 12
    assert staged[7]["date"] is None and staged[7]["revenue"] is None
    rejects = {(r["file_name"], r["line_no"]): r["reason"]
               for r in csvlines.rejected_lines(csvlines.parse_lines(lines)).collect()}
    assert rejects == {("f", 4): "bad_date", ("f", 5): "field_count", ("f", 6): "bad_number",
                       ("f", 8): "field_count", ("g", 2): "field_count"}


def _lookups(spark, bodies, status=200):
    return spark.createDataFrame(
        [(i, f"t{i}", status, b, dt.datetime(2024, 1, 1)) for i, b in enumerate(bodies)],
        "lookup_id bigint, title string, status int, body string, fetched_at timestamp")


def test_flatten_names_values_and_collisions(spark):
    df = _lookups(spark, ['{"a": {"b": 1, "e": []}, "R": [{"S": "x"}, {"S": null}], "s": "\\u00e9"}',
                          '{"a_b": 1, "a": {"b": 2}}'])
    leaves, collisions = flatten_documents(parse_lookups(df).select("lookup_id", "doc"))
    got = {(r["lookup_id"], r["flat_key"]): r["value"] for r in leaves.collect()}
    assert got == {(0, "a_b"): "1", (0, "R_0_S"): "x", (0, "R_1_S"): None, (0, "s"): "é"}
    assert [r["lookup_id"] for r in collisions.collect()] == [1]


def test_outcomes_and_staging(spark):
    bodies = ['{"Title": "A", "Ratings": [{"Source": "s0", "Value": "1"}, {"Source": "s1"}, '
              '{"Source": "s2"}, {"Source": "s3"}], "totalSeasons": "2"}',
              '{"Response": "False", "Error": "Movie not found!"}', "[]", "{trunc", None,
              '{"Title": 5}']
    df = _lookups(spark, bodies)
    outcomes = {r["lookup_id"]: (r["outcome"], r["error"]) for r in lookup_outcomes(df).collect()}
    assert outcomes == {0: ("film", None), 1: ("error_object", "Movie not found!"),
                        2: ("not_object", None), 3: ("unparsable", None),
                        4: ("unparsable", None), 5: ("error_object", None)}
    staged = stage_films(df).collect()
    assert len(staged) == 1 and staged[0]["Ratings_2_Source"] == "s2"
    assert "totalSeasons" not in staged[0].asDict()
    failed = lookup_outcomes(_lookups(spark, ['{"Title": "A"}'], status=500)).head()
    assert failed["outcome"] == "http_error"


def test_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(rng.randint(1, 60), rng.randint(1, 25)) for _ in range(70)]
    actors = spark.createDataFrame([(i,) for i in range(1, 81)], "actor_id int")
    bridge = spark.createDataFrame(edges, "actor_id int, movie_id int")
    got = {r["actor_id"]: (r["component_id"], r["size"])
           for r in graph.actor_components(actors, bridge).collect()}
    parent = {i: i for i in range(1, 81)}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    by_movie = {}
    for a, m in edges:
        by_movie.setdefault(m, []).append(a)
    for members in by_movie.values():
        for a in members[1:]:
            ra, rb = find(a), find(members[0])
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for i in range(1, 81):
        groups.setdefault(find(i), []).append(i)
    expected = {i: (min(g), len(g)) for g in groups.values() for i in g}
    assert got == expected


def test_approximations_within_bounds(spark):
    rng = random.Random(11)
    rows = [(f"d{rng.randint(0, 3)}", f"t{rng.randint(0, 3000)}", dt.date(2020 + rng.randint(0, 2), 1, 1),
             rng.randint(-10, 10**6)) for _ in range(20000)]
    rev = spark.createDataFrame(rows, "distributor string, title string, date date, revenue bigint")
    est = {r[0]: r[1] for r in approx.distinct_titles_per_distributor(rev).collect()}
    for d, n in est.items():
        exact = len({t for dd, t, _, _ in rows if dd == d})
        assert abs(n - exact) <= max(0.05 * exact, 1)
    for r in approx.revenue_quantiles_by_year(rev).collect():
        vals = sorted(v for _, _, day, v in rows if day.year == r["year"])
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            target = -(-q * len(vals) // 1)
            assert min(abs(k - target) for k in ranks) <= 0.01 * len(vals) + 1


def test_previous_in_group_matches_a_plain_lag(spark):
    from boxstar.operators.lookups import previous_in_group

    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.6 else f"t{rng.randint(0, 5)}",
             dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randint(0, 3000)), i)
            for i in range(800)]
    df = spark.createDataFrame(rows, "g string, ts timestamp, id long")
    got = previous_in_group(df, "g", ["ts", "id"], F.date_trunc("hour", "ts"))
    want = df.withColumn("p", F.lag(F.struct("ts", "id")).over(
        Window.partitionBy("g").orderBy("ts", "id")))
    assert sorted((r["id"], r["__prev"]) for r in got.collect()) == sorted(
        (r["id"], r["p"]) for r in want.collect())


def test_revenue_is_not_dealt_or_sorted_by_skewed_titles(spark, monkeypatch):
    rows = revenue(spark, [(rid(i), dt.date(2024, 1, 1), "Hot", i, 1, "D", ts(0)) for i in range(9)]).repartition(3)
    movies = spark.createDataFrame([(1, "Hot"), (2, "Cold")], "movie_id int, title string").repartition(3)
    names = spark.createDataFrame([(1, "D")], "distribution_id int, name string").repartition(3)
    joins = []
    for most in (keys.BROADCAST_BYTES, 0):  # small lookups, and such that are too large to broadcast
        monkeypatch.setattr(keys, "BROADCAST_BYTES", most)
        found = resolve_revenue(rows, movies, names, calendar(spark))
        assert found.where("reason IS NULL AND movie_id = 1 AND distribution_id = 1").count() == 9
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" not in plan
        joins.append((plan.count("BroadcastHashJoin"), plan.count("ShuffledHashJoin")))
    assert joins == [(3, 0), (1, 2)]


def _small_star(spark):
    movies = spark.createDataFrame([(1, "Alpha"), (2, "Twin"), (3, "Twin")], "movie_id int, title string")
    return movies, spark.createDataFrame([(1, "D")], "distribution_id int, name string"), calendar(spark)


def test_records_are_dealt_by_id_before_they_are_sorted(spark):
    rows = revenue(spark, [(rid(i % 5), dt.date(2024, 1, 1), "Alpha", i, 1, "D", ts(i)) for i in range(20)]).repartition(3)
    facts = new_fact_rows(resolve_revenue(rows, *_small_star(spark)))
    assert sorted((r["revenue_id"], r["revenue"]) for r in facts.collect()) == [(rid(i), i) for i in range(5)]
    plan = facts._jdf.queryExecution().sparkPlan().toString()
    assert "partial_min(struct" in plan.split("Exchange hashpartitioning(revenue_id")[0]


def test_rows_left_out_of_the_fact_are_counted_by_reason(spark):
    day, most = dt.date(2024, 1, 1), 2**62
    rows = [(rid(1), day, "Alpha", most, 1, "D", ts(0)), (rid(1), day, "Alpha", 7, 1, "D", ts(1)),
            (rid(1), day, "Alpha", most, 1, "D", ts(0)), (rid(2), day, "Alpha", most, 1, "D", ts(0)),
            ("?", day, "Alpha", 5, 1, "D", ts(0)), (rid(2), day, "Twin", 6, 1, "D", ts(0)),
            (rid(3), day, "Alpha", None, 1, "D", ts(0)), (rid(4), None, "Alpha", 8, 1, "D", ts(0))]
    found = unloaded_reasons(revenue(spark, rows), *_small_star(spark))
    assert found.dtypes == [("reason", "string"), ("rows", "bigint"), ("revenue", "bigint")]
    assert {tuple(r) for r in found.collect()} == {
        ("superseded", 2, most + 7), ("bad_id", 1, 5), ("ambiguous_film", 1, 6), ("null_revenue", 1, 0),
        ("outside_calendar", 1, 8)}
    assert unloaded_reasons(revenue(spark, rows[:1]), *_small_star(spark)).isEmpty()
