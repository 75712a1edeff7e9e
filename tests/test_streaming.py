"""Streams over made-up revenue files, stopped and restarted, equal the batch loads."""

import datetime as dt

from pyspark.sql import functions as F

from boxstar.operators.dimensions import calendar, new_distributors
from boxstar.operators.facts import load_revenue_fact
from boxstar.streaming import revenue as streams
from boxstar.streaming.sinks import read_stream
from boxstar.plans.storage import TABLES
from tests.builders import REVENUE_DDL, revenue, rid, ts

D = dt.date


def _rows():
    rows = []
    for i in range(60):
        title = ["Alpha", "Gamma", "Mr. Beta", None][i % 4]
        dist = ["North", "South", "north ", None][i % 5 % 4]
        rows.append((rid(i % 40), D(2024, 1, 1 + i % 20), title, 100 + i if i % 9 else None,
                     i % 7, dist, ts(i // 3, i % 3)))
    return rows


def _write_files(spark, folder, rows, parts):
    for k in range(parts):
        chunk = [r for j, r in enumerate(sorted(rows, key=lambda r: r[-1])) if j * parts // len(rows) == k]
        spark.createDataFrame(chunk, REVENUE_DDL).coalesce(1).write.mode("append").parquet(folder)


def test_fact_stream_restarts_to_the_batch_result(spark, scratch):
    rows = _rows()
    movies = spark.createDataFrame([(1, "Alpha"), (2, "Gamma")], "movie_id int, title string")
    full = revenue(spark, rows)
    dims = {"dim_movies": movies, "dim_date": calendar(spark),
            "dim_distribution": new_distributors(full, spark.createDataFrame(
                [], TABLES["dim_distribution"].schema)).checkpoint()}
    expected, _ = load_revenue_fact(full, movies, dims["dim_distribution"], dims["dim_date"])
    folder, root = scratch("in"), scratch("stream")
    schema = spark.createDataFrame([], REVENUE_DDL).schema
    first = rows[:30]
    _write_files(spark, folder, first, 3)
    streams.append_fact(spark, read_stream(spark, folder, schema, files_per_batch=1), dims, root)
    _write_files(spark, folder, rows[30:], 3)
    got = streams.append_fact(spark, read_stream(spark, folder, schema, files_per_batch=1), dims, root)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_daily_totals_and_distributors_survive_restart(spark, scratch):
    rows = _rows() + [(rid(50), D(2024, 1, 1), "Alpha", 5, 1, "Late", ts(20))]
    folder, root_t, root_d = scratch("in"), scratch("daily"), scratch("dist")
    schema = spark.createDataFrame([], REVENUE_DDL).schema
    _write_files(spark, folder, rows[:30], 2)
    streams.daily_totals(spark, read_stream(spark, folder, schema, 1), root_t)
    streams.grow_distributors(spark, read_stream(spark, folder, schema, 1), root_d)
    _write_files(spark, folder, rows[30:], 2)
    totals = streams.daily_totals(spark, read_stream(spark, folder, schema, 1), root_t)
    dists = streams.grow_distributors(spark, read_stream(spark, folder, schema, 1), root_d)
    batch = streams.counted_rows(revenue(spark, rows))
    want = batch.groupBy("date").agg(F.sum("revenue").alias("revenue"),
                                     F.count(F.lit(1)).alias("rows"))
    assert sorted(totals.collect()) == sorted(want.collect())
    assert D(2024, 1, 1) in {r["date"] for r in totals.collect()}
    assert all(r["date"] != D(2024, 1, 1) or r["revenue"] < 10_000 for r in totals.collect())
    order = sorted({(min(r[-1] for r in rows if r[5] == d), d) for d in {r[5] for r in rows} if d})
    assert [(r["distribution_id"], r["name"]) for r in dists.orderBy("distribution_id").collect()] \
        == [(i + 1, name) for i, (_, name) in enumerate(order)]


def test_streams_do_not_depend_on_the_order_of_files(spark, scratch):
    movies = spark.createDataFrame([(1, "Alpha")], "movie_id int, title string")
    # One record in two versions, the later one in the file that is read first.
    late = [(rid(1), D(2024, 1, 1), "Alpha", 100, 1, "South", ts(3))]
    early = [(rid(1), D(2024, 1, 1), "Alpha", 50, 1, "North", ts(1))]
    folder = scratch("in")
    for rows in (late, early):
        revenue(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    schema = spark.createDataFrame([], REVENUE_DDL).schema
    arriving = lambda: read_stream(spark, folder, schema, files_per_batch=1)
    names = new_distributors(revenue(spark, late + early), spark.createDataFrame(
        [], TABLES["dim_distribution"].schema)).checkpoint()
    dims = {"dim_movies": movies, "dim_date": calendar(spark), "dim_distribution": names}
    assert [r["revenue"] for r in streams.append_fact(spark, arriving(), dims, scratch()).collect()] == [50]
    assert [r["revenue"] for r in streams.daily_totals(spark, arriving(), scratch()).collect()] == [50]
    assert {(r[0], r[1]) for r in streams.grow_distributors(spark, arriving(), scratch()).collect()} == {
        (1, "North"), (2, "South")}
