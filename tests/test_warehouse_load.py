"""The worked example: two batches through the full load, reruns and restarts.

Titles, people and revenue rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxstar.operators import rankings
from boxstar.plans.load import load_warehouse, table_counts, warehouse_tables
from boxstar.plans.storage import TABLES, ConstraintViolation, TableSpec, Warehouse
from tests.builders import film_body, lookups, revenue, rid, ts

D = dt.date

FILMS = [
    film_body("Alpha", "2004", "PG", "Action, Drama", "J.J. Doe", "Ann Lee, Bo Yu", "Cy Fox, Di Ray"),
    film_body("Mr. Beta", "2005", "R", "Comedy", "JJ Doe", "Ann Lee", "Cy Fox"),
    film_body("Gamma", "2005", None, "Drama", "N/A", None, "Ed Poe, Jr."),
    film_body("Delta", "2006", "G", None, "Flo Kim", "Bo Yu", "Di Ray"),
]
REVENUE = [
    (rid(1), D(2004, 9, 17), "Alpha", 100, 10, "North", ts(1)),
    (rid(2), D(2005, 1, 2), "Alpha", 50, None, "North", ts(2)),
    (rid(3), D(2005, 1, 2), "Gamma", 200, 20, "South", ts(3)),
    (rid(4), D(2005, 1, 2), "Mr. Beta", 900, 30, "South", ts(4)),
    (rid(5), D(1999, 12, 31), "Alpha", 700, 5, "North", ts(5)),
    (rid(6), D(2005, 1, 3), "alpha", 600, 5, "East", ts(6)),
    (rid(7), D(2006, 3, 1), "Delta", 400, 8, "South", ts(7)),
]


def names(df, key, name):
    return [(r[key], r[name]) for r in df.orderBy(key).collect()]


def pairs(df, key):
    return sorted((r["movie_id"], r[key]) for r in df.collect())


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture
def loaded(spark, scratch):
    wh = Warehouse(spark, scratch("wh"))
    load_warehouse(wh, revenue(spark, REVENUE), lookups(spark, FILMS))
    return wh


def test_first_batch_tables(loaded):
    t = warehouse_tables(loaded)
    assert names(t["dim_movies"], "movie_id", "title") == [
        (1, "Alpha"), (2, "Delta"), (3, "Gamma"), (4, "Mr Beta")]
    assert names(t["dim_distribution"], "distribution_id", "name") == [
        (1, "East"), (2, "North"), (3, "South")]
    assert names(t["dim_genre"], "genre_id", "genre_name") == [
        (1, "Action"), (2, "Comedy"), (3, "Drama")]
    assert names(t["dim_director"], "director_id", "director_name") == [
        (1, "Flo Kim"), (2, "J.J. Doe"), (3, "JJ Doe"), (4, "N/A")]
    assert names(t["dim_actor"], "actor_id", "actor_name") == [
        (1, "Cy Fox"), (2, "Di Ray"), (3, "Ed Poe"), (4, "Jr.")]
    assert pairs(t["bridge_movie_genre"], "genre_id") == [(1, 1), (1, 3), (3, 3), (4, 2)]
    assert pairs(t["bridge_movie_director"], "director_id") == [
        (1, 2), (1, 3), (2, 1), (3, 4), (4, 2), (4, 3)]
    assert pairs(t["bridge_movie_writer"], "writer_id") == [(1, 1), (1, 2), (2, 2), (4, 1)]
    assert pairs(t["bridge_movie_actor"], "actor_id") == [
        (1, 1), (1, 2), (2, 2), (3, 3), (3, 4), (4, 1)]
    fact = sorted((r["revenue_id"], r["movie_id"], r["date_id"], r["distribution_id"])
                  for r in t["fact_revenue"].collect())
    assert fact == [(rid(1), 1, 20040917, 2), (rid(2), 1, 20050102, 2),
                    (rid(3), 3, 20050102, 3), (rid(7), 2, 20060301, 3)]


def test_first_batch_rankings(loaded):
    t = warehouse_tables(loaded)
    assert rows(rankings.top_movies(t)) == [("Alpha", 300), ("Gamma", 200)]
    assert rows(rankings.top_movies(t, genre="Drama")) == [("Gamma", 200), ("Alpha", 150)]
    assert rows(rankings.top_movies(t, year=2005)) == [("Gamma", 200), ("Alpha", 100)]
    assert rows(rankings.top_movies_without_fanout(t)) == [
        ("Delta", 400), ("Gamma", 200), ("Alpha", 150)]
    assert rows(rankings.top_genres(t)) == [("Drama", 350), ("Action", 150)]
    assert rows(rankings.top_genres(t, year=2004)) == [("Action", 100), ("Drama", 100)]
    assert rows(rankings.top_movies(t, genre="Children's")) == []


def test_second_batch_continues_ids_and_repeat_adds_nothing(spark, loaded):
    films2 = [FILMS[2], film_body("Aardvark", "2007", "PG", "Action, Western", "Zed", "Yu", "Xi")]
    rev2 = [(rid(1), D(2004, 9, 17), "Alpha", 999, 10, "North", ts(8)),
            (rid(8), D(2007, 1, 1), "Aardvark", 10, 1, "Acme", ts(9))]
    added = load_warehouse(loaded, revenue(spark, rev2), lookups(spark, films2))
    assert added["dim_movies"] == 1 and added["dim_genre"] == 1
    assert added["dim_distribution"] == 1 and added["fact_revenue"] == 1
    t = warehouse_tables(loaded)
    assert names(t["dim_movies"], "movie_id", "title")[-1] == (5, "Aardvark")
    assert names(t["dim_genre"], "genre_id", "genre_name")[-1] == (4, "Western")
    assert names(t["dim_distribution"], "distribution_id", "name")[-1] == (4, "Acme")
    assert t["fact_revenue"].where(f"revenue_id = '{rid(1)}'").head()["revenue"] == 100
    again = load_warehouse(loaded, revenue(spark, rev2), lookups(spark, films2))
    assert all(v == 0 for k, v in again.items() if not k.startswith("stg_"))


class Stopped(RuntimeError):
    """Raised by the test in the middle of a load."""


class StoppingWarehouse(Warehouse):
    """Fails once, before or after the rows of one table are stored."""

    stop: tuple[str, str] | None = None

    def store(self, spec, rows, load):
        stop, when = self.stop or (None, None)
        if spec.name == stop:
            self.stop = None
            if when == "after":
                super().store(spec, rows, load)
            raise Stopped
        super().store(spec, rows, load)


@pytest.mark.parametrize("stop", [("dim_movies", "after"), ("fact_revenue", "before"),
                                  ("bridge_movie_actor", "before")])
def test_restart_equals_uninterrupted_load(spark, scratch, loaded, stop):
    wh = StoppingWarehouse(spark, scratch("restart"))
    wh.stop = stop
    with pytest.raises(Stopped):
        load_warehouse(wh, revenue(spark, REVENUE), lookups(spark, FILMS))
    load_warehouse(wh, revenue(spark, REVENUE), lookups(spark, FILMS))
    assert table_counts(wh) == table_counts(loaded)
    for name in ["dim_movies", "dim_actor", "fact_revenue", "bridge_movie_actor"]:
        assert sorted(wh.table(name).collect()) == sorted(loaded.table(name).collect())


def test_another_session_finds_the_stored_rows(spark, loaded):
    before = table_counts(loaded)
    for name in loaded.specs:  # a new session starts without a catalog
        spark.sql(f"DROP TABLE {loaded.name(name)}")
    again = Warehouse(spark, loaded.root)
    assert table_counts(again) == before
    added = load_warehouse(again, revenue(spark, REVENUE), lookups(spark, FILMS))
    assert all(v == 0 for k, v in added.items() if not k.startswith("stg_"))


def test_stored_ids_are_compared_where_they_are(spark, scratch):
    fact = TableSpec("fact_revenue", TABLES["fact_revenue"].ddl, key=("revenue_id",), bucketed=("revenue_id",))
    wh = Warehouse(spark, scratch("buckets"), [fact])
    rows = spark.range(100).selectExpr("CAST(id AS string) revenue_id", "1 movie_id", "1 date_id",
                                       "1 distribution_id", "id revenue", "1 theaters")
    assert wh.append_new("fact_revenue", rows) == 100
    assert wh.append_new("fact_revenue", rows.union(rows.selectExpr("'x' || revenue_id", "1", "1", "1", "1L", "1"))) == 100
    new = rows.groupBy("revenue_id").count().hint("merge")
    joined = new.join(wh.table("fact_revenue").select("revenue_id"), "revenue_id", "left_anti")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the new rows only
    assert all(f.endswith(".zstd.parquet") for f in wh.table("fact_revenue").inputFiles())


def test_each_bucket_is_written_by_its_own_task(spark, scratch):
    wh = Warehouse(spark, scratch("buckets"), [TableSpec("ids", "id string", key=("id",), bucketed=("id",))])
    context = spark.sparkContext
    context.setJobGroup("one write", "")
    assert wh.append("ids", spark.range(1000).selectExpr("CAST(id AS string) id")) == 1000
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = tracker.getJobInfo(max(tracker.getJobIdsForGroup("one write"))).stageIds
    assert [tracker.getStageInfo(s).numTasks for s in stages] == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_failed_check_leaves_table_unchanged(spark, loaded):
    before = loaded.row_count("fact_revenue")
    bad = spark.createDataFrame([(rid(99), 999, 20050102, 1, 5, None)],
                                "revenue_id string, movie_id int, date_id int, "
                                "distribution_id int, revenue bigint, theaters int")
    with pytest.raises(ConstraintViolation):
        loaded.append("fact_revenue", bad)
    assert loaded.row_count("fact_revenue") == before


def test_frames_bind_by_name_or_are_refused(spark, scratch):
    spec = TableSpec("staged", "id string, date date, revenue bigint, theaters int")
    wh = Warehouse(spark, scratch("names"), [spec])
    frame = spark.createDataFrame([("2024-01-02", "7", "a"), (None, None, None)], "DATE string, Revenue string, id string")
    assert wh.replace("staged", frame, fill_missing=True) == 2
    staged = [(None, None, None, None), ("a", D(2024, 1, 2), 7, None)]
    assert sorted(rows(wh.table("staged")), key=str) == sorted(staged, key=str)
    refused = [frame.withColumn("received_at", F.lit(1)), frame.withColumn("revenue", F.lit("7.5")),
               frame.withColumn("revenue", F.lit(7.5)), frame.withColumn("DATE", F.lit("soon"))]
    for bad in refused:
        with pytest.raises(ConstraintViolation):
            wh.replace("staged", bad, fill_missing=True)
    with pytest.raises(ConstraintViolation):
        wh.replace("staged", frame)
    assert sorted(rows(wh.table("staged")), key=str) == sorted(staged, key=str)
    assert wh.replace("staged", frame.limit(0), fill_missing=True) == 0 and wh.table("staged").isEmpty()


def test_remake_blocks_its_revenue(spark, scratch):
    films = FILMS + [film_body("Alpha", "2004", "PG", "Drama", runtime="99 min")]
    wh = Warehouse(spark, scratch("remake"))
    load_warehouse(wh, revenue(spark, REVENUE), lookups(spark, films))
    assert wh.table("dim_movies").where("title = 'Alpha'").count() == 2
    loaded_ids = {r["revenue_id"] for r in wh.table("fact_revenue").collect()}
    assert rid(1) not in loaded_ids and rid(3) in loaded_ids
    reasons = {r["id"]: r["reason"] for r in wh.table("quarantine_revenue").collect()}
    assert reasons[rid(1)] == "ambiguous_film" and reasons[rid(4)] == "dotted_title"


def test_rows_of_a_bucketed_table_are_dealt_once(spark, scratch, monkeypatch):
    spec = TableSpec("sold", "revenue_id string, day int", key=("revenue_id",), bucketed=("revenue_id",), sorted_by="day")
    wh = Warehouse(spark, scratch("wh"), [spec])
    store, plans = wh.store, []

    def watched(spec, rows, load):
        plans.append(rows.groupBy("revenue_id").count()._jdf.queryExecution().executedPlan().toString())
        store(spec, rows, load)

    monkeypatch.setattr(wh, "store", watched)
    new = spark.createDataFrame([(rid(i), i) for i in range(50)], "revenue_id string, day int")
    assert wh.append("sold", new) == 50 and "Exchange" not in plans[0]
    assert sorted(wh.table("sold").collect()) == sorted(new.collect())
    assert [t.name for t in spark.catalog.listTables(wh.database) if not t.isTemporary] == ["sold"]  # no copy is left
