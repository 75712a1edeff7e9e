"""Corrections of a loaded warehouse, on made-up films and records with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxstar.plans.adjustments import merge_distributors, replay_quarantine, withdraw_deliveries
from boxstar.plans.load import load_warehouse
from boxstar.plans.storage import TABLES, ConstraintViolation, Warehouse
from tests.builders import film_body, lookups, revenue, rid, ts

DAY = dt.date(2024, 1, 5)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def record(n, amount, distributor="North", day=0, title="Alpha"):
    return rid(n), DAY, title, amount, 1, distributor, ts(day)


def warehouse(spark, scratch, records, films=("Alpha",)):
    wh = Warehouse(spark, scratch("wh"))
    load_warehouse(wh, revenue(spark, records), lookups(spark, [film_body(f, "2024") for f in films]))
    return wh


def test_corrections_rewrite_only_the_loads_they_touch(spark, scratch):
    wh = Warehouse(spark, scratch("wh"), [TABLES["dim_distribution"]])
    frame = lambda *r: spark.createDataFrame(list(r), "distribution_id int, name string")
    for load in (frame((1, "a"), (2, "b")), frame((3, "c")), frame((4, "d"), (5, "e"))):
        wh.append("dim_distribution", load)
    wh.correct("dim_distribution", frame((3, ""), (4, ""), (4, ""), (9, "")), frame((4, "D"), (9, "new")))
    assert rows(wh.table("dim_distribution")) == [(1, "a"), (2, "b"), (4, "D"), (5, "e")]
    assert rows(wh.table("dim_distribution", since=2)) == [(4, "D"), (5, "e")]
    with pytest.raises(ConstraintViolation, match="name"):
        wh.correct("dim_distribution", frame((5, "")), frame((5, None)))
    wh.correct("dim_distribution", frame((7, "")))
    assert rows(wh.table("dim_distribution")) == [(1, "a"), (2, "b"), (4, "D"), (5, "e")]


def test_distributor_spellings_merge_into_the_largest(spark, scratch):
    spellings = ["North", "NORTH", "NORTH", "north ", "\tSouth", "South", "No.rth", "Lone "]
    wh = warehouse(spark, scratch, [record(i, 10 + i, name) for i, name in enumerate(spellings)]
                   + [record(20, 1, " lone", title="Unknown")])
    before = wh.table("fact_revenue").select("revenue_id", "revenue").collect()
    ids = {r["name"]: r["distribution_id"] for r in wh.table("dim_distribution").collect()}
    found = {r["name"]: (r["kept_id"], r["moved_rows"]) for r in merge_distributors(wh).collect()}
    south = min(ids["\tSouth"], ids["South"])
    assert found == {
        "North": (ids["NORTH"], 1), "NORTH": (ids["NORTH"], 0), "north ": (ids["NORTH"], 1),
        "\tSouth": (south, int(south != ids["\tSouth"])), "South": (south, int(south != ids["South"])),
        "No.rth": (ids["No.rth"], 0), "Lone ": (ids["Lone "], 0), " lone": (ids["Lone "], 0)}
    fact, left = wh.table("fact_revenue"), wh.table("dim_distribution")
    assert sorted(fact.select("revenue_id", "revenue").collect()) == sorted(before)
    assert {r[0] for r in left.select("distribution_id").collect()} == {kept for kept, _ in found.values()}
    assert fact.join(left, "distribution_id", "left_anti").isEmpty()
    stored = rows(fact), rows(left)
    assert merge_distributors(wh).where("moved_rows > 0 OR kept_id <> distribution_id").isEmpty()
    assert (rows(wh.table("fact_revenue")), rows(wh.table("dim_distribution"))) == stored


def test_a_withdrawn_delivery_makes_room_for_other_records(spark, scratch):
    records = [record(1, 10, day=1), record(1, 11, day=5),              # replaced by the later record
               record(2, 20, day=0), record(2, 21, day=1),              # loaded before the period: stays
               record(3, 30, day=2), record(3, 30, day=3),              # replaced by an equal record at the period's end
               record(4, 40, day=1), record(4, 41, day=9, title="?"),   # nothing that qualifies is left
               record(5, 50, day=1, title="?"), record(6, 60, day=9, title="?")]
    wh = warehouse(spark, scratch, records)
    members = rows(wh.table("dim_movies")), rows(wh.table("dim_distribution"))
    for _ in range(2):  # a repeat changes nothing
        gone = withdraw_deliveries(wh, revenue(spark, records), ts(1), ts(3))
        assert rows(gone.select("revenue_id", "withdrawn_revenue", "movie_id", "revenue")) == [
            (rid(1), 10, 1, 11), (rid(3), 30, 1, 30), (rid(4), 40, None, None)]
        assert rows(wh.table("fact_revenue").select("revenue_id", "revenue")) == [(rid(1), 11), (rid(2), 20), (rid(3), 30)]
        assert rows(wh.table("quarantine_revenue").select("id")) == [(rid(4),), (rid(6),)]
    assert (rows(wh.table("dim_movies")), rows(wh.table("dim_distribution"))) == members


def test_quarantined_revenue_loads_once_its_film_is_known(spark, scratch):
    records = [record(1, 10), record(2, 20, title="Beta"), record(2, 21, title="Beta", day=1),
               record(3, None, title="Beta"), record(4, 40, title="Gamma"), record(1, 11, title="Beta", day=1)]
    wh = warehouse(spark, scratch, records)
    # A second film named Alpha: its stored revenue stays.
    late = lookups(spark, [film_body("Beta", "2024"), film_body("Alpha", "1999")])
    added = replay_quarantine(wh, late)
    assert rows(added.select("revenue_id", "movie_id", "revenue")) == [(rid(2), 3, 20)]
    assert rows(wh.table("fact_revenue").select("revenue_id", "revenue")) == [(rid(1), 10), (rid(2), 20)]
    left = rows(wh.table("quarantine_revenue").select("id", "reason"))
    assert left == [(rid(3), "null_revenue"), (rid(4), "no_film")]
    assert replay_quarantine(wh, late).isEmpty()
    assert rows(wh.table("quarantine_revenue").select("id", "reason")) == left
    assert wh.table("dim_movies").agg(F.max("movie_id")).first()[0] == 3
