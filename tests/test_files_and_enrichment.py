"""Loading a folder of CSV files, and films for revenue titles, on made-up inputs."""

import json
import os

import pytest
from pyspark.sql import functions as F

from boxstar.plans.csv_load import csv_warehouse, load_revenue_files
from boxstar.plans.enrichment import enrich_titles
from boxstar.plans.storage import TABLES, Warehouse
from boxstar.sources.csvlines import read_lines
from boxstar.sources.http import http_api, look_up_titles
from tests.builders import film_body, revenue, rid


@pytest.fixture
def folder(tmp_path):
    head = "Id,Day,Film,Money,Screens,By"
    line = lambda n, title, money="5", theaters="": f"{rid(n)},2024-01-0{n % 9 + 1},{title},{money},{theaters},North"
    files = {
        "a b+ü%20.csv": [head, line(1, "Alpha"), "", line(2, '"Alpha"'), line(3, "Alpha", "x"), '"open\rquote,'],
        "b.csv": ["﻿" + head, line(1, "Alpha", "9"), line(4, "Nobody"), "\r", line(5, "Alpha", "7", "12.0") + "\r"],
        "only-header.csv": [head],
        "long.csv": [head, *(line(10 + i, "Alpha") for i in range(3000))],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{x}\n" for x in lines).encode())
    return tmp_path, files


def test_lines_are_numbered_in_files_that_several_tasks_read(spark, folder):
    path, files = folder
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        rows = read_lines(spark, str(path))
        assert rows.select("line").inputFiles()
        got = {(r["file_name"], r["line_no"]): r["line"] for r in rows.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {(name, i): line.removeprefix("﻿") for name, lines in files.items() for i, line in enumerate(lines, 1)}
    assert {k: v.removeprefix("﻿") for k, v in got.items()} == want


def test_folder_loads_once_with_a_report(spark, folder, scratch):
    movies = spark.createDataFrame([(1, "Alpha")], "movie_id int, title string")
    wh = csv_warehouse(spark, scratch("csv"), movies)
    report = {r[0]: tuple(r)[1:] for r in load_revenue_files(wh, str(folder[0])).collect()}
    assert report == {"a b+ü%20.csv": (4, 2, 2, 2), "b.csv": (3, 3, 0, 1), "only-header.csv": (0, 0, 0, 0),
                      "long.csv": (3000, 3000, 0, 3000)}
    fact = {r["revenue_id"]: r["revenue"] for r in wh.table("fact_revenue").collect()}
    assert fact[rid(1)] == 5 and fact[rid(5)] == 7 and len(fact) == 3003
    assert {(r["file_name"], r["line_no"], r["reason"]) for r in wh.table("revenue_csv_rejects").collect()} == {
        ("a b+ü%20.csv", 5, "bad_number"), ("a b+ü%20.csv", 6, "field_count")}
    assert [r["reason"] for r in wh.table("quarantine_revenue").collect()] == ["no_film"]
    again = {r[0]: tuple(r)[1:] for r in load_revenue_files(wh, str(folder[0])).collect()}
    assert again == report and wh.row_count("fact_revenue") == 3003


def film_api(log: str):
    """A made-up API that notes each request: one title fails, one is unknown, one film has two titles."""
    def answer(url, params, timeout):
        with open(f"{log}/{os.getpid()}", "a") as file:
            file.write(json.dumps(params) + "\n")
        title = params["t"]
        if title == "Broken":
            return 500, None
        if title == "Unknown":
            return 200, json.dumps({"Response": "False", "Error": "Movie not found!"})
        return 200, film_body("Mr. Alpha" if "lpha" in title else title, "2004")
    return answer


def test_titles_become_films(spark, tmp_path, scratch):
    titles = ["Alpha", "alpha ", "Beta", "Broken", "Unknown", "Alpha", None]
    rows = revenue(spark, [(rid(i), None, t, 1, 1, "North", None) for i, t in enumerate(titles)])
    wh = Warehouse(spark, scratch("films"), [TABLES["stg_movies"], TABLES["dim_movies"]])
    api = http_api("http://films.invalid/", "made-up-key", film_api(str(tmp_path)), partitions=2)
    report = enrich_titles(wh, rows, api, {"plot": "full"})
    assert {r[0]: tuple(r)[1:] for r in report.collect()} == {
        "Alpha": (200, "film", 2), "alpha ": (200, "film", 2), "Beta": (200, "film", 1),
        "Broken": (500, "http_error", None), "Unknown": (200, "error_object", None)}
    sent = [json.loads(line) for file in tmp_path.iterdir() for line in file.read_text().splitlines()]
    assert sorted(p["t"] for p in sent) == ["Alpha", "Beta", "Broken", "Unknown", "alpha "]
    assert all(p["apikey"] == "made-up-key" and p["plot"] == "full" for p in sent)
    assert "made-up-key" not in report._jdf.queryExecution().toString()
    assert wh.row_count("stg_movies") == 3
    enrich_titles(wh, rows.where("title = 'Broken'"), api)
    assert wh.row_count("stg_movies") == 0 and wh.row_count("dim_movies") == 2


def test_a_faulty_transport_ends_the_job(spark):
    def faulty(url, params, timeout):
        raise KeyError("made-up fault")
    rows = revenue(spark, [(rid(1), None, "Alpha", 1, 1, "North", None)])
    with pytest.raises(Exception, match="made-up fault"):
        look_up_titles(rows, http_api("http://films.invalid/", transport=faulty)).collect()
