"""Small made-up inputs shaped like the raw tables."""

from __future__ import annotations

import datetime as dt
import json

UTC = dt.timezone.utc
REVENUE_DDL = ("id string, date date, title string, revenue bigint, theaters int, "
               "distributor string, received_at timestamp")
LOOKUP_DDL = "lookup_id bigint, title string, status int, body string, fetched_at timestamp"


def rid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, hours=hour)


def film_body(title, year=None, rated=None, genre=None, director=None, writer=None,
              actors=None, runtime=None, ratings=()):
    doc = {"Title": title, "Year": year, "Rated": rated, "Runtime": runtime, "Genre": genre,
           "Director": director, "Writer": writer, "Actors": actors,
           "Ratings": [{"Source": s, "Value": v} for s, v in ratings], "Response": "True"}
    return json.dumps({k: v for k, v in doc.items() if v is not None or k == "Title"})


def lookups(spark, docs):
    rows = [(i + 1, json.loads(b)["Title"], 200, b, ts(0, i)) for i, b in enumerate(docs)]
    return spark.createDataFrame(rows, LOOKUP_DDL)


def revenue(spark, rows):
    return spark.createDataFrame(rows, REVENUE_DDL)
