"""Data-quality audits over the raw inputs and the dimensions built from them.

They explain why revenue does not load: repeated and restated records, late
arrivals, dates outside the calendar, titles that match no film or several,
spelling variants that split a member in two, and anomalous list tokens.
Each audit groups first with map-side combining, so a hot title or
distributor costs one row per partition before any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.functions.text import clean, fold, split_list
from boxstar.functions.values import is_valid_id, utc_date
from boxstar.operators.dimensions import CALENDAR_END, CALENDAR_START, list_member
from boxstar.sources.tables import REVENUE_COLUMNS

_WHITE = r"^[\s\p{Zs}]+|[\s\p{Zs}]+\z"


def exact_duplicate_rows(revenue: DataFrame) -> DataFrame:
    """Raw rows delivered two or more times with all seven columns equal."""
    return (revenue.groupBy(*REVENUE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def restated_ids(revenue: DataFrame) -> DataFrame:
    """Valid ids delivered with two or more distinct versions of their values."""
    version_cols = ["date", "title", "revenue", "theaters", "distributor"]
    versions = (revenue.where(is_valid_id("id"))
                .groupBy(F.lower("id").alias("revenue_id"), *version_cols)
                .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last")))
    return (versions.groupBy("revenue_id")
            .agg(F.count(F.lit(1)).cast("int").alias("versions"),
                 F.min("first").alias("first_received_at"),
                 F.max("last").alias("last_received_at"))
            .where(F.col("versions") > 1))


def distributor_variants(revenue: DataFrame) -> DataFrame:
    """Distributor spellings equal after trimming white space and lower-casing."""
    per_name = (revenue.where(F.col("distributor").isNotNull())
                .groupBy("distributor").agg(F.count(F.lit(1)).alias("rows")))
    normalized = F.lower(F.regexp_replace("distributor", _WHITE, ""))
    return (per_name.groupBy(normalized.alias("normalized"))
            .agg(F.array_sort(F.collect_list("distributor")).alias("variants"),
                 F.sum("rows").alias("rows"))
            .where(F.size("variants") > 1))


def late_arrivals(revenue: DataFrame, late_days: int = 7) -> DataFrame:
    """Per month of box-office date: rows, rows more than ``late_days`` late,
    and the longest delay in days (to the UTC date of arrival)."""
    lag = F.datediff(utc_date("received_at"), F.col("date"))
    return (revenue.where(F.col("date").isNotNull())
            .withColumn("lag_days", lag)
            .groupBy(F.trunc("date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
                 F.max("lag_days").cast("int").alias("max_lag_days")))


def calendar_gaps(revenue: DataFrame, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """Rows dated outside the calendar, with their revenue, per year."""
    outside = F.col("date").isNotNull() & ((F.col("date") < F.lit(start))
                                           | (F.col("date") > F.lit(end)))
    return (revenue.where(outside).groupBy(F.year("date").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))


#: Rules a raw revenue record must meet before loading, in reporting order.
STAGING_RULES = ["bad_id", "null_date", "outside_calendar", "null_title", "null_revenue",
                 "null_distributor"]


def staging_reasons(start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END):
    """The array of broken rules of a raw revenue row (empty when it is clean)."""
    checks = {
        "bad_id": ~is_valid_id("id"),
        "null_date": F.col("date").isNull(),
        "outside_calendar": (F.col("date") < F.lit(start)) | (F.col("date") > F.lit(end)),
        "null_title": F.col("title").isNull(),
        "null_revenue": F.col("revenue").isNull(),
        "null_distributor": F.col("distributor").isNull(),
    }
    flags = [F.when(F.coalesce(checks[r], F.lit(False)), F.lit(r)) for r in STAGING_RULES]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def split_staging(revenue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(loadable, flagged)``: rows that break no rule, and the others with all reasons."""
    flagged = revenue.withColumn("reasons", staging_reasons())
    return (flagged.where(F.size("reasons") == 0).drop("reasons"),
            flagged.where(F.size("reasons") > 0))


def orphan_titles(revenue: DataFrame, films: DataFrame) -> DataFrame:
    """Revenue titles no staged film matches even after folding, with rows and revenue."""
    per_title = (revenue.where(F.col("title").isNotNull()).groupBy("title")
                 .agg(F.count(F.lit(1)).alias("rows"),
                      F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")))
    known = films.select(fold("Title").alias("__fold")).distinct()
    return (per_title.withColumn("__fold", fold("title"))
            .join(known, "__fold", "left_anti").drop("__fold"))


def title_match_audit(revenue: DataFrame, movies: DataFrame) -> DataFrame:
    """Per revenue title: movie rows matching exactly, after folding, and its rows."""
    per_title = (revenue.where(F.col("title").isNotNull()).groupBy("title")
                 .agg(F.count(F.lit(1)).alias("rows")))
    exact = movies.groupBy("title").agg(F.count(F.lit(1)).cast("int").alias("exact_films"))
    folded = (movies.groupBy(fold("title").alias("__fold"))
              .agg(F.count(F.lit(1)).cast("int").alias("folded_films")))
    out = (per_title.join(exact, "title", "left")
           .withColumn("__fold", fold("title")))
    out = out.join(folded, "__fold", "left")
    return out.select("title", F.coalesce("exact_films", F.lit(0)).alias("exact_films"),
                      F.coalesce("folded_films", F.lit(0)).alias("folded_films"), "rows")


def ambiguous_titles(movies: DataFrame) -> DataFrame:
    """Titles held by two or more movie rows, with their ids ascending."""
    return (movies.groupBy("title")
            .agg(F.count(F.lit(1)).cast("int").alias("film_rows"),
                 F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
            .where(F.col("film_rows") > 1))


def people_dot_variants(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Names of one role that are equal without dots and outer spaces.

    ``dims`` maps a role to ``(dimension, name column)``.
    """
    parts = []
    for role, (dim, name) in dims.items():
        parts.append(dim.select(F.lit(role).alias("role"), F.col(name).alias("name")).distinct()
                     .groupBy("role", clean("name").alias("clean_name"))
                     .agg(F.array_sort(F.collect_list("name")).alias("names"))
                     .where(F.size("names") > 1)
                     .withColumn("n", F.size("names").cast("int")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def genre_token_anomalies(films: DataFrame) -> DataFrame:
    """Genre tokens that are empty, the ``N/A`` placeholder, or repeat an
    earlier token's member in the same list."""
    tokens = films.select("lookup_id", F.posexplode(split_list("Genre")).alias("position", "token"))
    tokens = tokens.withColumn("member", clean("token"))
    first = tokens.groupBy("lookup_id", "member").agg(F.min("position").alias("__first"))
    anomaly = (F.when(F.col("member") == "", "empty")
               .when(F.col("member") == "N/A", "placeholder")
               .when(F.col("position") > F.col("__first"), "repeat"))
    return (tokens.join(first, ["lookup_id", "member"])
            .select("lookup_id", F.col("position").cast("int"), "token",
                    anomaly.alias("anomaly"))
            .where(F.col("anomaly").isNotNull()))


LIST_ATTRIBUTES = ["Genre", "Director", "Writer", "Actors"]


def list_attributes_long(films: DataFrame) -> DataFrame:
    """One row per token of each film's four list attributes, with its member."""
    parts = []
    for attribute in LIST_ATTRIBUTES:
        tokens = films.select("lookup_id", F.lit(attribute).alias("attribute"),
                              F.posexplode(split_list(attribute)).alias("position", "token"))
        parts.append(tokens.withColumn("member", list_member(attribute, F.col("token"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("lookup_id", "attribute", F.col("position").cast("int"), "token", "member")
