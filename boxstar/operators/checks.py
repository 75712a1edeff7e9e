"""Integrity checks: required columns, keys and references.

Parquet tables accept ``NOT NULL``, primary and foreign keys without enforcing
them, so the constraints of the warehouse schema are queries that return the
violations. :func:`key_violations` runs on new rows before they are stored; the
other functions report on whole tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstar.functions.values import is_valid_id
from boxstar.operators.facts import title_lookup


def key_violations(spec, batch: DataFrame, stored: DataFrame | None,
                   parents: dict[str, DataFrame]) -> dict[str, int]:
    """Problems of ``batch`` against ``spec``'s keys and references, with their number.

    Keys and unique columns must not repeat within the batch or among ``stored``
    rows, and references must exist in ``parents``. All checks are branches of
    one union, so they run as a single Spark job.
    """
    def measure(label: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("check"), "n")

    parts = []
    for cols in (spec.key, spec.unique):
        if not cols:
            continue
        cols = list(cols)
        parts.append(measure(f"repeated {cols} within the batch",
                             batch.groupBy(*cols).count().where(F.col("count") > 1)))
        if stored is not None:
            parts.append(measure(f"{cols} already stored", batch.select(*cols).join(
                stored.select(*cols), cols, "left_semi")))
    for col, parent, parent_col in spec.references:
        orphans = (batch.where(F.col(col).isNotNull()).select(col).distinct()
                   .join(parents[parent].select(F.col(parent_col).alias(col)), col, "left_anti"))
        parts.append(measure(f"{col} values missing from {parent}", orphans))
    if not parts:
        return {}
    return {r["check"]: int(r["n"]) for r in reduce(DataFrame.unionByName, parts).collect() if r["n"]}


#: Required columns reported by :func:`null_counts`, per table.
REQUIRED_COLUMNS = {
    "dim_date": ["date_id", "full_date", "year", "month", "day"],
    "dim_movies": ["title"],
    "dim_distribution": ["name"],
    "dim_genre": ["genre_name"],
    "dim_director": ["director_name"],
    "dim_writer": ["writer_name"],
    "dim_actor": ["actor_name"],
    "bridge_movie_genre": ["movie_id", "genre_id"],
    "bridge_movie_director": ["movie_id", "director_id"],
    "bridge_movie_writer": ["movie_id", "writer_id"],
    "bridge_movie_actor": ["movie_id", "actor_id"],
    "fact_revenue": ["revenue_id", "movie_id", "date_id", "distribution_id", "revenue"],
}

#: The eleven references of the schema: (child table, column, parent table, column).
REFERENCES = [
    ("fact_revenue", "movie_id", "dim_movies", "movie_id"),
    ("fact_revenue", "date_id", "dim_date", "date_id"),
    ("fact_revenue", "distribution_id", "dim_distribution", "distribution_id"),
    ("bridge_movie_genre", "movie_id", "dim_movies", "movie_id"),
    ("bridge_movie_genre", "genre_id", "dim_genre", "genre_id"),
    ("bridge_movie_director", "movie_id", "dim_movies", "movie_id"),
    ("bridge_movie_director", "director_id", "dim_director", "director_id"),
    ("bridge_movie_writer", "movie_id", "dim_movies", "movie_id"),
    ("bridge_movie_writer", "writer_id", "dim_writer", "writer_id"),
    ("bridge_movie_actor", "movie_id", "dim_movies", "movie_id"),
    ("bridge_movie_actor", "actor_id", "dim_actor", "actor_id"),
]


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for every required column;
    one aggregate pass per table."""
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.stack(F.lit(len(cols)), *[x for c in cols for x in (F.lit(c), F.col(c))])
        parts.append(counts.select(F.lit(table).alias("table_name"),
                                   stack.alias("column_name", "null_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", F.col("null_rows").cast("long"))


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, child_rows)``: child values with no
    parent row. NULL child values are not orphans. Child rows are counted per
    value first (map-side), so a hot value costs one row per partition."""
    parts = []
    for child, col, parent, parent_col in REFERENCES:
        counted = (tables[child].where(F.col(col).isNotNull()).groupBy(col)
                   .agg(F.count(F.lit(1)).alias("child_rows")))
        orphans = counted.join(tables[parent].select(F.col(parent_col).alias(col)), col,
                               "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"),
                                    F.lit(col).alias("column_name"),
                                    F.col(col).cast("long").alias("value"), "child_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def plain_load_duplicate_ids(revenue: DataFrame, movies: DataFrame,
                             dates: DataFrame) -> DataFrame:
    """Revenue ids a plain insert (no de-duplication) would write more than once.

    A candidate is a revenue row with a UUID id, a date in the calendar and a
    non-null distributor, paired with each movie row of exactly its title.
    Instead of materialising those pairs, each row counts the movie rows of
    its title, and the counts are summed per lower-cased id.
    """
    titles = title_lookup(movies, "exact")
    rows = (revenue.where(is_valid_id("id") & F.col("distributor").isNotNull())
            .select(F.lower("id").alias("revenue_id"), "date",
                    F.col("title").alias("__title_key")))
    rows = rows.join(titles, "__title_key")
    rows = rows.join(F.broadcast(dates.select(F.col("full_date").alias("date"))), "date", "left_semi")
    return (rows.groupBy("revenue_id").agg(F.sum("__films").alias("candidates"))
            .where(F.col("candidates") > 1))
