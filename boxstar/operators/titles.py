"""Revenue titles: first arrivals, dense keys and lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxstar.operators.keys import assign_dense_keys


def first_titles(revenue: DataFrame, n: int | None = 5) -> DataFrame:
    """The first ``n`` distinct titles in arrival order, numbered 1..n.

    Rows are ordered by ``received_at`` then title; each distinct non-null
    title takes the position of its earliest row. ``n=None`` keeps them all.
    The per-title minimum combines map-side and the final ordering is a
    top-``n`` selection, not a full sort.
    """
    firsts = (revenue.where(F.col("title").isNotNull()).groupBy("title")
              .agg(F.min("received_at").alias("__first")))
    ordered = firsts.orderBy("__first", "title")
    if n is not None:
        ordered = ordered.limit(n)
        w = Window.orderBy("__first", "title")
        return ordered.select(F.row_number().over(w).cast("int").alias("position"), "title")
    keyed = assign_dense_keys(firsts, ["__first", "title"], "position", key_type="int")
    return keyed.select("position", "title")


def title_keys(revenue: DataFrame) -> DataFrame:
    """Every distinct non-null title with a dense key 1..n in code-point order
    and its row count; the keys do not depend on partitioning."""
    per_title = (revenue.where(F.col("title").isNotNull()).groupBy("title")
                 .agg(F.count(F.lit(1)).alias("rows")))
    return assign_dense_keys(per_title, ["title"], "title_key", key_type="bigint")


def request_params(revenue: DataFrame, base: dict[str, str] | None = None) -> DataFrame:
    """One API parameter map per distinct non-null title: ``base`` plus ``t``.

    The API key is never part of the map; the HTTP step adds it when sending.
    """
    titles = revenue.where(F.col("title").isNotNull()).select("title").distinct()
    entries = {k: v for k, v in (base or {}).items() if k != "t"}
    pairs = [x for k, v in sorted(entries.items()) for x in (F.lit(k), F.lit(v))]
    own = F.create_map(F.lit("t"), F.col("title"))
    params = F.map_concat(F.create_map(*pairs), own) if pairs else own
    return titles.select("title", params.alias("params"))
