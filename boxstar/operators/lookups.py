"""The history of film lookups per requested title.

Lookups of one title are compared by ``fetched_at`` and then ``lookup_id``;
"latest" and "last" are ``max(struct(fetched_at, lookup_id, ...))``
aggregates, which combine map-side, so a title looked up in every delivery
costs one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxstar.sources.lookups import STAGING_COLUMNS, parse_lookups, stage_films


def latest_film_lookup(lookups: DataFrame) -> DataFrame:
    """Per title with a staged film: its latest staged film and all lookups counted."""
    parsed = parse_lookups(lookups)
    film = F.col("outcome") == "film"
    latest = F.max(F.when(film, F.struct("fetched_at", "lookup_id")))
    return (parsed.groupBy("title")
            .agg(latest.alias("__latest"), F.count(F.lit(1)).alias("lookups"))
            .where(F.col("__latest").isNotNull())
            .select("title", F.col("__latest.lookup_id").alias("lookup_id"),
                    F.col("__latest.fetched_at").alias("fetched_at"), "lookups"))


def retry_queue(lookups: DataFrame) -> DataFrame:
    """Titles none of whose lookups gave a film, with their last attempt's outcome."""
    parsed = parse_lookups(lookups)
    last = F.max(F.struct("fetched_at", "lookup_id", "outcome"))
    return (parsed.groupBy("title")
            .agg(F.count(F.lit(1)).alias("attempts"), last.alias("__last"),
                 F.count_if(F.col("outcome") == "film").alias("__films"))
            .where(F.col("__films") == 0)
            .select("title", "attempts", F.col("__last.outcome").alias("last_outcome"),
                    F.col("__last.fetched_at").alias("last_fetched_at")))


def previous_in_group(df: DataFrame, group: str, order: list[str], bucket) -> DataFrame:
    """``df`` with ``__prev``: the ``order`` struct of the row before each row
    within its ``group`` (NULL for the first), ``order`` being a total order.

    A plain window per group would sort a hot group in one task. Instead rows
    are first ordered within ``(group, bucket)`` slices; the first row of a
    slice takes the last row of the group's nearest earlier slice, found by a
    window over one summary row per slice (bounded by the number of slices
    of the group, e.g. hours of its time span, not by its rows).
    """
    key = F.struct(*order)
    sliced = df.withColumn("__bucket", bucket).withColumn("__key", key)
    w_slice = Window.partitionBy(group, "__bucket").orderBy(*order)
    within = sliced.withColumn("__prev_in_slice", F.lag("__key").over(w_slice))
    summary = (sliced.groupBy(group, "__bucket").agg(F.max("__key").alias("__last")))
    w_group = Window.partitionBy(group).orderBy("__bucket")
    carried = summary.select(group, "__bucket",
                             F.lag("__last").over(w_group).alias("__prev_slice_last"))
    return (within.join(carried, [group, "__bucket"])
            .withColumn("__prev", F.coalesce("__prev_in_slice", "__prev_slice_last"))
            .drop("__bucket", "__key", "__prev_in_slice", "__prev_slice_last"))


def attribute_changes(lookups: DataFrame) -> DataFrame:
    """Staged films whose 30 staging columns differ from the title's previous
    staged film (NULLs equal), with the changed column names ascending.

    The predecessor is found with :func:`previous_in_group` over hourly slices
    of ``fetched_at``, then joined back by ``lookup_id`` (a unique key) to
    compare all columns with null-safe equality in the JVM.
    """
    requested = lookups.withColumnRenamed("title", "requested_title")
    films = stage_films(requested, keep=("requested_title", "fetched_at"))
    hour = F.date_trunc("hour", F.col("fetched_at"))
    linked = previous_in_group(films.select("requested_title", "fetched_at", "lookup_id"),
                               "requested_title", ["fetched_at", "lookup_id"], hour)
    pairs = (linked.where(F.col("__prev").isNotNull())
             .select("lookup_id", F.col("__prev.lookup_id").alias("previous_lookup_id")))
    current = films.select("requested_title", "lookup_id", *STAGING_COLUMNS)
    previous = films.select(F.col("lookup_id").alias("previous_lookup_id"),
                            *[F.col(c).alias(f"__prev_{c}") for c in STAGING_COLUMNS])
    both = pairs.join(current, "lookup_id").join(previous, "previous_lookup_id")
    names = sorted(STAGING_COLUMNS)
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"__prev_{c}")), F.lit(c)) for c in names]),
        lambda x: x.isNotNull())
    return (both.select(F.col("requested_title").alias("title"), "lookup_id",
                        "previous_lookup_id", changed.alias("changed"))
            .where(F.size("changed") > 0))
