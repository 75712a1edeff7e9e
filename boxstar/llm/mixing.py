"""Mixing sources to target weights by Poisson replication.

Every document is repeated as often as a Poisson variable with its source's
repetition rate says, drawn by inverting the distribution at a hash of the
document. The draw needs no random state, so a lost task repeats it exactly,
and the rate may be far above or below one. Copies are then dealt out and
ordered by another hash, which mixes all sources. All steps are DataFrame
operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.session import materialize
from boxstar.sources.tables import read_table

#: A source is large if it holds at least one part in this many of all text.
LARGE_PARTS = 1000


def uniform(*values: Column) -> Column:
    """A hash of the values as a double in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(2**53))


def poisson_steps(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to 12 deviations above the mean."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k)
        return F.struct(log_p.alias("log_p"), F.concat(
            state["steps"], F.array(F.element_at(state["steps"], -1) + F.exp(log_p))).alias("steps"))
    return F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]


def source_rates(docs: DataFrame, weights: DataFrame | None = None, flatten: float = 0.7,
                 epochs: float = 1.0) -> DataFrame:
    """``(source, size, rate)``: how often each source's documents repeat on average.

    A source's size is its number of characters plus one per document. The
    mixture holds ``epochs`` times the size of ``docs``, shared out by
    ``weights`` (columns ``source`` and ``weight``; sources that it lacks or
    whose weight is null get none) or, without it, by ``size ** flatten``,
    which tempers the largest sources.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0)) + 1).alias("size"))
    if weights is None:
        shares = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        wanted = weights.groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").alias("weight"))
        shares = sizes.join(wanted, sizes["source"].eqNullSafe(wanted["wanted"]), "left").drop("wanted")
    total = shares.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") * epochs / F.col("size")
    return (shares.join(F.broadcast(total))  # one row
            .select("source", "size", F.greatest(F.coalesce(rate, F.lit(0.0)), F.lit(0.0)).alias("rate")))


def poisson_mix(docs: DataFrame, rates: DataFrame, seed: int = 17, copy_column: str | None = None) -> DataFrame:
    """Repeat and shuffle ``docs`` by the ``rate`` of their ``source``, as :func:`source_rates` gives it.

    Returns the columns of ``docs``, and the number of the copy (from 1) if
    ``copy_column`` names a column for it. The draw depends on ``doc_id`` and
    ``text``: equal rows repeat equally often. Null sources form a source of
    their own; documents whose source has no rate, or a rate of 0, are left out.

    Large sources, of which there are at most :data:`LARGE_PARTS`, are broadcast,
    so their documents stay where they are; only the others meet in a shuffle.
    """
    sized = materialize(rates.select(F.col("source").alias("of"), "size", "rate"), "rates")
    total = sized.agg(F.sum("size").alias("all_size"))
    steps = (sized.join(F.broadcast(total)).where("rate > 0")  # one row
             .select("of", poisson_steps(F.col("rate")).alias("steps"),
                     (F.col("size") * LARGE_PARTS >= F.col("all_size")).alias("large")))
    large, small = F.broadcast(steps.where("large")), steps.where("NOT large")
    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("source").alias("from"),
                         uniform(F.lit(seed), "doc_id", "text").alias("at"))
    copies = F.size(F.filter("steps", lambda p: p <= F.col("at")))
    same = F.col("from").eqNullSafe(F.col("of"))
    out = (packed.join(large, same).union(packed.join(large, same, "left_anti").join(small, same))
           .withColumn("copies", copies).where("copies > 0")
           .select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
           .withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "copy", "doc.text"))
           .repartition("place").sortWithinPartitions("place"))
    return out.select("doc.*", *([F.col("copy").alias(copy_column)] if copy_column else []))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """One epoch of the ``documents`` table with tempered source weights."""
    docs = read_table(spark, data_dir, "documents")
    return poisson_mix(docs, source_rates(docs), copy_column="copy")
