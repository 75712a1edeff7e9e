"""Dense, ordered surrogate keys and "new member" detection.

A dimension numbers its new members ``base + 1 .. base + n`` in a fixed
order. ``row_number()`` over an unpartitioned window would send every member
to a single task, so :func:`assign_dense_keys` numbers them in parallel:

1. range-partition the distinct members on the order columns and sort each
   partition, so partition ``i`` holds an ordered slice that precedes slice
   ``i + 1``;
2. tag every row with its partition index and position in the partition
   (``monotonically_increasing_id`` encodes both) and checkpoint the result,
   which fixes the sampled range bounds;
3. count rows per partition (one small row per partition), turn the counts
   into running offsets and broadcast them - their size is bounded by the
   partition count, not by the data;
4. key = base + offset of the partition + position in the partition + 1.

The keys depend only on the order of the members, never on how the data was
partitioned, so reruns give the same keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstar.session import ensure_checkpoint_dir

_PART = "__key_part"
_MONO = "__key_mono"


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_dense_keys(df: DataFrame, order: Sequence[str | Column], key: str,
                      base: int = 0, key_type: str = "int",
                      partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` ``base + 1 ..`` in ``order``.

    The order must be total over ``df`` (e.g. ``df`` holds distinct values of
    the order columns); ties would get arbitrary but distinct keys. Returns
    ``df`` with ``key`` as its first column.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordering = _order_columns(order)
    ranged = (df.repartitionByRange(n_parts, *ordering)
                .sortWithinPartitions(*ordering)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_MONO, F.monotonically_increasing_id()))
    tagged = ranged.checkpoint(eager=True)
    # Running offsets over one row per partition: bounded by the partition count.
    offsets = (tagged.groupBy(_PART).count()
               .withColumn("__offset", F.coalesce(
                   F.sum("count").over(Window.orderBy(_PART).rowsBetween(
                       Window.unboundedPreceding, -1)), F.lit(0)))
               .drop("count"))
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    keyed = (tagged.join(F.broadcast(offsets), _PART)
             .withColumn(key, (F.lit(base) + F.col("__offset") + position + 1)
                         .cast(key_type)))
    return keyed.select(key, *[c for c in df.columns])


#: Up to so many bytes, a lookup is sent to every executor.
BROADCAST_BYTES = 128 * 2**20


def as_lookup(lookup: DataFrame, key: str) -> DataFrame:
    """``lookup``, to be joined by the text ``key`` to a large table with skewed values.

    Its size is measured, since Spark can't know it beforehand: a small lookup is
    broadcast; of a larger one, each task hashes its part. Either way the large
    table's rows stream past it and are not sorted.
    """
    size = lookup.agg(F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + 64)).first()[0] or 0
    return F.broadcast(lookup) if size <= BROADCAST_BYTES else lookup.hint("shuffle_hash")


def max_key(existing: DataFrame, key: str) -> int:
    """The highest stored key, or 0 for an empty table (a one-value action)."""
    value = existing.agg(F.max(key)).head()[0]
    return int(value or 0)


def new_members(candidates: DataFrame, existing: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct candidate tuples not yet stored; NULLs compare equal.

    ``subtract`` is SQL ``EXCEPT DISTINCT``: a null-safe anti join after a
    de-duplication that aggregates map-side first, so a hot value costs one
    row per partition before the shuffle.
    """
    cols = list(columns)
    return candidates.select(*cols).subtract(existing.select(*cols))


def append_members(candidates: DataFrame, existing: DataFrame, columns: Sequence[str],
                   key: str, order: Sequence[str | Column] | None = None,
                   key_type: str = "int") -> DataFrame:
    """New members of a dimension with keys continuing after the stored maximum."""
    fresh = new_members(candidates, existing, columns)
    return assign_dense_keys(fresh, order or list(columns), key,
                             base=max_key(existing, key), key_type=key_type)
