"""Document fingerprints from closed syncmers, as DataFrame expressions.

A run of :data:`RUN` words is an anchor if its smallest word hash lies at its
first or last place. Whether a run is chosen depends on nothing outside it, so
texts that share a passage share the passage's anchors, wherever it stands.
All anchors are kept with their positions, so that passages can be matched by
place; a fingerprint is their whole sequence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxstar.sources.tables import read_table

#: Words in an anchor.
RUN = 4
#: Documents that are sorted together, about, and the most ranges for it.
RANGE_ROWS, MOST_RANGES = 2000, 4000


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column) -> Column:
    """Hashes of the text's closed syncmers in order, null at other positions.

    A text of fewer than :data:`RUN` words is one anchor; one without words,
    and null, has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \t-\r]+"), lambda w: w != "")

    def choose(h: Column) -> Column:
        def at(i: Column) -> Column:
            own = [F.get(h, i + k) for k in range(RUN)]
            return F.when(F.least(own[0], own[-1]) <= F.least(*own[1:-1]), F.xxhash64(*own))
        return (F.when(F.size(h) >= RUN, F.transform(F.sequence(F.lit(0), F.size(h) - RUN), at))
                .when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>")))
    return bound(F.transform(words, lambda w: F.xxhash64(w)), choose)


def placed_anchors(text: Column) -> Column:
    """All anchors of the text in order, each with the position of its first word."""
    return F.filter(F.transform(anchors(text), lambda h, i: F.struct(i.alias("at"), h.alias("hash"))),
                    lambda a: a["hash"].isNotNull())


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct anchors of two texts that both have; 1 if there are none."""
    every = F.size(F.array_union(a["hash"], b["hash"]))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a["hash"], b["hash"])) / every)


def fingerprint(found: Column) -> Column:
    """The hashes of all anchors in order, joined by spaces."""
    return F.array_join(found["hash"].cast("array<string>"), " ")


def range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at most ``value`` (0 for null), by bisection."""
    limits = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = [2**k for k in reversed(range(len(bounds).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda at, step: at + F.when(
        F.get(limits, at + step - 1) <= value, step).otherwise(0)) if bounds else F.lit(0)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>``: the values of the next row by ``doc_id``,
    ties by ``text``, null ids first; the last row is followed by the first.

    Rows are sorted in ranges of ids. Each range also gets a copy of the row
    that follows its last one, so no step needs all rows in one task.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    ranges = min(MOST_RANGES, ids.count() // RANGE_ROWS + 1)
    bounds = [*map(int, sorted({*ids.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.2 / ranges)}))] \
        if ranges > 1 else []
    placed = docs.withColumn("range", range_of(F.col("doc_id").cast("long"), bounds)).withColumn("copy", F.lit(0))
    heads = (placed.groupBy("range").agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id"))["doc_id"]
                                         .alias("head")).orderBy("range").collect())  # a row for each range
    before = [(heads[i - 1]["range"], h["head"]) for i, h in enumerate(heads)]
    spark = docs.sparkSession
    follows = F.broadcast(spark.createDataFrame(before, "before int, head long"))
    copies = (placed.join(follows, placed["doc_id"].eqNullSafe(follows["head"]))
              .withColumns({"range": F.col("before"), "copy": F.lit(1)}).drop("before", "head"))
    order = Window.partitionBy("range").orderBy("copy", "doc_id", "text")
    return (placed.union(copies)
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("copy = 0").drop("range", "copy"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Anchors and fingerprints of every row of ``docs`` and of its edited text.

    The edited text has its last ``floor(n_chars / 2)`` characters replaced by
    the first as many of the next document. Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, their likeness
    (``near_edited``), that to the next document's fingerprint (``near_next``), and
    ``anchors`` and ``edited_anchors`` (position and hash of every anchor).
    A null text counts as empty, rows may repeat a ``doc_id``, and other columns
    are ignored.
    """
    own = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next_text"), F.lit(1), half))
    a, b = F.col("anchors"), F.col("edited_anchors")
    return (with_next(own, ["text"])
            .select("doc_id", size.cast("long").alias("n_chars"), edited.alias("edited"),
                    placed_anchors(F.col("text")).alias("anchors"), placed_anchors(F.col("next_text")).alias("next_anchors"))
            .withColumn("edited_anchors", placed_anchors(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint(a).alias("fingerprint"), fingerprint(b).alias("edited_fingerprint"),
                    likeness(a, b).alias("near_edited"), likeness(a, F.col("next_anchors")).alias("near_next"), a, b))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of the whole ``documents`` table."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
