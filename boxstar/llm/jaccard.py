"""Near-duplicate documents by the exact Jaccard similarity of word shingles.

Each text becomes the sorted array of its distinct hashed shingles. Texts with
equal sets collapse to one before any comparison. The rest meet in tiles:

1. A set's hash space is cut into ranges of a few shingles each, their number
   following the size band of the set (sets near a band's edge use both
   bands). Two sets above the threshold differ in so few shingles that some of
   their ranges are equal; the content of a range is the key under which they
   meet. Keys of at least two shingles keep common phrases apart.
2. All sets that share a key with its smallest member form that member's tile,
   so a group of copies gives one row per copy, not one per pair. Large tiles
   are cut into blocks that are compared two at a time.
3. Within a tile, sets are sorted by size and compared within the size band
   only: 2,048-bit parity signatures bound the overlap from above, and pairs
   that may still pass are decided by exact sorted-array intersection. Pairs
   that are already connected need no comparison.

Links are joined into components by :mod:`boxstar.operators.graph`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.llm.words import hashed_words, mix, shingles
from boxstar.operators.graph import connected_components
from boxstar.session import materialize
from boxstar.sources.tables import read_table

#: Range contents looked up per set and band; a pair at the threshold shares
#: each with a chance of 0.3 to 0.6, so it misses all of them about once in 1e8.
KEYS = 48
#: Sets compared at once; larger tiles are cut into blocks of about this many.
BLOCK = 2048
SIGNATURE_BITS = 2048


def shingle_set(text: str | bytes | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles."""
    return np.unique(shingles(hashed_words(text), words))


def band_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of range contents that similar sets are sure to have in common."""
    n = len(hashes)
    per_range = 0.5 * percent / (100 - percent) if percent < 100 else np.inf
    if n * (100 - percent) < percent:  # only an equal set can be similar enough
        return hashes[:0]
    band = max(1, int(np.log2(n / per_range)))
    bands = {band, max(1, band - 1) if n * percent < 100 * per_range * 2**band else band}
    return np.concatenate([_range_contents(hashes, b) for b in sorted(bands)])


def _range_contents(hashes: np.ndarray, band: int) -> np.ndarray:
    used = min(2**band, KEYS)
    edges = np.arange(used, dtype=np.uint64) << np.uint64(64 - band)
    last = np.uint64(2**64 - 1) if used == 2**band else np.uint64(used << (64 - band))
    out = []
    for turn in range(-(-KEYS // used)):  # few ranges: cut the set anew in other orders
        h = hashes if turn == 0 else np.sort(mix(hashes + np.uint64(turn)))
        at = np.append(np.searchsorted(h, edges), np.searchsorted(h, last))
        sums = np.zeros(len(h) + 1, dtype=np.uint64)
        np.cumsum(mix(h), out=sums[1:])
        full = np.diff(at) >= 2
        out.append(mix(sums[at[1:]] - sums[at[:-1]] + np.uint64(band))[full])
    return np.concatenate(out)


def _prepare(words: int, percent: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()),
                        ("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        for batch in batches:
            rows = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                found = shingle_set(text, words)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None
                rows.append((i, len(found), digest, np.unique(band_keys(found, percent)).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), schema.types)] if rows
                else [pa.array([], t) for t in schema.types], schema=schema)
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            hashes = pa.array([shingle_set(t, words).tobytes() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), hashes, batch.column("tiles")],
                names=["node", "hashes", "tiles"])
    return run


def signature(hashes: np.ndarray) -> np.ndarray:
    """Parity of the shingles in each of 2,048 cells, as 64-bit words."""
    cells = (mix(hashes) % np.uint64(SIGNATURE_BITS)).astype(np.int64)
    odd = np.bincount(cells, minlength=SIGNATURE_BITS).astype(np.uint8) & 1
    return np.packbits(odd).view(np.uint64)


def similar_links(nodes: list[int], sets: list[np.ndarray], sides: list[int],
                  percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets of one tile whose similarity reaches ``percent``.

    ``sides``: 0 or 1 for the two blocks that meet here, 2 where a block meets
    itself; sets on the same side 0 or 1 meet elsewhere.
    """
    size = np.array([len(s) for s in sets])
    order = np.argsort(size, kind="stable")
    size, side = size[order], np.array(sides)[order]
    sets = [sets[i] for i in order]
    bits = np.stack([signature(s) for s in sets])
    group = np.arange(len(sets))
    links = []
    for i in range(len(sets) - 1):
        end = np.searchsorted(size, size[i] * 100 // percent, side="right")
        others = np.arange(i + 1, end)
        others = others[(group[others] != group[i]) & ((side[others] != side[i]) | (side[i] == 2))]
        if not len(others):
            continue
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1, dtype=np.int64)
        both = size[others] + size[i]
        most = (both - apart) // 2  # no larger overlap is possible
        for j in others[100 * most >= percent * (both - most)]:
            if group[j] == group[i]:
                continue
            shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                links.append((nodes[order[i]], nodes[order[j]]))
                group[group == group[j]] = group[i]
    return links


def _compare(percent: int):
    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("tile", "low", "high", "node", "side", "hashes")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in groupby(rows(batches), key=lambda r: r[:3]):
            _, _, _, nodes, sides, hashes = zip(*members)
            links = similar_links(nodes, [np.frombuffer(h, np.uint64) for h in hashes], sides, percent)
            if links:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*links)], names=["a", "b"])
    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents link when ``100 * |A and B| >= percent * |A or B|`` for their
    sets of distinct ``words``-word shingles (a shorter text is one shingle).
    ``component_id`` is the smallest ``doc_id`` reachable by links. Texts that
    are null or without words have no shingles and link with nothing. Rows
    that repeat a ``doc_id`` count as linked to each other and share one
    component. A null ``doc_id`` links with nothing and gets a null component.
    Other columns of ``docs`` are ignored.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must lie between 50 and 100")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    prepared = materialize(texts.mapInArrow(
        _prepare(words, percent), "id long, n_shingles long, digest binary, keys array<long>"), "shingles")

    named = prepared.where("id IS NOT NULL AND digest IS NOT NULL")
    distinct = materialize(
        named.groupBy("digest").agg(F.min(F.struct("id", "keys")).alias("first"))
        .select("digest", F.col("first.id").alias("node"), F.col("first.keys").alias("keys")), "sets")
    copies = (named.select("id", "digest").join(distinct.select("digest", "node"), "digest")
              .where("id <> node").select(F.col("node").alias("a"), F.col("id").alias("b")))

    keyed = distinct.select("node", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("tile"), F.max("node").alias("last")).where("tile < last")
    members = materialize(keyed.join(shared, "key").select("tile", "node").distinct(), "tiles")
    blocks = (members.groupBy("tile").count()
              .select("tile", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    tiles = (members.join(blocks, "tile").groupBy("node")
             .agg(F.collect_list(F.struct("tile", "blocks")).alias("tiles")))  # at most one per key

    block = F.pmod(F.xxhash64("node"), F.col("t.blocks")).cast("int")
    placed = (texts.join(tiles.withColumnRenamed("node", "id").hint("merge"), "id")
              .select(F.col("id").alias("node"), "text", "tiles")
              .mapInArrow(_sets(words), "node long, hashes binary, tiles array<struct<tile:long,blocks:int>>")
              .select("node", "hashes", F.explode("tiles").alias("t"))
              .select("node", "hashes", "t.tile", block.alias("own"),
                      F.explode(F.sequence(F.lit(0), F.col("t.blocks") - 1)).alias("other"))
              .select("tile", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      "node", F.when(F.col("own") == F.col("other"), 2)
                      .otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"), "hashes"))
    place = ["tile", "low", "high"]
    links = (placed.repartition(*place).sortWithinPartitions(*place)
             .mapInArrow(_compare(percent), "a long, b long"))
    groups = connected_components(copies.union(links)).withColumnRenamed("component_id", "group")
    return (prepared.select("id", "n_shingles").join(groups, "id", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", F.coalesce("group", "id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document of each near-duplicate group.

    The document with the smallest ``doc_id`` stays, one row of it if rows
    repeat; rows without a ``doc_id`` all stay.
    """
    first = (near_duplicates(docs, words, percent).where("doc_id = component_id")
             .select("doc_id").distinct())
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the ``documents`` table at 85 % of their 4-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)
