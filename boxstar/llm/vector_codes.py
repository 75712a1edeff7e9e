"""Compression of vectors to short codes, with codebooks learnt on all vectors.

A vector of integers is cut into equal parts, and each part is replaced by the
index of the nearest entry of its codebook. The nearest entry is found without
measuring all of them:

1. The entries' coordinates are sorted once in every dimension. Beside each
   position stands a mask of the entries before it.
2. The distance to one entry gives the first radius. In every dimension, the
   masks at both ends of the range within it differ by the entries that lie there.
3. Entries left in all dimensions are the only ones that can be as near. Their
   exact distances decide, and equal ones go to the lower index.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.session import materialize
from boxstar.sources.tables import read_table

#: Components are stored as whole multiples of one part in this many.
SCALE = 4096
#: Parts of a vector, entries of a codebook (64 at most, one bit each) and rounds of learning.
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Largest component whose squared distances still fit 64-bit integers.
LARGEST = 2.0**15
#: Vectors handled together in a task.
BATCH_VECTORS = 4096


class SlicedCodebook:
    """The entries of one part, with a mask for each slice of each dimension."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0).T.copy()
        bits = np.uint64(1) << order.T.astype(np.uint64)
        self.masks = np.zeros((entries.shape[1], len(entries) + 1), dtype=np.uint64)
        np.bitwise_or.accumulate(bits, axis=1, out=self.masks[:, 1:])
        self.widest = int(np.ptp(entries, axis=0).argmax()) if entries.size else 0

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """A mask, for each part, of the entries within ``radius`` in every dimension."""
        left = np.full(len(parts), 2**64 - 1, dtype=np.uint64)
        for column, edges, masks in zip(parts.T, self.sorted, self.masks):
            left &= masks[np.searchsorted(edges, column + radius, "right")] \
                ^ masks[np.searchsorted(edges, column - radius, "left")]
        return left

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry, the lowest of equal ones, and its squared distance."""
        near = np.searchsorted(self.sorted[self.widest], parts[:, self.widest]).clip(max=len(self.entries) - 1)
        probe = np.argsort(self.entries[:, self.widest], kind="stable")[near]
        first = ((parts - self.entries[probe]) ** 2).sum(axis=1)
        left = self.candidates(parts, np.ceil(np.sqrt(first)).astype(np.int64))
        best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), dtype=np.int64)
        for i, entry in enumerate(self.entries):
            rows = np.flatnonzero(left >> np.uint64(i) & np.uint64(1))
            distance = ((parts[rows] - entry) ** 2).sum(axis=1)
            better = distance < best[rows]
            best[rows[better]], code[rows[better]] = distance[better], i
        return code, best


class VectorCodes(NamedTuple):
    """Codes of all vectors, and the codebooks as ``(part, entry, component)``."""

    codes: DataFrame
    codebooks: np.ndarray


def whole_vectors(table: DataFrame, vector: str, key: str, *keep: str) -> DataFrame:
    """Vectors whose components are all finite, as arrays of integers."""
    values = F.col(vector).cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)) & (F.size(values) > 0)
    return table.where(F.coalesce(good, F.lit(False))).select(
        F.col(key).alias("_key"), *keep, F.transform(values, lambda x: F.floor(x * SCALE)).alias("_vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _sums(codebooks: np.ndarray):
    """Per part and entry, the number of its nearest vector parts and their sum, once a task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, n_entries, width = codebooks.shape
        books = [SlicedCodebook(b) for b in codebooks]
        counts, sums = np.zeros((n_parts, n_entries), dtype=np.int64), np.zeros_like(codebooks)
        for batch in batches:
            vectors = _matrix(batch.column(0), n_parts * width)
            for part, book in enumerate(books):
                own = vectors[:, part * width:(part + 1) * width]
                code, _ = book.nearest(own)
                counts[part] += np.bincount(code, minlength=n_entries)
                np.add.at(sums[part], code, own)
        at = np.indices(counts.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0]), pa.array(at[1]), pa.array(counts.ravel()), pa.array(list(sums.reshape(-1, width)), pa.list_(pa.int64()))],
            names=["part", "entry", "n", "total"])
    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_parts, _, width = codebooks.shape
        books = [SlicedCodebook(b) for b in codebooks]
        for batch in batches:
            vectors = _matrix(batch.column(batch.num_columns - 1), n_parts * width)
            found = [book.nearest(vectors[:, i * width:(i + 1) * width]) for i, book in enumerate(books)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(np.sum([distance for _, distance in found], axis=0, dtype=np.int64))],
                names=[*batch.schema.names[:-1], "code", "error"])
    return run


def learn_codebooks(vectors: DataFrame, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of ``vectors`` as :func:`whole_vectors` returns them.

    They start as the parts of the vectors with the smallest keys. Each round
    sends every vector part to its nearest entry and moves the entry to their
    mean, rounded down. Tasks return sums only, so a round brings a row for each
    entry and component to the driver, however many vectors there are.
    """
    first = [r["_vector"] for r in vectors.orderBy("_key", "_vector").limit(n_entries).collect()]
    if not first:
        return np.zeros((n_parts, 0, 1), dtype=np.int64)
    if len(first[0]) % n_parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {n_parts} equal parts")
    codebooks = np.array(first, dtype=np.int64).reshape(len(first), n_parts, -1).transpose(1, 0, 2).copy()
    width = codebooks.shape[2]
    for _ in range(rounds):
        partial = vectors.select("_vector").mapInArrow(_sums(codebooks), "part long, entry long, n long, total array<long>")
        moved = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), *(
            F.sum(F.get("total", F.lit(i))).alias(f"c{i}") for i in range(width))).where("n > 0")
        for part, entry, n, *total in moved.collect():
            codebooks[part, entry] = [t // n for t in total]
    return codebooks


def compress_vectors(table: DataFrame, vector: str = "embedding", key: str = "vec_id", label: str = "label",
                     n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Codes of all vectors: ``key``, ``code``, ``error`` and ``label_error``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance
    between a vector and what its code stands for, and ``label_error`` the sum of
    the errors with the same label, nulls together. Both count in units of
    ``1 / SCALE``.

    Vectors that are null or empty, or hold a null or a component that isn't
    finite or not below :data:`LARGEST`, are left out, and so are those of another
    length than the vector with the smallest key. Rows that repeat a key each get
    a code; other columns are ignored. Fewer vectors than entries give smaller
    codebooks.
    """
    vectors = whole_vectors(table, vector, key, F.col(label).alias("_label"))
    size = F.size("_vector")
    vectors = vectors.where(size == (vectors.agg(F.min(F.struct("_key", size)).alias("m")).first()["m"] or [0, 0])[1])
    codebooks = learn_codebooks(vectors, n_parts, n_entries, rounds)
    kinds = {c: table.schema[name].dataType.simpleString() for c, name in (("_key", key), ("_label", label))}
    columns = f"_key {kinds['_key']}, _label {kinds['_label']}, code string, error long"
    coded = materialize(vectors.mapInArrow(_codes(codebooks), columns), "vector-codes")
    errors = coded.groupBy(F.col("_label").alias("_of")).agg(F.sum("error").alias("label_error"))
    rows = coded.join(errors, F.col("_label").eqNullSafe(F.col("_of")))
    return VectorCodes(rows.select(F.col("_key").alias(key), "code", "error", "label_error"), codebooks)


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the whole ``embeddings`` table, with a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))
