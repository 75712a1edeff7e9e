"""Repeated passages across documents, found by collinear chaining.

1. Hashed runs of :data:`SEED` words, at least one per window, are the seeds.
   Each occurrence is matched with the seed's first occurrence in the corpus
   (the smallest document), so a passage that a thousand documents share gives
   a thousand rows, not a million pairs. Runs nearly as long as a passage are
   matched in the same way: parts of a passage may have earlier homes of their
   own, and only the long runs then lead to the document that has it all.
   Short runs also meet by chance, so a pair of documents counts only if the
   words beside one of its matches agree too, some changed words allowed.
2. A document's matches with one earlier document are chained: a chain keeps
   the order in both texts and pays for gaps. A Fenwick tree over positions in
   the earlier text gives each match its best predecessor.
3. Chains are aligned word by word and extended at both ends while the texts
   agree, which tolerates changed words. Chains that differ too much are cut
   where they do. Long enough alignments are passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.llm.words import as_bytes, hashed_words, long_shingles, word_spans
from boxstar.session import materialize
from boxstar.sources.tables import read_table

#: Words of a seed, and the number of neighbouring runs of which one is kept.
SEED, WINDOW = 5, 8
#: The same number for long runs, which are shorter than a passage by it.
LONG_WINDOW = 16
#: Words compared on each side of a match, and how many of their bits may differ on one.
BESIDE, MAY_DIFFER = 16, 3
#: Characters of text whose runs are matched in one task, about, and runs sent together.
TASK_CHARS, SENT_RUNS = 16_000_000, 500_000
#: Pairs of texts that a worker unpacks together.
ALIGNED_ROWS = 200
#: Cost of each skipped word in a chain.
GAP_COST = 0.1
#: Share of words that must agree in a passage.
IDENTITY = 0.8
#: How far an alignment may fall behind its best point before it ends.
DROP = 12

Passage = tuple[int, int, int, int]  # start and end (exclusive) in the text and in the earlier text


#: A run's hash (odd for long runs), its document and position, and the words beside it.
RUN = np.dtype([("hash", "u8"), ("doc", "i8"), ("at", "i4"), ("beside", "u4")])


def chosen(runs: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest run in every window.

    Where the text repeats itself at once, only the first of equal runs counts.
    """
    if not len(runs):
        return np.zeros(0, dtype=np.int64)
    width = min(window, len(runs))
    lowest = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(axis=1)
    at = np.flatnonzero(np.bincount(lowest + np.arange(len(lowest))))
    near = np.flatnonzero((runs[at[1:]] == runs[at[:-1]]) & (np.diff(at) < width)) + 1
    return np.delete(at, near)


def beside(words: np.ndarray) -> np.ndarray:
    """For each seed's position, a bit of each of the :data:`BESIDE` words before and after it."""
    bits = np.zeros(len(words) + 2 * BESIDE, dtype=np.uint32)
    bits[BESIDE:-BESIDE] = words & np.uint64(1)
    width = 1
    while width < BESIDE:
        bits = (bits[:-width] << np.uint32(width)) | bits[width:]
        width *= 2
    n = len(words) - SEED + 1
    return (bits[:n] << np.uint32(BESIDE)) | bits[BESIDE + SEED:][:n]


def runs_of(doc: int, words: np.ndarray, min_words: int) -> np.ndarray:
    """The runs by which a text is matched, as :data:`RUN` records."""
    if len(words) < SEED:
        return np.zeros(0, dtype=RUN)
    near, found = beside(words), []
    for size, window, odd in ((SEED, WINDOW, 0), (max(min_words - LONG_WINDOW + 1, SEED), LONG_WINDOW, 1)):
        if len(words) >= size:
            runs = long_shingles(words, size)
            at = chosen(runs, window)
            part = np.empty(len(at), dtype=RUN)
            part["hash"] = runs[at] & ~np.uint64(1) | np.uint64(odd)
            part["doc"], part["at"], part["beside"] = doc, at, near[at]
            found.append(part)
    return np.concatenate(found)


def chains(points: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Matches ``(position, earlier position)`` joined into collinear chains, best first."""
    points = sorted(set(points), key=lambda p: (p[0], -p[1]))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in points}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(points), [-1] * len(points)
    for i, (x, y) in enumerate(points):
        best, j = (-np.inf, -1)
        r = rank[y] - 1
        while r:
            if tree[r][0] > best:
                best, j = tree[r]
            r &= r - 1
        gained = best - GAP_COST * (x + y)
        score[i] = SEED + max(gained, 0.0)
        before[i] = j if gained > 0 else -1
        entry, r = (score[i] + GAP_COST * (x + y), i), rank[y]
        while r <= len(rank):
            tree[r] = max(tree[r], entry)
            r += r & -r
    found, used = [], set()
    for i in sorted(range(len(points)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(points[i])
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def agreeing(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two texts agree from their starts, some changed words allowed:
    the number of words and of those that are equal."""
    length, n = min(len(a), len(b)), 256
    while True:
        equal = a[:min(n, length)] == b[:min(n, length)]
        gain = np.cumsum(np.where(equal, 1, -2))
        best = np.maximum.accumulate(np.append(0, gain))[:-1]
        over = np.flatnonzero(best - gain >= DROP)
        if len(over) or n >= length:
            gain = gain[:over[0]] if len(over) else gain
            end = int(gain.argmax()) + 1 if len(gain) and gain.max() > 0 else 0
            return end, int(equal[:end].sum())
        n *= 4


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many words agree between two neighbouring matches."""
    n = min(len(a), len(b))
    equal = a[:n] == b[:n]
    if len(a) == len(b):
        return int(equal.sum())
    first = n if equal.all() else int(equal.argmin())  # words were put in or left out:
    back = a[::-1][:n - first] == b[::-1][:n - first]  # what agrees from the start and from the end
    return first + (len(back) if back.all() else int(back.argmin()))


def align(chain: list[tuple[int, int]], a: np.ndarray, b: np.ndarray) -> tuple[Passage, int]:
    """The passage around a chain and how many of its words are equal."""
    (x0, y0), (x, y) = chain[0], chain[-1]
    same = sum(agreement(a[p:q], b[r:s]) for (p, r), (q, s) in pairwise(chain))
    more, equal = agreeing(a[x:], b[y:])
    less, equal_before = agreeing(a[:x0][::-1], b[:y0][::-1])
    return (x0 - less, x + more, y0 - less, y + more), same + equal + equal_before


def alike_parts(chain: list[tuple[int, int]], a: np.ndarray, b: np.ndarray) -> list[list[tuple[int, int]]]:
    """The chain cut wherever too few words agree between two matches."""
    parts = [chain[:1]]
    for (p, r), (q, s) in pairwise(chain):
        if agreement(a[p:q], b[r:s]) < IDENTITY * (q - p):
            parts.append([])
        parts[-1].append((q, s))
    return parts


def passages(points: list[tuple[int, int]], a: np.ndarray, b: np.ndarray, min_words: int) -> list[Passage]:
    """Passages of at least ``min_words`` words of ``a`` that ``b`` has too."""
    found: list[Passage] = []
    points = list({(y - x, x // 16): (x, y) for x, y in sorted(points, reverse=True)}.values())  # equal shifts say the same

    def alike(chain: list[tuple[int, int]]) -> bool:
        if any(p[0] <= chain[0][0] < p[1] and p[0] < chain[-1][0] + SEED <= p[1] for p in found):
            return True
        passage, same = align(chain, a, b)
        words = passage[1] - passage[0]
        if same >= IDENTITY * words >= IDENTITY * min_words:
            found.append(passage)
        return same >= IDENTITY * words

    for chain in chains(points):
        if not alike(chain):  # a much changed copy may still hold unchanged passages
            for part in alike_parts(chain, a, b):
                alike(part)
    return found


def _run_rows(min_words: int, tasks: int):
    """Runs of all texts, packed by task: first those that are new among the runs sent together, then the others."""
    def packed(found: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.concatenate(found)
        runs = runs[np.lexsort((runs["at"], runs["doc"], runs["hash"]))]
        again = np.append(False, runs["hash"][1:] == runs["hash"][:-1])
        place = (runs["hash"] >> np.uint64(1)) % np.uint64(tasks) * np.uint64(2) + again
        order = np.argsort(place, kind="stable")
        runs, place = runs[order], place[order]
        start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        parts = [runs[a:b] for a, b in pairwise([*start, len(runs)])]
        return pa.RecordBatch.from_arrays(
            [pa.array((place[start] // np.uint64(2)).astype(np.int64)), pa.array(place[start] % np.uint64(2) == 1),
             pa.array([packed_runs(p) for p in parts], pa.binary())], names=["task", "again", "runs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                found.append(runs_of(doc, hashed_words(text.as_py()), min_words))
                size += len(found[-1])
                if size >= SENT_RUNS:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)
    return run


def packed_runs(runs: np.ndarray) -> bytes:
    """The records with all first bytes first, then all second ones, and so on. Most
    bytes of neighbouring ids and positions are equal and then take no space on disk."""
    return b"".join(np.ascontiguousarray(runs[c]).view("u1").reshape(len(runs), -1).T.tobytes() for c in RUN.names)


def unpacked(data: bytes) -> np.ndarray:
    runs, at = np.empty(len(data) // RUN.itemsize, dtype=RUN), 0
    for name in RUN.names:
        size = RUN[name].itemsize
        planes = np.frombuffer(data, "u1", len(runs) * size, at).reshape(size, -1)
        runs[name] = np.ascontiguousarray(planes.T).view(RUN[name]).ravel()
        at += planes.nbytes
    return runs


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of each run with its first occurrence. Of a task's runs, those
    that may be first come before all others, which then need no memory."""
    def matched(runs: np.ndarray, firsts: np.ndarray) -> pa.RecordBatch:
        first = firsts[np.searchsorted(firsts["hash"], runs["hash"])]
        later = runs["doc"] > first["doc"]
        runs, first = runs[later], first[later]
        differ = runs["beside"] ^ first["beside"]
        sides = [np.bitwise_count(differ >> np.uint32(BESIDE)), np.bitwise_count(differ & np.uint32(2**BESIDE - 1))]
        alike = (np.minimum(*sides) <= MAY_DIFFER) | (runs["hash"] % np.uint64(2) == 1)
        return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in (
            runs["doc"], first["doc"], runs["at"], first["at"], alike)], names=["doc", "first_doc", "at", "first_at", "alike"])

    def settled(maybe: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        runs = np.concatenate(maybe)
        runs = runs[np.lexsort((runs["at"], runs["doc"], runs["hash"]))]
        return runs, runs[np.append(True, runs["hash"][1:] != runs["hash"][:-1])]

    task, maybe, firsts = None, [], None
    for batch in batches:
        for own, again, data in zip(*(c.to_pylist() for c in batch.columns)):
            if maybe and (again or own != task):
                runs, firsts = settled(maybe)
                maybe = []
                yield matched(runs, firsts)
            task = own
            if again:
                yield matched(unpacked(data), firsts)
            else:
                maybe.append(unpacked(data))
    if maybe:
        yield matched(*settled(maybe))


def _aligned(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier: tuple[int | None, np.ndarray] = None, np.zeros(0, dtype=np.uint64)
        for batch in (b.slice(start, ALIGNED_ROWS) for b in batches for start in range(0, b.num_rows, ALIGNED_ROWS)):
            rows = []
            for doc, first, points, text, first_text in zip(*(c.to_pylist() for c in batch.columns)):
                if earlier[0] != first:
                    earlier = first, hashed_words(first_text)
                found = passages([(p["at"], p["first_at"]) for p in points], hashed_words(text), earlier[1], min_words)
                rows += [(doc, a, b, first, c, d) for a, b, c, d in found]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=COLUMNS)
    return run


COLUMNS = ["doc_id", "start_word", "end_word", "first_doc_id", "first_start_word", "first_end_word"]


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document has too.

    One row per passage: where it lies in ``doc_id`` and in ``first_doc_id``
    (always smaller), as word positions from 0, ends exclusive. Passages that
    repeat only within one document don't count. Null texts, texts without
    words and null ids give no rows; rows that repeat a ``doc_id`` are taken as
    the same document; other columns are ignored.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc"), "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = chars // TASK_CHARS + 8
    found = (texts.mapInArrow(_run_rows(min_words, tasks), "task long, again boolean, runs binary")
             .repartition(tasks, "task").sortWithinPartitions("task", "again")
             .mapInArrow(_matches, "doc long, first_doc long, at int, first_at int, alike boolean"))
    pairs = materialize(
        found.groupBy("doc", "first_doc")
        .agg(F.collect_list(F.struct("at", "first_at")).alias("points"),  # at most the document's runs
             F.max("alike").alias("alike"))
        .where("alike").drop("alike"), "matches")
    # Most texts repeat nothing and stay where they are.
    matched = materialize(pairs.select(F.explode(F.array("doc", "first_doc")).alias("doc")).distinct(), "matched")
    texts = texts.join(matched, "doc", "left_semi")
    first_texts = texts.toDF("first_doc", "first_text")
    # Merging leaves the rows in the order of the earlier texts, so each of those is hashed once.
    return (pairs.join(texts.hint("merge"), "doc").join(first_texts.hint("merge"), "first_doc")
            .select("doc", "first_doc", "points", "text", "first_text")
            .mapInArrow(_aligned(min_words), ", ".join(f"{c} long" for c in COLUMNS)).distinct())


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans`` and the white space after them."""
    data = as_bytes(text)
    starts = np.append(word_spans(data)[0], len(data))
    keep = np.ones(len(data), dtype=bool)
    for a, b in spans:
        keep[starts[min(a, len(starts) - 1)]:starts[min(b, len(starts) - 1)]] = False
    return data[keep].tobytes().decode("utf-8", "surrogatepass")


def remove_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without the passages that an earlier document has too.

    The first document keeps a passage. Documents of which nothing is left are
    dropped; all others keep their columns, with ``text`` shortened.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_words(t, [(s["start_word"], s["end_word"]) for s in found])
                          for t, found in zip(texts, spans)], dtype=object)

    spans = materialize(repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("_of"))
                        .agg(F.collect_list(F.struct("start_word", "end_word")).alias("_spans")), "spans")
    joined = docs.select(F.struct(*docs.columns).alias("doc")).join(spans, F.col("doc.doc_id") == F.col("_of"), "left")
    whole = joined.where("_spans IS NULL").select("doc.*")
    short = (joined.where("_spans IS NOT NULL AND doc.text IS NOT NULL")
             .withColumn("left", cut("doc.text", "_spans")).where(F.col("left").rlike(r"[^ \t-\r]"))
             .select(*(F.col("left").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns)))
    return whole.union(short)


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the whole ``documents`` table."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
