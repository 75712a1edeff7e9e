"""Document quality by a sparse ensemble of readable rules.

Statistics of whole texts (:data:`STATISTICS`) feed small boosted trees. Every
path from a root becomes a rule, a conjunction of one to three comparisons. A
lasso logistic regression keeps the rules that matter and weighs them, and the
result is compiled into one Spark column expression over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from boxstar.llm.words import as_bytes, word_hashes, word_spans
from boxstar.sources.tables import read_table

#: Labelled documents a model is fitted on, at most; the choice is by a hash of the id.
SAMPLE_ROWS = 20_000
#: Score from which a document counts as good.
ACCEPT = 0.7

STATISTICS = ["log_words", "word_length", "upper", "digits", "symbols", "stops", "repeated_next",
              "distinct", "top_word", "symbol_ends", "repeated_lines", "line_words"]

#: Signs that seldom end a word of running text.
ODD_END = np.isin(np.arange(256), [*b"!#$%&*+-/<=>@[\\^_`{|~"])

Rule = tuple[tuple[int, bool, float], ...]  # (statistic, above, limit) of each comparison


def text_statistics(text: str | bytes | None) -> list[float]:
    """The :data:`STATISTICS` of a whole text; all 0 if it has no words."""
    data = as_bytes(text)
    starts, ends = word_spans(data)
    n = len(starts)
    if not n:
        return [0.0] * len(STATISTICS)
    words = word_hashes(data, starts, ends)
    count = np.bincount(data, minlength=256)
    upper, letters = count[65:91].sum(), count[65:91].sum() + count[97:123].sum() + count[128:].sum() / 2
    digits, stops = count[48:58].sum(), count[[33, 44, 46, 63]].sum()
    symbols = count[33:48].sum() + count[58:65].sum() + count[91:97].sum() + count[123:127].sum() - stops
    size = (ends - starts).sum()
    times = np.unique(words, return_counts=True)[1]
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    order = np.arange(1, n + 1, dtype=np.uint64) - np.repeat(first, np.diff(np.append(first, n))).astype(np.uint64)
    lines = np.add.reduceat(words * (order * np.uint64(2) + np.uint64(1)), first)
    return [float(np.log(n)), size / n, upper / max(letters, 1), digits / size, symbols / size, stops / n,
            float(np.mean(words[1:] == words[:-1])) if n > 1 else 0.0, len(times) / n**0.8, times.max() / n,
            float(ODD_END[data[ends - 1]].mean()), 1 - len(np.unique(lines)) / len(lines), n / len(lines)]


def with_statistics(docs: DataFrame, column: str) -> DataFrame:
    """``docs`` with its texts' statistics added as a struct ``column``."""
    kind = StructType([StructField(s, DoubleType()) for s in STATISTICS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.names.index("text")).cast(pa.binary()).to_pylist()
            table = np.array([text_statistics(t) for t in texts]).reshape(len(texts), len(STATISTICS))
            stats = pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=STATISTICS)
            yield pa.RecordBatch.from_arrays([*batch.columns, stats], names=[*batch.schema.names, column])
    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, kind)]))


def tree_rules(x: np.ndarray, residual: np.ndarray, limits: list[np.ndarray], depth: int,
               so_far: Rule = ()) -> list[tuple[Rule, float]]:
    """The rules of all nodes from here down. A leaf comes with its mean residual,
    an inner node with 0, so that the steps of one row add up to its leaf's."""
    best = None
    if depth and len(x) >= 40:
        total = residual.sum()
        for k, cuts in enumerate(limits):
            if not len(cuts):
                continue
            cell = np.searchsorted(cuts, x[:, k], side="left")  # cell <= i exactly where x <= cuts[i]
            n = np.cumsum(np.bincount(cell, minlength=len(cuts) + 1))[:-1]
            s = np.cumsum(np.bincount(cell, residual, minlength=len(cuts) + 1))[:-1]
            fits = (n >= 10) & (len(x) - n >= 10)
            gain = np.where(fits, s**2 / np.maximum(n, 1) + (total - s)**2 / np.maximum(len(x) - n, 1), -1)
            i = int(gain.argmax())
            if gain[i] > (best[0] if best else total**2 / len(x) + 1e-9):
                best = gain[i], k, float(cuts[i])
    if not best:
        return [(so_far, float(residual.mean()))]
    _, k, cut = best
    above = x[:, k] > cut
    inner = [(so_far, 0.0)] if so_far else []
    return (inner + tree_rules(x[~above], residual[~above], limits, depth - 1, (*so_far, (k, False, cut)))
            + tree_rules(x[above], residual[above], limits, depth - 1, (*so_far, (k, True, cut))))


def holds(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([(x[:, k] > cut) == above for k, above, cut in rule])


def lasso_logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 500) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression with an L1 penalty on the weights."""
    x = np.column_stack([np.ones(len(x)), x])
    rate = 4 / max(np.linalg.eigvalsh(x.T @ x / len(x))[-1], 1e-9)
    w = ahead = np.zeros(x.shape[1])
    shrink = np.r_[0, np.full(x.shape[1] - 1, penalty * rate)]
    t = 1.0
    for _ in range(steps):  # accelerated proximal gradient
        moved = ahead - rate * (x.T @ (1 / (1 + np.exp(-x @ ahead)) - y) / len(x))
        new = np.sign(moved) * np.maximum(np.abs(moved) - shrink, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead = new + (before - 1) / t * (new - w)
        w = new
    return float(w[0]), w[1:]


@dataclass
class RuleModel:
    """A weighted set of rules; ``score`` compiles it into a column."""

    intercept: float
    rules: list[tuple[Rule, float]]

    def score(self, statistics: str) -> Column:
        """The chance that a document is good, from its struct column of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            fits = F.lit(True)
            for k, above, cut in rule:
                value = F.col(statistics)[STATISTICS[k]]
                fits = fits & ((value > cut) if above else (value <= cut))
            total = total + F.when(fits, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, trees: int = 30, penalty: float = 5e-4, seed: int = 3) -> RuleModel:
    """Fit a :class:`RuleModel` to statistics ``x`` and labels ``y`` (0 or 1).

    Without both labels the model is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    if len(np.unique(y)) < 2:
        return RuleModel(float(np.log(share / (1 - share))), [])
    limits = [np.unique(np.quantile(c, np.linspace(0.01, 0.99, 40), method="lower")) for c in x.T]
    rng = np.random.default_rng(seed)
    margin = np.full(len(y), np.log(share / (1 - share)))
    found: dict[Rule, None] = {}
    for _ in range(trees):
        some = rng.random(len(y)) < 0.5
        residual = y - 1 / (1 + np.exp(-margin))
        for rule, step in tree_rules(x[some], residual[some], limits, depth=3) if some.any() else []:
            if rule:
                found[rule] = None
                margin += 2 * step * holds(rule, x)
    if not found:
        return RuleModel(float(np.log(share / (1 - share))), [])
    intercept, weights = lasso_logistic(np.column_stack([holds(r, x) for r in found]).astype(float), y, penalty)
    return RuleModel(intercept, [(r, float(w)) for r, w in zip(found, weights) if abs(w) > 1e-6])


def held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Fit a model to ``labels`` (``doc_id``, ``quality``) of documents that aren't held out.

    Null labels and labels without a document are left out. Only ``text`` is
    used of the documents.
    """
    sample = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col("quality").alias("label")).distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))
    rows = with_statistics(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "statistics")
    table = rows.orderBy("doc_id", "statistics").select("label", "statistics.*").toPandas()
    return fit_rules(table[STATISTICS].to_numpy(float), table["label"].to_numpy(float))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs``.

    A null text counts as empty and gets a score like any other text; rows
    may repeat; other columns are ignored.
    """
    model = learn_quality(docs, labels)
    return (with_statistics(docs.select("doc_id", "text"), "statistics")
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores at least :data:`ACCEPT`."""
    column = "_" + max(docs.columns, key=len)  # a name that docs doesn't have
    return (with_statistics(docs, column).where(learn_quality(docs, labels).score(column) >= ACCEPT)
            .select(*docs.columns))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learnt from ``labels``."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
