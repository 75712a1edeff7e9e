"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by word classes: a gated recurrent network
predicts the class of the next word from everything before it, and the share of
the word within its class comes from counts over all training documents. The
most frequent words are classes of their own; the others are grouped by how
they end, which a text shows without any lookup.

The network is trained in numpy by backpropagation through windows of
:data:`STEPS` words, its state carried from window to window. Every partition
trains on its own documents from the same start, and the results are averaged.
Counts of frequent words, whose number has a bound, are sent to all workers;
all others are joined by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.llm.words import BYTE_CODES, as_bytes, mix, word_hashes, word_spans
from boxstar.session import materialize
from boxstar.sources.tables import read_table

#: Classes in all; class 0 is the end of a text, the next OWN are single words.
CLASSES, OWN = 64, 31
HIDDEN, STEPS = 32, 16
#: Texts that the network reads side by side.
TRAIN_LANES, SCORE_LANES = 256, 2048
#: A word is frequent if it makes up at least this share of all tokens.
FREQUENT = 1 / 50_000
#: How often the network reads all training documents.
ROUNDS = 1
#: Stands for the end of a text among hashed words.
END = np.uint64(1)


def tokens(text: str | bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and their endings' groups; the last token is the end of the text."""
    data = as_bytes(text)
    starts, ends = word_spans(data)
    last = BYTE_CODES[data[ends - 1]]
    last = last * np.uint64(3) + np.where(ends - starts > 1, BYTE_CODES[data[np.maximum(ends - 2, 0)]], np.uint64(0))
    group = OWN + 1 + (mix(last) % np.uint64(CLASSES - OWN - 1)).astype(np.int64)
    return np.append(word_hashes(data, starts, ends), END), np.append(group, 0)


class Vocabulary:
    """Frequent words with their counts, and what the class sizes are."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, groups: np.ndarray, rest: np.ndarray, distinct: np.ndarray):
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        own = [i for i in np.argsort(-counts, kind="stable") if words[i] != END][:OWN]
        classes = groups.copy()
        classes[own] = np.arange(1, len(own) + 1)
        self.classes = classes[order]
        size = rest + np.bincount(classes, counts, minlength=CLASSES)
        kinds = distinct + np.bincount(classes, minlength=CLASSES)
        self.size = size  # tokens of each class
        self.log_slots = np.log10(size + kinds + 1)  # one more for words never seen

    def look_up(self, words: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Classes and counts of tokens; the count is -1 for words that aren't frequent."""
        if not len(self.words):
            return groups, np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return np.where(known, self.classes[at], groups), np.where(known, self.counts[at], -1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class Network:
    """A gated recurrent network over classes, with a softmax over the next class."""

    def __init__(self, weights: list[np.ndarray]):
        self.w = weights  # input to gates, state to gates, state to classes, class biases
        self.first, self.second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        self.updates = 0

    @classmethod
    def start(cls, sizes: np.ndarray, seed: int = 11) -> Network:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        bias = np.log((sizes + 1) / (sizes + 1).sum()).astype(np.float32)
        return cls([draw(CLASSES, 3 * HIDDEN), draw(HIDDEN, 3 * HIDDEN), draw(HIDDEN, CLASSES), bias])

    def states(self, inputs: np.ndarray, h: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden state after each step; ``inputs`` is ``[step, lane]``."""
        out = np.empty((*inputs.shape, HIDDEN), dtype=np.float32)
        for t, x in enumerate(inputs):
            gx, gh = self.w[0][x], h @ self.w[1]
            gates = _sigmoid(gx[:, :2 * HIDDEN] + gh[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(gx[:, 2 * HIDDEN:] + r * gh[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((h, z, r, new, gh[:, 2 * HIDDEN:]))
            h = out[t] = new + z * (h - new)
        return out

    def chances(self, states: np.ndarray) -> np.ndarray:
        """The chance of each class to come next."""
        x = states @ self.w[2]
        x += self.w[3] - x.max(axis=-1, keepdims=True)
        np.exp(x, out=x)
        x /= x.sum(axis=-1, keepdims=True)
        return x

    def learn(self, inputs: np.ndarray, targets: np.ndarray, real: np.ndarray, h: np.ndarray) -> np.ndarray:
        """One update from a window of steps; returns the state to carry on."""
        kept: list = []
        states = self.states(inputs, h, kept)
        wrong = self.chances(states)
        steps, lanes = np.indices(targets.shape)
        wrong[steps, lanes, targets] -= 1
        wrong *= (real / real.sum())[:, :, None]
        grads = [np.zeros_like(w) for w in self.w]
        grads[2] = states.reshape(-1, HIDDEN).T @ wrong.reshape(-1, CLASSES)
        grads[3] = wrong.sum(axis=(0, 1))
        down, by_input = np.zeros_like(h), np.empty((*inputs.shape, 3 * HIDDEN), dtype=np.float32)
        for t in reversed(range(len(inputs))):
            before, z, r, new, candidate = kept[t]
            down = down + wrong[t] @ self.w[2].T
            d_new = down * (1 - z) * (1 - new**2)
            d_z = down * (before - new) * z * (1 - z)
            d_r = d_new * candidate * r * (1 - r)
            d_h = np.hstack([d_z, d_r, d_new * r])
            by_input[t] = np.hstack([d_z, d_r, d_new])
            grads[1] += before.T @ d_h
            down = down * z + d_h @ self.w[1].T
        rows = (inputs.reshape(-1, 1) == np.arange(CLASSES)).astype(np.float32)
        grads[0] = rows.T @ by_input.reshape(-1, 3 * HIDDEN)
        self.updates += 1
        for w, g, m, v in zip(self.w, grads, self.first, self.second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**self.updates)) / (np.sqrt(v / (1 - 0.99**self.updates)) + 1e-8)
        return states[-1]


def windows(texts: list[np.ndarray], lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts laid side by side, the longest first, in windows of :data:`STEPS`.

    Gives the texts' places in the list, the classes before and at each step
    (``[step, lane]``), and which steps are real. A new set of lanes starts
    where the places change.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable")
    for start in range(0, len(order), lanes):
        chosen = order[start:start + lanes]
        size = np.array([len(texts[i]) for i in chosen])
        flat = np.concatenate([texts[i] for i in chosen])
        offset = np.append(0, np.cumsum(size)[:-1])
        for t in range(0, size[0], STEPS):
            active = int((size > t).sum())
            step = t + np.arange(STEPS)[:, None]
            real = step < size[:active]
            at = offset[:active] + np.minimum(step, size[:active] - 1)
            yield chosen[:active], np.where(step > 0, flat[np.maximum(at - 1, 0)], 0), flat[at], real


def train(network: Network, texts: list[np.ndarray]) -> None:
    h = np.zeros((0, HIDDEN), dtype=np.float32)
    for places, inputs, targets, real in windows(texts, TRAIN_LANES):
        h = np.zeros((len(places), HIDDEN), np.float32) if _starts(inputs) else h[:len(places)]
        h = network.learn(inputs, targets, real.astype(np.float32), h)


def _starts(inputs: np.ndarray) -> bool:
    """Whether a window is the first of its texts: only there does the end class come before a word."""
    return not inputs[0].any()


def log10_classes(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 of the chance of each text's sequence of classes."""
    total = np.zeros(len(texts))
    h = np.zeros((0, HIDDEN), dtype=np.float32)
    for places, inputs, targets, real in windows(texts, SCORE_LANES):
        h = np.zeros((len(places), HIDDEN), np.float32) if _starts(inputs) else h[:len(places)]
        states = network.states(inputs, h)
        h = states[-1]
        chances = np.take_along_axis(network.chances(states), targets[:, :, None], axis=2)[:, :, 0]
        total[places] += np.where(real, np.log10(np.maximum(chances, 1e-30)), 0).sum(axis=0, dtype=np.float64)
    return total


def held_out(doc_id: Column) -> Column:
    """True for the seventh of all documents that the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, group, n)``: how often each hashed token occurs in ``texts``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            if found:
                words, first, n = np.unique(np.concatenate([w for w, _ in found]), return_index=True, return_counts=True)
                group = np.concatenate([g for _, g in found])[first]
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(group), pa.array(n)],
                                                 names=["word", "group", "n"])
    return (texts.mapInArrow(run, "word long, group long, n long")
            .groupBy("word").agg(F.min("group").alias("group"), F.sum("n").alias("n")))


def learn_vocabulary(counts: DataFrame, total: int) -> Vocabulary:
    frequent = F.col("n") >= total * FREQUENT  # at most 1 / FREQUENT words
    top = counts.where(frequent).orderBy("word").toPandas()
    rest = counts.where(~frequent).groupBy("group").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect()
    size, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in rest:
        size[r["group"]], kinds[r["group"]] = r["n"], r["kinds"]
    return Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64),
                      top["group"].to_numpy(np.int64), size, kinds)


def train_network(texts: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Network:
    """Train on the partitions of ``texts`` at once and average, ``rounds`` times."""
    spark = texts.sparkSession
    network = Network.start(vocabulary.size)
    shapes = [w.shape for w in network.w]
    ends = np.cumsum([w.size for w in network.w])[:-1]
    names = ["slot", "weight", "sums"]
    kind = "slot long, weight double, sums binary"

    def batch_of(slot: int, weight: float, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([slot]), pa.array([weight]), pa.array([sums.tobytes()])], names=names)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, sums = 0.0, np.zeros(sum(int(np.prod(s)) for s in shapes))
        for batch in batches:
            for w, s in zip(batch.column("weight").to_pylist(), batch.column("sums").to_pylist()):
                weight, sums = weight + w, sums + np.frombuffer(s)
        if weight:
            yield batch_of(0, weight, sums)

    for _ in range(rounds):
        sent = spark.sparkContext.broadcast((network.w, vocabulary))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            start, known = sent.value
            own, read = Network([w.copy() for w in start]), 0
            for batch in batches:
                found = [known.look_up(*tokens(t))[0] for t in batch.column("text").cast(pa.binary()).to_pylist()]
                if found:
                    train(own, found)
                    read += sum(map(len, found))
            if read:
                yield batch_of(TaskContext.get().partitionId() % 16, float(read),
                               np.concatenate([w.ravel() for w in own.w]).astype(float) * read)

        sums = texts.mapInArrow(run, kind).repartition(16, "slot").mapInArrow(average, kind).collect()  # at most 16 rows
        if not sums:
            break
        mean = sum(np.frombuffer(s["sums"]) for s in sums) / sum(s["weight"] for s in sums)
        network = Network([w.reshape(s).astype(np.float32) for w, s in zip(np.split(mean, ends), shapes)])
    return network


def score_documents(docs: DataFrame) -> DataFrame:
    """Log10 likelihood of every row of ``docs``, learnt from those not held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that occur in the training documents), ``train_tokens``,
    ``base_score`` (single words with add-one smoothing) and ``score`` (the
    network). A null text counts as empty and has one token, its end. Rows may
    repeat a ``doc_id``; each is scored on its own. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out"))
    training = texts.where("NOT held_out")
    counts = materialize(count_words(training), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = learn_vocabulary(counts, total)
    network = train_network(training, vocabulary)
    sent = spark.sparkContext.broadcast((network.w, vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known = sent.value
        model, row = Network(weights), TaskContext.get().partitionId() << 33
        for batch in batches:
            classes, rows = [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words, groups = tokens(text)
                own, count = known.look_up(words, groups)
                seldom, times = np.unique(words[count < 0], return_counts=True)
                classes.append(own.astype(np.int16))
                rows.append((row, len(words), int((count >= 0).sum()), float(np.log10(count[count >= 0] + 1.0).sum()),
                             float(known.log_slots[own].sum()), seldom.view(np.int64), times))
                row += 1
            if rows:
                chances = log10_classes(model, classes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("held_out"), pa.array(chances), *map(pa.array, zip(*rows))],
                    names=["doc_id", "held_out", "classes", "row", "n_tokens", "n_frequent", "logs", "slots", "seldom", "times"])

    scored = materialize(texts.mapInArrow(run, (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, classes double, row long, n_tokens long, "
        "n_frequent long, logs double, slots double, seldom array<long>, times array<long>")), "scored")
    seldom = (scored.select("row", F.explode(F.arrays_zip("seldom", "times")).alias("w"))
              .select("row", F.col("w.seldom").alias("word"), F.col("w.times").alias("times"))
              .join(counts.select("word", "n"), "word").groupBy("row")
              .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return (scored.drop("seldom", "times").join(seldom, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("more", F.lit(0))).alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    (logs - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
                    (logs + F.col("classes") - F.col("slots")).alias("score")))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of every text of the ``documents`` table."""
    return score_documents(read_table(spark, data_dir, "documents"))
