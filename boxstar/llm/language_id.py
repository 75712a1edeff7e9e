"""The language of web pages by fusing several kinds of evidence.

Letter triples of the visible text give each language a likelihood. Grouped
aggregation over all pages tells how often a declared markup language goes with
each language, and what languages a host has, smoothed by those of its address
suffix and of all pages. A page's own text doesn't count in these groups, or it
would confirm itself. The sum of the logarithms is the posterior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.llm.url_filters import host
from boxstar.llm.words import BYTE_CODES, mix
from boxstar.session import materialize
from boxstar.sources.tables import read_table

CELLS = 4096
#: Weight of one letter triple; neighbours overlap and don't count in full.
TRIPLE_WEIGHT = 0.2
#: Pages that a wider group's languages count for in a narrower one.
SMOOTHING = 5.0
#: What a page doesn't show. Something that is never closed reaches to the page's end.
HIDDEN = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>", re.S | re.I)


def triples(text: str | None) -> np.ndarray:
    """How often each hashed cell of three neighbouring bytes occurs."""
    codes = BYTE_CODES[np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)]
    if len(codes) < 3:
        return np.zeros(CELLS, dtype=np.int64)
    mixed = mix(codes[:-2] + codes[1:-1] * np.uint64(3) + codes[2:] * np.uint64(5))
    return np.bincount((mixed % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log chance of each cell, from all ``docs`` with a ``lang``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[lang] = sums.get(lang, 0) + triples(text)
        for lang, n in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * CELLS), pa.array(range(CELLS)), pa.array(n)],
                                             names=["lang", "cell", "n"])
    rows = (docs.where("lang IS NOT NULL").select("lang", "text").mapInArrow(run, "lang string, cell long, n long")
            .groupBy("lang", "cell").agg(F.sum("n").alias("n")).collect())  # CELLS rows for each language
    langs = sorted({r["lang"] for r in rows})
    table = np.ones((len(langs), CELLS))
    for r in rows:
        table[langs.index(r["lang"]), r["cell"]] += r["n"]
    return langs, np.log(table / table.sum(axis=1, keepdims=True))


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """``(page_id, declared, text_lang, lang, confidence)`` for every row of ``pages``.

    ``text_lang`` is the best guess from the text alone. A null page or url
    counts as empty and is judged by the other evidence; equally likely languages
    go to the first by name. Rows may repeat a ``page_id``; each is judged. Without
    any labelled document all languages are null. Other columns are ignored.
    """
    langs, chances = learn_languages(docs)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^<>]*\blang\s*=\s*["']?([a-z]+)""", 1))
    seen = pages.select("page_id", F.coalesce("html", F.lit("")).alias("html"), declared.alias("declared"),
                        host(F.col("url")).alias("host"))
    if not langs:
        none = F.lit(None).cast("string")
        return seen.select("page_id", "declared", none.alias("text_lang"), none.alias("lang"), F.lit(0.0).alias("confidence"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = [TRIPLE_WEIGHT * (chances @ triples(HIDDEN.sub(" ", h))) for h in batch.column("html").to_pylist()]
            guess = pa.array([int(x.argmax()) for x in logs], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("page_id", "declared", "host")), pa.array(logs, pa.list_(pa.float64())), guess],
                names=["page_id", "declared", "host", "logs", "guess"])

    kind = pages.schema["page_id"].dataType.simpleString()
    scored = materialize(seen.mapInArrow(run, f"page_id {kind}, declared string, host string, logs array<double>, guess long")
                         .withColumn("suffix", F.substring_index("host", ".", -1)), "languages")
    places = range(len(langs))
    count = lambda name: F.array(*[F.count_if(F.col("guess") == i) for i in places]).alias(name)
    total = scored.agg(count("n")).first()["n"]
    share = [(n + 1) / (sum(total) + len(langs)) for n in total]
    joined = scored
    for group in ("declared", "suffix", "host"):
        joined = joined.join(scored.groupBy(group).agg(count(f"{group}_n")), group)

    def smoothed(name: str, i: int, wider: Column) -> Column:
        n, own = F.col(f"{name}_n"), (F.col("guess") == i).cast("long")
        others = F.aggregate(n, F.lit(0).cast("long"), lambda a, b: a + b) - 1
        return (n[i] - own + SMOOTHING * wider) / (others + SMOOTHING)
    posterior = F.array(*[
        F.col("logs")[i] + F.log(smoothed("host", i, smoothed("suffix", i, F.lit(share[i]))))
        + F.log(smoothed("declared", i, F.lit(share[i])) / share[i]) for i in places])
    names = F.array(*map(F.lit, langs))
    best = F.array_max("posterior")
    return (joined.withColumn("posterior", posterior)
            .select("page_id", "declared", names[F.col("guess").cast("int")].alias("text_lang"),
                    F.get(names, F.array_position("posterior", best).cast("int") - 1).alias("lang"),
                    (1 / F.aggregate("posterior", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("confidence")))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every page, learnt from the ``documents`` table."""
    return identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))
