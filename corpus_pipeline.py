"""Turns raw documents into shuffled, encoded training data in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
kept, with their columns; the last returns their tokens. :func:`run` writes
every stage's result to the shared scratch folder and reads it from there, so a
lost executor never sets the run back by more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstar.llm.bpe import encode_documents
from boxstar.llm.jaccard import keep_one_per_group
from boxstar.llm.mixing import poisson_mix, source_rates
from boxstar.llm.passages import remove_repeats
from boxstar.llm.quality import keep_good
from boxstar.session import materialize
from boxstar.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rules learnt from ``labels`` reject."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its 5-word shingles."""
    return keep_one_per_group(docs, words=5, percent=80)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    return remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents to temper the largest sources, and shuffle them."""
    return poisson_mix(docs, source_rates(docs))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the vocabulary in ``TOKENIZER_DIR``."""
    return encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", keep_tokens=True)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("repeated_passages", distinct_passages),
    ("source_mixture", mixed_sources),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
