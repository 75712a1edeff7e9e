"""Byte-pair encoding and decoding with forced boundaries.

Some pairs of bytes occur inside no token of the vocabulary. No merge can join
them, so every text is certain to be cut there. Each piece of text is split at
those pairs first, the fragments are encoded on their own, and their tokens are
put together again. Encoded words are kept per worker, up to a bound.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from boxstar.sources.tables import read_table

#: Words kept per worker before the store starts anew.
KEPT_WORDS = 200_000
#: Texts per result batch, so that long outputs leave a worker soon.
BATCH_TEXTS = 500
WORD_END = "</w>"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Controls that Python counts as white space and Unicode doesn't.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


class WordBpe:
    """Encoder for a ``tokenizers`` file of BPE with word ends.

    Normalises and splits texts by the file's own rules; drops white space.
    """

    def __init__(self, spec: str):
        model = json.loads(spec)
        self.rules = Tokenizer.from_str(spec)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        vocab: dict[str, int] = model["model"]["vocab"]
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.final = self.rules.model  # merges a fragment that ends its piece
        model["model"]["end_of_word_suffix"] = None
        self.inner = Tokenizer.from_str(json.dumps(model)).model
        self.shown = byte_characters()
        inside = (t.removesuffix(WORD_END) for t in vocab)
        self.joined = {pair for t in inside for pair in zip(t, t[1:])}
        self.words: dict[str, tuple[str, int, str]] = {}
        self.encoded: dict[str, list[int]] = {}

    def forget(self) -> None:
        self.words.clear()
        self.encoded.clear()

    def fragments(self, piece: str) -> list[str]:
        """``piece`` cut between all characters that no token holds side by side."""
        cuts = [i for i, pair in enumerate(zip(piece, piece[1:]), 1) if pair not in self.joined]
        return [piece[a:b] for a, b in zip([0, *cuts], [*cuts, len(piece)])]

    def encode_piece(self, piece: str) -> list[int]:
        *rest, last = [piece] if self.joined.issuperset(zip(piece, piece[1:])) else self.fragments(piece)
        ids = [t.id for fragment in rest for t in self.inner.tokenize(fragment)]
        ids += [t.id for t in self.final.tokenize(last)]
        if len(self.encoded) >= KEPT_WORDS:
            self.encoded.clear()
        self.encoded[piece] = ids
        return ids

    def pieces(self, word: str) -> list[str]:
        """The normalised word's pieces, one character per byte."""
        if max(word) < "ɐ":  # lower-casing and classes of these letters are the same everywhere
            return [p if p.isascii() and p.isprintable() else "".join([self.shown[b] for b in p.encode()])
                    for p in PIECES.findall(word.lower())]
        normal = self.rules.normalizer.normalize_str(word)
        return [p for p, _ in self.rules.pre_tokenizer.pre_tokenize_str(normal)]

    def encode_word(self, word: str) -> tuple[str, int, str]:
        """Ids joined by spaces, their number, and their decoded text."""
        ids = []
        for part in self.at_special.split(word):
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece in self.pieces(part):
                    ids += self.encoded.get(piece) or self.encode_piece(piece)
        if len(self.words) >= KEPT_WORDS:
            self.words.clear()
        self.words[word] = out = " ".join(map(str, ids)), len(ids), self.decode(ids)
        return out

    def decode(self, ids: list[int]) -> str:
        """The tokens joined by spaces; the file names no decoder that would undo them."""
        return " ".join([self.tokens[i] for i in ids])

    def encode(self, text: str | None) -> tuple[str, int, str]:
        """Ids joined by spaces, their number, and their decoded text."""
        text = text or ""
        words = re.findall("[^ \t-\r]+", text) if SEPARATORS.search(text) else text.split()
        done = [self.words.get(w) or self.encode_word(w) for w in words]
        return (" ".join([d[0] for d in done if d[1]]), sum([d[1] for d in done]),
                " ".join([d[2] for d in done if d[1]]))


@lru_cache(maxsize=1)
def _encoder(spec: str) -> WordBpe:
    return WordBpe(spec)


def encode_documents(docs: DataFrame, tokenizer_file: str, keep_tokens: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for every row of ``docs``.

    ``keep_tokens`` adds ``ids`` (array of int) and ``decoded`` (string). A null
    text counts as empty; ``doc_id`` may be null or repeated; other columns are
    ignored. The vocabulary file is read by the driver and sent to the workers.
    """
    spec = docs.sparkSession.sparkContext.broadcast(open(tokenizer_file, encoding="utf-8").read())
    digest = lambda s: sha256(s.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _encoder(spec.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                rows = []
                for text in part.column(1):
                    ids, n, decoded = bpe.encode(text.as_py())
                    rows.append((n, digest(ids), digest(decoded),
                                 *((np.array(ids.split(), dtype=np.int32), decoded) if keep_tokens else ())))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=names)
        bpe.forget()  # the worker lives on and may do other work

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][:6 if keep_tokens else 4]
    types = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.string()][:len(names) - 1]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(
        run, schema + (", ids array<int>, decoded string" if keep_tokens else ""))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of the whole ``documents`` table.

    ``tokenizer_dir`` (the environment variable ``TOKENIZER_DIR`` if not given)
    holds ``word_bpe_49k.json``.
    """
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
