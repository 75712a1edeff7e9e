"""SentencePiece encoding and decoding that keeps track of source positions.

1. A text is normalised by the model's compiled character map: at each position
   the longest prefix that the map holds is replaced, everything else is copied.
   The start of its source is kept for every normalised byte.
2. The normalised text is cut where no piece of the vocabulary can reach across:
   before a run of word marks, and around characters that occur in no longer
   piece. Pairs are merged by score within each fragment; fragments that were
   encoded before are kept per worker, up to a bound.
3. The pieces' lengths, added up, are positions in the normalised text, which
   lead back to the bytes of the original text that each piece stands for.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from boxstar.sources.tables import read_table

#: Stands for a space in pieces.
MARK = "▁"
#: Fragments kept per worker before the store starts anew.
KEPT_FRAGMENTS = 400_000
#: Characters of a fragment beyond which its pairs are kept on an agenda.
LONG_FRAGMENT = 60
NEVER = float("inf")
#: Texts per result batch, so that long outputs leave a worker soon.
BATCH_TEXTS = 500

#: Kinds of vocabulary entries in a model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of every field of a serialised protocol buffer message."""
    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    at = 0
    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 2: None, 5: 4}[kind] or number()
            yield field, data[at:at + size]
            at += size


class CharacterMap:
    """The compiled map of a model: a trie of byte strings in one array, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.texts = compiled[4 + size:]
        self.begins: dict[str, bool] = {}

    def follow(self, data: bytes) -> tuple[int, bytes | None, bool]:
        """Length of the longest key that ``data`` starts with, its replacement, and whether all of ``data`` lies in the trie."""
        node, longest, value = 0, 0, None
        if not self.units:
            return 0, None, False
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for i, byte in enumerate(data, 1):
            node ^= byte
            unit = self.units[node] if node < len(self.units) else 0
            if unit & 0x800000FF != byte:
                return longest, value, False
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                at = self.units[node] & 0x7FFFFFFF
                longest, value = i, self.texts[at:self.texts.index(b"\0", at)]
        return longest, value, True

    def starts(self, text: str) -> re.Pattern | None:
        """Finds the characters of ``text`` with which a key may start."""
        for c in set(text) - self.begins.keys():
            self.begins[c] = self.follow(c.encode())[2]
        found = "".join(sorted(c for c in set(text) if self.begins[c]))
        return re.compile(f"[{re.escape(found)}]") if found else None

    def replace(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The mapped text's bytes, and the position in ``text``'s bytes where the source of each one starts."""
        data = text.encode()
        starts = self.starts(text) if self.units else None
        if starts is None:
            return np.frombuffer(data, dtype=np.uint8), np.arange(len(data))
        parts, sources, done, chars, at = [], [], 0, 0, 0
        for match in starts.finditer(text):
            at += len(text[chars:match.start()].encode())
            chars = match.start()
            if at < done:
                continue  # inside the key before
            length, value, _ = self.follow(data[at:at + 64])
            if length:
                parts += [data[done:at], value]
                sources += [np.arange(done, at), np.full(len(value), at)]
                done = at + length
        return (np.frombuffer(b"".join([*parts, data[done:]]), dtype=np.uint8),
                np.concatenate([*sources, np.arange(done, len(data))]).astype(np.int64))


class Encoded(NamedTuple):
    """A text's piece ids (joined by commas), their number, decoded text, and byte spans in the text."""

    ids: str
    n: int
    decoded: str
    starts: np.ndarray
    ends: np.ndarray


class SentencePieces:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback."""

    def __init__(self, model: bytes):
        pieces, trainer, rules = [], {}, {}
        for field, value in message_fields(model):
            if field == 1:
                pieces.append(dict(message_fields(value)))
            elif field in (2, 3):
                (trainer if field == 2 else rules).update(message_fields(value))
        kinds = [p.get(3, NORMAL) for p in pieces]
        if trainer.get(3) != 2 or trainer.get(24) or kinds.count(BYTE) != 256 or set(kinds) - {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError("only BPE models with byte fallback and without own symbols can be used")
        self.prefix = MARK if rules.get(3, 1) else ""
        self.squeeze, escape = rules.get(4, 1), rules.get(5, 1)
        if not escape:
            raise ValueError("only models that mark spaces can be used")
        self.map = CharacterMap(rules.get(2, b""))
        names = [p[1].decode() for p in pieces]
        scores = [float(np.frombuffer(p.get(2, b"\0\0\0\0"), "<f4")[0]) for p in pieces]
        self.ids = {name: i for i, (name, kind) in enumerate(zip(names, kinds)) if kind == NORMAL}
        self.rank = {name: -scores[i] for name, i in self.ids.items()}
        self.sizes = {i: len(name.encode()) for name, i in self.ids.items()}
        self.decimal = [str(i) for i in range(len(names))]
        self.bytes = {int(name[1:-1], 16): i for i, (name, kind) in enumerate(zip(names, kinds)) if kind == BYTE}
        self.from_byte = {i: b for b, i in self.bytes.items()}
        unknown = trainer.get(44, " \u2047 ".encode()).decode()
        #: Each piece's text; none for single bytes, which are decoded together.
        self.shown = [{CONTROL: "", UNKNOWN: unknown, BYTE: None}.get(kind, name.replace(MARK, " "))
                      for name, kind in zip(names, kinds)]
        self.fragments = self._fragments()
        self.kept: dict[str, tuple[str, int, str, bytes]] = {}

    def _fragments(self) -> re.Pattern:
        """Cuts a text where no piece holds both neighbours."""
        longer = [name for name in self.ids if len(name) > 1]
        inside = re.escape("".join(sorted({c for name in longer for c in name} - {MARK})))
        if any(MARK in name.lstrip(MARK) for name in longer):
            return re.compile(f"[{inside}{MARK}]+|[^{inside}{MARK}]")
        return re.compile(f"{MARK}*[{inside}]+|{MARK}+|[^{inside}{MARK}]")

    def merged(self, fragment: str) -> list[str]:
        """The pieces of a fragment: the pair with the best score is joined first, of equal ones the leftmost."""
        if len(fragment) > LONG_FRAGMENT:
            return self.merged_long(fragment)
        rank, parts = self.rank.get, list(fragment)
        ranks = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) is not NEVER:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank(parts[i] + parts[i + 1], NEVER)
            if i:
                ranks[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        return parts

    def merged_long(self, fragment: str) -> list[str]:
        """The same for fragments of any length, with the pairs on an agenda."""
        rank, parts, n = self.rank, list(fragment), len(fragment)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(rank[pair], i, pair) for i, pair in enumerate(map("".join, zip(parts, parts[1:]))) if pair in rank]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            if j >= n or not parts[i] or parts[i] + parts[j] != pair:
                continue  # one of the two was joined with another neighbour
            parts[i], parts[j], after[i] = pair, "", after[j]
            if after[j] < n:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < n and (joined := parts[left] + parts[right]) in rank:
                    heappush(agenda, (rank[joined], left, joined))
        return [p for p in parts if p]

    def encode_fragment(self, fragment: str) -> tuple[str, int, str, bytes]:
        """Ids joined by commas, their number, the decoded text and each piece's length in bytes."""
        pieces = self.merged(fragment)
        try:
            ids = [self.ids[p] for p in pieces]
            sizes = bytes([self.sizes[i] for i in ids])
        except KeyError:  # of a character outside the vocabulary, the last byte stands for all
            ids, sizes = [], b""
            for piece in pieces:
                data = piece.encode()
                ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in data]
                sizes += bytes([len(data)]) if piece in self.ids else bytes(len(data) - 1) + bytes([len(data)])
        if len(self.kept) >= KEPT_FRAGMENTS:
            self.kept.clear()
        self.kept[fragment] = out = ",".join([self.decimal[i] for i in ids]), len(ids), self.decode_pieces(ids), sizes
        return out

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text as it is encoded, and the source of each of its bytes (one more at the end)."""
        data, source = self.map.replace(text)
        end = len(text.encode())
        if self.squeeze and len(data):
            space = data == 32
            keep = ~(space & np.append(True, space[:-1]))
            last = int(np.flatnonzero(~space)[-1]) + 1 if not space.all() else 0
            end = int(source[last]) if last < len(data) else end
            data, source = data[:last][keep[:last]], source[:last][keep[:last]]
        if not len(data) and (self.squeeze or not text):
            return "", np.zeros(1, dtype=np.int64)
        wide = np.where(data == 32, len(MARK.encode()), 1)
        return (self.prefix + data.tobytes().decode().replace(" ", MARK),
                np.concatenate([np.full(len(self.prefix.encode()), source[0] if self.squeeze else 0, dtype=np.int64), np.repeat(source, wide), [end]]))

    def encode(self, text: str | None) -> Encoded:
        normal, source = self.normalise(text or "")
        kept = self.kept
        done = [kept.get(f) or self.encode_fragment(f) for f in self.fragments.findall(normal)]
        edges = np.zeros(sum([d[1] for d in done]) + 1, dtype=np.int64)
        np.cumsum(np.frombuffer(b"".join([d[3] for d in done]), dtype=np.uint8), out=edges[1:])
        edges = source[edges]
        return Encoded(",".join([d[0] for d in done]), len(edges) - 1,
                       self.without_prefix("".join([d[2] for d in done])), edges[:-1], edges[1:])

    def without_prefix(self, decoded: str) -> str:
        if self.squeeze:
            return decoded.lstrip(" ")
        return decoded.removeprefix(" ") if self.prefix else decoded

    def decode_pieces(self, ids: list[int]) -> str:
        """The pieces' text; bytes that are no UTF-8 each become U+FFFD."""
        out = [self.shown[i] for i in ids]
        if None not in out:
            return "".join(out)
        out = []
        for loose, run in groupby(ids, self.from_byte.__contains__):
            if loose:
                rest = bytes([self.from_byte[i] for i in run])
                while rest:
                    try:
                        good, rest = rest.decode(), b""
                    except UnicodeDecodeError as error:
                        good, rest = rest[:error.start].decode() + "\ufffd", rest[error.start + 1:]
                    out.append(good)
            else:
                out += [self.shown[i] for i in run]
        return "".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        first = next((i for i in ids if self.shown[i] != ""), None)
        text = self.decode_pieces(ids)
        return self.without_prefix(text) if first in self.sizes else text


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> SentencePieces:
    return SentencePieces(model)


def encode_documents(docs: DataFrame, model_file: str, keep_tokens: bool = False) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256, covered_bytes)`` for every row of ``docs``.

    ``covered_bytes`` counts the bytes of the text that the pieces stand for.
    ``keep_tokens`` adds ``ids``, ``decoded``, and ``starts`` and ``ends``, the
    bytes of the text at which each piece starts and ends (exclusive). A null
    text counts as empty; ``doc_id`` may be null or repeated; other columns are
    ignored. The model file is read by the driver and sent to the workers.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    digest = lambda s: sha256(s.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _encoder(model.value)
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                rows = []
                for text in part.column(1):
                    e = pieces.encode(text.as_py())
                    row = e.n, digest(e.ids), digest(e.decoded), int((e.ends - e.starts).sum())
                    rows.append(row + (([int(i) for i in e.ids.split(",") if i], e.decoded, e.starts, e.ends) if keep_tokens else ()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), types))], names=names)
        pieces.kept.clear()  # the worker lives on and may do other work

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes", "ids", "decoded", "starts", "ends"]
    names = names if keep_tokens else names[:5]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.string(), *[pa.list_(pa.int64())] * 2]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long"
    return docs.select("doc_id", "text").mapInArrow(
        run, schema + (", ids array<int>, decoded string, starts array<long>, ends array<long>" if keep_tokens else ""))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece counts and digests of the whole ``documents`` table.

    ``tokenizer_dir`` (the environment variable ``TOKENIZER_DIR`` if not given)
    holds ``piece_bpe_32k.model``.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_table(spark, data_dir, "documents"), f"{folder}/piece_bpe_32k.model")
