"""Encoding against the sentencepiece library, with and without a character map."""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from boxstar.llm.sentence_pieces import SentencePieces, encode_documents

MARKS = [*"abzAZ'stred 09\t\n\x1f éßİΣς́ﬁ½漢か👍<|>.!-ÅK\x00▁", "  ", "    ", "<s>", "the", "ｶﾞ", "ing ", " the",
         "<0x41>", "aaaa", "x" * 70, "ingthered" * 9]


def texts(seed, n=1500):
    rng = random.Random(seed)
    return ["", " ", "  ", "\n", "\x1f", "a" * 30_000, "漢" * 500, "one two " * 20_000] + [
        "".join(rng.choices(MARKS, k=rng.randrange(40))) for _ in range(n)]


@pytest.fixture(scope="module")
def model_file():
    return f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"


def length(n: int) -> bytes:
    """``n`` as a protocol buffer writes the length of a field."""
    return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + length(n >> 7)


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
def test_pieces_and_spans_equal_the_library(model_file, rules):
    with open(model_file, "rb") as file:
        model = file.read()
    if rules:  # a second message of normalisation rules is merged into the first
        spec = SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec()
        model += b"\x1a" + length(len(spec)) + spec
    own, library = SentencePieces(model), SentencePieceProcessor(model_proto=model)
    for text in texts(rules or ""):
        encoded, ids = own.encode(text), library.encode(text)
        assert encoded.ids == ",".join(map(str, ids))
        assert encoded.decoded == own.decode(ids) == library.decode(ids)
        assert list(zip(encoded.starts, encoded.ends)) == [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]


def test_decoding_any_ids_equals_the_library(model_file):
    with open(model_file, "rb") as file:
        own = SentencePieces(file.read())
    library, rng = SentencePieceProcessor(model_file=model_file), random.Random(4)
    for _ in range(500):
        ids = rng.choices([*range(300), *rng.sample(range(32_000), 50)], k=rng.randrange(12))
        assert own.decode(ids) == library.decode(ids), ids


def test_documents_with_odd_rows(spark, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    rows = [(i if i % 9 else None, t, 1, "x") for i, t in enumerate([None, *texts(5, 200), "the", "the"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, ids string")
    got = sorted(map(tuple, encode_documents(docs, model_file, keep_tokens=True).drop("starts", "ends").collect()), key=repr)
    want = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "")
        decoded = library.decode(ids)
        digests = [hashlib.sha256(s.encode()).hexdigest() for s in (",".join(map(str, ids)), decoded)]
        want.append((doc_id, len(ids), *digests, len((text or "").encode()), ids, decoded))
    assert got == sorted(want, key=repr)
    assert encode_documents(docs.limit(0), model_file).count() == 0
