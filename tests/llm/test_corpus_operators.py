"""Corpus operators against brute force, libraries and exact expectations on small made-up texts."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boxstar.llm import bpe, fingerprints, jaccard, language_model, mixing, passages, quality, topk, url_filters

DOCS = "doc_id long, text string, source string, words int"
SYLLABLES = ["ka", "lo", "mi", "ren", "sta", "vu", "pel", "dor", "an", "is"]


def sentence(rng, n):
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n))


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, f"s{i % 3}" if i % 7 else None, i) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "one two", "one", "long " * 30_000, "é" * 3000, "<|endoftext|>", "a\x1cb \x85 c"]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_encoding_equals_the_tokenizers_library(spark, empty):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    rng = random.Random(2)
    marks = [*"abzAZ'stred 09\t\n\x1f\u00a0éßİΣς\u0301ﬁ½漢か👍<|>.!-ÅK\x00", "<|startoftext|>", "the", "'ll"]
    texts = ODD + ["".join(rng.choices(marks, k=rng.randrange(30))) for _ in range(300)]
    rows = bpe.encode_documents(frame(spark, texts), path, keep_tokens=True).orderBy("doc_id").collect()
    for text, row in zip(texts, rows, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        decoded = whole.decode(ids, skip_special_tokens=False)
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (ids, len(ids), decoded)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encode_documents(empty, path).count() == 0


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_comparing_all_pairs(spark, words, percent):
    rng = random.Random(words)
    texts = list(ODD)
    for _ in range(25):
        base = sentence(rng, rng.choice([6, 12, 40, 150, 700])).split()
        for _ in range(rng.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(int(len(base) * rng.choice([0, 0.01, 0.03, 0.05]))):
                copy[rng.randrange(len(copy))] = sentence(rng, 1)
            texts.append(" ".join(copy))
    sets = [set(jaccard.shingle_set(t, words).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = jaccard.near_duplicates(frame(spark, texts), words, percent).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in rows] == [(len(s), g) for s, g in zip(sets, group)]


def test_one_document_of_each_group_stays(spark, empty):
    rows = [(1, "a b c", "x", 0), (1, "a b c", "x", 0), (2, "a b c", "x", 1), (3, None, "x", 2), (None, "a b c", "x", 3)]
    kept = jaccard.keep_one_per_group(spark.createDataFrame(rows, DOCS))
    assert sorted(r["words"] for r in kept.collect()) == [0, 2, 3]
    assert jaccard.keep_one_per_group(empty).count() == 0


def test_top_k_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=8).round(1).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, None), (302, [1.0, None]), (303, [float("nan")] * 8), (304, [float("inf")] * 8)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    exact = {i: np.floor(64 * np.array(v, dtype=np.float32).astype(float)).astype(int) for i, v in rows[:301]}
    want = []
    for q in range(0, 301, 20):
        best = sorted((-int(exact[q] @ v), i) for i, v in exact.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == want
    few = topk.top_k(vectors.where("vec_id < 3"), F.col("vec_id") == 0, k=5)
    assert few.count() == 2 and topk.top_k(vectors.where("vec_id < 0"), F.lit(True)).count() == 0


def test_vectors_meet_in_blocks_without_being_paired(spark, monkeypatch):
    monkeypatch.setattr(topk, "LEAST_ROWS", 20)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(5)
    exact = rng.integers(-9, 9, size=(400, 8))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(exact)], "vec_id long, vector array<bigint>")
    is_query = F.col("vec_id") % 20 == 0
    queries, rows = topk.block_pairs(vectors, is_query)
    assert (queries.count(), rows.count()) == (20 * 16, 400 * 4)  # once for each block of the other side
    got = topk.top_k(vectors, is_query, k=5).orderBy("query_id", "rank").collect()
    best = {q: sorted((-int(exact[q] @ v), i) for i, v in enumerate(exact) if i != q)[:5] for q in range(0, 400, 20)}
    assert [tuple(r) for r in got] == [(q, n, i, -s) for q in best for n, (s, i) in enumerate(best[q], 1)]


def test_quality_rules_hold_on_unseen_documents(spark, empty):
    rng = random.Random(8)
    good = [sentence(rng, rng.randint(20, 80)) + "." for _ in range(150)]
    bad = [" ".join([sentence(rng, 1)] * 40) if i % 2 else sentence(rng, 40).upper().replace(" ", "!! ") for i in range(150)]
    docs = frame(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (5000, 0), (3, None)], "doc_id long, quality int")
    rows = quality.score_quality(docs, labels).collect()
    unseen = [r for r in rows if r["held_out"] and r["doc_id"] < 300]
    assert len(unseen) > 40 and np.mean([r["predicted"] == (r["doc_id"] < 150) for r in unseen]) > 0.95
    assert len(rows) == 310 and all(0 <= r["score"] <= 1 for r in rows)
    assert quality.keep_good(docs, labels).columns == docs.columns
    assert quality.score_quality(empty, labels).count() == 0
    assert {r["score"] for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_url_rules_and_aliases(spark):
    pages = spark.createDataFrame([
        (1, "http://EXAMPLE.org/es/x?q", ""), (2, "https://a.org", ""), (3, "x://m.b.com/de/1#z", ""), (4, None, None),
        (5, "no host", ""), (6, "http://b.net/1", '<link rel="canonical" href="http://b.com/de/9">'),
        (7, "https://www.b.net/1/?utm_source=f", ""), (8, "http://c.net/", '<meta http-equiv="refresh" content="0; url=http://b.com/fr/1">'),
        (9, "http://d.net/", '<link rel=canonical href="/other">')], "page_id long, url string, html string")
    rows = url_filters.filter_urls(pages, url_filters.page_links(pages), url_filters.RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("example.org", "/es/x", "example.org/es/", "block"), ("a.org", "", None, "allow"),
        ("m.b.com", "/de/1", "com/de/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("b.net", "/1", None, "block"), ("www.b.net", "/1/", None, "block"), ("c.net", "/", None, "allow"),
        ("d.net", "/", None, "allow")]


def test_mixture_reaches_its_weights_and_repeats_exactly(spark, empty):
    docs = frame(spark, ["x" * 9] * 6000).withColumn("copy", F.lit("own"))
    weights = spark.createDataFrame([("s0", 3.0), ("s1", 1.0), (None, 1.0)], "source string, weight double")
    rates = mixing.source_rates(docs, weights)
    mixed = mixing.poisson_mix(docs, rates)
    share = {r["source"]: r["count"] / 6000 for r in mixed.groupBy("source").count().collect()}
    assert share.keys() == {"s0", "s1", None}
    assert all(abs(share[s] - w) < 0.04 for s, w in (("s0", 0.6), ("s1", 0.2), (None, 0.2)))
    assert mixed.columns == docs.columns
    again = mixing.poisson_mix(docs.repartition(5), rates)
    assert again.exceptAll(mixed).count() == mixed.exceptAll(again).count() == 0
    assert mixing.poisson_mix(empty, mixing.source_rates(empty)).count() == 0


def test_mixture_is_the_same_for_broadcast_and_shuffled_sources(spark, monkeypatch):
    docs = frame(spark, [f"text {i}" for i in range(60)])
    both = []
    for parts in (1000, 3):
        monkeypatch.setattr(mixing, "LARGE_PARTS", parts)
        both.append(sorted(mixing.poisson_mix(docs, mixing.source_rates(docs)).collect(), key=str))
    assert both[0] == both[1] and {r["source"] for r in both[0]} == {"s0", "s1", "s2", None}


def test_likelihood_base_is_exact_and_the_network_beats_it(spark, empty):
    rng = random.Random(6)
    other = str.maketrans("aeiou", "öüäyj")
    texts = [sentence(rng, 60) if i % 2 else sentence(rng, 60).translate(other) for i in range(400)] + ODD
    rows = {r["doc_id"]: r for r in language_model.score_documents(frame(spark, texts)).collect()}
    import re
    import zlib
    from collections import Counter
    split = [[*re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    seen = Counter(w for i, t in enumerate(split) if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    total = seen.total()
    for i, t in enumerate(split):
        want = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert rows[i]["base_score"] == pytest.approx(want)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(t), sum(seen[w] > 0 for w in t), total)
    unseen = [r for r in rows.values() if r["held_out"] and r["doc_id"] < 400]
    assert sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen)
    assert language_model.score_documents(empty).count() == 0


def test_network_learns_from_every_document_not_held_out(spark, monkeypatch):
    read, train = [], language_model.train_network
    monkeypatch.setattr(language_model, "train_network", lambda texts, *a: read.append(texts) or train(texts, *a))
    rows = language_model.score_documents(frame(spark, [f"text {i}" for i in range(60)])).collect()
    assert {r["doc_id"] for r in read[0].collect()} == {r["doc_id"] for r in rows if not r["held_out"]}


def test_repeated_passages_are_found_and_cut(spark, empty):
    rng = random.Random(3)
    shared = sentence(rng, 70).split()
    fuzzy = [w if i not in (20, 45) else "changed" for i, w in enumerate(shared)]
    short = sentence(rng, 30)
    body = [sentence(rng, 100) for _ in range(6)]
    texts = [body[0] + " " + " ".join(shared), " ".join(fuzzy) + " " + body[1], body[2] + " " + short,
             body[3] + " " + short, body[4] + "\n" + " ".join(shared) + "\n" + body[5], *ODD]
    docs = frame(spark, texts)
    found = {(r["doc_id"], r["start_word"], r["end_word"], r["first_doc_id"], r["first_start_word"])
             for r in passages.repeated_passages(docs).collect()}
    assert found == {(1, 0, 70, 0, 100), (4, 100, 170, 0, 100)}
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeats(docs).collect()}
    assert left[1] == body[1] and left[4] == f"{body[4]}\n{body[5]}"
    assert all(left[i] == t for i, t in enumerate(texts) if i not in (1, 4))
    assert passages.remove_repeats(empty).count() == 0


def test_unchanged_passage_of_a_much_changed_copy_is_found(spark):
    rng = random.Random(11)
    words = sentence(rng, 1500).split()
    changed = [w if 700 <= i < 780 or rng.random() < 0.9 else f"{w} {w}x {i}" if i % 2 else "" for i, w in enumerate(words)]
    changed[200:600] = sentence(rng, 400).split()
    changed = " ".join(changed).split()
    kept = next(i for i in range(len(changed)) if changed[i:i + 80] == words[700:780])
    found = passages.repeated_passages(frame(spark, [" ".join(words), " ".join(changed)])).collect()
    assert any(r["start_word"] <= kept and kept + 80 <= r["end_word"] for r in found)
    assert not any(r["start_word"] < 550 and r["end_word"] > 250 for r in found)


def test_passage_that_repeats_one_line_is_found(spark):
    rng = random.Random(12)
    line = (sentence(rng, 7) + "\n") * 12
    found = passages.repeated_passages(frame(spark, [f"{sentence(rng, 90)} {line} {sentence(rng, 70)}" for _ in range(2)]))
    assert [(r["start_word"], r["end_word"], r["first_start_word"]) for r in found.collect()] == [(90, 174, 90)]


def test_passage_whose_parts_occur_earlier_elsewhere_is_found(spark):
    rng = random.Random(13)
    lines = [sentence(rng, 40) for _ in range(6)]
    texts = [f"{sentence(rng, 60)} {line} {sentence(rng, 60)}" for line in lines]
    for a, b in zip(lines[::2], lines[1::2]):
        texts += [f"{sentence(rng, 30)} {a} {b} {sentence(rng, 30)}" for _ in range(2)]
    found = {(r["doc_id"], r["start_word"], r["end_word"], r["first_doc_id"])
             for r in passages.repeated_passages(frame(spark, texts)).collect()}
    assert found == {(i, 30, 110, i - 1) for i in (7, 9, 11)}


@pytest.mark.parametrize("every", [8, 10, 20])
def test_copies_with_regularly_changed_words_are_found(spark, every):
    rng = random.Random(every)
    firsts = [sentence(rng, 120).split() for _ in range(40)]
    copies = [[f"changed{i}" if i % every == 3 else w for i, w in enumerate(t)] for t in firsts]  # made up for the test
    texts = [" ".join(t) for t in firsts] + [f"{sentence(rng, 50)} {' '.join(t)} {sentence(rng, 50)}" for t in copies]
    found = {(r["doc_id"], r["first_doc_id"]) for r in passages.repeated_passages(frame(spark, texts)).collect()
             if r["start_word"] < 60 and r["end_word"] > 160}
    assert found == {(i + 40, i) for i in range(40)}


def test_fingerprints_follow_the_edited_text(spark, empty):
    rng = random.Random(9)
    texts = [sentence(rng, 80) for _ in range(20)] + ODD
    rows = fingerprints.fingerprint_documents(frame(spark, texts).repartition(7)).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    for i, (text, row) in enumerate(zip(plain, rows, strict=True)):
        half = len(text) // 2
        edited = text[:len(text) - half] + plain[(i + 1) % len(plain)][:half]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert all(r["near_edited"] > 0.15 > r["near_next"] for r in rows[:19])
    same = {t: {r["fingerprint"] for r, p in zip(rows, plain) if p == t} for t in plain}
    assert all(len(f) == 1 for f in same.values())
    assert fingerprints.fingerprint_documents(empty).count() == 0


def test_anchors_equal_a_plain_search(spark):
    rng = random.Random(15)
    texts = [sentence(rng, n) for n in (1, 2, 3, 4, 5, 60, 300)] + ["a a a a a a a", "", None]
    rows = fingerprints.fingerprint_documents(frame(spark, [*texts, *texts], 0)).orderBy("doc_id").collect()
    signed = lambda data, seed: int.from_bytes(xxhash.xxh64(data, seed=seed % 2**64).digest(), "big", signed=True)

    def joined(hashes):
        total = 42
        for h in hashes:
            total = signed(h.to_bytes(8, "little", signed=True), total)
        return total

    for text, row in zip([*texts, *texts], rows):
        words = [signed(w.encode(), 42) for w in (text or "").split()]
        runs = [(i, words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        want = [(i, joined(r)) for i, r in runs if len(r) < 4 or min(r[0], r[-1]) <= min(r[1:-1])]
        assert [tuple(a) for a in row["anchors"]] == want
        assert row["fingerprint"] == " ".join(str(h) for _, h in want)
        one, two = set(row["fingerprint"].split()), set(row["edited_fingerprint"].split())
        assert row["near_edited"] == (len(one & two) / len(one | two) if one | two else 1)


def test_long_texts_keep_all_anchors_and_one_changed_word_shows(spark):
    rng = random.Random(14)
    words = sentence(rng, 3000).split()
    changed = [*words[:1500], "changed", *words[1501:]]
    a, b = fingerprints.fingerprint_documents(frame(spark, [" ".join(words), " ".join(changed)])).orderBy("doc_id").collect()
    assert a["fingerprint"] != b["fingerprint"]
    places = [x["at"] for x in a["anchors"]]
    assert places[0] < 3 and places[-1] > 2990 and max(np.diff(places)) <= 3
    one, two = ({x["hash"] for x in r["anchors"]} for r in (a, b))
    assert a["near_next"] == len(one & two) / len(one | two) < 1


def test_neighbours_cross_the_borders_of_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 10)
    ids = [None, *range(0, 900, 9)]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(5)
    got = {r["text"]: r["next_text"] for r in fingerprints.with_next(docs, ["text"]).collect()}
    assert got == {str(a): str(b) for a, b in zip(ids, ids[1:] + ids[:1])}
