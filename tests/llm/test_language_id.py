"""Language of made-up pages in two made-up languages."""

import math
import random
import time
from collections import Counter

import pytest

from boxstar.llm.language_id import HIDDEN, SMOOTHING, TRIPLE_WEIGHT, identify_languages, learn_languages, triples


def test_evidence_is_fused(spark):
    rng = random.Random(1)
    write = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "lo", "mi"], ["sch", "ür", "eng"]
    docs = spark.createDataFrame([(write(p, 80), lang) for p, lang in ((one, "aa"), (two, "bb")) for _ in range(20)] + [(None, "aa"), ("x", None)],
                                 "text string, lang string")
    pages = [(i, f"http://{'a' if i % 2 else 'b'}.org/{i}", f"<html lang='{'aa' if i % 2 else 'bb'}'><p>{write(one if i % 2 else two, 40)}</p>")
             for i in range(40)]
    odd = [(100, "http://a.org/", ""), (101, "http://b.org/", None), (102, None, None)]
    frame = spark.createDataFrame(pages + odd, "page_id long, url string, html string")
    got = {r["page_id"]: r["lang"] for r in identify_languages(frame, docs).collect()}
    assert all(got[i] == ("aa" if i % 2 else "bb") for i in range(40))
    assert len(got) == 43 and got[100] == "aa"
    assert identify_languages(frame.limit(0), docs).count() == 0
    assert {r["lang"] for r in identify_languages(frame, docs.limit(0)).collect()} == {None}


def test_posterior_equals_a_plain_version(spark):
    rng = random.Random(5)
    write = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "lo", "mi", "ta"], ["ka", "lo", "schu", "ta"]
    docs = spark.createDataFrame([(write(p, 60), lang) for p, lang in ((one, "aa"), (two, "bb")) for _ in range(15)], "text string, lang string")
    pages = [(i % 50, f"http://{rng.choice('abc')}.{rng.choice(['org', 'net'])}/",
              f"<html lang={rng.choice(['aa', 'bb', 'cc'])}>{write(rng.choice([one, two]), rng.choice([0, 1, 3]))}", "x") for i in range(60)]
    langs, chances = learn_languages(docs)
    logs = [TRIPLE_WEIGHT * (chances @ triples(HIDDEN.sub(" ", html))) for _, _, html, _ in pages]
    guess = [int(x.argmax()) for x in logs]
    groups = [{"host": u.split("/")[2], "suffix": u.split("/")[2].split(".")[-1], "declared": h.split("=")[1][:2]} for _, u, h, _ in pages]
    share = [(guess.count(i) + 1) / (len(pages) + 2) for i in range(2)]

    def smoothed(page, kind, lang, wider):
        others = [guess[j] for j in range(len(pages)) if j != page and groups[j][kind] == groups[page][kind]]
        return (others.count(lang) + SMOOTHING * wider) / (len(others) + SMOOTHING)

    want = Counter()
    for i, page in enumerate(pages):
        post = [logs[i][k] + math.log(smoothed(i, "host", k, smoothed(i, "suffix", k, share[k])))
                + math.log(smoothed(i, "declared", k, share[k]) / share[k]) for k in range(2)]
        want[page[0], langs[int(post[1] > post[0])], round(1 / sum(math.exp(p - max(post)) for p in post), 6)] += 1
    rows = identify_languages(spark.createDataFrame(pages, "page_id long, url string, html string, lang string"), docs).collect()
    assert Counter((r["page_id"], r["lang"], round(r["confidence"], 6)) for r in rows) == want


@pytest.mark.parametrize("part", ["<script ", "<!-- ", "<", "<style></style", "<a href="])
def test_broken_markup_takes_time_in_proportion_to_its_length(part):
    start = time.process_time()
    HIDDEN.sub(" ", part * (10_000_000 // len(part)))
    assert time.process_time() - start < 20
