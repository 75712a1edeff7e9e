"""The whole pipeline on made-up documents: each stage's decision takes effect."""

import random
from collections import Counter

import corpus_pipeline
from tests.llm.test_corpus_operators import sentence

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect_one_after_the_other(spark, scratch):
    rng = random.Random(21)
    good = lambda: ". ".join(sentence(rng, 12).capitalize() for _ in range(12)) + "."
    junk = lambda: " ".join(rng.choices(["$$$", "!!!", "###", "BUY", "1234567"], k=120))
    texts = [good() for _ in range(150)] + [junk() for _ in range(150)]
    labels = [(i, int(i < 150), 0) for i in range(300)]
    shared = sentence(rng, 90)
    texts += [good(), "", None, f"{good()} {shared} {good()}", f"{good()} {shared} {good()}", junk()]
    texts.append(texts[300])
    rows = [(i, t, "en", "web" if i % 3 else None, len(t or "")) for i, t in enumerate(texts)]
    folder = scratch("corpus")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = docs
    ids = {name: Counter(r["doc_id"] for r in kept[name].select("doc_id").collect()) for name in kept}
    assert {*range(150), 300, 303, 304} <= ids["quality"].keys() and not {*range(150, 300), 305} & ids["quality"].keys()
    assert 300 in ids["near_duplicates"] and 306 not in ids["near_duplicates"]
    cut = {r["doc_id"]: r["text"] for r in kept["repeated_passages"].collect()}
    assert shared in cut[303] and shared not in cut[304] and cut[5] == texts[5]
    assert ids["source_mixture"].keys() <= ids["repeated_passages"].keys()
    assert ids["encoding"] == ids["source_mixture"]
    assert [kept[name].columns for name, _ in corpus_pipeline.STAGES[:-1]] == [["doc_id", "text", "lang", "source", "n_chars"]] * 4
