"""The corpus pipeline over texts made up for the test."""

import random

import pytest

import corpus_pipeline
from sparkprep.llm.near_duplicates import without_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, row string"


def documents():
    """Plain texts, some of them toxic, copied, edited, leaked from the benchmark, or without an id."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("bdfglmnprst") + rng.choice("aeiou") for _ in range(3))
    plain = [" ".join(word() for _ in range(60)) for _ in range(160)]
    toxic = [" ".join(rng.choice(["idiot", "stupid", "hate", "moron", word()]) for _ in range(60)) for _ in range(60)]
    texts = plain + toxic
    rows = [(i, t) for i, t in enumerate(texts)]
    item = " ".join(word() for _ in range(40))
    rows += [(400, plain[3]), (401, plain[3] + " end"), (3, plain[3]), (None, plain[4]), (None, "alone " + " ".join(word() for _ in range(20)))]
    rows += [(402, None), (403, ""), (404, f"{word()} {item} {word()}"), (405, " ".join(w for at in (30, 10, 20, 0) for w in item.split()[at:at + 10]))]
    return [(i, t, "en", f"s{n % 3}" if n % 10 else None, len(t or ""), 7, "x") for n, (i, t) in enumerate(rows)], item


def test_one_row_of_each_group_stays(spark):
    rows, _ = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = [(r.doc_id, r.text) for r in kept.collect()]
    texts = {r[0]: r[1] for r in rows if r[0] is not None and r[0] < 300}
    assert [t for _, t in found].count(texts[3]) == 1 and (3, texts[3]) in found and (401, texts[3] + " end") not in found
    assert (4, texts[4]) in found and (None, texts[4]) not in found
    assert (402, None) in found and (403, "") in found
    # toxic texts draw on few words, yet none is a near copy
    assert len(found) == len(rows) - 4
    assert without_near_duplicates(docs.limit(0)).count() == 0


@pytest.fixture()
def folder(spark, scratch):
    rows, item = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, 1, int(160 <= i < 220)) for i in range(220)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_stages_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held = {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stage(spark, docs, folder)
        docs.write.parquet(f"{folder}/after-{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{folder}/after-{name.replace(' ', '-')}")
        held[name] = [r.doc_id for r in docs.collect()]
        if name != "sharding":
            assert docs.columns == before
    toxic, plain = set(range(160, 220)), set(range(160))
    assert len(toxic & set(held["toxicity"])) < 10 and len(plain & set(held["toxicity"])) > 150
    assert not {400, 401} & set(held["near duplicates"]) and held["near duplicates"].count(3) == 1
    assert set(held["near duplicates"]) - set(held["decontamination"]) == {404, 405}
    assert set(held["mixing"]) <= set(held["decontamination"]) and sorted(map(str, held["sharding"])) == sorted(map(str, held["mixing"]))
    assert {"size", "shard", "slot"} <= set(docs.columns)
