import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sparkprep.llm.mixing import copies, mixed, source_targets
from sparkprep.llm.sharding import sharded


def plain_targets(sizes, weights=(5, 2, 1)):
    """Shares by weight, with what exceeds twice a source's size dealt out again until none does."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    capped, total = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        rest = total - sum(capped.values())
        shares = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if shares[s] > 2 * sizes[s]]
        if not over:
            return capped | shares
        capped |= {s: 2 * sizes[s] for s in over}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = [(i, "w " * int(rng.paretovariate(1.2) * 20), rng.choice(["a", "B", "é", "c", None] + ["hot"] * 5), "x")
            for i in range(3000)]
    rows += [(3000 + i, t, "a", "x") for i, t in enumerate([None, "", " \t", "same", "same"])] + [(None, "same", "z", "x")] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(5).cache()


def test_targets_match_plain_reshares(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 5, None: 400, "é": 70}, {"a": 5}, {"a": 100, "b": 100, "c": 100, "d": 0}):
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        found = {r.source: r.target for r in source_targets(table).collect()}
        assert found == pytest.approx(plain_targets(sizes))


def test_mix_meets_targets(docs):
    found = copies(docs).select("document.*", "size", "target", "copies").toDF(
        "doc_id", "text", "source", "extra", "words", "target", "copies").collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in found:
        assert r.words == len((r.text or "").encode().split()) and 0 <= r.copies <= 2
        sizes[r.source] += r.words
        taken[r.source] += r.words * r.copies
        target[r.source] = r.target
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= max(2, 0.01 * target[s]) for s in target)
    rows = mixed(docs)
    assert rows.columns == docs.columns and rows.count() == sum(r.copies for r in found)


def test_one_long_document_does_not_miss_the_target(spark):
    docs = spark.createDataFrame([(i, "w " * (50_000 if i == 0 else 50), "a") for i in range(1001)], "doc_id long, text string, source string")
    target, taken = copies(docs).agg(F.max("target"), F.sum(F.col("size") * F.col("copies"))).first()
    assert target == 150_000 and abs(taken - target) <= 50


def test_prior_rates_tilt_the_mix(docs):
    weighed = docs.withColumn("liking", F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0))
    rates = copies(weighed, prior="liking").where("document.source = 'hot'").groupBy("document.liking").agg(F.max("rate"))
    rates = dict(map(tuple, rates.collect()))
    assert rates[3.0] == pytest.approx(min(2, 3 * rates[1.0]))


def test_shards_are_level_and_gapless(docs):
    found = sharded(docs).collect()
    assert Counter(r.document for r in found) == Counter(docs.collect())
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        assert r.size == len((r.document.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(slots) == list(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in found)


def test_shards_of_copies_and_single_rows(spark):
    same = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("the same text").alias("text"))
    rows = {r[0]: r[1] for r in sharded(same).groupBy("shard").count().collect()}
    assert len(rows) == 8 and max(rows.values()) - min(rows.values()) <= 1
    assert [(r.shard, r.slot) for r in sharded(same.limit(1)).collect()] == [(0, 0)]


def test_empty_tables(docs):
    assert mixed(docs.limit(0)).count() == 0 and sharded(docs.limit(0)).count() == 0
