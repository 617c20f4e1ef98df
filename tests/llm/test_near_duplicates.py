import itertools
import random

from pyspark.sql import functions as F

from sparkprep.llm.components import connected_components
from sparkprep.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    n = min(5, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def groups(texts):
    """Smallest reachable id of each text, by comparing every pair."""
    sets = {i: shingles(t) for i, t in texts}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            root[y] = x
    return {i: (len(sets[i]), top(i)) for i in sets}


def made_up_texts():
    """Copies, edited copies, chains of edits, a shared passage and odd rows, made up for the test."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(60)]
    texts = []
    for _ in range(12):
        text = [word() for _ in range(rng.choice((6, 30, 90, 300)))]
        for _ in range(rng.choice((1, 2, 12))):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(max(1, len(text) // 60)):
                text[rng.randrange(len(text))] = word()
    texts += [" ".join(passage + [word() for _ in range(40)]) for _ in range(40)]
    texts += ["", None, " \t ", "one", "ONE", "a b c d", "a b c d", "É b c d e", "é b c d e", "x " * 5000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts], "doc_id long, text string, n_shingles int, value string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == groups(texts)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, c) in found.items() if i == c}


def test_repeated_rows_missing_ids_and_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (None, "other words"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, 1, True), (1, 1, True), (None, 1, False), (None, None, True), (2, 2, True)], key=str)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links.union(links).union(spark.sql("select 5L, null").union(spark.sql("select 900L, 900L"))))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(1, 201)}
