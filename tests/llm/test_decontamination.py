import random

from sparkprep.llm.decontamination import contaminated_documents, without_contaminated


def brute_cover(item, doc, seed):
    """Words of item covered by greedy tiles, trying every pair of positions for the longest run."""
    free_i, free_j, covered = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                k = 0
                while (i + k < len(item) and j + k < len(doc) and item[i + k] == doc[j + k]
                       and free_i[i + k] and free_j[j + k]):
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best[0], -best[1], -best[2]
        if k < seed:
            return covered
        covered += k
        free_i[i:i + k], free_j[j:j + k] = [False] * k, [False] * k


def made_up_tables():
    """Items, and documents with whole, reordered, partial and repeated passages of them, made up for the test."""
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijkl") + rng.choice("xyz")
    items = [[word() for _ in range(n)] for n in (4, 14, 20, 20, 30, 40)]
    docs = []
    for n in range(60):
        item = items[rng.randrange(len(items))]
        cut = rng.randrange(len(item))
        part = [item, item[cut:] + item[:cut], item[:cut], item[cut:], item + item][n % 5]
        docs.append([word() for _ in range(rng.randrange(20))] + part + [word() for _ in range(rng.randrange(20))])
    return items, docs


def test_coverage_matches_brute_force(spark, monkeypatch):
    items, docs = made_up_tables()
    table = [(n, " ".join(d)) for n, d in enumerate(docs)] + [(97, None), (98, ""), (99, "ax " * 3000)]
    texts = [(n, " ".join(i).upper().replace(" ", ", ")) for n, i in enumerate(items)] + [(50, None), (51, "")]
    d = spark.createDataFrame([(i, t, "x") for i, t in table], "doc_id long, text string, item_id string")
    b = spark.createDataFrame(texts, "item_id long, text string")
    expected = {(n, m, brute_cover(i, x, 5)) for n, x in enumerate(docs) for m, i in enumerate(items)}
    expected = {(n, m, c) for n, m, c in expected if c and c >= 0.75 * len(items[m])}
    for together in (50, 10**6):
        monkeypatch.setattr("sparkprep.llm.decontamination.SEEDS_TOGETHER", together)
        found = contaminated_documents(d, b).collect()
        assert {(r.doc_id, r.item_id, r.covered_words) for r in found} == expected and len(found) == len(expected)
    clean = without_contaminated(d, b)
    assert clean.columns == d.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, _ in table} - {n for n, _, _ in expected}


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b c d e f g"), (None, "a b c d e f")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert contaminated_documents(d.limit(0), b).count() == 0
    assert contaminated_documents(d, b.limit(0)).count() == 0
    assert without_contaminated(d, b.limit(0)).count() == 2
    assert [r.doc_id for r in without_contaminated(d, b).collect()] == [None]


def test_repeated_words_and_rows(spark):
    """Texts of one word over and over, made up for the test."""
    docs = [(1, "go " * 50_000), (2, "stay " + "go " * 300 + "home"), (3, "go " * 20), (4, "stay go go go go go home"), (4, "stay go go go go go home")]
    items = [(1, "go " * 120), (2, "stay " + "go " * 30), (3, "go " * 30 + "home"), (4, "go go go go go stop " * 4)]
    found = contaminated_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    split = lambda rows: [(i, t.split()) for i, t in rows]
    short = [(i, w[:400]) for i, w in split(docs)]
    expected = [(i, j, c) for i, d in short for j, x in split(items) if (c := brute_cover(x, d, 5)) >= 0.75 * len(x)]
    assert sorted((r.doc_id, r.item_id, r.covered_words) for r in found.collect()) == sorted(expected)
