import random

from sparkprep.llm.repeated_passages import shortened_texts


def left_by_definition(docs, window=50):
    """Words left of each document, comparing every window with all earlier documents."""
    words = {i: (t or "").encode().split() for i, t in docs}
    runs = {i: [tuple(w[k:k + window]) for k in range(len(w) - window + 1)] for i, w in words.items()}
    seen, out = set(), {}
    for i in sorted(words):
        gone = {k + j for k, r in enumerate(runs[i]) if r in seen for j in range(window)}
        out[i] = b" ".join(w for k, w in enumerate(words[i]) if k not in gone).decode()
        seen |= set(runs[i])
    return words, out


def test_matches_definition(spark):
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + rng.choice("klmnopqrst") + rng.choice("xyzé")
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 66, 120, 300)]
    docs = []
    for i in range(150):
        text = [word() for _ in range(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            cut = rng.randrange(0, max(1, len(p) - 49))
            text += p[cut:] + [word() for _ in range(rng.randrange(30))]
        docs.append((i, " ".join(text)))
    docs += [(200 + i, docs[i][1]) for i in range(20)]
    docs += [(300, None), (301, ""), (302, "same " * 400), (303, "same " * 60), (304, "same " * 49), (305, docs[3][1] + " ")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, at int").repartition(7)
    words, left = left_by_definition(docs)
    found = {r.doc_id: r for r in shortened_texts(table.union(table.limit(20))).collect()}
    assert set(found) == {i for i in words if len(left[i].encode().split()) < len(words[i])}
    for i, r in found.items():
        assert (r.n_words, r.n_removed, r.kept_text) == (len(words[i]), len(words[i]) - len(left[i].encode().split()), left[i])


def test_missing_ids_and_empty_table(spark):
    table = spark.createDataFrame([(None, "a b " * 100), (1, "a b " * 100)], "doc_id long, text string")
    assert shortened_texts(table).where("doc_id is null").count() == 0
    assert shortened_texts(table.limit(0)).count() == 0
