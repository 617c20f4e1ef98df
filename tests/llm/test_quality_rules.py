import random
from collections import Counter

from sparkprep.llm.quality_rules import judged, text_statistics


def plain_statistics(text):
    words = (text or "").encode().split()
    runs = list(zip(words, words[1:], words[2:]))
    times = Counter(runs)
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len({i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}))


def test_statistics_match_plain_counts(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("aab  \n\té#$x\x0b\x0c\r\x1f ") for _ in range(rng.randrange(200))) for _ in range(200)]
    texts += [None, "", " \n ", "a b c", "a a a", "a a a a", "a b c a b c", "x\nx\n x\n\n\n", "w " * 20000]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, words string")
    found = text_statistics(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found] == list(map(plain_statistics, texts))


def test_learns_a_planted_rule(spark):
    """Made-up documents whose quality depends on digits: held-out rows follow the learned list."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for i in range(900):
        bad = i % 3 == 0
        rows.append((i, " ".join(word() + (str(rng.randrange(10**6)) if bad and rng.random() < 0.5 else "") for _ in range(80)), int(not bad)))
    rows += [(1000, "short text", 1), (1001, None, None), (1002, "all the same " * 50, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    found = {r.doc_id: r for r in judged(docs.drop("quality"), docs.where("doc_id % 2 = 0").select("doc_id", "quality")).collect()}
    assert len(found) == len(rows)
    assert all(found[i].kept == bool(q) for i, _, q in rows[:900])
    assert all(found[i].base_failed and not found[i].kept for i in (1000, 1001, 1002))


def test_without_labels_only_base_rules_reject(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60)))), (2, "few words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.doc_id: r.kept for r in judged(docs, labels).collect()} == {1: True, 2: False}
    assert judged(docs.limit(0), labels).count() == 0
