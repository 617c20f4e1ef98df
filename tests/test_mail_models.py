"""Similar mails against all pairs, and spam scores against plain naive Bayes."""

import re
from collections import Counter

import numpy as np
import pytest

from sparkprep.operators.similar_texts import similar_texts
from sparkprep.plans import mail


def alike(a, b):
    return sum((a & b).values()) / sum((a | b).values())


def by_hand(rows, threshold=0.8):
    messages, copies = {}, Counter()
    for i, body in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"\w{2,}", (body or "").lower())
        if words:
            bag = frozenset(Counter(words).items())
            messages.setdefault(bag, i)
            copies[messages[bag]] += 1
    bags = sorted((i, Counter(dict(bag))) for bag, i in messages.items())
    return {(i, j): (copies[i], copies[j], alike(a, b)) for n, (i, a) in enumerate(bags) for j, b in bags[n + 1:]
            if min(sum(a.values()), sum(b.values())) >= threshold * max(sum(a.values()), sum(b.values())) and alike(a, b) >= threshold}


def test_similar_mails_are_found(spark, data_root):
    folder = f"{data_root}/sf0.01"
    bodies = spark.read.parquet(f"{folder}/mail_bodies.parquet").collect()
    found = {(r.mail_a, r.mail_b): (r.copies_a, r.copies_b, r.similarity) for r in mail.mail_near_duplicates_minhash(spark, folder).collect()}
    expected = by_hand([(r.mail_id, r.body) for r in bodies])
    assert len(expected) > 10 and all(expected[k] == v for k, v in found.items())
    assert len(found) >= 0.95 * len(expected)


def test_recall_over_many_versions_and_odd_texts(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        words = [f"w{w}" for w in rng.integers(0, 80, 60)]
        for n in range(8):
            changed = [w if rng.random() > 0.05 else f"x{rng.integers(99)}" for w in words]
            rows.append((8 * i + n, " ".join(changed)))
    rows += [(1000, None), (1001, ""), (1002, "a !"), (1003, "One two"), (1004, "two, ONE!"), (1005, "two two one"), (1006, "word " * 30_000),
             (1007, "word " * 29_000)]
    pairs, copies = similar_texts(spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, copies int"), "id", "text")
    found = {(r.a, r.b): (r.copies_a, r.copies_b, r.similarity) for r in pairs.collect()}
    expected = by_hand(rows)
    assert all(expected[k] == v for k, v in found.items()) and len(expected) > 500
    assert len(found) >= 0.97 * len(expected) and (1006, 1007) in found
    assert {r.id: r.message for r in copies.where("id >= 1000").collect()} == {1003: 1003, 1004: 1003, 1005: 1005, 1006: 1006, 1007: 1007}


def odds_by_hand(x, y, x_new):
    """Log odds of label 1 by multinomial naive Bayes with add-one smoothing."""
    shares = [np.log((x[y == c].sum(axis=0) + 1) / (x[y == c].sum() + x.shape[1])) for c in (0, 1)]
    return x_new @ (shares[1] - shares[0]) + np.log((y == 1).sum() / (y == 0).sum())


def area_under_roc(score, y):
    order = np.argsort(score, kind="stable")
    _, group, size = np.unique(score[order], return_inverse=True, return_counts=True)
    ranks = np.empty(len(y))
    ranks[order] = (np.cumsum(size) - (size - 1) / 2)[group]
    ones = y == 1
    return (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())


def test_scores_come_from_all_other_mails(spark, scratch):
    rng = np.random.default_rng(2)
    y = rng.integers(0, 2, 40)
    x = rng.poisson(np.where(y[:, None] == 1, [1, 3, 0.2, 1], [2, 1, 1, 1]))
    x[5] = 0
    rows = [(f"m{i}", *map(int, r), int(c)) for i, (r, c) in enumerate(zip(x, y))]
    rows += [("odd", 1, 1, 1, 1, 2), ("twice", 1, 1, 1, 1, 0), ("twice", 1, 1, 1, 1, 1), rows[3]]

    def scores(name, rows):
        spark.createDataFrame(rows, "email_no string, text long, b long, count long, label long, prediction int").write.parquet(
            f"{scratch}/{name}/mail_word_matrix.parquet")
        return {r.email_no: r for r in mail.mail_spam_scores(spark, f"{scratch}/{name}").collect()}

    found = scores("all", rows)
    assert len(found) == 40
    for i in range(40):
        others = np.arange(40) != i
        odds = odds_by_hand(x[others], y[others], x[i])
        assert found[f"m{i}"].spam_score == pytest.approx(0.5 + 0.5 * odds / (1 + abs(odds)), abs=1e-8)
        assert found[f"m{i}"].predicted == int(odds >= 0)
    turned = [(*r[:-1], 1 - r[-1]) if r[0] == "m3" else r for r in rows]
    assert scores("turned", turned)["m3"].spam_score == found["m3"].spam_score
    few = scores("few", [r for r in rows if r[-1] == 0][:9] + [r for r in rows if r[-1] == 1][:1])
    assert len(few) == 10 and all(r.spam_score is None and r.predicted is None for r in few.values())


def test_scores_rank_as_well_as_cross_validation(spark, data_root):
    folder = f"{data_root}/sf0.1"
    wide = spark.read.parquet(f"{folder}/mail_word_matrix.parquet").toPandas().drop_duplicates().set_index("email_no")
    found = mail.mail_spam_scores(spark, folder).toPandas().set_index("email_no")
    wide = wide.loc[found.index]
    y, x = wide.pop("prediction").to_numpy(), wide.fillna(0).to_numpy(float)
    fold, plain = np.arange(len(y)) % 5, np.empty(len(y))
    for f in range(5):
        plain[fold == f] = odds_by_hand(x[fold != f], y[fold != f], x[fold == f])
    assert area_under_roc(found.spam_score.to_numpy(), y) >= area_under_roc(plain, y) - 0.005


def test_search_scores_few_documents_and_misses_none(spark, scratch):
    from sparkprep.operators import text
    rng = np.random.default_rng(8)
    topics = rng.dirichlet(np.full(200, 0.05), 30)
    rows, queries = [], []
    for n in range(2040):
        counts = rng.multinomial(40, topics[n % 30]) if n % 17 else rng.multinomial(40, topics[0])
        weights = counts / np.linalg.norm(counts)
        part = queries if n >= 2000 else rows
        part += [(f"d{n:04}", f"t{t}", float(weights[t])) for t in np.flatnonzero(weights)]
    rows += [("copy1", t, w) for d, t, w in rows if d == "d0005"] + [("copy2", t, w) for d, t, w in rows if d == "d0005"]
    queries += [("few", "t0", 1.0), ("none", "unknown", 1.0)]
    schema = "doc string, term string, weight double"
    text.write_search_index(spark.createDataFrame(rows, schema), "doc", f"{scratch}/index")
    report = {}
    found = text.cosine_search(spark.createDataFrame(queries, schema.replace("doc", "query")), f"{scratch}/index", "query", "doc", 5,
                               scored=report).collect()
    terms = {}
    for d, t, w in rows:
        terms.setdefault(t, []).append((d, w))
    expected, pairs = set(), 0
    for q in {q for q, _, _ in queries}:
        scores = Counter()
        for own, t, w in queries:
            if own == q:
                for d, v in terms.get(t, []):
                    scores[d] += w * v
        pairs += len(scores)
        expected |= {(q, n, d) for n, (d, _) in enumerate(sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:5], 1)}
    assert {(r.query, r["rank"], r.doc) for r in found} == expected
    assert report["pairs"] < pairs / 2
