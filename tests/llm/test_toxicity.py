import random

import numpy as np
import pytest

from sparkprep.llm.toxicity import label_model, pattern_votes, toxicity_scores, without_toxic


def test_label_model_sees_through_wrong_labels():
    """Votes are drawn for the test: independent voters, and one voter repeated five times."""
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.2
    vote = lambda on, off: np.where(truth, rng.random(4000) < on, rng.random(4000) < off)
    poor = vote(0.5, 0.2)
    votes = np.column_stack([vote(0.7, 0.02) for _ in range(6)] + [poor] * 5)
    labels = np.where(rng.random(4000) < 0.1, ~truth, truth)
    belief = label_model(votes, labels)
    assert ((belief > 0.5) == truth).mean() > 0.97 > (labels == truth).mean()


@pytest.mark.parametrize("text, votes", [
    ("You are all idiots", [False, True, False]), ("u moron!!!", [True, True, False]), ("you're a fool", [False, True, False]),
    ("menu fool", [False] * 3), ("ask you, fool", [False] * 3), ("what the #$%& is it!!", [False, False, True]), (None, [False] * 3)])
def test_patterns(text, votes):
    """Sentences made up for the test."""
    assert pattern_votes(text) == votes


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up words, some of which only occur in texts labelled toxic."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    bad = ["zq" + word() for _ in range(12)]
    rows = [(i, " ".join([word() for _ in range(60)] + rng.sample(bad, 3) * (i % 4 == 0)), int(i % 4 == 0)) for i in range(1200)]
    return spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id long, text string, score double"), spark.createDataFrame(
        [(i, y) for i, _, y in rows], "doc_id long, toxic int")


def test_held_out_texts(tables):
    docs, labels = tables
    found = {r.doc_id: r.predicted for r in toxicity_scores(docs, labels.where("doc_id % 3 <> 1")).collect()}
    wrong = [i for i, p in found.items() if i % 3 == 1 and p != (i % 4 == 0)]
    assert len(found) == 1200 and len(wrong) <= 4


def test_odd_rows_and_missing_labels(spark, tables):
    odd = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (3, "you idiot", 0.0), (4, "fine " * 20000, 0.0), (None, "a moron", 0.0)],
                                tables[0].schema)
    for labels in (tables[1].limit(0), tables[1].selectExpr("doc_id", "cast(null as int) toxic")):
        found = {r.doc_id: (r.score, r.predicted) for r in toxicity_scores(odd, labels).collect()}
        assert found[1] == found[2] and [found[i][1] for i in (1, 3, 4)] == [0, 1, 0]
        assert {r.doc_id for r in without_toxic(odd, labels).collect()} == {1, 2, 4, None}
    assert toxicity_scores(odd.limit(0), tables[1]).count() == 0
