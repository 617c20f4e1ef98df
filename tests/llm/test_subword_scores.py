import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkprep.llm.subword_scores import Pieces, _piece_hash, expected_pieces, text_scores, word_logs


def made_up_pieces():
    chances = {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.1, "ab": 0.15, "▁ab": 0.05, "ba": 0.1, "é": 0.1}
    hashes = np.array([_piece_hash(p) for p in chances], np.uint64)
    order = np.argsort(hashes)
    return chances, order, Pieces(hashes[order], np.log(np.array(list(chances.values())))[order], math.log(0.05), math.log(0.05 / 256))


def segmentations(word, chances):
    """Every way to cut a word, with its probability."""
    if not word:
        yield (), 1.0
    for n in range(1, len(word) + 1):
        p = chances.get(word[:n], (0.05 / 256) ** len(word[0].encode()) if n == 1 else 0)
        if p:
            for rest, q in segmentations(word[n:], chances):
                yield (word[:n], *rest), p * q


def test_words_sum_all_segmentations():
    chances, order, pieces = made_up_pieces()
    words = ["a", "ab", "abab", "baé", "xé", "bbbba", "a" * 12, "b"]
    every = [list(segmentations("▁" + w, chances)) for w in words]
    totals = np.array([sum(p for _, p in x) for x in every])
    assert word_logs(words, pieces) == pytest.approx(np.log(totals))
    times = np.arange(1.0, len(words) + 1)
    counts = Counter()
    for x, total, n in zip(every, totals, times):
        for cut, p in x:
            for piece in cut:
                counts[piece] += n * p / total
    found, chars = expected_pieces(words, times, pieces)
    assert found == pytest.approx(np.array([counts[p] for p in chances])[order])
    assert chars == pytest.approx(counts["x"])


def test_very_long_words_stay_finite():
    assert np.isfinite(word_logs(["q" * 20000], made_up_pieces()[2])).all()


def test_word_model_matches_plain_counts(spark, monkeypatch):
    monkeypatch.setattr("sparkprep.llm.subword_scores.FREQUENT_WORDS", 3)
    texts = ["the cat sat on the mat", "The dog sat", None, "", "a new bird sang the song the cat knew", "the end " * 50]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    words = [(t or "").lower().encode().split() + [None] for t in texts]
    for learn in ((0, 1, 2), ()):
        counts = Counter(w for i in learn for w in words[i])
        total = sum(counts.values())
        found = {r.document.doc_id: r for r in text_scores(docs, F.col("doc_id").isin(*learn), path).collect()}
        for i, own in enumerate(words):
            r = found[i]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own))
            assert r.score < 0
    assert text_scores(docs.limit(0), F.lit(True), path).count() == 0


def test_every_recurring_word_is_learned_whatever_tasks_hold(spark, monkeypatch):
    texts = ["zqxvk wug the the", "wug the zqxvk blick", "zqxvk", "zqxkv", "wug", "blick"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = []
    for held in (100, 1, 0):
        monkeypatch.setattr("sparkprep.llm.subword_scores.FREQUENT_WORDS", held)
        found.append({r.document.doc_id: r.score for r in text_scores(docs, F.col("doc_id") < 2, path).collect()})
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])
    assert all(x[2] > x[3] + 2 for x in found)
