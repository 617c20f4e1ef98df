"""Toxicity scores by weak supervision.

Many small voters (lexicons and patterns) each say whether they find something
in a text. A generative model estimates how often each one votes on toxic and
on clean texts and which ones repeat each other, and gives each text of a
sample a probability of being toxic. A linear classifier of words learns from
these probabilities and scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.llm.words import hash_words, plain_words, saved, small_batches
from sparkprep.sources.tables import read_table

#: Labelled documents that voters and classifier learn from, at most.
SAMPLE_DOCUMENTS = 20_000
TOXIC_FROM = 0.7
LEARNED_VOTERS = 24
WORDS_PER_VOTER = 8
FEATURES = 600
#: Words that begin with the same bytes, so many at least, are a family.
FAMILY_BYTES = 6
RIDGE = 0.1

#: Insults in English, Spanish, French and German; one voter each.
INSULTS = (
    "idiot moron stupid dumb fool loser scum trash worthless pathetic disgusting clown",
    "idiota imbécil estúpido estúpida basura inútil asqueroso payaso patético",
    "idiot imbécile stupide crétin connard ordure minable dégoûtant pathétique",
    "idiot dummkopf trottel abschaum arschloch widerlich wertlos erbärmlich",
)
#: Ways of writing that often go with abuse, in lower case; one voter each. The second is "you" or "u" with an
#: insult; it begins with a plain letter, which the search finds fast.
PATTERNS = (r"!!!", r"u(?:(?<=\bu)|(?<=\byou))(?:'re)? (?:are )?(?:all )?(?:an? )?(?:idiot|moron|loser|fool)", r"[@#$%&*]{4,}")
_COMPILED = [re.compile(p) for p in PATTERNS]


def signs(text: str | None) -> np.ndarray:
    """The distinct words of a text, and the beginnings that several of them share, as sorted hashes."""
    words = set(plain_words(text))
    families = Counter(w[:FAMILY_BYTES] for w in words if len(w) > FAMILY_BYTES)
    found = [*words, *(b"%b..." % f for f, n in families.items() if n > 1)]
    return np.sort(hash_words(found, len(found)).view(np.int64))


def pattern_votes(text: str | None) -> list[bool]:
    """Whether each of the patterns occurs in a text."""
    text = (text or "").lower()
    return [p.search(text) is not None for p in _COMPILED]


def _evidence(batches):
    """Signs and pattern votes of labelled texts."""
    for batch in small_batches(batches):
        texts = batch.column(1).to_pylist()
        yield pa.record_batch({
            "doc_id": batch.column(0), "toxic": batch.column(2),
            "signs": pa.array([signs(t) for t in texts], pa.list_(pa.int64())),
            "patterns": pa.array([pattern_votes(t) for t in texts], pa.list_(pa.bool_()))})


def telling_words(evidence: DataFrame, share: float, most: int, toxic_only: bool = False) -> np.ndarray:
    """Words that tell toxic from clean documents best, by log-likelihood ratio.

    ``evidence`` has signs and belief, each document's probability of being
    toxic in millionths, and ``share`` is the mean probability. Words are counted on
    Spark; only those chosen come back.
    """
    share = min(max(share, 1e-3), 1 - 1e-3)
    inside, outside = (F.sum(x) / 1e6 + 0.01 for x in (F.col("belief"), 1_000_000 - F.col("belief")))
    counts = (evidence.select("belief", F.explode("signs").alias("sign")).groupBy("sign")
              .agg(inside.alias("inside"), outside.alias("outside")))
    both = F.col("inside") + F.col("outside")
    gain = (F.col("inside") * F.log(F.col("inside") / (both * share))
            + F.col("outside") * F.log(F.col("outside") / (both * (1 - share))))
    found = counts.withColumn("gain", gain).where("gain > 5")
    if toxic_only:
        found = found.where("inside > 4 * outside")
    chosen = found.orderBy(F.desc("gain"), "sign").select("sign").limit(most).toArrow()
    return chosen.column("sign").to_numpy()


def presence(evidence: DataFrame, wanted: np.ndarray) -> np.ndarray:
    """Whether each document (row, by doc_id) has each of the sorted wanted words (column)."""
    def find(batches):
        for batch in small_batches(batches):
            own = batch.column(1).to_pylist()
            yield pa.record_batch({"doc_id": batch.column(0), "at": pa.array(
                [_positions(wanted, np.array(x, np.int64)) for x in own], pa.list_(pa.int64()))})

    id_type = evidence.select("doc_id").schema.simpleString()[7:-1]
    rows = evidence.select("doc_id", "signs").mapInArrow(find, f"{id_type}, at array<long>").toArrow().sort_by("doc_id")
    at = rows.column("at").combine_chunks()
    out = np.zeros((len(at), len(wanted)), bool)
    out[np.repeat(np.arange(len(at)), at.value_lengths().to_numpy()), at.flatten().to_numpy()] = True
    return out


def label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """The probability that each document is toxic, given the votes on it.

    Expectation maximisation over the rates at which each voter votes on toxic
    and on clean documents, from the rates seen with the given labels, which
    are then one more voter that can be wrong. Voters whose errors go together
    share their weight, by the correlation of what the rates leave unexplained.
    """
    votes = np.column_stack([votes, labels]).astype(float)
    belief, weight = np.clip(labels.astype(float), 0.02, 0.98), np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic, clean = belief.sum() + 2, (1 - belief).sum() + 2
        on_toxic = np.clip((belief @ votes + 1) / toxic, 1e-4, 1 - 1e-4)
        on_clean = np.clip(((1 - belief) @ votes + 0.1) / clean, 1e-4, 1 - 1e-4)
        odds = np.log(toxic / clean) + votes @ (weight * np.log(on_toxic / on_clean)) + (1 - votes) @ (
            weight * np.log((1 - on_toxic) / (1 - on_clean)))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        rest = votes - np.outer(belief, on_toxic) - np.outer(1 - belief, on_clean)
        spread = np.sqrt((rest * rest).mean(0)) + 1e-9
        together = np.clip((rest.T @ rest) / len(rest) / np.outer(spread, spread), 0, 1)
        weight = 1 / (together.sum(0) - np.diag(together) + 1)
    return belief


def logistic_weights(features: np.ndarray, belief: np.ndarray, penalty: float = RIDGE, rounds: int = 25) -> np.ndarray:
    """Ridge logistic regression on probabilities by Newton steps; the last weight is the constant."""
    x = np.ones((features.shape[0], features.shape[1] + 1), np.float32)
    x[:, :-1] = features
    w = np.zeros(x.shape[1])
    ridge = np.full(len(w), penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (belief - p) - ridge * w
        curve = (x * (p * (1 - p) + 1e-6)[:, None].astype(np.float32)).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve.astype(float), slope)
        w += step * min(1, 4 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-3:
            break
    return w


@dataclass
class Classifier:
    """Log-odds of toxicity: a constant, a weight for each sign present and one for each voter that votes."""

    signs: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    lexicon: np.ndarray
    lexicon_weights: np.ndarray
    pattern_weights: np.ndarray
    constant: float

    def log_odds(self, text: str | None) -> float:
        own = signs(text)
        present = _positions(self.signs, own)
        voting = np.unique(self.lexicon[_positions(self.words, own)])
        return (self.constant + self.weights[present].sum() + self.lexicon_weights[voting].sum()
                + self.pattern_weights[pattern_votes(text)].sum())


def _positions(known: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where the sorted array ``known`` holds values of ``own``."""
    if not len(known):
        return np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return at[known[at] == own]


def trained(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Classifier:
    """The classifier for documents that ``labels`` (doc_id, toxic) names.

    Learns from ``sample`` of them, drawn by a hash of doc_id, if there are more.
    Words stay on Spark: only votes and chosen features of the sample come back.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    chosen = chosen.select("doc_id", (F.col("toxic") == 1).alias("toxic"))
    texts = (docs.select("doc_id", "text").join(F.broadcast(saved(chosen, "label-sample")), "doc_id")
             .groupBy("doc_id").agg(F.min("text").alias("text"), F.first("toxic").alias("toxic")))
    id_type = texts.select("doc_id").schema.simpleString()[7:-1]
    evidence = saved(texts.mapInArrow(_evidence, f"{id_type}, toxic boolean, signs array<long>, patterns array<boolean>"),
                     "label-evidence")
    rows = evidence.select("doc_id", "toxic", "patterns").toArrow().sort_by("doc_id")
    toxic = rows.column("toxic").to_numpy().astype(bool)
    patterns = np.array(rows.column("patterns").to_pylist(), bool).reshape(len(toxic), len(PATTERNS))

    listed = [hash_words(own := x.encode().split(), len(own)).view(np.int64) for x in INSULTS]
    telling = telling_words(evidence.withColumn("belief", F.col("toxic").cast("long") * 1_000_000),
                            toxic.mean() if len(toxic) else 0.5, LEARNED_VOTERS * WORDS_PER_VOTER, toxic_only=True)
    telling = telling[~np.isin(telling, np.concatenate(listed))]
    words = np.concatenate([*listed, telling])
    lexicon = np.concatenate([np.repeat(np.arange(len(listed)), [len(x) for x in listed]),
                              len(listed) + np.arange(len(telling)) % LEARNED_VOTERS])
    words, first = np.unique(words, return_index=True)
    lexicon = lexicon[first]
    voters = int(lexicon.max()) + 1
    if toxic.all() or not toxic.any():
        return Classifier(words[:0], np.empty(0), words, lexicon, np.full(voters, 4.0), np.zeros(len(PATTERNS)), -3.0)

    found = presence(evidence, words)
    votes = np.column_stack([*(found[:, lexicon == n].any(1) for n in range(voters)), patterns])
    belief = label_model(votes, toxic)
    beliefs = docs.sparkSession.createDataFrame(pa.table({
        "doc_id": rows.column("doc_id"), "belief": np.rint(belief * 1e6).astype(np.int64)}))
    known = np.sort(telling_words(evidence.join(F.broadcast(beliefs), "doc_id"), belief.mean(), FEATURES))
    weights = logistic_weights(np.column_stack([presence(evidence, known), votes]), belief)
    of_signs, of_lexicons, of_patterns = np.split(weights[:-1], [len(known), len(known) + voters])
    return Classifier(known, of_signs, words, lexicon, of_lexicons, of_patterns, float(weights[-1]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Each document with the probability that it is toxic.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; null is
    ignored, and a doc_id labelled twice is toxic if either says so). Only the
    text decides a score. Returns doc_id, score and predicted (1 from a score of
    ``TOXIC_FROM``). Null and empty texts get the score of a text without any
    known word. Without labels of both kinds, listed insults alone decide. Every
    row given is returned; other columns are not read.
    """
    model = trained(docs, labels, sample)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([model.log_odds(t) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return docs.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= TOXIC_FROM, 1).otherwise(0))


def _remainder(divisor: int):
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the documents of a folder: doc_id, held_out, score and predicted.

    A third of the documents, by checksum of doc_id, is held out: their labels
    are not used, so that scores there can be compared with them.
    """
    labels = read_table(spark, folder, "labels").where(_remainder(3) != 1)
    scores = toxicity_scores(read_table(spark, folder, "documents"), labels)
    return scores.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic. Rows without a doc_id stay."""
    toxic = saved(toxicity_scores(docs, labels.where(_remainder(3) != 1)).where("predicted = 1").select("doc_id").distinct(),
                  "toxic-documents")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
