"""Naive Bayes over term counts, with each document scored by a model that never saw it."""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkprep.session import stored


@dataclass
class TermClassifier:
    """Totals of two classes, from which add-one smoothed word probabilities follow."""
    terms: DataFrame        # term, total_0, total_1
    documents: tuple[int, int]
    words: tuple[int, int]
    n_terms: int


def fit(counts: DataFrame, docs: DataFrame, id_col: str, n_terms: int) -> TermClassifier:
    """A classifier of labels 0 and 1 from (id, term, count) and (id, label); negative counts count as none."""
    labelled = counts.join(docs.where("label in (0, 1)"), id_col)
    words = F.greatest("count", F.lit(0))
    totals = [F.coalesce(F.sum(F.when(F.col("label") == c, words)), F.lit(0)).alias(f"total_{c}") for c in (0, 1)]
    terms = stored(labelled.groupBy("term").agg(*totals), "class-totals")
    sums = terms.agg(F.sum("total_0"), F.sum("total_1")).first()
    n = docs.agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1)).first()
    return TermClassifier(terms, (n[0], n[1]), (sums[0] or 0, sums[1] or 0), n_terms)


def left_out_scores(model: TermClassifier, counts: DataFrame, docs: DataFrame, id_col: str) -> DataFrame:
    """(id, label, log_odds) of the documents that the model was fitted on, each one's own share taken out.

    Without its own words and itself, the totals are those of a model fitted on
    all other documents, so a document's label has no influence on its score.
    NULL if a class has fewer than two documents.
    """
    docs = docs.where("label in (0, 1)")
    used = counts.withColumn("count", F.greatest("count", F.lit(0)))
    lengths = used.groupBy(id_col).agg(F.sum("count").alias("length"))
    sized = docs.join(lengths, id_col, "left").withColumn("length", F.coalesce("length", F.lit(0)))

    def own(label: int, value):
        return F.when(F.col("label") == label, value).otherwise(0)

    def log_share(label: int):
        seen = F.col(f"total_{label}") - own(label, F.col("count")) + 1
        return F.log(seen / (model.words[label] - own(label, F.col("length")) + model.n_terms))

    evidence = (used.join(model.terms, "term").join(sized, id_col)
                .groupBy(id_col).agg(F.sum(F.col("count") * (log_share(1) - log_share(0))).alias("evidence")))
    prior = F.log((model.documents[1] - own(1, 1)) / (model.documents[0] - own(0, 1)))
    odds = F.round(prior + F.coalesce("evidence", F.lit(0.0)), 9) if min(model.documents) > 1 else F.lit(None).cast("double")
    return docs.join(evidence, id_col, "left").select(id_col, "label", odds.alias("log_odds"))


def scored(log_odds: DataFrame, id_col: str) -> DataFrame:
    """Scores from 0 to 1, one half at even odds. They keep the order of odds that a probability would round to 1."""
    odds = F.col("log_odds")
    return log_odds.select(id_col, "label", (0.5 + 0.5 * odds / (1 + F.abs(odds))).alias("spam_score"),
                           (odds >= 0).cast("int").alias("predicted"))


def term_log_odds(model: TermClassifier) -> DataFrame:
    """The model for new texts: each term's log odds, and those of a text without words under a NULL term."""
    share = [F.log((F.col(f"total_{c}") + 1) / (model.words[c] + model.n_terms)) for c in (0, 1)]
    even = log((model.documents[1] + 1) / (model.documents[0] + 1))
    prior = model.terms.sparkSession.createDataFrame([(None, even)], "term string, log_odds double")
    return model.terms.select("term", (share[1] - share[0]).alias("log_odds")).unionByName(prior)
