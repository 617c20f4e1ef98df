"""Jobs over the mail word-count matrix (``mail_word_matrix``: one row per
mail, one column per vocabulary word, the class in ``prediction``) and the
search requests (``mail_queries``).

The matrix is turned into long term counts once per job; TF-IDF is fitted
on the tokens of each mail's rebuilt text, as a text vectorizer would see
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkprep.operators import text as X
from sparkprep.operators import spam, stats
from sparkprep.operators.similar_texts import similar_texts
from sparkprep.session import run_folder, stored
from sparkprep.sources import files
from sparkprep.sources.tables import read_mail_matrix, read_mail_queries, read_table

DOC = "email_no"
LABEL = "prediction"
SPAM, HAM = 1, 0
CLASS_NAMES = {1: "spam", 0: "ham"}


def matrix(spark: SparkSession, tables: str) -> X.TermMatrix:
    return X.term_matrix(read_mail_matrix(spark, tables), DOC, LABEL)


def mail_matrix_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Writes documents, terms, missing cells, conflicting rows and the
    non-zero term counts to a run folder; returns the written counts."""
    out = run_folder(spark, "mail-ingest")
    m = matrix(spark, tables)
    m.docs.write.parquet(f"{out}/documents")
    m.terms.coalesce(1).write.parquet(f"{out}/terms")
    m.missing.write.parquet(f"{out}/missing_cells")
    m.quarantined.write.parquet(f"{out}/quarantined")
    m.counts.write.parquet(f"{out}/term_counts")
    return spark.read.parquet(f"{out}/term_counts").select(DOC, "term", "term_pos", "count")


def mail_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Mails per class (spam, ham), largest first."""
    docs = matrix(spark, tables).docs
    cls = F.when(F.col("label") == SPAM, F.lit("spam")).when(F.col("label") == HAM, F.lit("ham")) \
           .otherwise(F.col("label").cast("string"))
    return stats.class_balance(docs.withColumn("class", cls), "class")


def reconstruct_text(spark: SparkSession, tables: str) -> DataFrame:
    """Pseudo-text of each mail from its first 200 vocabulary terms."""
    return X.reconstruct_text(matrix(spark, tables), 200, 3)


def document_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Total and distinct words of each mail."""
    return X.document_lengths(matrix(spark, tables))


def document_length_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, median, minimum and maximum mail length in words (two one-row
    aggregates, combined on the driver)."""
    lengths = X.document_lengths(matrix(spark, tables))
    basic = lengths.agg(F.avg("total_words").alias("mean"), F.min("total_words").alias("min"),
                        F.max("total_words").alias("max")).collect()[0]
    med = stats.quantiles(lengths, "total_words", {"median": 0.5}).collect()
    median = float(med[0]["median"]) if med and med[0]["median"] is not None else None
    return spark.createDataFrame([(basic["mean"], median, basic["min"], basic["max"])],
                                 "mean double, median double, min long, max long")


def length_histogram_by_class(spark: SparkSession, tables: str) -> DataFrame:
    """40-bin histograms of length and distinct words per class."""
    lengths = X.document_lengths(matrix(spark, tables))
    long = lengths.select("label", F.inline(F.array(
        F.struct(F.lit("total_words").alias("metric"), F.col("total_words").cast("double").alias("value")),
        F.struct(F.lit("distinct_words").alias("metric"), F.col("distinct_words").cast("double").alias("value")))))
    return stats.histogram(long, "value", ["label", "metric"], 40)


def class_term_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total count of every term within each class."""
    return X.class_term_totals(matrix(spark, tables))


def top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The fifteen most frequent terms of each class."""
    return X.top_terms(X.class_term_totals(matrix(spark, tables)), 15)


def frequent_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Terms above the 70th percentile of term totals, per class."""
    return X.frequent_terms(X.class_term_totals(matrix(spark, tables)), 0.7)


def vocabulary_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Frequent terms only in spam, only in ham, or in both."""
    return X.vocabulary_overlap(X.frequent_terms(X.class_term_totals(matrix(spark, tables)), 0.7),
                                SPAM, HAM)


def top_term_means(spark: SparkSession, tables: str) -> DataFrame:
    """Mean count per mail in each class of up to fifteen leading terms."""
    m = matrix(spark, tables)
    top = X.top_terms(X.class_term_totals(m), 10).where(F.col("label").isin(SPAM, HAM)).collect()
    ordered = ([r["term"] for r in sorted(top, key=lambda r: r["rank"]) if r["label"] == SPAM]
               + [r["term"] for r in sorted(top, key=lambda r: r["rank"]) if r["label"] == HAM])
    listed = list(dict.fromkeys(ordered))[:15]
    means = X.class_term_means(m, listed, [SPAM, HAM])
    pos = spark.createDataFrame([(i + 1, t) for i, t in enumerate(listed)], "position int, term string")
    wide = means.groupBy("term").agg(
        F.max(F.when(F.col("label") == SPAM, F.col("mean"))).alias("spam_mean"),
        F.max(F.when(F.col("label") == HAM, F.col("mean"))).alias("ham_mean"))
    return pos.join(wide, "term", "left").select("position", "term", "spam_mean", "ham_mean")


def token_table(m: X.TermMatrix) -> DataFrame:
    return X.tokenize(X.reconstruct_text(m, 200, 3), DOC)


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lower-case word tokens of each mail's rebuilt text, counted."""
    return token_table(matrix(spark, tables))


def fitted(spark: SparkSession, tables: str) -> tuple[X.TermMatrix, DataFrame, DataFrame]:
    """(matrix, vocabulary, weights) of the TF-IDF fit."""
    m = matrix(spark, tables)
    # Both the vocabulary and the weights read the token counts.
    toks = stored(token_table(m), "token-counts")
    n_docs = m.docs.count()
    vocab = X.tfidf_vocabulary(toks, n_docs, DOC, 5, 500)
    return m, vocab, X.tfidf_weights(toks, vocab, DOC)


def tfidf_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """The fitted vocabulary with document frequencies and idf."""
    return fitted(spark, tables)[1]


def tfidf_weights(spark: SparkSession, tables: str) -> DataFrame:
    """Unit-length TF-IDF weights of each mail."""
    return fitted(spark, tables)[2]


def top_tfidf_terms(spark: SparkSession, tables: str) -> DataFrame:
    """The ten terms with the highest mean TF-IDF weight per class."""
    m, _, weights = fitted(spark, tables)
    return X.top_mean_weights(weights, m.docs, DOC, 10)


def matrix_sparsity(spark: SparkSession, tables: str) -> DataFrame:
    """Missing, zero and non-zero cells of the matrix."""
    return X.matrix_sparsity(matrix(spark, tables))


def write_search_model(spark: SparkSession, tables: str, folder: str) -> None:
    """Fits TF-IDF to the mails and stores what searches need: vocabulary, labels and the index."""
    m, vocab, weights = fitted(spark, tables)
    vocab.write.parquet(f"{folder}/vocabulary")
    m.docs.write.parquet(f"{folder}/documents")
    X.write_search_index(stored(weights, "weights"), DOC, folder)


def mail_search(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Top five mails per search request by TF-IDF cosine.

    ``model`` is a folder by :func:`write_search_model`; without one, the mails
    are fitted first and the model goes to the run folder, as do the results,
    partitioned by query.
    """
    out = run_folder(spark, "mail-search")
    if model is None:
        model = f"{out}/model"
        write_search_model(spark, tables, model)
    q_tokens = X.tokenize(read_mail_queries(spark, tables), "query_id")
    q_weights = X.tfidf_weights(q_tokens, spark.read.parquet(f"{model}/vocabulary"), "query_id")
    hits = X.cosine_search(q_weights, model, "query_id", DOC, 5)
    result = hits.join(spark.read.parquet(f"{model}/documents"), DOC).select("query_id", "rank", DOC, "label", "score")
    result.write.partitionBy("query_id").parquet(f"{out}/results")
    return spark.read.schema(result.schema).parquet(f"{out}/results").select("query_id", "rank", DOC, "label", "score")


def mail_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of mails with TF-IDF cosine of at least 0.95."""
    m, _, weights = fitted(spark, tables)
    pairs = X.near_duplicate_pairs(weights, DOC, 0.95)
    la = m.docs.select(F.col(DOC).alias("email_a"), F.col("label").alias("_la"))
    lb = m.docs.select(F.col(DOC).alias("email_b"), F.col("label").alias("_lb"))
    return pairs.join(la, "email_a").join(lb, "email_b").select(
        "email_a", "email_b", "cosine", F.col("_la").eqNullSafe(F.col("_lb")).alias("same_label"))


def mail_near_duplicates_minhash(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of messages of which four fifths of the words are the same, copies folded into one message.

    Which mail is a copy of which message is written to a run folder.
    """
    pairs, copies = similar_texts(read_table(spark, tables, "mail_bodies"), "mail_id", "body", 0.8)
    copies.select(F.col("id").alias("mail_id"), "message").write.parquet(f"{run_folder(spark, 'mail-copies')}/copies")
    return pairs.withColumnsRenamed({"a": "mail_a", "b": "mail_b"}).select("mail_a", "mail_b", "copies_a", "copies_b", "similarity")


def mail_spam_scores(spark: SparkSession, tables: str) -> DataFrame:
    """A spam score for each labelled mail, by a model of all other mails.

    The model of all mails is written to a run folder as the log odds of each term.
    """
    m = matrix(spark, tables)
    counts, docs = stored(m.counts, "term-counts"), stored(m.docs, "labelled-mails")
    model = spam.fit(counts, docs, DOC, m.n_terms)
    spam.term_log_odds(model).coalesce(1).write.parquet(f"{run_folder(spark, 'spam-model')}/terms")
    return spam.scored(spam.left_out_scores(model, counts, docs, DOC), DOC)


def report_row(spark: SparkSession, tables: str) -> DataFrame:
    m, vocab, _ = fitted(spark, tables)
    n_docs = m.docs.count()
    n_classes = m.docs.select("label").distinct().count()
    tfidf_terms = vocab.count()
    missing = m.missing.count()
    mean_len = X.document_lengths(m).agg(F.round(F.avg("total_words"), 1)).collect()[0][0]
    overlap = X.vocabulary_overlap(X.frequent_terms(X.class_term_totals(m), 0.7), SPAM, HAM)
    grp = {r["grp"]: r["n"] for r in overlap.groupBy("grp").agg(F.count(F.lit(1)).alias("n")).collect()}
    row = (n_docs, n_classes, m.n_terms, n_docs, tfidf_terms, missing, mean_len,
           grp.get("only_spam", 0), grp.get("only_ham", 0))
    schema = ("n_docs long, n_classes int, n_terms int, tfidf_docs long, tfidf_terms int, "
              "missing_cells long, mean_length double, spam_only_terms long, ham_only_terms long")
    return spark.createDataFrame([row], schema)


def mail_text_report(spark: SparkSession, tables: str) -> DataFrame:
    """One-row summary of the mail corpus, written as JSON."""
    out = run_folder(spark, "mail-report")
    report = report_row(spark, tables)
    files.write_report(report, f"{out}/report.json")
    return spark.read.schema(report.schema).json(f"{out}/report.json")
