"""Text corpora: document-term matrices in long form, term statistics,
tokenizing, TF-IDF, cosine search and near-duplicate pairs.

A wide count matrix is turned into long (document, term, count) rows in one
pass and never made dense again; zeros are implied by the documents and
terms tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkprep.functions import col_of
from sparkprep.operators.stats import allow_group_limit
from sparkprep.session import stored

# A token: a maximal run of Unicode letters, digits and '_' of length >= 2.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


@dataclass
class TermMatrix:
    """Long form of a document-term count matrix."""
    counts: DataFrame     # doc, term, term_pos, count  (non-null, non-zero cells)
    docs: DataFrame       # doc, label                  (every document)
    terms: DataFrame      # term, term_pos              (every term column)
    missing: DataFrame    # doc, term, term_pos         (NULL cells)
    quarantined: DataFrame  # doc, label, counts     (all rows of documents whose rows conflict)
    doc_col: str
    n_terms: int


def term_matrix(wide: DataFrame, doc_col: str, label_col: str) -> TermMatrix:
    """Long form of a wide matrix whose columns other than the document id
    and the label are terms, in vocabulary order.

    Rows equal in every column count once; a document id with differing
    rows is quarantined and left out of every output.
    """
    term_cols = [c for c in wide.columns if c not in (doc_col, label_col)]
    spark = wide.sparkSession
    # One array per row keeps comparisons and shuffles narrow, however many
    # term columns there are. The wide scan runs once: each document's least and
    # greatest rows are stored, and they are equal unless its rows conflict.
    narrow = wide.select(col_of(doc_col).alias(doc_col), F.struct(
        col_of(label_col).alias("_label"), F.array(*[col_of(c).cast("long") for c in term_cols]).alias("_v")).alias("_row"))
    spans = stored(narrow.groupBy(doc_col).agg(F.min("_row").alias("_row"), F.max("_row").alias("_last")), "documents")
    alike = F.col("_row").eqNullSafe(F.col("_last"))
    conflicting = spans.where(~alike).select(doc_col)
    quarantined = narrow.join(conflicting, doc_col, "left_semi").select(
        doc_col, F.col("_row._label").alias("label"), F.col("_row._v").alias("counts"))
    rows = spans.where(alike).select(doc_col, "_row.*")
    names = F.array(*[F.lit(c) for c in term_cols])
    cells = rows.select(doc_col, F.posexplode("_v").alias("term_pos", "count"))
    cells = cells.withColumn("term", F.element_at(names, F.col("term_pos") + 1)) \
                 .withColumn("term_pos", F.col("term_pos").cast("int"))
    counts = cells.where(F.col("count").isNotNull() & (F.col("count") != 0)) \
                  .select(doc_col, "term", "term_pos", "count")
    missing = cells.where(F.col("count").isNull()).select(doc_col, "term", "term_pos")
    docs = rows.select(doc_col, F.col("_label").cast("int").alias("label"))
    terms = spark.createDataFrame([(c, i) for i, c in enumerate(term_cols)], "term string, term_pos int")
    return TermMatrix(counts, docs, terms, missing, quarantined, doc_col, len(term_cols))


def reconstruct_text(m: TermMatrix, first_n: int = 200, cap: int = 3,
                     placeholder: str = "empty") -> DataFrame:
    """A pseudo-text per document: each of the first ``first_n`` terms with
    count c > 0 written min(c, cap) times in column order, space-joined;
    ``placeholder`` when there are none."""
    d = m.doc_col
    words = m.counts.where((F.col("term_pos") < first_n) & (F.col("count") > 0)).select(
        d, "term_pos", F.array_repeat("term", F.least(F.col("count"), F.lit(cap)).cast("int")).alias("_w"))
    per_doc = words.groupBy(d).agg(
        F.array_join(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("term_pos", "_w"))),
                                           lambda s: s["_w"])), " ").alias("_text"))
    out = m.docs.join(per_doc, d, "left")
    return out.select(d, "label", F.when(F.col("_text").isNull() | (F.col("_text") == ""),
                                         F.lit(placeholder)).otherwise(F.col("_text")).alias("text"))


def document_lengths(m: TermMatrix) -> DataFrame:
    """Total words and distinct words per document over all terms."""
    d = m.doc_col
    per = m.counts.groupBy(d).agg(F.sum("count").alias("_t"), F.count_if(F.col("count") > 0).alias("_d"))
    out = m.docs.join(per, d, "left")
    return out.select(d, "label", F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("total_words"),
                      F.coalesce(F.col("_d"), F.lit(0)).cast("long").alias("distinct_words"))


def class_labels(m: TermMatrix) -> list[int]:
    """The labels present (a handful of classes)."""
    return sorted(r[0] for r in m.docs.select("label").distinct().collect() if r[0] is not None)


def class_term_totals(m: TermMatrix) -> DataFrame:
    """Total count of every term within each label, zeros included."""
    labels = class_labels(m)
    grid = m.terms.withColumn("label", F.explode(F.array(*[F.lit(v) for v in labels]).cast("array<int>")))
    sums = m.counts.join(m.docs, m.doc_col).groupBy("label", "term").agg(F.sum("count").alias("_s"))
    out = grid.join(sums, ["label", "term"], "left")
    return out.select("label", "term", "term_pos", F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("total"))


def top_terms(totals: DataFrame, k: int = 15) -> DataFrame:
    """The k terms with the largest totals per label, ties by position."""
    w = Window.partitionBy("label").orderBy(F.col("total").desc(), F.col("term_pos").asc())
    r = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("label", F.col("rank").cast("int"), "term", "total")


def frequent_terms(totals: DataFrame, q: float = 0.7) -> DataFrame:
    """Per label, terms whose total is strictly above the q-quantile of all
    term totals of that label, zeros included."""
    from sparkprep.operators.stats import quantiles
    thr = quantiles(totals, "total", {"threshold": q}, ["label"]).select("label", "threshold")
    j = totals.join(thr, "label")
    return j.where(F.col("total") > F.col("threshold")).select("label", "term", "total", "threshold")


def vocabulary_overlap(frequent: DataFrame, a: int = 1, b: int = 0,
                       names: tuple[str, str] = ("spam", "ham")) -> DataFrame:
    """Which frequent terms belong only to label a, only to b, or to both."""
    g = frequent.where(F.col("label").isin(a, b)).groupBy("term").agg(
        F.bool_or(F.col("label") == a).alias(f"in_{names[0]}"),
        F.bool_or(F.col("label") == b).alias(f"in_{names[1]}"))
    ia, ib = F.col(f"in_{names[0]}"), F.col(f"in_{names[1]}")
    return g.withColumn("grp", F.when(ia & ib, F.lit("both"))
                        .when(ia, F.lit(f"only_{names[0]}")).otherwise(F.lit(f"only_{names[1]}")))


def class_term_means(m: TermMatrix, terms: Sequence[str], labels: Sequence[int]) -> DataFrame:
    """Mean count per document of each listed term in each label: the sum
    of non-null counts over the label's documents divided by the number of
    those documents whose cell is not NULL."""
    d = m.doc_col
    spark = m.docs.sparkSession
    wanted = spark.createDataFrame([(t,) for t in terms], "term string")
    n_docs = m.docs.groupBy("label").agg(F.count(F.lit(1)).alias("_docs"))
    sums = m.counts.join(wanted, "term", "left_semi").join(m.docs, d) \
                .groupBy("label", "term").agg(F.sum("count").alias("_s"))
    miss = m.missing.join(wanted, "term", "left_semi").join(m.docs, d) \
                .groupBy("label", "term").agg(F.count(F.lit(1)).alias("_m"))
    grid = wanted.withColumn("label", F.explode(F.array(*[F.lit(v) for v in labels]).cast("array<int>")))
    out = grid.join(n_docs, "label", "left").join(sums, ["label", "term"], "left") \
              .join(miss, ["label", "term"], "left")
    return out.select("label", "term", F.try_divide(
        F.coalesce(F.col("_s"), F.lit(0)).cast("double"),
        (F.coalesce(F.col("_docs"), F.lit(0)) - F.coalesce(F.col("_m"), F.lit(0))).cast("double"))
        .alias("mean"))


def tokenize(texts: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """(id, token, count): lower-cased tokens of two or more letters, digits
    or '_' per text; no stop words or stemming."""
    toks = texts.select(col_of(id_col).alias(id_col), F.explode(
        F.regexp_extract_all(F.lower(F.coalesce(col_of(text_col), F.lit(""))),
                             F.lit(TOKEN_PATTERN), 0)).alias("token"))
    return toks.groupBy(id_col, "token").agg(F.count(F.lit(1)).cast("long").alias("count"))


def tfidf_vocabulary(token_counts: DataFrame, n_docs: int, id_col: str, min_df: int = 5,
                     max_features: int = 500) -> DataFrame:
    """Tokens in at least ``min_df`` documents, the ``max_features`` with the
    largest corpus count (ties by token), with smoothed idf
    ln((1 + N) / (1 + df)) + 1."""
    stats = token_counts.groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq"),
                                              F.sum("count").alias("total_count"))
    kept = stats.where(F.col("doc_freq") >= min_df) \
                .orderBy(F.col("total_count").desc(), F.col("token").asc()).limit(max_features)
    return kept.select(F.col("token").alias("term"), F.col("doc_freq").cast("long"),
                       F.col("total_count").cast("long"),
                       (F.log((F.lit(1.0) + F.lit(float(n_docs))) / (F.lit(1.0) + F.col("doc_freq")))
                        + F.lit(1.0)).alias("idf"))


def tfidf_weights(token_counts: DataFrame, vocabulary: DataFrame, id_col: str) -> DataFrame:
    """count × idf per (id, vocabulary term), scaled to unit L2 norm per id.
    The vocabulary is at most ``max_features`` rows and is broadcast."""
    vocab = F.broadcast(vocabulary.select("term", "idf"))
    raw = token_counts.join(vocab, token_counts["token"] == vocab["term"]).select(
        id_col, "term", (F.col("count") * F.col("idf")).alias("_raw"))
    # A document holds at most max_features terms, so a window per document
    # is bounded and saves the join back of a separate aggregate.
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", (F.col("_raw") / norm).alias("weight"))


def top_mean_weights(weights: DataFrame, docs: DataFrame, id_col: str, k: int = 10) -> DataFrame:
    """Per label, the k terms with the highest mean weight over all the
    label's documents (documents without weights count as zeros)."""
    n = docs.groupBy("label").agg(F.count(F.lit(1)).alias("_docs"))
    s = weights.join(docs, id_col).groupBy("label", "term").agg(F.sum("weight").alias("_s"))
    j = s.join(n, "label").withColumn("mean_weight", F.col("_s") / F.col("_docs"))
    w = Window.partitionBy("label").orderBy(F.col("mean_weight").desc(), F.col("term").asc())
    r = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("label", F.col("rank").cast("int"), "term", "mean_weight")


# Documents of a block of the search index, about.
BLOCK_DOCS = 64


def write_search_index(doc_weights: DataFrame, doc_id: str, folder: str) -> None:
    """Stores document weights as inverted lists in blocks, for :func:`cosine_search`.

    Documents whose heaviest term is the same share blocks. Beside the lists go
    the largest weight of each term in each block and the size of each block.
    """
    heaviest = doc_weights.groupBy(doc_id).agg(F.max_by("term", F.struct("weight", "term")).alias("_top"))
    heaviest = stored(heaviest, "heaviest-terms")
    sizes = stored(heaviest.groupBy("_top").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("_parts")), "block-sizes")
    part = F.pmod(F.xxhash64(col_of(doc_id)), F.col("_parts"))
    blocks = heaviest.join(sizes, "_top").select(doc_id, F.xxhash64("_top", part).alias("block"))
    doc_weights.join(blocks, doc_id).select("block", doc_id, "term", "weight").write.parquet(f"{folder}/lists")
    lists = doc_weights.sparkSession.read.parquet(f"{folder}/lists")
    lists.groupBy("block", "term").agg(F.max("weight").alias("largest")).write.parquet(f"{folder}/largest")
    lists.groupBy("block").agg(F.count_distinct(col_of(doc_id)).alias("docs")).write.parquet(f"{folder}/blocks")


def cosine_search(query_weights: DataFrame, folder: str, query_id: str, doc_id: str,
                  k: int = 5, digits: int = 9, scored: dict | None = None) -> DataFrame:
    """Per query, the k documents with the largest positive dot product,
    ranked on the score rounded to ``digits`` decimals, ties by document id.

    ``folder`` holds an index by :func:`write_search_index`. The largest weights
    bound the scores of a block. The most promising blocks of each query, with
    k documents or more, are scored first; then only blocks whose bound reaches
    the last score that these give. ``scored``, if given, receives the number
    of (query, document) pairs scored, at the cost of a pass.
    """
    spark = query_weights.sparkSession
    lists, largest, blocks = (spark.read.parquet(f"{folder}/{name}") for name in ("lists", "largest", "blocks"))
    q = stored(query_weights.select(query_id, "term", F.col("weight").alias("_qw")), "queries")
    bounds = q.join(largest, "term").groupBy(query_id, "block").agg(F.sum(F.col("_qw") * F.col("largest")).alias("bound"))
    best_first = Window.partitionBy(query_id).orderBy(F.col("bound").desc(), "block")
    before = F.coalesce(F.sum("docs").over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bounds = stored(bounds.join(blocks, "block").withColumn("first", before < k), "block-bounds")

    def scores(asked: DataFrame) -> DataFrame:
        pairs = asked.select(query_id, "block").join(q, query_id).join(lists, ["block", "term"])
        found = pairs.groupBy(query_id, doc_id).agg(F.sum(F.col("_qw") * F.col("weight")).alias("score"))
        return found.where(F.col("score") > 0)

    def ranked(found: DataFrame) -> DataFrame:
        w = Window.partitionBy(query_id).orderBy(F.round(F.col("score"), digits).desc(), F.col(doc_id).asc())
        return found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)

    allow_group_limit(spark, k)
    early = stored(scores(bounds.where("first")), "first-scores")
    reached = ranked(early).where(F.col("rank") == k).select(query_id, (F.col("score") - 2 * 10.0 ** -digits).alias("_least"))
    open_blocks = bounds.where("not first").join(reached, query_id, "left").where("_least is null or bound >= _least")
    late = scores(open_blocks)
    if scored is not None:
        scored["pairs"] = early.count() + late.count()
    return ranked(early.unionByName(late)).select(query_id, F.col("rank").cast("int"), doc_id, "score")


def near_duplicate_pairs(weights: DataFrame, id_col: str, threshold: float = 0.95,
                         digits: int = 9) -> DataFrame:
    """Pairs (a < b) of documents whose unit vectors have cosine, rounded to
    ``digits`` decimals, of at least ``threshold``.

    Exact. Documents with identical vectors are grouped first. With few distinct
    terms, nearly all vectors share some, so blocks of vectors are compared as
    matrices and only close pairs leave a task. Otherwise rare terms find the
    candidates, see :func:`_close_by_prefix`.
    """
    t = threshold - 0.5 * 10 ** (-digits)
    # Written once: sums of doubles may differ in the last digit when computed again.
    vec = weights.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("_vec"))
    vec = stored(vec.select(col_of(id_col).alias("_doc"), "_vec", F.sha2(F.to_json("_vec"), 256).alias("_same")), "unit-vectors")
    # One id per distinct vector; documents map to it through a join, so a
    # large group of copies is never gathered into one row. The ids are
    # stored so every branch sees the same ones.
    groups = vec.groupBy("_same").agg(F.first("_vec").alias("_vec")).withColumn("_gid", F.monotonically_increasing_id())
    groups = stored(groups, "distinct-vectors")
    doc_gid = vec.select("_doc", "_same").join(groups.select("_same", "_gid"), "_same").select("_doc", "_gid")
    terms = [r[0] for r in groups.select(F.explode("_vec.term")).distinct().limit(DENSE_TERMS_LIMIT + 1).collect()]
    close = _close_by_blocks(groups, sorted(terms), t) if len(terms) <= DENSE_TERMS_LIMIT else _close_by_prefix(groups, t)
    scored = close.where(F.round(F.col("cosine"), digits) >= F.lit(threshold))
    da = doc_gid.select(F.col("_doc").alias("_x"), F.col("_gid").alias("_a"))
    db = doc_gid.select(F.col("_doc").alias("_y"), F.col("_gid").alias("_b"))
    across = scored.join(da, "_a").join(db, "_b").select("_x", "_y", "cosine")
    self_dot = groups.select("_gid", F.aggregate(F.col("_vec"), F.lit(0.0),
                                                 lambda acc, e: acc + e["weight"] * e["weight"]).alias("cosine"))
    self_dot = self_dot.where(F.round(F.col("cosine"), digits) >= F.lit(threshold))
    dx = doc_gid.select(F.col("_doc").alias("_x"), "_gid")
    dy = doc_gid.select(F.col("_doc").alias("_y"), "_gid")
    within = dx.join(dy, "_gid").where(F.col("_x") < F.col("_y")).join(self_dot, "_gid").select("_x", "_y", "cosine")
    pairs = across.unionByName(within)
    lo = F.least("_x", "_y")
    hi = F.greatest("_x", "_y")
    return pairs.select(lo.alias("email_a"), hi.alias("email_b"), "cosine")


# Largest number of distinct terms for which vectors are compared as matrices.
DENSE_TERMS_LIMIT = 1024
# Vectors of a block: at most about the first number, and fewer while that makes up to so many blocks.
BLOCK_VECTORS, SMALL_BLOCK, FEW_BLOCKS = 32_768, 2048, 6
# Rows of one matrix product, and pairs whose exact cosine is computed at once.
PRODUCT_ROWS, PAIRS_AT_ONCE = 256, 4096


class _Vectors:
    """Sparse vectors of a block: each one's entries lie between its offsets."""

    def __init__(self, batches: list[pa.RecordBatch], width: int):
        table = pa.Table.from_batches(batches).combine_chunks()
        self.ids, self.width = table["_gid"].to_numpy(), width
        places, weights = (table[c].combine_chunks() for c in ("places", "weights"))
        self.offsets = np.concatenate(([0], np.cumsum(places.value_lengths().to_numpy())))
        self.places, self.weights = places.flatten().to_numpy(), weights.flatten().to_numpy()

    def dense(self, rows: np.ndarray, dtype) -> np.ndarray:
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        at = np.arange(len(owner)) + np.repeat(self.offsets[rows] - np.cumsum(sizes) + sizes, sizes)
        out = np.zeros((len(rows), self.width), dtype)
        out[owner, self.places[at]] = self.weights[at]
        return out


def _with_places(terms: list[str]):
    """Replaces the terms of vectors by their places in ``terms``."""
    def replace(batches):
        known = pa.array(terms, pa.string())
        for batch in batches:
            vectors = batch.column(1)
            entries = vectors.flatten()
            offsets = pa.array(np.concatenate(([0], np.cumsum(vectors.value_lengths().to_numpy()))), pa.int32())
            places = pc.index_in(entries.field("term").cast(pa.string()), value_set=known).cast(pa.int16())
            yield pa.record_batch({"_gid": batch.column(0), "places": pa.ListArray.from_arrays(offsets, places),
                                   "weights": pa.ListArray.from_arrays(offsets, entries.field("weight"))})
    return replace


def _compared(width: int, t: float):
    """Compares the vectors of two blocks, or of one block with each other."""
    def compare(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = (k.as_py() for k in key)
        parts = [b for b in batches if b.num_rows]
        sides = [[b.filter(pc.equal(b["block"], n)) for b in parts] for n in {low, high}]
        left, right = _Vectors(sides[0], width), _Vectors(sides[-1], width)
        rows = right.dense(np.arange(len(right.ids)), np.float32)
        for start in range(0, len(left.ids), PRODUCT_ROWS):
            after = start if low == high else 0
            some = np.arange(start, min(start + PRODUCT_ROWS, len(left.ids)))
            # single precision is off by less than 1e-4 for unit vectors of this width
            a, b = np.nonzero(left.dense(some, np.float32) @ rows[after:].T >= t - 1e-4)
            a, b = a + start, b + after
            if low == high:
                a, b = a[a < b], b[a < b]
            for at in range(0, len(a), PAIRS_AT_ONCE):
                x, y = a[at:at + PAIRS_AT_ONCE], b[at:at + PAIRS_AT_ONCE]
                cosine = (left.dense(x, np.float64) * right.dense(y, np.float64)).sum(axis=1)
                near = cosine >= t - 1e-12
                yield pa.record_batch({"_a": left.ids[x[near]], "_b": right.ids[y[near]], "cosine": cosine[near]})
    return compare


def _close_by_blocks(groups: DataFrame, terms: list[str], t: float) -> DataFrame:
    """Pairs (_a, _b) of vector ids with a cosine of at least ``t``, from products of blocks of vectors.

    Each vector is sent once for every block, so the shuffle grows with the
    number of blocks and the comparisons with its square.
    """
    n = groups.count()
    blocks = max(1, min(FEW_BLOCKS, -(-n // SMALL_BLOCK)), -(-n // BLOCK_VECTORS))
    vectors = groups.select("_gid", "_vec").mapInArrow(
        _with_places(terms), "_gid long, places array<short>, weights array<double>")
    vectors = vectors.withColumn("block", F.pmod(F.xxhash64("_gid"), F.lit(blocks)).cast("int"))
    met = vectors.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return met.groupBy(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).applyInArrow(
        _compared(len(terms), t), "_a long, _b long, cosine double")


def _close_by_prefix(groups: DataFrame, t: float) -> DataFrame:
    """Pairs (_a, _b) of vector ids that share a rare term, with their cosine.

    Each vector's terms are ordered rarest first and only its prefix is indexed:
    the leading terms up to the point where the remaining weight's norm falls
    below ``t``. Two vectors that reach ``t`` share their first common term
    inside both prefixes, so joining prefixes on the term finds every candidate;
    candidates are then scored exactly on the full vectors.
    """
    reps = groups.select("_gid", F.inline("_vec"))
    df = reps.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    ordered = reps.join(df, "term")
    w = Window.partitionBy("_gid").orderBy(F.col("_df").asc(), F.col("term").asc())
    rest = w.rowsBetween(1, Window.unboundedFollowing)
    ordered = ordered.withColumn("_rest", F.sqrt(F.coalesce(F.sum(F.col("weight") * F.col("weight")).over(rest),
                                                            F.lit(0.0))))
    # The prefix runs up to and including the first term after which the
    # remaining norm is below t.
    ordered = ordered.withColumn("_below", (F.col("_rest") < F.lit(t)).cast("int"))
    ordered = ordered.withColumn("_seen", F.sum("_below").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    prefix = ordered.where(F.coalesce(F.col("_seen"), F.lit(0)) == 0).select("_gid", "term")
    a = prefix.select(F.col("_gid").alias("_a"), "term")
    b = prefix.select(F.col("_gid").alias("_b"), "term")
    cand = a.join(b, "term").where(F.col("_a") < F.col("_b")).select("_a", "_b").distinct()
    va = reps.select(F.col("_gid").alias("_a"), "term", F.col("weight").alias("_wa"))
    vb = reps.select(F.col("_gid").alias("_b"), "term", F.col("weight").alias("_wb"))
    return cand.join(va, "_a").join(vb, ["_b", "term"]).groupBy("_a", "_b").agg(
        F.sum(F.col("_wa") * F.col("_wb")).alias("cosine"))


def matrix_sparsity(m: TermMatrix) -> DataFrame:
    """Missing, zero and non-zero cells of the matrix with shares; missing
    cells count as non-zero, as in a dense count of non-zeros."""
    n_docs = m.docs.count()
    filled = m.counts.join(m.docs, m.doc_col, "left_semi").count()
    missing = m.missing.count()
    total = n_docs * m.n_terms
    zero = total - filled - missing
    row = (total, missing, zero, total - zero,
           zero / total if total else None, (total - zero) / total if total else None)
    return m.docs.sparkSession.createDataFrame(
        [row], "total_cells long, missing_cells long, zero_cells long, nonzero_cells long, "
               "zero_share double, nonzero_share double")


__all__ = ["TOKEN_PATTERN", "TermMatrix", "term_matrix", "reconstruct_text",
           "document_lengths", "class_term_totals", "top_terms", "frequent_terms",
           "vocabulary_overlap", "class_term_means", "tokenize", "tfidf_vocabulary",
           "tfidf_weights", "top_mean_weights", "write_search_index", "cosine_search", "near_duplicate_pairs",
           "matrix_sparsity", "class_labels"]
