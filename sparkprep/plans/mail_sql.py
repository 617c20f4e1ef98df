"""Reference SQL (DuckDB dialect) for the mail jobs, over views named
``mail_word_matrix`` and ``mail_queries``. The near-duplicate reference
compares every pair of mails sharing a term, the brute-force statement of
what the prefix-filtered job returns."""

from sparkprep.plans.population_sql import histogram_sql

TERMS = """
SELECT column_name AS term, CAST(row_number() OVER (ORDER BY column_index) - 1 AS INTEGER) AS term_pos
FROM duckdb_columns() WHERE table_name = 'mail_word_matrix' AND column_name NOT IN ('email_no', 'prediction')
"""

_BASE = f"""
WITH d AS (SELECT DISTINCT * FROM mail_word_matrix),
good AS (SELECT email_no FROM d GROUP BY email_no HAVING count(*) = 1),
r AS (SELECT * FROM d WHERE email_no IN (SELECT email_no FROM good)),
terms AS ({TERMS}),
cells AS (SELECT email_no, term, cnt FROM (UNPIVOT r ON COLUMNS(* EXCLUDE (email_no, prediction))
                                           INTO NAME term VALUE cnt)),
counts AS (SELECT email_no, term, term_pos, CAST(cnt AS BIGINT) AS count FROM cells JOIN terms USING (term)
           WHERE cnt <> 0),
docs AS (SELECT email_no, CAST(prediction AS INTEGER) label FROM r),
text AS (SELECT docs.email_no, docs.label,
                coalesce((SELECT string_agg(trim(repeat(c.term || ' ', CAST(least(c.count, 3) AS INTEGER))), ' '
                                            ORDER BY c.term_pos)
                          FROM counts c WHERE c.email_no = docs.email_no AND c.term_pos < 200 AND c.count > 0),
                         'empty') AS text
         FROM docs),
tokens AS (SELECT email_no, token, count(*) count FROM (
             SELECT email_no, unnest(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}')) token FROM text)
           GROUP BY ALL),
vocab AS (SELECT token term, doc_freq, total_count,
                 ln((1 + (SELECT count(*) FROM docs)) / (1 + doc_freq)) + 1 idf
          FROM (SELECT token, count(*) doc_freq, sum(count) total_count FROM tokens GROUP BY token)
          WHERE doc_freq >= 5 ORDER BY total_count DESC, token LIMIT 500),
raw AS (SELECT email_no, t.token term, t.count * v.idf raw FROM tokens t JOIN vocab v ON t.token = v.term),
weights AS (SELECT email_no, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY email_no)) weight FROM raw),
totals AS (SELECT l.label, t.term, t.term_pos,
                  coalesce((SELECT sum(c.count) FROM counts c JOIN docs dd USING (email_no)
                            WHERE dd.label = l.label AND c.term = t.term), 0) total
           FROM (SELECT DISTINCT label FROM docs) l, terms t),
lengths AS (SELECT docs.email_no, docs.label, coalesce(sum(c.count), 0) total_words,
                   count(c.count) FILTER (WHERE c.count > 0) distinct_words
            FROM docs LEFT JOIN counts c USING (email_no) GROUP BY docs.email_no, docs.label),
frequent AS (SELECT t.label, term, total, q.threshold FROM totals t JOIN
               (SELECT label, quantile_cont(total, 0.7) threshold FROM totals GROUP BY label) q USING (label)
             WHERE total > q.threshold)
"""

MAIL_TERM_COUNTS = _BASE + "SELECT email_no, term, term_pos, count FROM counts"

MAIL_CLASS_BALANCE = _BASE + """
, c AS (SELECT CASE label WHEN 1 THEN 'spam' WHEN 0 THEN 'ham' ELSE CAST(label AS VARCHAR) END class, count(*) count
        FROM docs GROUP BY 1)
SELECT class, count, 100.0 * count / sum(count) OVER () pct,
       CAST(row_number() OVER (ORDER BY count DESC, class) AS INTEGER) "rank" FROM c
"""

RECONSTRUCTED_TEXT = _BASE + "SELECT email_no, label, text FROM text"

DOCUMENT_LENGTHS = _BASE + "SELECT email_no, label, total_words, distinct_words FROM lengths"

DOCUMENT_LENGTH_SUMMARY = _BASE + """
SELECT avg(total_words) mean, CAST(quantile_cont(total_words, 0.5) AS DOUBLE) median,
       min(total_words) "min", max(total_words) "max" FROM lengths
"""

LENGTH_HISTOGRAM_BY_CLASS = _BASE + "SELECT * FROM (" + histogram_sql(
    "SELECT label, 'total_words' metric, total_words value FROM lengths "
    "UNION ALL SELECT label, 'distinct_words', distinct_words FROM lengths", ["label", "metric"], 40) + ")"

CLASS_TERM_TOTALS = _BASE + "SELECT label, term, term_pos, total FROM totals"

TOP_TERMS = _BASE + """
SELECT label, "rank", term, total FROM (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY total DESC, term_pos) AS INTEGER) "rank",
         term, total FROM totals) WHERE "rank" <= 15
"""

FREQUENT_TERMS = _BASE + "SELECT label, term, total, threshold FROM frequent"

VOCABULARY_OVERLAP = _BASE + """
SELECT term, bool_or(label = 1) in_spam, bool_or(label = 0) in_ham,
       CASE WHEN bool_or(label = 1) AND bool_or(label = 0) THEN 'both'
            WHEN bool_or(label = 1) THEN 'only_spam' ELSE 'only_ham' END grp
FROM frequent WHERE label IN (0, 1) GROUP BY term
"""

MATRIX_SPARSITY = _BASE + """
, n AS (SELECT (SELECT count(*) FROM docs) * (SELECT count(*) FROM terms) total,
               (SELECT count(*) FROM cells) present, (SELECT count(*) FROM cells WHERE cnt = 0) zero)
SELECT total total_cells, total - present missing_cells, zero zero_cells, total - zero nonzero_cells,
       zero / total zero_share, (total - zero) / total nonzero_share
FROM n
"""

TOKEN_COUNTS = _BASE + "SELECT email_no, token, count FROM tokens"

TFIDF_VOCABULARY = _BASE + "SELECT term, doc_freq, total_count, idf FROM vocab"

TFIDF_WEIGHTS = _BASE + "SELECT email_no, term, weight FROM weights"

TOP_TFIDF_TERMS = _BASE + """
, n AS (SELECT label, count(*) n FROM docs GROUP BY label),
m AS (SELECT d.label, w.term, sum(w.weight) / n.n mean_weight FROM weights w JOIN docs d USING (email_no)
      JOIN n ON n.label = d.label GROUP BY d.label, w.term, n.n)
SELECT label, "rank", term, mean_weight FROM (
  SELECT label, CAST(row_number() OVER (PARTITION BY label ORDER BY mean_weight DESC, term) AS INTEGER) "rank",
         term, mean_weight FROM m) WHERE "rank" <= 10
"""

MAIL_SEARCH = _BASE + """
, qt AS (SELECT query_id, token, count(*) count FROM (
           SELECT query_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) token FROM mail_queries)
         GROUP BY ALL),
qr AS (SELECT query_id, v.term, qt.count * v.idf raw FROM qt JOIN vocab v ON qt.token = v.term),
qw AS (SELECT query_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY query_id)) weight FROM qr),
s AS (SELECT query_id, email_no, sum(qw.weight * w.weight) score FROM qw JOIN weights w USING (term)
      GROUP BY ALL HAVING sum(qw.weight * w.weight) > 0),
rk AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 9) DESC, email_no) "rank" FROM s)
SELECT query_id, CAST("rank" AS INTEGER) "rank", email_no, label, score FROM rk JOIN docs USING (email_no)
WHERE "rank" <= 5
"""

NEAR_DUPLICATE_PAIRS = _BASE + """
, p AS (SELECT a.email_no email_a, b.email_no email_b, sum(a.weight * b.weight) cosine
        FROM weights a JOIN weights b ON a.term = b.term AND a.email_no < b.email_no GROUP BY ALL)
SELECT email_a, email_b, cosine, da.label IS NOT DISTINCT FROM db.label same_label
FROM p JOIN docs da ON da.email_no = email_a JOIN docs db ON db.email_no = email_b
WHERE round(cosine, 9) >= 0.95
"""
