"""Reference SQL (DuckDB dialect) for the population jobs, over a view
named ``population_by_age``. Each constant states what one job returns and
is used to test it; the text-to-number rule is written out for
``pop_65_plus``, the one text column that the table turns into a measure.
"""

COERCED = r"""
SELECT row_id, country, continent, income_group, year, pop_0_14, pop_15_64,
       CASE WHEN regexp_full_match(trim(pop_65_plus, ' '),
                 '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(pop_65_plus, ' ') AS DOUBLE) END AS pop_65_plus,
       urban_pct, notes
FROM population_by_age
"""

COERCED_TABLE = f"SELECT * FROM ({COERCED})"

IMPUTED_MEDIAN = f"""
WITH c AS ({COERCED}),
m AS (SELECT quantile_cont(pop_0_14, 0.5) a, quantile_cont(pop_15_64, 0.5) b,
             quantile_cont(pop_65_plus, 0.5) p, quantile_cont(urban_pct, 0.5) u FROM c)
SELECT row_id, coalesce(pop_0_14, m.a) pop_0_14, coalesce(pop_15_64, m.b) pop_15_64,
       coalesce(pop_65_plus, m.p) pop_65_plus, coalesce(urban_pct, m.u) urban_pct
FROM c, m
"""

IMPUTED_MODE = f"""
WITH c AS ({COERCED})
SELECT row_id,
  coalesce(country, (SELECT country FROM c WHERE country IS NOT NULL GROUP BY country
                     ORDER BY count(*) DESC, country LIMIT 1), 'unknown') country,
  coalesce(continent, (SELECT continent FROM c WHERE continent IS NOT NULL GROUP BY continent
                       ORDER BY count(*) DESC, continent LIMIT 1), 'unknown') continent,
  coalesce(income_group, (SELECT income_group FROM c WHERE income_group IS NOT NULL GROUP BY income_group
                          ORDER BY count(*) DESC, income_group LIMIT 1), 'unknown') income_group,
  coalesce(notes, (SELECT notes FROM c WHERE notes IS NOT NULL GROUP BY notes
                   ORDER BY count(*) DESC, notes LIMIT 1), 'unknown') notes
FROM c
"""

WINSORIZED = f"""
WITH c AS ({COERCED}),
q AS (SELECT quantile_cont(pop_0_14, 0.25) a1, quantile_cont(pop_0_14, 0.75) a3,
             quantile_cont(pop_15_64, 0.25) b1, quantile_cont(pop_15_64, 0.75) b3,
             quantile_cont(pop_65_plus, 0.25) p1, quantile_cont(pop_65_plus, 0.75) p3,
             quantile_cont(urban_pct, 0.25) u1, quantile_cont(urban_pct, 0.75) u3 FROM c),
f AS (SELECT a1 - 1.5 * (a3 - a1) al, a3 + 1.5 * (a3 - a1) ah,
             b1 - 1.5 * (b3 - b1) bl, b3 + 1.5 * (b3 - b1) bh,
             p1 - 1.5 * (p3 - p1) pl, p3 + 1.5 * (p3 - p1) ph,
             u1 - 1.5 * (u3 - u1) ul, u3 + 1.5 * (u3 - u1) uh FROM q)
SELECT row_id,
  CASE WHEN pop_0_14 < al THEN al WHEN pop_0_14 > ah THEN ah ELSE pop_0_14 END pop_0_14,
  CASE WHEN pop_15_64 < bl THEN bl WHEN pop_15_64 > bh THEN bh ELSE pop_15_64 END pop_15_64,
  CASE WHEN pop_65_plus < pl THEN pl WHEN pop_65_plus > ph THEN ph ELSE pop_65_plus END pop_65_plus,
  CASE WHEN urban_pct < ul THEN ul WHEN urban_pct > uh THEN uh ELSE urban_pct END urban_pct
FROM c, f
"""

ROW_TOTAL = f"""
SELECT row_id, coalesce(pop_0_14, 0) + coalesce(pop_15_64, 0) + coalesce(pop_65_plus, 0) AS total_population
FROM ({COERCED})
"""

DOMINANT_COLUMN = f"""
SELECT row_id,
  CASE WHEN pop_0_14 IS NULL AND pop_15_64 IS NULL AND pop_65_plus IS NULL THEN NULL
       WHEN pop_0_14 IS NOT NULL AND pop_0_14 >= coalesce(pop_15_64, pop_0_14)
            AND pop_0_14 >= coalesce(pop_65_plus, pop_0_14) THEN 'pop_0_14'
       WHEN pop_15_64 IS NOT NULL AND pop_15_64 >= coalesce(pop_65_plus, pop_15_64) THEN 'pop_15_64'
       ELSE 'pop_65_plus' END AS dominant_age_group
FROM ({COERCED})
"""

QUANTILE_BANDS = f"""
WITH t AS ({ROW_TOTAL}),
e AS (SELECT quantile_cont(total_population, 0.0) e0, quantile_cont(total_population, 0.25) e1,
             quantile_cont(total_population, 0.5) e2, quantile_cont(total_population, 0.75) e3,
             quantile_cont(total_population, 1.0) e4 FROM t)
SELECT row_id, total_population,
  CASE WHEN e0 = e1 OR e1 = e2 OR e2 = e3 OR e3 = e4 THEN 'mixed'
       WHEN total_population IS NULL THEN NULL
       WHEN total_population <= e1 THEN 'low'
       WHEN total_population <= e2 THEN 'below average'
       WHEN total_population <= e3 THEN 'above average'
       ELSE 'high' END AS population_band
FROM t, e
"""

LABEL_CODES = """
WITH fc AS (SELECT country v, min(row_id) r FROM population_by_age GROUP BY country),
     cc AS (SELECT v, row_number() OVER (ORDER BY r) - 1 code FROM fc),
     fn AS (SELECT continent v, min(row_id) r FROM population_by_age GROUP BY continent),
     cn AS (SELECT v, row_number() OVER (ORDER BY r) - 1 code FROM fn),
     fi AS (SELECT income_group v, min(row_id) r FROM population_by_age GROUP BY income_group),
     ci AS (SELECT v, row_number() OVER (ORDER BY r) - 1 code FROM fi)
SELECT p.row_id, cc.code country_label, cn.code continent_label, ci.code income_group_label
FROM population_by_age p
JOIN cc ON p.country IS NOT DISTINCT FROM cc.v
JOIN cn ON p.continent IS NOT DISTINCT FROM cn.v
JOIN ci ON p.income_group IS NOT DISTINCT FROM ci.v
"""

DEMOGRAPHIC_PROFILE = f"""
SELECT b.row_id, coalesce(b.population_band, 'nan') || ' / ' || coalesce(d.dominant_age_group, 'nan')
       AS demographic_profile
FROM ({QUANTILE_BANDS}) b JOIN ({DOMINANT_COLUMN}) d USING (row_id)
"""

TOTAL_AT_LEAST_Q75 = f"""
WITH w AS ({WINSORIZED}),
t AS (SELECT row_id, coalesce(pop_0_14, 0) + coalesce(pop_15_64, 0) + coalesce(pop_65_plus, 0) total FROM w)
SELECT row_id, total FROM t WHERE total >= (SELECT quantile_cont(total, 0.75) FROM t)
"""

AT_LEAST_BOTH_MEDIANS = f"""
WITH w AS ({WINSORIZED})
SELECT row_id, pop_0_14, pop_15_64 FROM w
WHERE pop_0_14 >= (SELECT quantile_cont(pop_0_14, 0.5) FROM w)
  AND pop_15_64 >= (SELECT quantile_cont(pop_15_64, 0.5) FROM w)
"""

BASIC_INFO = """
WITH n AS (
  SELECT * FROM (
    SELECT count(*) FILTER (WHERE row_id IS NULL) row_id, count(*) FILTER (WHERE country IS NULL) country,
           count(*) FILTER (WHERE continent IS NULL) continent,
           count(*) FILTER (WHERE income_group IS NULL) income_group,
           count(*) FILTER (WHERE year IS NULL) "year", count(*) FILTER (WHERE pop_0_14 IS NULL) pop_0_14,
           count(*) FILTER (WHERE pop_15_64 IS NULL) pop_15_64,
           count(*) FILTER (WHERE pop_65_plus IS NULL) pop_65_plus,
           count(*) FILTER (WHERE urban_pct IS NULL) urban_pct, count(*) FILTER (WHERE notes IS NULL) notes
    FROM population_by_age)
  UNPIVOT (null_count FOR column_name IN (row_id, country, continent, income_group, "year", pop_0_14,
                                          pop_15_64, pop_65_plus, urban_pct, notes))),
s AS (SELECT * FROM (VALUES
  ('row_id', 1, 'bigint', NULL), ('country', 2, 'string', 'categorical'),
  ('continent', 3, 'string', 'categorical'), ('income_group', 4, 'string', 'categorical'),
  ('year', 5, 'bigint', 'numeric'), ('pop_0_14', 6, 'double', 'numeric'),
  ('pop_15_64', 7, 'double', 'numeric'), ('pop_65_plus', 8, 'string', 'categorical'),
  ('urban_pct', 9, 'double', 'numeric'), ('notes', 10, 'string', 'categorical'))
  t(column_name, position, data_type, role))
SELECT s.column_name, CAST(s.position AS INTEGER) position, s.data_type, s.role,
       CAST(n.null_count AS BIGINT) null_count,
       (SELECT count(*) FROM population_by_age) row_count, CAST(10 AS INTEGER) column_count
FROM s JOIN n USING (column_name)
"""

ENTITY_COLUMN = "SELECT 'country' AS entity_column"

MISSING_SUMMARY = f"""
WITH b AS ({BASIC_INFO})
SELECT column_name, null_count, round(100.0 * null_count / row_count, 2) null_pct FROM b
"""

MISSING_MAP = """
SELECT block, column_name, null_share FROM (
  SELECT CAST(floor(row_id / 1000) AS BIGINT) block,
         avg(CASE WHEN country IS NULL THEN 1.0 ELSE 0.0 END) country,
         avg(CASE WHEN continent IS NULL THEN 1.0 ELSE 0.0 END) continent,
         avg(CASE WHEN income_group IS NULL THEN 1.0 ELSE 0.0 END) income_group,
         avg(CASE WHEN year IS NULL THEN 1.0 ELSE 0.0 END) "year",
         avg(CASE WHEN pop_0_14 IS NULL THEN 1.0 ELSE 0.0 END) pop_0_14,
         avg(CASE WHEN pop_15_64 IS NULL THEN 1.0 ELSE 0.0 END) pop_15_64,
         avg(CASE WHEN pop_65_plus IS NULL THEN 1.0 ELSE 0.0 END) pop_65_plus,
         avg(CASE WHEN urban_pct IS NULL THEN 1.0 ELSE 0.0 END) urban_pct,
         avg(CASE WHEN notes IS NULL THEN 1.0 ELSE 0.0 END) notes
  FROM population_by_age GROUP BY 1)
UNPIVOT (null_share FOR column_name IN (country, continent, income_group, "year", pop_0_14, pop_15_64,
                                        pop_65_plus, urban_pct, notes))
"""

_CATEGORY_LONG = f"""
SELECT 'country' column_name, country value FROM ({COERCED})
UNION ALL SELECT 'continent', continent FROM ({COERCED})
UNION ALL SELECT 'income_group', income_group FROM ({COERCED})
UNION ALL SELECT 'notes', notes FROM ({COERCED})
"""

CATEGORY_CATALOG = f"""
WITH l AS ({_CATEGORY_LONG}),
c AS (SELECT column_name, value, count(*) cnt FROM l GROUP BY ALL),
d AS (SELECT column_name, count(DISTINCT value) distinct_count FROM l GROUP BY ALL),
r AS (SELECT column_name, value, cnt,
             row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value IS NULL, value) rk FROM c)
SELECT r.column_name, CAST(rk AS INTEGER) "rank", coalesce(value, 'nan') value, cnt AS count,
       d.distinct_count
FROM r JOIN d USING (column_name) WHERE rk <= 30
"""

TOP_CATEGORIES = f"""
WITH l AS ({_CATEGORY_LONG}),
c AS (SELECT column_name, value, count(*) cnt FROM l WHERE value IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) rk FROM c)
SELECT column_name, CAST(rk AS INTEGER) "rank", value, cnt AS count FROM r WHERE rk <= 15
"""

RARE_CATEGORIES = f"""
WITH l AS ({_CATEGORY_LONG}),
c AS (SELECT column_name, value, count(*) cnt FROM l WHERE value IS NOT NULL GROUP BY ALL),
t AS (SELECT greatest(2, CAST(floor(0.03 * count(*)) AS BIGINT)) thr FROM population_by_age),
r AS (SELECT c.*, row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) rk
      FROM c, t WHERE cnt < thr)
SELECT column_name, CAST(rk AS INTEGER) "rank", value, cnt AS count FROM r WHERE rk <= 20
"""

_MEASURES_LONG = f"""
SELECT 'pop_0_14' column_name, pop_0_14 value FROM ({COERCED})
UNION ALL SELECT 'pop_15_64', pop_15_64 FROM ({COERCED})
UNION ALL SELECT 'pop_65_plus', pop_65_plus FROM ({COERCED})
UNION ALL SELECT 'urban_pct', urban_pct FROM ({COERCED})
"""

NUMERIC_SUMMARY = f"""
SELECT column_name, avg(value) mean, quantile_cont(value, 0.5) median, min(value) "min", max(value) "max"
FROM ({_MEASURES_LONG}) GROUP BY column_name
"""

DUPLICATE_SUMMARY = """
SELECT count(*) rows_before, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id)
                                           FROM population_by_age)) duplicates_removed,
       (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_id) FROM population_by_age)) rows_after,
       CAST(10 AS INTEGER) columns_after
FROM population_by_age
"""

FIRST_OF_EACH_LINE = """
SELECT min(row_id) row_id, country, continent, income_group, year, pop_0_14, pop_15_64, pop_65_plus,
       urban_pct, notes
FROM population_by_age
GROUP BY country, continent, income_group, year, pop_0_14, pop_15_64, pop_65_plus, urban_pct, notes
"""

_FENCES = f"""
SELECT column_name, count(value) n, quantile_cont(value, 0.25) q1, quantile_cont(value, 0.75) q3,
       quantile_cont(value, 0.5) median,
       quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) lf,
       quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) uf
FROM ({_MEASURES_LONG}) GROUP BY column_name HAVING count(value) > 0
"""

OUTLIER_SUMMARY = f"""
WITH l AS ({_MEASURES_LONG}), f AS ({_FENCES})
SELECT f.column_name, round(lf, 3) lower, round(uf, 3) upper,
       count(*) FILTER (WHERE value < lf OR value > uf) n_outliers,
       round(100.0 * count(*) FILTER (WHERE value < lf OR value > uf) / (SELECT count(*) FROM population_by_age), 2)
         pct_outliers
FROM f JOIN l USING (column_name) GROUP BY f.column_name, lf, uf
"""

BOXPLOT_STATS = f"""
WITH l AS ({_MEASURES_LONG}), f AS ({_FENCES})
SELECT f.column_name, q1, median, q3,
       CASE WHEN min(value) FILTER (WHERE value >= lf) > q1 THEN q1
            ELSE coalesce(min(value) FILTER (WHERE value >= lf), q1) END lower_whisker,
       CASE WHEN max(value) FILTER (WHERE value <= uf) < q3 THEN q3
            ELSE coalesce(max(value) FILTER (WHERE value <= uf), q3) END upper_whisker,
       count(*) FILTER (WHERE value < lf OR value > uf) n_outliers
FROM f JOIN l USING (column_name) GROUP BY f.column_name, q1, median, q3, lf, uf
"""


def histogram_sql(long_sql: str, keys: list[str], bins: int) -> str:
    """Equal-width histogram of ``value`` per key group of a long query, with
    the same edge rule as the Spark operator."""
    k = ", ".join(keys)
    kk = " AND ".join(f"r.{x} IS NOT DISTINCT FROM v.{x}" for x in keys)
    kg = " AND ".join(f"g.{x} IS NOT DISTINCT FROM c.{x}" for x in keys)
    return f"""
WITH v AS (SELECT {k}, CAST(value AS DOUBLE) value FROM ({long_sql}) WHERE value IS NOT NULL),
r0 AS (SELECT {k}, min(value) lo0, max(value) hi0 FROM v GROUP BY ALL),
r AS (SELECT {k}, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END hi FROM r0),
b0 AS (SELECT v.*, r.lo, r.hi, (r.hi - r.lo) / {bins} w,
              least(greatest(CAST(floor((value - r.lo) * ({bins} / (r.hi - r.lo))) AS BIGINT), 0), {bins - 1}) i0
       FROM v JOIN r ON {kk}),
b1 AS (SELECT *, CASE WHEN value < lo + i0 * w THEN i0 - 1
                      WHEN i0 <> {bins - 1} AND value >= (CASE WHEN i0 + 1 >= {bins} THEN hi ELSE lo + (i0 + 1) * w END)
                      THEN i0 + 1 ELSE i0 END i1 FROM b0),
c AS (SELECT {k}, least(greatest(i1, 0), {bins - 1}) bin, count(*) cnt FROM b1 GROUP BY ALL),
g AS (SELECT r.*, b.bin FROM r, range(0, {bins}) b(bin))
SELECT {", ".join("g." + x for x in keys)}, CAST(g.bin AS INTEGER) bin, g.lo + g.bin * (g.hi - g.lo) / {bins} lower,
       CASE WHEN g.bin = {bins - 1} THEN g.hi ELSE g.lo + (g.bin + 1) * (g.hi - g.lo) / {bins} END upper,
       coalesce(c.cnt, 0) count
FROM g LEFT JOIN c ON {kg} AND g.bin = c.bin
"""


HISTOGRAM = histogram_sql(_MEASURES_LONG, ["column_name"], 30)

CORRELATION_MATRIX = f"""
WITH c AS ({IMPUTED_MEDIAN}),
d AS (SELECT c.row_id, p.year, c.pop_0_14, c.pop_15_64, c.pop_65_plus, c.urban_pct
      FROM c JOIN population_by_age p USING (row_id)),
l AS (SELECT row_id, 'year' k, CAST(year AS DOUBLE) v FROM d UNION ALL SELECT row_id, 'pop_0_14', pop_0_14 FROM d
      UNION ALL SELECT row_id, 'pop_15_64', pop_15_64 FROM d UNION ALL SELECT row_id, 'pop_65_plus', pop_65_plus FROM d
      UNION ALL SELECT row_id, 'urban_pct', urban_pct FROM d)
SELECT a.k col_a, b.k col_b,
  CASE WHEN count(*) FILTER (WHERE a.v IS NOT NULL AND b.v IS NOT NULL) < 2 THEN NULL
       WHEN stddev_samp(a.v) FILTER (WHERE b.v IS NOT NULL) = 0
         OR stddev_samp(b.v) FILTER (WHERE a.v IS NOT NULL) = 0 THEN NULL
       WHEN a.k = b.k THEN 1.0
       ELSE corr(a.v, b.v) END r
FROM l a JOIN l b USING (row_id) GROUP BY a.k, b.k
"""

PAIR_DENSITY = f"""
WITH c AS ({COERCED}),
p AS (SELECT 'pop_0_14' x_col, 'pop_15_64' y_col, pop_0_14 x, pop_15_64 y FROM c
      UNION ALL SELECT 'pop_15_64', 'pop_65_plus', pop_15_64, pop_65_plus FROM c
      UNION ALL SELECT 'pop_65_plus', 'urban_pct', pop_65_plus, urban_pct FROM c),
v AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
r AS (SELECT x_col, y_col,
        CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END xlo, CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END xhi,
        CASE WHEN min(y) = max(y) THEN min(y) - 0.5 ELSE min(y) END ylo, CASE WHEN min(y) = max(y) THEN max(y) + 0.5 ELSE max(y) END yhi
      FROM v GROUP BY ALL),
b AS (SELECT v.x_col, v.y_col, x, y, xlo, xhi, ylo, yhi, (xhi - xlo) / 30 xw, (yhi - ylo) / 30 yw,
        least(greatest(CAST(floor((x - xlo) * (30 / (xhi - xlo))) AS BIGINT), 0), 29) xi,
        least(greatest(CAST(floor((y - ylo) * (30 / (yhi - ylo))) AS BIGINT), 0), 29) yi
      FROM v JOIN r USING (x_col, y_col)),
b2 AS (SELECT x_col, y_col,
        least(greatest(CASE WHEN x < xlo + xi * xw THEN xi - 1
             WHEN xi <> 29 AND x >= (CASE WHEN xi + 1 >= 30 THEN xhi ELSE xlo + (xi + 1) * xw END) THEN xi + 1 ELSE xi END, 0), 29) x_bin,
        least(greatest(CASE WHEN y < ylo + yi * yw THEN yi - 1
             WHEN yi <> 29 AND y >= (CASE WHEN yi + 1 >= 30 THEN yhi ELSE ylo + (yi + 1) * yw END) THEN yi + 1 ELSE yi END, 0), 29) y_bin
      FROM b)
SELECT x_col, y_col, CAST(x_bin AS INTEGER) x_bin, CAST(y_bin AS INTEGER) y_bin, count(*) count
FROM b2 GROUP BY ALL
"""

FIRST_TWENTY_LINES = "SELECT * FROM population_by_age ORDER BY row_id LIMIT 20"

SORTED_SERIES = """
SELECT row_number() OVER (ORDER BY pop_0_14 ASC NULLS LAST, row_id) position, row_id, country,
       pop_0_14 x, pop_15_64 y
FROM population_by_age
"""
