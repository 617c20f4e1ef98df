"""Reference SQL (DuckDB dialect) for the face-photo jobs, over a view
named ``face_photos``. Only name-derived results are stated here; pixel
metrics are tested against a decoder of their own."""

from sparkprep.plans.population_sql import histogram_sql

_FIELDS = r"""string_split(replace(regexp_replace(regexp_extract(path, '[^/]*$'), '\.[^.]*$', ''), '.chip', ''), '_')"""

CATALOG = f"""
WITH f AS (SELECT path, {_FIELDS} fl FROM face_photos WHERE ends_with(path, '.bmp')),
p AS (SELECT path, len(fl) nf,
             CASE WHEN regexp_full_match(fl[1], '[+-]?[0-9]+') THEN TRY_CAST(fl[1] AS BIGINT) END age,
             CASE WHEN regexp_full_match(fl[2], '[+-]?[0-9]+') THEN TRY_CAST(fl[2] AS BIGINT) END gender,
             CASE WHEN regexp_full_match(fl[3], '[+-]?[0-9]+') THEN TRY_CAST(fl[3] AS BIGINT) END race
      FROM f)
SELECT path, age, gender, race, CASE WHEN gender = 0 THEN 'male' ELSE 'female' END gender_name
FROM p WHERE nf >= 3 AND age IS NOT NULL AND gender IS NOT NULL AND race IS NOT NULL
"""


def _balance(col: str, src: str) -> str:
    return f"""
WITH c AS (SELECT CAST({col} AS VARCHAR) class, count(*) count FROM ({src}) WHERE {col} IS NOT NULL GROUP BY 1)
SELECT class, count, 100.0 * count / sum(count) OVER () pct,
       CAST(row_number() OVER (ORDER BY count DESC, class) AS INTEGER) "rank" FROM c
"""


GENDER_BALANCE = _balance("gender_name", CATALOG)

RACE_NAMES = f"""
SELECT path, race, CASE race WHEN 0 THEN 'White' WHEN 1 THEN 'Black' WHEN 2 THEN 'Asian'
                             WHEN 3 THEN 'Indian' WHEN 4 THEN 'Others' END race_name
FROM ({CATALOG})
"""

RACE_BALANCE = _balance("race_name", RACE_NAMES)

AGE_HISTOGRAM_BY_GENDER = histogram_sql(f"SELECT gender_name, age AS value FROM ({CATALOG})", ["gender_name"], 30)

AGE_BANDS = f"""
SELECT path, age,
  CASE WHEN age > 0 AND age <= 12 THEN '0–12' WHEN age > 12 AND age <= 18 THEN '13–18'
       WHEN age > 18 AND age <= 30 THEN '19–30' WHEN age > 30 AND age <= 45 THEN '31–45'
       WHEN age > 45 AND age <= 60 THEN '46–60' WHEN age > 60 AND age <= 100 THEN '61+' END age_band,
  CAST(CASE WHEN age > 0 AND age <= 12 THEN 1 WHEN age > 12 AND age <= 18 THEN 2
       WHEN age > 18 AND age <= 30 THEN 3 WHEN age > 30 AND age <= 45 THEN 4
       WHEN age > 45 AND age <= 60 THEN 5 WHEN age > 60 AND age <= 100 THEN 6 END AS INTEGER) band_order
FROM ({CATALOG})
"""

AGE_BAND_GENDER_CROSSTAB = f"""
SELECT b.age_band, count(*) FILTER (WHERE c.gender_name = 'female') female,
       count(*) FILTER (WHERE c.gender_name = 'male') male
FROM ({AGE_BANDS}) b JOIN ({CATALOG}) c USING (path)
WHERE b.age_band IS NOT NULL AND c.gender_name IS NOT NULL GROUP BY b.age_band
"""

AGE_BAND_GENDER_PCT = f"""
SELECT age_band, 100.0 * female / (female + male) female_pct, 100.0 * male / (female + male) male_pct
FROM ({AGE_BAND_GENDER_CROSSTAB})
"""

AUDIT_COHORTS = f"""
SELECT path, age, gender, race FROM ({CATALOG}) WHERE gender IN (0, 1) AND age > 10 AND age < 70
"""
