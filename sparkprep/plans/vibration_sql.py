"""Reference SQL (DuckDB dialect) for the vibration jobs, over views named
``signal_files`` and ``vibration_samples``."""

FILES = r"""
SELECT file_id, file_name,
  regexp_replace(file_name, '\.[^.]*$', '') AS recording_id,
  CASE WHEN starts_with(file_name, 'No') THEN 'Normal' WHEN starts_with(file_name, 'IR') THEN 'IR'
       WHEN starts_with(file_name, 'OR') THEN 'OR' WHEN starts_with(file_name, 'B0') THEN 'B' END AS label,
  CASE WHEN instr(regexp_replace(file_name, '\.[^.]*$', ''), '_') > 0
        AND regexp_full_match(string_split(regexp_replace(file_name, '\.[^.]*$', ''), '_')[-1], '[0-9]+')
       THEN TRY_CAST(string_split(regexp_replace(file_name, '\.[^.]*$', ''), '_')[-1] AS INTEGER) END AS load,
  coalesce(list_filter(variables, lambda v: contains(v, 'DE_time'))[1],
           list_filter(variables, lambda v: NOT starts_with(v, '_'))[1]) AS channel
FROM signal_files
"""

CHANNEL_ROWS = f"""
SELECT f.recording_id, s.file_id, f.label, f.load, s.sample_idx, s.value, s.received_at
FROM vibration_samples s JOIN ({FILES}) f
  ON s.file_id = f.file_id AND s.variable = f.channel
WHERE f.label IS NOT NULL
"""

RECORDINGS = f"""
SELECT recording_id, file_id, label, load, sample_idx, value FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, sample_idx
      ORDER BY received_at, CASE WHEN value IS NULL THEN 2 WHEN isnan(value) THEN 1 ELSE 0 END, value) rn
  FROM ({CHANNEL_ROWS})) WHERE rn = 1
"""


def segment_sql(n: int) -> str:
    return f"""
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY sample_idx) pos
               FROM ({RECORDINGS})) WHERE pos <= {n}
"""


SEGMENT = segment_sql(4096)

RECORDING_INVENTORY = f"""
SELECT label, count(DISTINCT file_id) n_recordings, count(*) n_samples, count(*) / 12000.0 duration_s
FROM ({RECORDINGS}) GROUP BY label
"""

REPRESENTATIVE_RECORDINGS = f"""
SELECT label, min(recording_id) recording_id, arg_min(file_id, (recording_id, file_id)) file_id
FROM ({RECORDINGS}) WHERE load = 0 GROUP BY label
"""

NONFINITE_SHARE = f"""
SELECT label, count(*) n_samples,
       count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) n_nonfinite,
       100.0 * count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) / count(*) pct_nonfinite
FROM ({RECORDINGS}) GROUP BY label
"""

SIGNAL_OUTLIER_SHARE = f"""
WITH v AS (SELECT label, value FROM ({RECORDINGS}) WHERE isfinite(value)),
q AS (SELECT label, count(*) n, quantile_cont(value, 0.25) q1, quantile_cont(value, 0.75) q3 FROM v GROUP BY label),
f AS (SELECT label, n, q1 - 3 * (q3 - q1) lower, q3 + 3 * (q3 - q1) upper FROM q)
SELECT f.label, f.n n_finite, lower, upper,
       count(*) FILTER (WHERE value < lower OR value > upper) n_outside,
       100.0 * count(*) FILTER (WHERE value < lower OR value > upper) / f.n pct_outside
FROM f JOIN v USING (label) GROUP BY f.label, f.n, lower, upper
"""

FEATURES = f"""
WITH s AS (SELECT recording_id, label, load, file_id, CASE WHEN isfinite(value) THEN value END x FROM ({SEGMENT})),
m AS (SELECT file_id, avg(x) mu FROM s GROUP BY file_id),
c AS (SELECT s.*, x - mu d FROM s JOIN m USING (file_id))
SELECT recording_id, label, load, count(x) n_used, avg(x) mean, sqrt(avg(d * d)) std,
       sqrt(avg(x * x)) rms, max(abs(x)) peak,
       CASE WHEN avg(d * d) = 0 THEN NULL ELSE avg(d * d * d * d) / (avg(d * d) * avg(d * d)) - 3 END kurtosis,
       CASE WHEN avg(d * d) = 0 THEN NULL ELSE avg(d * d * d) / pow(avg(d * d), 1.5) END skewness,
       max(abs(x)) / (sqrt(avg(x * x)) + 1e-9) crest_factor
FROM c GROUP BY recording_id, label, load
"""

SIGNAL_SNR = f"""
WITH s AS (SELECT recording_id, label, CASE WHEN isfinite(value) THEN value END x FROM ({SEGMENT})),
v AS (SELECT recording_id, label, var_pop(x) variance FROM s GROUP BY recording_id, label),
n AS (SELECT avg(variance) noise FROM v WHERE label = 'Normal')
SELECT recording_id, label, variance,
       CASE WHEN variance / (noise + 1e-9) > 0 THEN 10 * log10(variance / (noise + 1e-9)) END snr_db
FROM v, n
"""

CLASS_FEATURE_MEANS = f"""
SELECT label, avg(rms) mean_rms, avg(kurtosis) mean_kurtosis FROM ({FEATURES}) GROUP BY label
"""

RMS_BY_CLASS_AND_LOAD = f"""
SELECT label, avg(rms) FILTER (WHERE load = 0) load_0, avg(rms) FILTER (WHERE load = 1) load_1,
       avg(rms) FILTER (WHERE load = 2) load_2, avg(rms) FILTER (WHERE load = 3) load_3
FROM ({FEATURES}) WHERE load IS NOT NULL GROUP BY label
"""

LEADING_SEGMENT = f"""
WITH r AS ({REPRESENTATIVE_RECORDINGS}),
s AS (SELECT * FROM ({SEGMENT}) WHERE file_id IN (SELECT file_id FROM r))
SELECT recording_id, label, sample_idx, sample_idx / 12000.0 * 1000.0 time_ms, value,
       sqrt(avg(CASE WHEN isfinite(value) THEN value * value END) OVER (PARTITION BY file_id)) segment_rms
FROM s
"""

POWER_SPECTRUM = f"""
WITH r AS ({REPRESENTATIVE_RECORDINGS}),
s AS (SELECT recording_id, label, file_id, value, pos - 1 AS n FROM ({segment_sql(16384)})
      WHERE file_id IN (SELECT file_id FROM r)),
len AS (SELECT file_id, recording_id, label, count(*) nn, bool_and(value IS NOT NULL AND isfinite(value)) ok FROM s GROUP BY ALL),
k AS (SELECT len.*, k.k FROM len, range(0, 8193) k(k) WHERE k.k <= nn // 2)
SELECT k.recording_id, k.label, CAST(k.k AS INTEGER) k, k.k * 12000.0 / k.nn freq_hz,
  CASE WHEN k.ok THEN (pow(sum(s.value * cos(2 * pi() * k.k * s.n / k.nn)), 2)
                       + pow(sum(s.value * sin(2 * pi() * k.k * s.n / k.nn)), 2)) / k.nn END power
FROM k JOIN s USING (file_id) GROUP BY k.recording_id, k.label, k.k, k.nn, k.ok
"""


def _amplitude_density() -> str:
    from sparkprep.plans.population_sql import histogram_sql
    finite = f"SELECT recording_id, value FROM ({SEGMENT}) WHERE isfinite(value)"
    h = histogram_sql(finite, ["recording_id"], 60)
    return f"""
WITH h AS ({h}), n AS (SELECT recording_id, count(*) n FROM ({finite}) GROUP BY ALL)
SELECT recording_id, bin, lower, upper, count / (n * (upper - lower)) density FROM h JOIN n USING (recording_id)
"""


AMPLITUDE_DENSITY = _amplitude_density()

STREAM_QUALITY = f"""
WITH w AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, sample_idx
      ORDER BY received_at, CASE WHEN value IS NULL THEN 2 WHEN isnan(value) THEN 1 ELSE 0 END, value) rn
  FROM ({CHANNEL_ROWS})) WHERE rn = 1)
SELECT label, CAST(date_trunc('hour', received_at) AS TIMESTAMP) "hour", count(*) n_samples,
       count(*) FILTER (WHERE value IS NULL OR NOT isfinite(value)) n_nonfinite
FROM w GROUP BY ALL
"""
